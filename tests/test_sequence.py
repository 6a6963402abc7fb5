import random

from pyspark.sql import functions as F

from ledgerline.functions.sequence import number_rows


def test_numbering_matches_sorted_order_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds a third of the rows, as a hot account might.
    rows = [(0 if i % 3 == 0 else rnd.randrange(1, 50), rnd.randrange(0, 1000), f"id{i:06d}")
            for i in range(30000)]
    df = spark.createDataFrame(rows, "g int, t int, id string")
    got = number_rows(df, ["t", "id"], "n", within=["g"], partitions=16).collect()
    want = {}
    for g, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[i] = want.get(("next", g), 1)
        want[("next", g)] = want[i] + 1
    assert {r.id: r.n for r in got} == {k: v for k, v in want.items() if isinstance(k, str)}
    overall = number_rows(df, ["t", "id"], "n", partitions=16)
    ordered = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2]))]
    assert {r.id: r.n for r in overall.collect()} == {i: k + 1 for k, i in enumerate(ordered)}
    assert overall.agg(F.max("n")).first()[0] == len(rows)
