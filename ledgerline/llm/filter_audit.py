"""How much each filter removes, in every order in which the filters can run.

Filters that fail the same documents share the credit for removing them, and
what one removes depends on those before it. Documents are counted once by the
set of filters they fail; from these counts follows how many documents each
coalition of filters removes together. The step of a filter in an order is the
difference between two coalitions. Its fair share is a difference as well: that
of the potentials of all filters and of all others, where the potential of a
coalition is its removals plus its members' potentials without them, averaged.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path

#: The text filters and the duplicate filter, in the order of their bits.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65  # percent of the words
MAX_CAPITALS = 5  # percent of the code points
SYMBOLS = "[#$%&*|]"
_COUNTS = ["documents", "good", "toxic"]


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, shouting, or with markup symbols."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
            "C": 100 * capitals > MAX_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Return (part, failed, documents, good, toxic): rows of ``docs`` by the set of filters they fail.

    ``failed`` has a bit for each filter, A the lowest, the duplicate filter the
    highest. A text passes the duplicate filter once in the whole table, in the
    row with the smallest id; rows without an id come last. Null texts and parts
    count as empty strings. ``labels`` gives ``quality`` and ``toxic`` for some
    ``doc_id``; documents without a label count as neither good nor toxic.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    flags = text_filters(F.col("text"))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(flags.values())), F.lit(0))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")).select(
        "doc_id", "part", failed.alias("failed"),
        F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("hash2"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    rows = (rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .withColumn("documents", F.lit(1).cast("long")).checkpoint())

    # Every row counts as a duplicate at first; then the first row of each text is moved.
    duplicate = 1 << len(flags)
    what = F.struct("part", "failed", *_COUNTS)
    firsts = (rows.groupBy("hash", "hash2")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", what.alias("row"))).alias("first"))
              .select("first.row.*"))
    moved = firsts.select("part", F.explode(F.array(
        F.struct(F.col("failed"), *_COUNTS),
        F.struct((F.col("failed") + duplicate).alias("failed"), *((-F.col(c)).alias(c) for c in _COUNTS)))).alias("c"))
    return (rows.select("part", (F.col("failed") + duplicate).alias("failed"), *_COUNTS).union(moved.select("part", "c.*"))
            .groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in _COUNTS)))


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from ``failure_counts``.

    A step says how many documents its filter removes and how many it leaves,
    how many of those it fails were gone before, how many fail no other filter,
    and how many good and toxic ones it removes. ``shapley`` is the sum of what the
    filter removes over all orders. There is one row per step even where nothing
    is removed; an empty table has no parts and no rows.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    # Documents that fail any member of a coalition, for every coalition.
    found = counts.groupBy("part").agg(F.sum("documents").alias("total"),
                                       F.collect_list(F.struct("failed", *_COUNTS)).alias("found"))  # one per set of filters
    removed = found.select("part", "total", *(F.expr(
        f"transform(sequence(0, {everyone}), s -> aggregate(filter(found, f -> f.failed & s != 0), 0L, (n, f) -> n + f.{c}))"
    ).alias(c) for c in _COUNTS))
    # Potentials times n!, which makes them whole numbers. Coalitions without a member come before those with it.
    potentials = F.expr(f"""
        aggregate(sequence(1, {everyone}), array(0L), (known, s) -> concat(known, array(
            aggregate(filter(sequence(0, {n - 1}), i -> s & shiftleft(1, i) != 0), {factorial(n)} * documents[s],
                      (sum, i) -> sum + known[s - shiftleft(1, i)]) div bit_count(s))))""")
    removed = removed.withColumn("potentials", potentials).withColumn(
        "shares", F.expr(f"transform(sequence(0, {n - 1}), i -> potentials[{everyone}] - potentials[{everyone} - shiftleft(1, i)])"))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[k] for k in order), step, i, before, before | 1 << i))
            before |= 1 << i
    steps = removed.sparkSession.createDataFrame(
        steps, "filter_order string, step int, filter int, before int, after int")  # n! * n rows

    def taken(column: str) -> Column:
        return F.expr(f"{column}[after] - {column}[before]")
    failing = F.expr("documents[shiftleft(1, filter)]")
    unique = F.expr(f"documents[{everyone}] - documents[{everyone} - shiftleft(1, filter)]")
    return (removed.select("*", F.posexplode("shares").alias("filter", "shapley")).join(F.broadcast(steps), "filter")
            .select("part", "filter_order", "step", F.expr("total - documents[after]").alias("kept"),
                    taken("documents").alias("removed"), (failing - taken("documents")).alias("redundant"),
                    unique.alias("unique_fails"), taken("good").alias("good_lost"), taken("toxic").alias("toxic_lost"),
                    "shapley"))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five filters on all documents, for each source and every order."""
    counts = failure_counts(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
    return audit_filters(counts)
