"""The whole corpus pipeline over a small table with odd documents, made up for the test."""

import random

import corpus_pipeline

R = random.Random(8)


def prose(n):
    return " ".join(f"word{R.randrange(3000)}" for _ in range(n))


def test_all_stages_on_odd_documents(spark, tmp_path):
    leak, copied = prose(40), prose(200)
    texts = {i: prose(R.randrange(30, 200)) + (" you idiot" if i % 5 == 0 else "") for i in range(300)}
    texts |= {400: None, 401: "", 402: " \n\t", 403: "one", 404: copied, 405: copied, 406: copied + " more",
              407: prose(50) + " " + leak, 408: "x" * 100_000, 409: "same " * 20_000}
    rows = [(i, t, None if i % 50 == 1 else "en", None if i % 70 == 1 else f"s{i % 3}", len(t or ""), "clash") for i, t in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, score string"),
              "labels": ([(i, 1, int(i % 5 == 0)) for i in range(250)], "doc_id long, quality int, toxic int"),
              "benchmark": ([("a", leak), ("b", None), ("c", "")], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path)).checkpoint()
        assert after.columns == docs.columns and after.exceptAll(docs).count() == 0
        docs = after
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic = {i for i in range(300) if i % 5 == 0}
    assert kept[0] == set(texts) - toxic
    assert {404, 405, 406} & kept[1] == {404} and kept[0] - kept[1] <= {402, 405, 406}
    assert kept[1] - kept[2] == {407}

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= kept[2] and len(result) > 0.5 * len(kept[2])
    assert sorted(r.start for r in result)[0] == 0 and all(r.n_tokens >= 1 for r in result)
