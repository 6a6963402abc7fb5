from ledgerline.functions.broadcast import bounded_broadcast


def hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_only_small_sides_are_broadcast(spark):
    texts = spark.range(50).selectExpr("id", "repeat('a', 1000) as text", "null as nothing")
    nested = spark.range(50).selectExpr("id", "array(named_struct('text', repeat('a', 1000))) as `found.here`")
    for df in (texts, nested):
        assert hinted(bounded_broadcast(df))
        assert not hinted(bounded_broadcast(df, max_rows=49))
        assert not hinted(bounded_broadcast(df, max_bytes=40_000))
    assert hinted(bounded_broadcast(texts.limit(0)))
