"""One rule for white space and for amounts above zero, and downloads judged one by one."""

import datetime as dt

from ledgerline.operators import captures as C
from ledgerline.operators import verify
from ledgerline.plans import fetch_jobs
from ledgerline.sources.tables import Tables
from pyspark.sql import functions as F

from conftest import sf


def test_typed_amounts(spark):
    rows = [("a", "L", "\t300\n", "1-2-2026 \n"), ("b", "L", "0.004", None), ("c", "L", "0", " ")]
    table = spark.createDataFrame(rows, "order_id string, choice string, amount_text string, date_text string")
    got = {r.order_id: r for r in verify.validate_entries(table.withColumn("decided_at", F.lit(dt.datetime(2026, 1, 1)))).collect()}
    assert (int(got["a"].amount), got["a"].date) == (300, dt.date(2026, 2, 1))
    assert got["b"].amount_reason is None and got["c"].amount_reason == "not positive"


def test_detail_page_at_a_root_url(spark):
    text = "Order summary Order ID Bill total"
    page = spark.createDataFrame([(1, "https://grocer.example/", text)], "capture_id long, url string, text string")
    assert [tuple(r) for r in C.extract_order_ids(page).collect()] == [(1, None, None)]


def test_known_download_does_not_hide_its_neighbour(spark):
    rows = [(1, 0, "ORD11111111", "a.pdf", "h1", None), (1, 0, "ORD22222222", "b.pdf", "h2", None)]
    table = spark.createDataFrame(rows, "capture_id long, position int, order_id string, filename string, sha256 string, extracted_id string")
    known = spark.createDataFrame([("a.pdf",)], "identifier string")
    assert [r.order_id for r in C.drop_known_orders(table, known).collect()] == ["ORD22222222"]


def test_downloads_with_missing_or_repeated_values(spark):
    columns = "capture_id long, position int, order_id string, filename string, sha256 string, extracted_id string"
    rows = [(1, 0, "ORD1", None, "h1", None), (1, 0, "ORD1", None, "h1", None), (2, 0, "ORD2", "b.pdf", None, "x-2"),
            (3, 0, "ORD3", "c.pdf", "h3", "x-3"), (4, 1, "ORD4", None, None, None), (4, 0, "ORD4", "d.pdf", "h4", None),
            (5, 0, "ORD5", "e.pdf", "h5", None)]
    known = spark.createDataFrame([("x-2",), ("c.pdf",), ("ORD5",), (None,)], "identifier string")
    new = C.drop_known_orders(spark.createDataFrame(rows, columns), known)
    assert sorted(tuple(r) for r in new.collect()) == [(1, 0, "ORD1", None, "h1"), (4, 0, "ORD4", "d.pdf", "h4")]
    # Each lookup gets the rows that the one before has left, and no row is copied for each of its values.
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == 3 and "explode" not in plan


def test_every_new_download_is_loaded(spark, tmp_path):
    """Without a cutoff, each unknown download with a file ends up in the ledger."""
    t = Tables(spark, sf("sf0.01"))
    changed, _ = fetch_jobs.ingest_orders(t, f"{tmp_path}/run", resume=False)
    candidates = C.canonical_download_ids(t.order_downloads, C.extract_order_ids(t.order_captures), fetch_jobs.NOW)
    new = C.drop_known_orders(candidates, fetch_jobs.known_identifiers(t.ledger, fetch_jobs.inventory(t))).where("sha256 is not null")
    assert new.count() > 0
    assert new.join(changed, "order_id", "left_anti").count() == 0
