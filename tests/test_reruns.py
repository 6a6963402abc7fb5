import os
import tempfile

from pyspark.sql import functions as F

from conftest import sf
from ledgerline.operators.reconcile import reconcile
from ledgerline.plans import batch
from ledgerline.plans.fetch_jobs import ingest_orders
from ledgerline.plans.file_jobs import export_reports, inventory
from ledgerline.plans.params import NOW
from ledgerline.sources.tables import Tables


def test_second_reconcile_adopts_nothing(spark):
    t = Tables(spark, sf("sf0.01"))
    files = inventory(t).checkpoint()
    first, nxt = reconcile(files, t.ledger, NOW)
    assert first.filter(F.col("outcome") == "adopted").count() > 0
    again, _ = reconcile(files, nxt.checkpoint(), NOW)
    assert again.filter(F.col("outcome") == "adopted").count() == 0
    # Files known by content keep syncing their name, so they stay 'renamed'.
    assert again.count() == first.count()


def test_second_ingest_adds_nothing_and_keeps_cursors(spark):
    t = Tables(spark, sf("sf0.01"))
    out = tempfile.mkdtemp(prefix="ingest-")
    changed, cursors = ingest_orders(t, os.path.join(out, "one"), NOW)
    assert changed.count() > 0
    nxt = spark.read.parquet(os.path.join(out, "one", "ledger"))
    changed2, cursors2 = ingest_orders(t.replace(ledger=nxt, fetch_cursors=cursors),
                                       os.path.join(out, "two"), NOW)
    assert changed2.count() == 0
    assert sorted(map(tuple, cursors2.collect())) == sorted(map(tuple, cursors.collect()))


def test_batch_run_resumes_without_rewriting(spark):
    t = Tables(spark, sf("sf0.001"))
    out = tempfile.mkdtemp(prefix="batch-")
    first = sorted(map(tuple, batch.run_receipt_batch(t, out).collect()))
    stamp = os.path.getmtime(os.path.join(out, "40-verify", "ledger", "_SUCCESS"))
    second = sorted(map(tuple, batch.run_receipt_batch(t, out).collect()))
    assert first == second
    assert os.path.getmtime(os.path.join(out, "40-verify", "ledger", "_SUCCESS")) == stamp
    ledger = spark.read.parquet(os.path.join(out, "60-export", "run-0001", "ledger"))
    assert ledger.groupBy("order_id").count().filter("count > 1").count() == 0


def test_export_is_idempotent_per_run_id_and_dry_run_writes_nothing(spark):
    t = Tables(spark, sf("sf0.001"))
    files = inventory(t)
    out = tempfile.mkdtemp(prefix="export-")
    dry = sorted(map(tuple, export_reports(t.ledger, files, out, "r1", dry_run=True).collect()))
    assert os.listdir(out) == []
    first = sorted(map(tuple, export_reports(t.ledger, files, out, "r1").collect()))
    stamp = os.path.getmtime(os.path.join(out, "r1", "ledger", "_SUCCESS"))
    again = sorted(map(tuple, export_reports(t.ledger, files, out, "r1").collect()))
    assert dry == first == again and len(first) > 0
    assert os.path.getmtime(os.path.join(out, "r1", "ledger", "_SUCCESS")) == stamp
    drafted = spark.read.parquet(os.path.join(out, "r1", "ledger")).filter("status = 'drafted'")
    exported = {r[3] for r in first}
    assert exported <= {r.order_id for r in drafted.collect()}
