"""Rows that have nothing to meet stay out of shuffles, without changing results."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ledgerline.plans import store, verification
from ledgerline.plans.params import NOW
from ledgerline.sources.tables import ledger_rows


def test_next_ledger_joins_parsed_rows_only(spark, monkeypatch, tmp_path):
    joined = []
    split_rows = verification.split_repeated
    monkeypatch.setattr(verification, "split_repeated", lambda *a, **k: joined.append(split_rows(*a, **k)) or joined[-1])
    rows = [("A", "parsed"), ("B", "parsed"), ("C", "drafted"), ("D", "drafted"), ("D", "skipped"), ("B", "drafted")]
    ledger = store.write_table(ledger_rows(spark.createDataFrame(rows, "order_id string, status string"), NOW), str(tmp_path / "a"))
    decided = ledger.where("order_id = 'B' and status = 'parsed'").withColumn("status", F.lit("verified"))
    after = verification.next_ledger(ledger, decided)
    assert sorted((r.order_id, r.status) for r in after.collect()) == [
        ("A", "parsed"), ("B", "verified"), ("C", "drafted"), ("D", "drafted"), ("D", "skipped")]
    assert [r.order_id for r in joined[0][1].collect()] == ["C"]


def test_ledger_versions_are_compressed_well(spark, tmp_path):
    store.write_table(spark.range(10), str(tmp_path / "table"))
    for part in (tmp_path / "table").glob("*.parquet"):
        assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"
