import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from conftest import rows_of, sf
from ledgerline.operators.merges import status_aging
from ledgerline.plans import merge_jobs as MJ
from ledgerline.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 6, 1)
COLS = ["order_id", "status", "chosen_amount", "amount_source", "date", "filename", "draft_url",
        "updated_at"]


def _read(root, name):
    rows = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    return rows


def brute_force_changes(root):
    ledger = {r["order_id"]: dict(r) for r in _read(root, "ledger")}
    seen = {}
    for c in _read(root, "ledger_changes"):
        seen.setdefault(c["seq"], c)
    for c in sorted(seen.values(), key=lambda c: c["seq"]):
        row = ledger.get(c["order_id"])
        kind = c["kind"]
        if row is None or kind not in ("verified", "needs_approval", "skipped", "failed",
                                       "drafted", "date", "filename"):
            continue
        if kind in ("verified", "needs_approval"):
            row.update(status=kind, chosen_amount=c["chosen_amount"],
                       amount_source=c["amount_source"])
        elif kind in ("skipped", "failed"):
            row["status"] = kind
        elif kind == "drafted":
            row["status"] = kind
            if c["draft_url"] is not None:
                row["draft_url"] = c["draft_url"]
            if c["filename"] is not None:
                row["filename"] = c["filename"]
        elif kind == "date":
            row["date"] = c["date"]
        else:
            row["filename"] = c["filename"]
        row["updated_at"] = NOW
    return sorted((tuple(r[k] for k in COLS) for r in ledger.values()), key=repr)


def brute_force_import(root):
    ledger = {r["order_id"]: dict(r) for r in _read(root, "ledger")}
    for rec in sorted(_read(root, "legacy_records"), key=lambda r: r["seq"]):
        name = rec["filename"]
        token = None
        if name is not None:
            stem = re.sub(r"\.[^.]*$", "", name)
            i = stem.find("ORD")
            if i >= 0:
                t = stem[i:].split("_", 1)[0]
                token = t if re.fullmatch(r"ORD\d+", t) else None
        oid = token or (f"sha_{rec['sha256'][:16]}" if rec["sha256"] else None)
        if oid is None:
            continue
        row = ledger.get(oid)
        vals = {k: rec[k] for k in ("sha256", "filename", "merchant", "date", "currency",
                                    "status")}
        if row is None:
            row = {k: None for k in next(iter(ledger.values()))}
            row.update(order_id=oid, account_id=rec["account_id"], chosen_amount=rec["amount"],
                       draft_url=rec["draft_url"], created_at=NOW)
            ledger[oid] = row
        else:
            if rec["amount"] is not None:
                row["chosen_amount"] = rec["amount"]
            if rec["draft_url"] is not None:
                row["draft_url"] = rec["draft_url"]
        row.update(vals, updated_at=NOW)
    cols = list(next(iter(ledger.values())))
    return cols, sorted((tuple(r[k] for k in cols) for r in ledger.values()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_matches_sequential_application(spark, folder):
    root = sf(folder)
    assert rows_of(MJ.apply_changes_job(spark, root)) == brute_force_changes(root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_records_matches_sequential_upserts(spark, folder):
    root = sf(folder)
    cols, want = brute_force_import(root)
    got = rows_of(MJ.import_records_job(spark, root).select(*cols))
    assert got == want


def test_status_aging_spans_until_next_change(spark):
    t0 = dt.datetime(2026, 5, 1)
    ledger = spark.createDataFrame(
        [("A", 1, None, None, None, None, None, None, None, None, None, None, None, "parsed",
          None, t0, t0)], SCHEMAS["ledger"])
    changes = spark.createDataFrame(
        [(1, "A", "needs_approval", None, None, None, None, None, t0),
         (2, "A", "verified", None, None, None, None, None, t0 + dt.timedelta(days=3)),
         (2, "A", "verified", None, None, None, None, None, t0 + dt.timedelta(days=3)),
         (3, "A", "date", None, None, None, None, None, t0 + dt.timedelta(days=4)),
         (4, "Z", "failed", None, None, None, None, None, t0)], SCHEMAS["ledger_changes"])
    got = {r.status: (r.receipts, r.total_days) for r in
           status_aging(ledger, changes, dt.datetime(2026, 5, 11)).collect()}
    assert got == {"needs_approval": (1, 3.0), "verified": (1, 7.0)}
