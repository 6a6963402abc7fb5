"""Manifests, cursors, pending invoices and stage counts against plain loops over single steps."""

import re
from collections import Counter
from decimal import ROUND_HALF_EVEN

import pytest

from conftest import rows_of, sf
from ledgerline.operators.files import rename_verified
from ledgerline.plans import batch, fetch_jobs, file_jobs, invoice_jobs
from ledgerline.plans.params import AS_OF, NOW
from ledgerline.sources.tables import Tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


class Folder:
    def __init__(self, spark, folder):
        self.root = sf(folder)
        self.tables = Tables(spark, self.root)
        self.ledger = self.tables.ledger.collect()
        self.files = file_jobs.scan_files_job(spark, self.root).collect()
        self.names = {(f.account_id, f.zone, f.filename): f for f in self.files}

    def locate(self, row):
        for zone in ("inbox", "processed"):
            if row.filename and (row.account_id, zone, row.filename) in self.names:
                return self.names[row.account_id, zone, row.filename]


def renames(f):
    for r in f.ledger:
        if r.status != "verified":
            continue
        at, target = f.locate(r), None
        if r.date and r.chosen_amount is not None:
            whole = int(r.chosen_amount.quantize(1, ROUND_HALF_EVEN))
            target = f"Blinkit_{r.order_id}_{r.date}_{'0000' if r.order_time is None else r.order_time}_{whole}.pdf"
        for failed, outcome in [(not r.filename, ("failed", "no filename")), (at is None, ("failed", "missing")),
                                (not (r.filename or "").lower().endswith(".pdf"), ("skipped", "not pdf")),
                                (re.fullmatch(r"Blinkit_ORD[A-Za-z0-9]+_\d{4}-\d{2}-\d{2}_\d{4}_\d+\.pdf", r.filename or ""),
                                 ("skipped", "canonical")),
                                (r.date is None, ("failed", "no date")), (r.chosen_amount is None, ("failed", "no amount")),
                                (at and target != r.filename and (r.account_id, at.zone, target) in f.names, ("failed", "conflict"))]:
            if failed:
                break
        else:
            outcome = ("renamed", None)
        yield (r.order_id, at and at.zone, r.filename, target if outcome[1] in (None, "conflict") else None, *outcome)


def pending(f, spark):
    invoices = {r.sha256: r for r in invoice_jobs.parse_invoices_job(spark, f.root).collect()}
    for r in f.ledger:
        if r.status == "fetched":
            at = f.locate(r)
            invoice = at and invoices.get(at.sha256)
            if invoice and invoice.total is not None:
                yield r.order_id, "parsed", invoice.merchant, invoice.date, invoice.total, "INR", "parsed"
            else:
                yield r.order_id, "failed" if at else "missing", r.merchant, r.date, r.pdf_amount, r.currency, "fetched"


def same(df, rows):
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr) and got


@FOLDERS
def test_rename_and_move_manifests(spark, folder):
    f = Folder(spark, folder)
    same(file_jobs.rename_verified_job(spark, f.root), renames(f))
    moves = []
    for r in f.ledger:
        at = f.locate(r)
        if r.status in ("needs_approval", "drafted") and at and at.zone == "inbox":
            held = r.status == "needs_approval"
            zone, name = "needs-approval" if held else "processed", r.filename
            if (r.account_id, zone, name) in f.names:
                stem, dot, ext = name.rpartition(".")
                mark = "_dup" if held or not r.sha256 else "_" + r.sha256[:8]
                name = f"{stem}{mark}.{ext}" if dot else name + mark
            moves.append((r.order_id, at.path, zone, name))
    same(file_jobs.plan_moves_job(spark, f.root), moves)


@FOLDERS
def test_pending_invoices_cursors_and_stage_counts(spark, folder):
    f = Folder(spark, folder)
    parsed = list(pending(f, spark))
    same(invoice_jobs.parse_pending_job(spark, f.root), parsed)

    new = fetch_jobs.drop_known_orders_job(spark, f.root).collect()
    accounts = {r.capture_id: r.account_id for r in f.tables.order_captures.collect()}
    moved = {(accounts[r.capture_id], "Blinkit") for r in new if r.sha256 is not None}
    cursors = {(r.account_id, r.merchant): (r.last_fetched_at, r.last_order_id) for r in f.tables.fetch_cursors.collect()}
    want = {k: (NOW if k in moved else cursors[k][0], cursors.get(k, (None, None))[1]) for k in moved | set(cursors)}
    same(fetch_jobs.advance_cursors_job(spark, f.root), [(*k, *v) for k, v in want.items()])

    counts = Counter(("reconcile", "added" if r.outcome == "adopted" else "tracked")
                     for r in file_jobs.reconcile_files_job(spark, f.root).collect())
    counts["reconcile", "missing"] = file_jobs.find_missing_files_job(spark, f.root).count()
    counts["fetch", "new"] = len(new)
    counts.update(("parse", r[1]) for r in parsed)
    counts.update(("rename", r[4]) for r in renames(f))
    assert rows_of(batch.stage_summary_job(spark, f.root)) == sorted(
        ((*k, counts[k]) for k in batch.STAGE_OUTCOMES), key=repr)
    assert AS_OF in {r[3] for r in parsed}


def test_stored_files_are_shuffled_once_for_each_lookup(spark):
    """As planned for tables too large to broadcast."""
    t = Tables(spark, sf("sf0.001"))
    files = file_jobs.inventory(t)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        outcomes, _ = invoice_jobs.parse_pending(t.ledger, files, t.invoice_pages)
        parse, rename = (df._jdf.queryExecution().executedPlan().toString() for df in (outcomes, rename_verified(t.ledger, files)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The hash comes with the located file, not from a second join by path.
    assert "hashpartitioning(path#" not in parse
    assert len(re.findall(r"hashpartitioning\([^)]*__target#", rename)) == 2
