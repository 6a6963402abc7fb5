"""Folder walks against a loop that takes one file after the other."""

import datetime as dt
import hashlib
import os
import random
import re
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from conftest import sf
from ledgerline.operators.reconcile import reconcile
from ledgerline.plans import rebuild
from ledgerline.plans.invoice_jobs import parse_invoices_job
from ledgerline.sources.tables import SCHEMAS, Tables

ZONES = ["inbox", "processed", "failed"]
NOW = dt.datetime(2026, 6, 1)


def adoption_id(name, sha):
    token = re.search(r"ORD[^_]*", re.sub(r"\.[^.]*$", "", name))
    return token[0] if token and re.fullmatch("ORD[0-9]+", token[0]) else None, f"manual_{sha[:12]}"


def walk(files, ledger, order):
    """(outcome by path, rows by id) of the files taken in turn; ``ledger`` maps ids to hashes."""
    rows, outcomes = {i: {"sha256": sha} for i, sha in ledger.items()}, {}
    chosen = {}
    for f in sorted((f for f in files if f["zone"] in ZONES), key=lambda f: ZONES.index(f["zone"])):
        chosen[f["account_id"], f["filename"]] = f
    for f in sorted(chosen.values(), key=order):
        token, manual = adoption_id(f["filename"], f["sha256"])
        holders = sorted(i for i, r in rows.items() if r["sha256"] == f["sha256"])
        if token in ledger:
            outcomes[f["path"]] = "tracked", token
        elif holders:
            rows[holders[0]]["filename"] = f["filename"]
            outcomes[f["path"]] = "renamed", holders[0]
        elif (token or manual) in ledger:
            outcomes[f["path"]] = "tracked", token or manual
        else:
            row = rows.setdefault(token or manual, {"account_id": f["account_id"]})
            row.update(sha256=f["sha256"], filename=f["filename"])
            outcomes[f["path"]] = "adopted", token or manual
    return outcomes, rows


@pytest.mark.parametrize("seed", range(3))
def test_adoptions_that_take_over_each_other(spark, seed):
    r = random.Random(seed)
    contents = [hashlib.sha256(bytes([i])).hexdigest() for i in range(12)]
    files = []
    for i in range(160):
        account, zone = r.choice([1, 2]), r.choice([*ZONES, "needs-approval"])
        part = r.randrange(4)  # contents and order ids meet in four separate groups
        name = r.choice([f"x{i}_ORD{part}{r.randrange(4)}_.pdf", f"scan{i}.pdf", "same.pdf"])
        files.append({"path": f"{account}/{zone}/{i}", "account_id": account, "zone": zone, "filename": name,
                      "sha256": contents[3 * part + r.randrange(3)]})
    files = list({(f["account_id"], f["zone"], f["filename"]): f for f in files}.values())
    ledger = {"ORD00": contents[0], f"manual_{contents[4][:12]}": None, "other": contents[8]}
    table = spark.createDataFrame([tuple(f.values()) for f in files],
                                  "path string, account_id long, zone string, filename string, sha256 string")
    old = spark.createDataFrame([(i, 9, sha, "old", *[None] * 9, "parsed", None, NOW, NOW) for i, sha in ledger.items()],
                                SCHEMAS["ledger"])
    outcomes, after = reconcile(table, old, NOW)
    want, rows = walk(files, ledger, lambda f: (f["account_id"], ZONES.index(f["zone"]), f["filename"]))
    assert {x.path: (x.outcome, x.order_id) for x in outcomes.collect()} == want
    assert {x.order_id: (x.account_id, x.sha256, x.filename) for x in after.collect()} == {
        i: (x.get("account_id", 9), x["sha256"], x.get("filename", "old")) for i, x in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_ledger(spark, folder):
    files = []
    for f in pq.read_table(os.path.join(sf(folder), "stored_files.parquet")).to_pylist():
        account, zone, name = re.search(r"/srv/receipts/([^/]+)/([^/]+)/([^/]*)$", f["path"]).groups()
        files.append({"path": f["path"], "account_id": int(account), "zone": zone, "filename": unquote(name),
                      "sha256": hashlib.sha256(f["content"]).hexdigest()})
    _, rows = walk(files, {}, lambda f: (ZONES.index(f["zone"]), f["filename"], f["account_id"]))
    invoices = {r.sha256: r for r in parse_invoices_job(spark, sf(folder)).collect()}
    snacks = {r.receipt_type: r for r in Tables(spark, sf(folder)).expense_policy.collect()}["snacks"]
    got = {r.order_id: r for r in rebuild.rebuild_ledger_job(spark, sf(folder)).collect()}
    assert got.keys() == rows.keys()
    for i, row in rows.items():
        r, invoice = got[i], invoices.get(row["sha256"])
        assert (r.account_id, r.sha256, r.filename) == (row["account_id"], row["sha256"], row["filename"])
        if invoice is None or invoice.total is None:
            assert (r.status, r.date, r.pdf_amount, r.chosen_amount, r.amount_source) == ("fetched", None, None, None, None)
            continue
        assert (r.merchant, r.date, r.pdf_amount) == (invoice.merchant, invoice.date, invoice.total)
        x = invoice.total
        want = (("needs_approval", x, "pdf") if x >= snacks.limit_min else
                ("verified", snacks.exact_max, "pdf+capped") if x > snacks.exact_max else ("verified", x, "pdf"))
        assert (r.status, r.chosen_amount, r.amount_source) == want
    assert {r.status for r in got.values()} == {"fetched", "verified", "needs_approval"}


def test_each_invoice_text_is_scanned_once(spark, tmp_path, monkeypatch):
    plans = []
    write = rebuild.store.write_table
    monkeypatch.setattr(rebuild.store, "write_table", lambda df, path: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or write(df, path))
    rebuild.rebuild_ledger(Tables(spark, sf("sf0.001")), str(tmp_path / "run"))
    assert max(plan.count("incl|only|paid") for plan in plans) == 1
