import hashlib
import os
import re
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from conftest import sf
from ledgerline.operators.reconcile import reconcile
from ledgerline.plans import file_jobs as FJ
from ledgerline.plans.params import NOW
from ledgerline.sources.tables import Tables, ledger_rows

ZONES = ["inbox", "processed", "failed"]


def _token(name):
    stem = re.sub(r"\.[^.]*$", "", name)
    if "ORD" not in stem:
        return None
    t = stem[stem.index("ORD"):].split("_")[0]
    return t if t[3:].isdigit() else None


def brute_force(root):
    """Sequential walk with live hash lookups, as a single-machine loop would do it."""
    ledger = pq.read_table(os.path.join(root, "ledger.parquet")).to_pylist()
    rows = {r["order_id"]: dict(r) for r in ledger}
    ids = set(rows)
    files = {}
    for f in pq.read_table(os.path.join(root, "stored_files.parquet")).to_pylist():
        m = re.search(r"/srv/receipts/([^/]+)/([^/]+)/([^/]*)$", f["path"])
        acct, zone, name = int(m[1]), m[2], unquote(m[3])
        if zone not in ZONES:
            continue
        key = (acct, name)
        rank = ZONES.index(zone)
        if key not in files or files[key][0] < rank:
            files[key] = (rank, f["path"], hashlib.sha256(f["content"]).hexdigest())
    out = {}
    for (acct, name), (rank, path, sha) in sorted(files.items(),
                                                  key=lambda kv: (kv[0][0], kv[1][0], kv[0][1])):
        tok = _token(name)
        if tok and tok in ids:
            out[path] = ("tracked", tok)
            continue
        hits = sorted((r for r in rows.values() if r["sha256"] == sha),
                      key=lambda r: (r["created_at"], r["order_id"]))
        if hits:
            hits[0]["filename"] = name
            out[path] = ("renamed", hits[0]["order_id"])
            continue
        aid = tok or f"manual_{sha[:12]}"
        if aid in ids:
            out[path] = ("tracked", aid)
            continue
        row = rows.setdefault(aid, {"order_id": aid, "created_at": None, "sha256": None})
        row.update(sha256=sha, filename=name)
        out[path] = ("adopted", aid)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_sequential_walk(spark, folder):
    root = sf(folder)
    want = brute_force(root)
    got = {r.path: (r.outcome, r.order_id) for r in FJ.reconcile_files_job(spark, root).collect()}
    assert got == want


def test_files_tracked_by_token_are_not_looked_up_by_content(spark, monkeypatch):
    t = Tables(spark, sf("sf0.001"))
    kind, looked_up = type(t.ledger), set()
    checkpoint = kind.checkpoint

    def watched(df, *args):
        kept = checkpoint(df, *args)
        if "__target" in kept.columns and "outcome" not in kept.columns:
            looked_up.update(r.path for r in kept.select("path").collect())
        return kept

    monkeypatch.setattr(kind, "checkpoint", watched)
    outcomes, _ = reconcile(FJ.inventory(t), t.ledger, NOW)
    by_token = {r.path for r in outcomes.collect() if r.outcome == "tracked" and r.order_id.startswith("ORD")}
    assert by_token and looked_up and not by_token & looked_up


def test_null_and_repeated_values(spark):
    """Files without a readable name or hash, and ledger rows that share a hash or have none."""
    files = spark.createDataFrame(
        [("/1/inbox/ORD11_a.pdf", 1, "inbox", "ORD11_a.pdf", "h1"), ("/1/inbox/b.pdf", 1, "inbox", "b.pdf", "h2"),
         ("/1/failed/b.pdf", 1, "failed", "b.pdf", "h2"), ("/2/inbox/c.pdf", 2, "inbox", "c.pdf", None),
         ("/2/inbox/%", 2, "inbox", None, "h3"), ("/2/inbox/ORD12.pdf", 2, "inbox", "ORD12.pdf", "h2")],
        "path string, account_id long, zone string, filename string, sha256 string")
    ledger = ledger_rows(spark.createDataFrame(
        [("ORD11", "h9"), ("ORD30", "h2"), ("ORD20", "h2"), ("ORD40", None)], "order_id string, sha256 string"), NOW)
    outcomes, after = reconcile(files, ledger, NOW)
    assert {r.path: (r.outcome, r.order_id) for r in outcomes.collect()} == {
        "/1/inbox/ORD11_a.pdf": ("tracked", "ORD11"), "/1/failed/b.pdf": ("renamed", "ORD20"), "/2/inbox/c.pdf": ("adopted", None),
        "/2/inbox/%": ("adopted", "manual_h3"), "/2/inbox/ORD12.pdf": ("renamed", "ORD20")}
    names = {r.order_id: r.filename for r in after.collect()}
    assert names["ORD20"] == "ORD12.pdf" and names["ORD30"] is names["ORD11"] is names["ORD40"] is None
