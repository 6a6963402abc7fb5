import os

import pyarrow.parquet as pq
import pytest

from conftest import sf
from ledgerline.operators.identities import link_identities
from ledgerline.plans import merge_jobs as MJ


def brute_force_groups(root):
    rows = pq.read_table(os.path.join(root, "ledger.parquet"),
                         columns=["order_id", "account_id", "sha256", "filename"]).to_pylist()
    parent = {r["order_id"]: r["order_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = []
        if r["sha256"] is not None:
            keys.append(("h", r["sha256"]))
        if r["filename"]:
            keys.append(("n", r["account_id"], r["filename"]))
        for k in keys:
            if k in first:
                union(first[k], r["order_id"])
            else:
                first[k] = r["order_id"]
    groups = {}
    for oid in parent:
        groups.setdefault(find(oid), []).append(oid)
    out = {}
    for members in groups.values():
        gid = min(members)
        for m in members:
            out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, folder):
    root = sf(folder)
    want = brute_force_groups(root)
    got = {r.order_id: (r.group_id, r.group_size)
           for r in MJ.link_receipt_identities_job(spark, root).collect()}
    assert got == want


def test_double_claims_are_groups_with_two_drafts(spark):
    root = sf("sf0.01")
    rows = MJ.double_claim_audit_job(spark, root).collect()
    for r in rows:
        assert r.drafted >= 2 and len(r.order_ids) == r.drafted
        assert r.order_ids == sorted(r.order_ids)
        assert r.excess <= r.claimed


def test_a_long_chain_resolves(spark):
    """A chain of 1,000 receipts, each sharing a file with the next, is one group."""
    rows = [(f"ORD{i:011d}", 1, f"h{i // 2}", f"n{(i + 1) // 2}") for i in range(1000)]
    ledger = spark.createDataFrame(rows, "order_id string, account_id long, sha256 string, filename string")
    groups = link_identities(ledger).select("group_id", "group_size").distinct().collect()
    assert [tuple(g) for g in groups] == [("ORD00000000000", 1000)]
