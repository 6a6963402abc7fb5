"""Corrections, order trails, accruals and double entries against plain loops; rows built here are made up."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from conftest import _norm, rows_of
from ledgerline.operators import captures as C
from ledgerline.operators.double_entries import double_entries
from ledgerline.operators.verify import apply_policy
from ledgerline.plans.params import NOW
from ledgerline.sources.tables import Tables, ledger_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def downloads_of(t):
    return C.canonical_download_ids(t.order_downloads, C.extract_order_ids(t.order_captures), NOW).collect()


def same(df, rows):
    assert rows_of(df) == sorted((tuple(map(_norm, r)) for r in rows), key=repr) and rows


def closest_pairs(ledger, groups):
    days = defaultdict(lambda: ([], []))
    for r in ledger:
        amount = r.pdf_amount if r.pdf_amount is not None else r.listing_amount
        if r.date and amount is not None and r.status not in ("skipped", "failed"):
            days[r.account_id, r.date][not r.order_id.startswith("TG")].append((r, amount))
    fits = sorted((abs(a - b), c.order_id, i.order_id, c, i) for chats, others in days.values() for c, a in chats for i, b in others
                  if abs(a - b) < 1 and groups[c.order_id] != groups[i.order_id])
    taken = set()
    for difference, chat, invoice, c, i in fits:
        if not taken & {chat, invoice}:
            taken |= {chat, invoice}
            yield chat, invoice, c.account_id, c.date, difference, {c.status, i.status} <= {"verified", "drafted"}


def test_crowded_days_pair_the_closest_first(spark):
    r = random.Random(11)
    rows = [(f"{r.choice(['TG', 'ORD'])}{i:04}", r.choice([1, 1, 1, 2]), f"h{r.randrange(60)}" if r.random() < .5 else None,
             dt.date(2026, 1, r.choice([1, 1, 2])), D(r.randrange(0, 700)) / 100 + 3 * r.randrange(4),
             r.choice(["verified", "drafted", "parsed", "failed"])) for i in range(900)]
    ledger = ledger_rows(spark.createDataFrame(
        rows, "order_id string, account_id bigint, sha256 string, date date, pdf_amount decimal(18,2), status string"), NOW)
    groups = {row[0]: row[2] or row[0] for row in rows}  # receipts with equal bytes are one group
    same(double_entries(ledger), list(closest_pairs(ledger.collect(), groups)))
