"""Policy comparison, reviewers' response times and missed orders; all rows built here are made up."""

import datetime as dt
import random
from decimal import Decimal as D
from zoneinfo import ZoneInfo

import pytest

from conftest import assert_same, rows_of, sf
from ledgerline.operators import captures as C
from ledgerline.operators import reviews as R
from ledgerline.plans import fetch_jobs, verification
from ledgerline.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_policies_and_response_times_match_sql(spark, folder):
    assert_same(verification.policy_what_if_job(spark, sf(folder)), sf(folder), verification.POLICY_WHAT_IF_SQL)
    assert_same(verification.reviewer_turnaround_job(spark, sf(folder)), sf(folder), verification.REVIEWER_TURNAROUND_SQL)


def test_one_busy_receipt(spark):
    start = dt.datetime(2026, 1, 1)
    r = random.Random(3)
    times = [start + dt.timedelta(minutes=r.randrange(-5000, 5000)) for _ in range(3000)]
    decisions = spark.createDataFrame([("A", "L", None, None, t) for t in times] + [("B", None, None, None, start)],
                                      SCHEMAS["review_decisions"])
    flags = spark.createDataFrame(
        [("A", 1, "PDF only", start), ("A", 2, "mismatch Rs.3.00", start + dt.timedelta(days=1)),
         ("B", 1, "PDF only + date missing", start + dt.timedelta(seconds=1)), ("C", 1, "mismatch Rs.12.00", start)],
        SCHEMAS["review_flags"])
    hours = (min(t for t in times if t >= start) - start).total_seconds() / 3600
    assert rows_of(R.reviewer_turnaround(flags, decisions)) == [
        (1, "PDF only", 2, 1, round(hours, 9), round(hours, 9)), (1, "mismatch", 1, 0, None, None)]


INDIA = ZoneInfo("Asia/Kolkata")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def instant(text, captured):
    """The order's time read word by word, or None."""
    try:
        day, month, clock, half = text.replace(",", " ").split()
        hour, minute = map(int, clock.split(":"))
        parts = MONTHS.index(month[:3].title()) + 1, int(day), hour % 12 + 12 * (half.lower() == "pm"), minute
    except (AttributeError, ValueError):
        return None
    seen = captured.replace(tzinfo=dt.timezone.utc).astimezone(INDIA)
    year = seen.year - (parts > (seen.month, seen.day, seen.hour, seen.minute))
    try:
        return dt.datetime(year, *parts, tzinfo=INDIA).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_times_without_a_year(spark):
    rows = [("31 Dec, 11:30 pm", dt.datetime(2025, 12, 31, 18, 45)), ("1 Jan, 12:15 am", dt.datetime(2025, 12, 31, 18, 45)),
            ("1 Jan, 12:14 am", dt.datetime(2025, 12, 31, 18, 45, 30)), ("29 Feb, 9:00 am", dt.datetime(2025, 1, 5)),
            ("29 Feb, 9:00 am", dt.datetime(2025, 3, 5)), ("5 May", dt.datetime(2025, 6, 1)), (None, dt.datetime(2025, 6, 1))]
    table = spark.createDataFrame([(*r, "1") for r in rows], "date_text string, captured_at timestamp, amount_text string")
    got = [r[0] for r in table.select(C.ordered_at("Asia/Kolkata")).collect()]
    assert got == [instant(*r) for r in rows]
    assert got[3] == dt.datetime(2024, 2, 29, 3, 30) and got[4] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_orders_match_a_scan(spark, folder):
    t = Tables(spark, sf(folder))
    brought = {(r.capture_id, r.position) for r in t.order_downloads.collect() if r.sha256 is not None}
    marks = {(r.account_id, r.merchant): r.last_fetched_at for r in t.fetch_cursors.collect()}
    orders = {}
    for c in sorted(fetch_jobs.cards(t).collect(), key=lambda c: (c.captured_at, c.capture_id, c.position)):
        orders.setdefault((c.account_id, c.short_id, c.date_text), []).append(c)
    want = []
    for cards in orders.values():
        c = cards[0]
        at, mark = instant(c.date_text, c.captured_at), marks.get((c.account_id, c.merchant))
        if at and mark and at < mark and not any((x.capture_id, x.position) in brought for x in cards):
            amount = D(c.amount_text.replace(",", "")).quantize(D("0.01")).normalize() if c.amount_text else None
            want.append((c.capture_id, c.position, c.account_id, at, amount))
    assert rows_of(fetch_jobs.find_missed_orders_job(spark, sf(folder))) == sorted(want, key=repr) and want
