import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import verify as V
from ledgerline.operators.files import canonical_name
from ledgerline.operators.reports import report_title
from ledgerline.operators.captures import file_token
from ledgerline.sources.tables import SCHEMAS
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 6, 1)
DAY = dt.date(2026, 5, 14)
T = dt.datetime(2026, 5, 14, 10, 0)

# (listing, invoice, has date, type, review reason, status, chosen, source)
CASES = [
    ("450.00", "450.99", True, "snacks", None, "verified", "450.99", "match"),
    ("450.00", "451.00", True, "snacks", "mismatch Rs.1.00", "verified", "450.00", "listing"),
    ("450.00", "450.40", False, "snacks", "mismatch Rs.0.40 + date missing", "verified", "450.00",
     "listing"),
    ("1000.00", "1000.00", True, "snacks", None, "verified", "1000.00", "match"),
    ("1000.00", "1000.01", True, None, None, "verified", "1000.00", "match+capped"),
    (None, "1099.99", True, "snacks", "PDF only", "verified", "1000.00", "pdf+capped"),
    ("1100.00", None, True, "snacks", "listing only", "needs_approval", "1100.00", "listing"),
    ("2999.99", "2999.99", True, "meal", None, "verified", "2999.99", "match"),
    ("3000.00", "3000.00", True, "meal", None, "verified", "3000.00", "match+capped"),
    ("4200.00", "4200.00", True, "meal", None, "verified", "3000.00", "match+capped"),
    ("1500.00", "1500.00", True, "Meal", None, "needs_approval", "1500.00", "match"),
    (None, None, True, "snacks", "amounts missing", "skipped", None, None),
]


def _ledger(spark, cases):
    rows = []
    for i, (listing, pdf, has_date, rtype, *_rest) in enumerate(cases):
        rows.append((f"ORD{i:03d}", 7, None, None, None, DAY if has_date else None, None, "INR",
                     D(listing) if listing else None, D(pdf) if pdf else None, None, None, rtype,
                     "parsed", None, T, T))
    return spark.createDataFrame(rows, SCHEMAS["ledger"])


@pytest.fixture(scope="module")
def policy(spark):
    return spark.createDataFrame([("snacks", D("1000.00"), D("1100.00"), "hold"),
                                  ("meal", D("3000.00"), D("3000.00"), "cap")],
                                 SCHEMAS["expense_policy"])


def test_verification_and_policy_edges(spark, policy):
    ledger = _ledger(spark, CASES)
    got = {r.order_id: r for r in V.verify_auto(ledger, policy, AS_OF).collect()}
    reasons = {r.order_id: r.reason for r in V.review_queue(ledger).collect()}
    for i, (*_x, reason, status, chosen, source) in enumerate(CASES):
        r = got[f"ORD{i:03d}"]
        assert (r.status, r.chosen_amount, r.amount_source) == (
            status, D(chosen) if chosen else None, source), CASES[i]
        assert reasons.get(f"ORD{i:03d}") == reason, CASES[i]
    assert got["ORD002"].date == AS_OF and got["ORD011"].date == DAY


def test_reviewed_choices(spark, policy):
    cases = [("450.00", "460.00", True, "snacks"), ("450.00", "460.00", True, "snacks"),
             ("450.00", None, False, "snacks"), (None, None, False, "snacks"),
             ("450.00", "460.00", True, "snacks"), (None, "460.00", True, "snacks")]
    ledger = _ledger(spark, [(*c, None, None, None, None) for c in cases])
    # Reviewer answers are made up for the test; ORD004 has none.
    answers = spark.createDataFrame([
        ("ORD000", " p ", None, None, T), ("ORD000", "L", None, None, T - dt.timedelta(days=1)),
        ("ORD001", "S", None, None, T), ("ORD002", "", None, "3-5-2026", T),
        ("ORD003", "x", "1,250", "31-02-2026", T), ("ORD005", "L", None, None, T)],
        SCHEMAS["review_decisions"])
    got = {r.order_id: r for r in V.verify_reviewed(ledger, answers, policy, AS_OF).collect()}
    assert (got["ORD000"].status, got["ORD000"].chosen_amount, got["ORD000"].amount_source) == (
        "verified", D("460.00"), "pdf")
    assert (got["ORD001"].status, got["ORD001"].chosen_amount) == ("skipped", None)
    assert (got["ORD002"].amount_source, got["ORD002"].date) == ("listing", dt.date(2026, 5, 3))
    assert (got["ORD003"].amount_source, got["ORD003"].chosen_amount,
            got["ORD003"].status, got["ORD003"].date) == ("manual", D("1250.00"),
                                                          "needs_approval", AS_OF)
    assert (got["ORD004"].status, got["ORD004"].reason) == ("parsed", "no decision")
    assert (got["ORD005"].status, got["ORD005"].reason) == ("parsed", "invalid choice")


def test_names_titles_and_tokens(spark):
    df = spark.createDataFrame([(1,)], "x int")
    row = df.select(
        canonical_name(F.lit("ORD123"), F.lit(DAY), F.lit("0000"), F.lit(D("262.50"))).alias("a"),
        canonical_name(F.lit("ORD123"), F.lit(DAY), F.lit("0000"), F.lit(D("263.50"))).alias("b"),
        report_title(F.lit("Zepto"), F.lit(dt.date(2026, 5, 4)), F.lit(dt.date(2026, 5, 15)))
        .alias("c"),
        report_title(F.lit("Zepto"), F.lit(dt.date(2026, 12, 28)), F.lit(dt.date(2027, 1, 3)))
        .alias("d"),
        report_title(F.lit("Zepto"), F.lit(dt.date(2026, 5, 4)), F.lit(dt.date(2026, 5, 4)))
        .alias("e"),
        F.array(*[file_token(F.lit(n)) for n in ["ForwardInvoice_ORD123", "ORDER_ORD123",
                                                  "ord123", "ORD123 (1)"]]).alias("t"),
    ).first()
    assert row.a == "Blinkit_ORD123_2026-05-14_0000_262.pdf"
    assert row.b == "Blinkit_ORD123_2026-05-14_0000_264.pdf"
    assert row.c == "Zepto - 04 May - 15 May 2026"
    assert row.d == "Zepto - 28 Dec 2026 - 03 Jan 2027"
    assert row.e == "Zepto - 04 May 2026"
    assert row.t == ["ORD123", None, None, None]
