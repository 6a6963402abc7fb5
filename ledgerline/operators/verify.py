"""Verification: cross-check two amounts, resolve mismatches, apply the policy.

A receipt in status ``parsed`` has up to two amounts: the one shown in the
storefront's order history (``listing_amount``) and the one read from the
invoice (``pdf_amount``). These operators decide which one to claim and what
the expense policy does with it. All of them are projections, joins to small
tables and aggregates; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import number_rows
from ..functions.text import (MONEY, TOTAL, above_zero, parse_dmy, strip, to_money)

TOLERANCE = Decimal("1.00")
# A policy has one row per receipt type; beyond this size it is joined, not broadcast.
MAX_POLICY_ROWS = 10_000
FALLBACK_TYPE = "snacks"


def _parsed(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == "parsed")


def _difference() -> Column:
    return F.abs(F.col("listing_amount") - F.col("pdf_amount")).cast(MONEY)


def amounts_match(tolerance: Decimal = TOLERANCE) -> Column:
    """Both amounts present, closer than the tolerance, and a date present."""
    return F.coalesce((_difference() < F.lit(tolerance)) & F.col("date").isNotNull(),
                      F.lit(False))


def match_amounts(ledger: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Mark each parsed receipt as matched or not; a match claims the invoice amount."""
    return _parsed(ledger).select(
        "order_id",
        _difference().alias("difference"),
        amounts_match(tolerance).alias("matched"),
        F.when(amounts_match(tolerance), F.col("pdf_amount")).alias("raw_amount"))


def _reason() -> Column:
    listing, pdf = F.col("listing_amount"), F.col("pdf_amount")
    base = (F.when(listing.isNull() & pdf.isNull(), F.lit("amounts missing"))
            .when(listing.isNull(), F.lit("PDF only"))
            .when(pdf.isNull(), F.lit("listing only"))
            .otherwise(F.concat(F.lit("mismatch Rs."), _difference().cast("string"))))
    return F.when(F.col("date").isNull(), F.concat(base, F.lit(" + date missing"))).otherwise(base)


def flagged(ledger: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Parsed receipts that failed the cross-check, with all ledger columns."""
    return _parsed(ledger).filter(~amounts_match(tolerance))


def review_rows(ledger: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Unmatched parsed receipts with their difference and the reason a reviewer sees."""
    return flagged(ledger, tolerance).select(
        "order_id", "listing_amount", "pdf_amount", "created_at",
        _difference().alias("difference"), _reason().alias("reason"))


def review_queue(ledger: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Review rows numbered in (created_at, order_id) order over the whole queue."""
    rows = review_rows(ledger, tolerance)
    return number_rows(rows, ["created_at", "order_id"], "queue_position").select(
        "order_id", "listing_amount", "pdf_amount", "difference", "reason",
        F.col("queue_position").cast("bigint"))


def resolve_auto(ledger: DataFrame, as_of: dt.date, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Flagged receipts without a reviewer: listing amount, else invoice amount, else skip."""
    listing, pdf = F.col("listing_amount"), F.col("pdf_amount")
    raw = F.coalesce(listing, pdf)
    return flagged(ledger, tolerance).select(
        "order_id",
        raw.alias("raw_amount"),
        F.when(listing.isNotNull(), F.lit("listing"))
         .when(pdf.isNotNull(), F.lit("pdf")).alias("amount_source"),
        F.when(raw.isNotNull(), F.coalesce(F.col("date"), F.lit(as_of)))
         .otherwise(F.col("date")).alias("date"),
        raw.isNull().alias("skipped"))


# ----------------------------------------------------------------- policy

def join_policy(df: DataFrame, policy: DataFrame, rtype: str = "receipt_type", fallback: str = FALLBACK_TYPE) -> DataFrame:
    """Add the policy row of exactly the row's type, else the ``fallback`` row, as ``__pmax``, ``__pmin`` and ``__pact``.

    The policy is a small configuration table, broadcast after a size check.
    """
    small = policy.limit(MAX_POLICY_ROWS + 1).count() <= MAX_POLICY_ROWS

    def ship(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if small else d

    types = ship(policy.select(F.col("receipt_type").alias("__ptype")).distinct())
    keyed = (df.join(types, F.col(rtype) == F.col("__ptype"), "left")
             .withColumn("__pkey", F.coalesce(F.col("__ptype"), F.lit(fallback)))
             .drop("__ptype"))
    rules = ship(policy.select(
        F.col("receipt_type").alias("__pkey"), F.col("exact_max").alias("__pmax"),
        F.col("limit_min").alias("__pmin"), F.col("over_limit_action").alias("__pact")))
    return keyed.join(rules, "__pkey", "left").drop("__pkey")


def with_policy(df: DataFrame, policy: DataFrame, raw: str = "raw_amount",
                source: str = "amount_source", rtype: str = "receipt_type",
                fallback: str = FALLBACK_TYPE) -> DataFrame:
    """Add ``chosen_amount``, ``policy_source`` and ``policy_status`` for ``raw``.

    At or above ``limit_min`` the row's action applies ('hold' keeps the amount
    and holds it for approval, anything else caps it); between ``exact_max`` and
    ``limit_min`` the amount is capped.
    """
    joined = join_policy(df, policy, rtype, fallback)
    x, mx, mn = F.col(raw), F.col("__pmax"), F.col("__pmin")
    hold = F.col("__pact") == F.lit("hold")
    over = x >= mn
    capped = (over & ~hold) | (~over & (x > mx))
    chosen = F.when(over & hold, x).when(capped, mx).otherwise(x)
    return (joined
            .withColumn("chosen_amount", chosen.cast(MONEY))
            .withColumn("policy_source",
                        F.when(capped, F.concat(F.col(source), F.lit("+capped")))
                        .otherwise(F.col(source)))
            .withColumn("policy_status",
                        F.when(over & hold, F.lit("needs_approval")).otherwise(F.lit("verified")))
            .drop("__pmax", "__pmin", "__pact"))


def apply_policy(ledger: DataFrame, policy: DataFrame) -> DataFrame:
    """Policy outcome for every receipt with an invoice amount, claimed as 'pdf'."""
    rows = ledger.filter(F.col("pdf_amount").isNotNull()).select(
        "order_id", "receipt_type", F.col("pdf_amount").alias("raw_amount"),
        F.lit("pdf").alias("amount_source"))
    return with_policy(rows, policy).select(
        "order_id", "raw_amount", "chosen_amount",
        F.col("policy_source").alias("amount_source"), F.col("policy_status").alias("status"))


# ----------------------------------------------------------------- automatic verification

def raw_amount(tolerance: Decimal = TOLERANCE) -> Column:
    """The amount that automatic verification puts before the policy: the invoice's if both match."""
    listing, pdf = F.col("listing_amount"), F.col("pdf_amount")
    return F.when(amounts_match(tolerance), pdf).otherwise(F.coalesce(listing, pdf))


def verify_auto(ledger: DataFrame, policy: DataFrame, as_of: dt.date,
                tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Decide every parsed receipt without a reviewer.

    Returns the parsed rows with all ledger columns, where ``status``,
    ``chosen_amount``, ``amount_source`` and ``date`` hold the decision.
    """
    listing, pdf = F.col("listing_amount"), F.col("pdf_amount")
    matched = amounts_match(tolerance)
    rows = (_parsed(ledger)
            .withColumn("raw_amount", raw_amount(tolerance))
            .withColumn("amount_source",
                        F.when(matched, F.lit("match"))
                         .when(listing.isNotNull(), F.lit("listing"))
                         .when(pdf.isNotNull(), F.lit("pdf"))))
    return _decide(rows, policy, as_of)


def _decide(rows: DataFrame, policy: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the policy to rows with raw_amount/amount_source; null raw means skip."""
    decided = with_policy(rows.drop("chosen_amount"), policy)
    skip = F.col("raw_amount").isNull()
    return (decided
            .withColumn("status", F.when(skip, F.lit("skipped")).otherwise(F.col("policy_status")))
            .withColumn("chosen_amount", F.when(~skip, F.col("chosen_amount")))
            .withColumn("amount_source", F.when(~skip, F.col("policy_source")))
            .withColumn("date", F.when(skip, F.col("date"))
                        .otherwise(F.coalesce(F.col("date"), F.lit(as_of))))
            .drop("policy_source", "policy_status", "raw_amount"))


def outcome_totals(decided: DataFrame) -> DataFrame:
    """Receipts and claimed total per (status, amount_source) of decided rows."""
    return decided.groupBy("status", "amount_source").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("chosen_amount").cast(TOTAL).alias("total"))


def verification_summary(decided: DataFrame) -> DataFrame:
    """Matched receipts by exact/capped/held, flagged ones by listing/pdf/skip."""
    src = F.col("amount_source")
    matched = F.coalesce(src.startswith("match"), F.lit(False))
    outcome = (F.when(matched & (F.col("status") == "needs_approval"), F.lit("held"))
               .when(matched & src.endswith("+capped"), F.lit("capped"))
               .when(matched, F.lit("exact"))
               .when(F.col("status") == "skipped", F.lit("skip"))
               .otherwise(F.regexp_replace(src, r"\+capped$", "")))
    return (decided
            .select(F.when(matched, F.lit("matched")).otherwise(F.lit("flagged")).alias("route"),
                    outcome.alias("outcome"))
            .groupBy("route", "outcome").agg(F.count(F.lit(1)).alias("receipts")))


def review_reason_counts(queue: DataFrame) -> DataFrame:
    """Review workload per reason category and missing-date flag (takes ``review_rows``)."""
    reason = F.col("reason")
    date_missing = reason.endswith(" + date missing")
    category = F.when(reason.startswith("mismatch"), F.lit("mismatch")).otherwise(
        F.regexp_replace(reason, r" \+ date missing$", ""))
    return (queue.select(category.alias("category"), date_missing.alias("date_missing"),
                         "difference")
            .groupBy("category", "date_missing")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sum("difference").cast(TOTAL).alias("total_difference")))


# ----------------------------------------------------------------- reviewer answers

def validate_entries(decisions: DataFrame) -> DataFrame:
    """Type hand-typed amounts and dates, with a reason for each reject."""
    a = F.regexp_replace(strip("amount_text"), ",", "")
    amount = to_money(a)
    amount_reason = (F.when(a.isNull() | (a == ""), F.lit("empty"))
                     .when(amount.isNull(), F.lit("not a number"))
                     .when(~above_zero(a), F.lit("not positive")))
    d = strip("date_text")
    date = parse_dmy(d)
    date_reason = (F.when(d.isNull() | (d == ""), F.lit("empty"))
                   .when(date.isNull(), F.lit("bad date")))
    return decisions.distinct().select(
        "order_id", "decided_at", "amount_text", "date_text",
        F.when(amount_reason.isNull(), amount).alias("amount"),
        amount_reason.alias("amount_reason"),
        date.alias("date"), date_reason.alias("date_reason"))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One answer per order id: the latest, ties broken by the smallest choice."""
    choice = F.upper(strip("choice"))
    w = Window.partitionBy("order_id").orderBy(
        F.col("decided_at").desc(), choice.asc_nulls_first(),
        F.col("amount_text").asc_nulls_first(), F.col("date_text").asc_nulls_first())
    return (decisions.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .select("order_id", choice.alias("choice"), "amount_text", "date_text",
                    F.lit(True).alias("__answered")))


def resolve_reviewed(ledger: DataFrame, decisions: DataFrame, as_of: dt.date,
                     tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Resolve flagged receipts from reviewers' answers.

    Adds ``outcome`` (pending, listing, pdf, manual, skip), ``raw_amount``,
    ``reason`` and the resolved ``date`` to the flagged rows.
    """
    rows = flagged(ledger, tolerance).join(latest_decisions(decisions), "order_id", "left")
    listing, pdf = F.col("listing_amount"), F.col("pdf_amount")
    has_answer = F.coalesce(F.col("__answered"), F.lit(False))
    choice = F.coalesce(F.nullif(F.col("choice"), F.lit("")),
                        F.when(listing.isNotNull(), F.lit("L"))
                         .when(pdf.isNotNull(), F.lit("P")).otherwise(F.lit("S")))
    typed = F.regexp_replace(strip("amount_text"), "[, ]", "")
    manual = to_money(typed)
    both_missing = listing.isNull() & pdf.isNull()
    outcome = (F.when(~has_answer, F.lit("pending"))
               .when(both_missing, F.when(above_zero(typed), F.lit("manual")).otherwise(F.lit("skip")))
               .when((choice == "L") & listing.isNotNull(), F.lit("listing"))
               .when((choice == "P") & pdf.isNotNull(), F.lit("pdf"))
               .when(choice == "S", F.lit("skip"))
               .otherwise(F.lit("pending")))
    reason = F.when(~has_answer, F.lit("no decision")).when(
        F.col("outcome") == "pending", F.lit("invalid choice"))
    raw = (F.when(F.col("outcome") == "listing", listing)
           .when(F.col("outcome") == "pdf", pdf)
           .when(F.col("outcome") == "manual", manual))
    resolved = F.col("outcome").isin("listing", "pdf", "manual")
    return (rows.withColumn("outcome", outcome)
            .withColumn("reason", reason)
            .withColumn("raw_amount", raw.cast(MONEY))
            .withColumn("date", F.when(resolved, F.coalesce(
                F.col("date"), parse_dmy(strip("date_text")), F.lit(as_of)))
                .otherwise(F.col("date")))
            .drop("__answered", "choice", "amount_text", "date_text"))


def verify_reviewed(ledger: DataFrame, decisions: DataFrame, policy: DataFrame, as_of: dt.date,
                    tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Decide every parsed receipt, using reviewers' answers for the flagged ones.

    Flagged rows without a usable answer stay ``parsed`` with a ``reason``.
    """
    matched_rows = (verify_auto(_parsed(ledger).filter(amounts_match(tolerance)), policy, as_of,
                                tolerance)
                    .withColumn("reason", F.lit(None).cast("string")))
    reviewed = resolve_reviewed(ledger, decisions, as_of, tolerance)
    pending = reviewed.filter(F.col("outcome") == "pending").drop("outcome", "raw_amount")
    settled = (reviewed.filter(F.col("outcome") != "pending")
               .withColumn("amount_source", F.when(F.col("outcome") != "skip", F.col("outcome")))
               .drop("outcome"))
    settled = _decide(settled, policy, as_of)
    return matched_rows.unionByName(settled).unionByName(pending, allowMissingColumns=True)
