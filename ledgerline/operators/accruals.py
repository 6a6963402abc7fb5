"""Spend that is incurred but not yet filed, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TOTAL
from .merges import apply_changes


def month_end_accruals(ledger: DataFrame, changes: DataFrame, until: dt.date, months: int = 12) -> DataFrame:
    """Per account and month: receipts open at its end, what they amount to and the oldest one's date.

    Covers the ``months`` that ended by ``until``, the first day of a month. A receipt
    is open from its date until it is first drafted, in the ledger or by a change.

    A receipt is open over an unbroken run of months. Receipts are first summed up
    per account and run, of which there are at most ``months`` squared; only these
    sums are spread over their months.
    """
    start = until.year * 12 + until.month - 1 - months

    def month(at: str) -> Column:
        return F.year(at) * 12 + F.month(at) - 1 - F.lit(start)
    drafts = changes.where("kind = 'drafted'").groupBy("order_id").agg(F.min("logged_at").alias("drafted_at"))
    before = ledger.select("order_id", F.coalesce("pdf_amount", "listing_amount").alias("read"),
                           F.when(F.col("status") == "drafted", F.col("updated_at")).alias("found_drafted"))
    # The time of the update is not used: filing counts from the log and from the ledger as it was.
    now = dt.datetime.combine(until, dt.time())
    receipts = (apply_changes(ledger, changes, now).where("date is not null and status not in ('skipped', 'failed')")
                .select("order_id", "account_id", "date", "chosen_amount").join(before, "order_id").join(drafts, "order_id", "left")
                .withColumns({"amount": F.coalesce("chosen_amount", "read"), "filed_at": F.least("drafted_at", "found_drafted")})
                .where("amount is not null"))
    runs = (receipts.select("account_id", "date", "amount", F.greatest(month("date"), F.lit(0)).alias("first"),
                            F.least(month("filed_at") - 1, F.lit(months - 1)).alias("last"))
            .where("first <= last").groupBy("account_id", "first", "last")
            .agg(F.count("*").alias("receipts"), F.sum("amount").cast(TOTAL).alias("accrued"), F.min("date").alias("oldest")))
    name = F.date_format(F.add_months(F.lit(until), F.col("month") - months), "yyyy-MM")
    return (runs.withColumn("month", F.explode(F.sequence("first", "last"))).groupBy("account_id", name.alias("month"))
            .agg(F.sum("receipts").alias("receipts"), F.sum("accrued").cast(TOTAL).alias("accrued"), F.min("oldest").alias("oldest")))
