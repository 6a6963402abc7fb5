"""Compare claims, and what a model read, with the evidence on file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import MONEY
from .files import locate_files
from .identities import link_identities
from .verify import TOLERANCE, join_policy

CLAIMED = ["verified", "drafted"]


def audit_claims(ledger: DataFrame, files: DataFrame, invoices: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per claim and finding: order_id, finding, account_id, amount.

    Claims are verified or drafted receipts. ``invoices`` are parsed invoice
    documents by ``sha256``. Where a claim exceeds its invoice or its limit, the
    amount is the excess, otherwise what is claimed. Evidence that is missing
    altogether gives no finding, except for the file itself.
    """
    claims = ledger.where(F.col("status").isin(*CLAIMED))
    groups = link_identities(ledger).where("group_size > 1").join(claims.select("order_id"), "order_id", "left_semi")
    twice = groups.groupBy("group_id").agg(F.count("*").alias("claims")).where("claims > 1")
    shown = invoices.select("sha256", F.when(F.col("error").isNull(), F.col("total")).alias("total"),
                            F.when(~F.col("date_defaulted"), F.col("date")).alias("shown"))
    rows = (join_policy(claims.select("order_id", "account_id", "sha256", "date", "chosen_amount", "receipt_type"), policy)
            .join(locate_files(claims, files).select("order_id", "found"), "order_id")
            .join(shown, "sha256", "left")
            .join(groups.join(twice, "group_id").select("order_id", F.lit(True).alias("twice")), "order_id", "left"))
    claimed = F.col("chosen_amount")

    def finding(name: str, holds: Column, amount: Column = claimed) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("finding"), amount.cast(MONEY).alias("amount")))
    found = F.array_compact(F.array(
        finding("no file", ~F.col("found")),
        finding("above invoice", claimed - F.col("total") >= F.lit(TOLERANCE), claimed - F.col("total")),
        finding("over limit", claimed > F.col("__pmax"), claimed - F.col("__pmax")),
        finding("claimed twice", F.col("twice")),
        finding("other date", F.col("shown").isNotNull() & ~F.col("shown").eqNullSafe(F.col("date")))))
    return rows.select("order_id", "account_id", F.explode(found).alias("f")).select(
        "order_id", "f.finding", "account_id", "f.amount")


def extraction_accuracy(decoded: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per merchant and stated confidence: contents compared, and amounts and dates that the model read right.

    ``decoded`` are decoded model results and ``invoices`` parsed invoice documents,
    both by ``sha256``; the invoice counts as the truth. Dates are compared where
    the invoice shows one. A missing amount or date is wrong.
    """
    truth = invoices.where("error is null and total is not null").select(
        "sha256", "merchant", "total", F.when(~F.col("date_defaulted"), F.col("date")).alias("shown"))
    read = decoded.where("outcome = 'ok'").select("sha256", "confidence", "amount", "date")
    return truth.join(read, "sha256").groupBy("merchant", "confidence").agg(
        F.count("*").alias("compared"),
        F.count_if(F.abs(F.col("amount") - F.col("total")) < F.lit(TOLERANCE)).alias("amounts_right"),
        F.count("shown").alias("dated"), F.count_if(F.col("date") == F.col("shown")).alias("dates_right"))
