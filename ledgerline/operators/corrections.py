"""Correct what the ledger says about a receipt where its invoice says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .invoices import UNKNOWN_MERCHANT
from .verify import with_policy

# Merchants whose bills are meals; those of all other known merchants are snacks.
MEAL_MERCHANTS = ["Swiggy"]


def correct_types(ledger: DataFrame, merchants: DataFrame, policy: DataFrame) -> DataFrame:
    """The ledger rows whose type contradicts their invoice's merchant, corrected, with all their columns.

    ``merchants`` are classified invoice documents by ``sha256``. Receipts from the
    chat keep the type that was read from their picture. Receipts that are decided
    but not yet filed are decided again under the right type, from the amount that
    the first decision started from; where that is lost, the decision stays.
    """
    right = F.when(F.col("merchant").isin(*MEAL_MERCHANTS), "meal").otherwise("snacks")
    types = merchants.where(F.col("merchant") != UNKNOWN_MERCHANT).select("sha256", right.alias("right_type"))
    source = F.regexp_replace("amount_source", r"\+capped$", "")
    raw = (F.when(source.isin("match", "pdf"), F.col("pdf_amount")).when(source == "listing", F.col("listing_amount"))
           .when(F.col("amount_source") == "manual", F.col("chosen_amount")))
    wrong = (ledger.where(~F.col("order_id").startswith("TG")).join(types, "sha256")
             .where(~F.col("receipt_type").eqNullSafe(F.col("right_type")))
             .withColumns({"receipt_type": F.col("right_type"), "decided_amount": F.col("chosen_amount"), "source": source,
                           "raw_amount": F.when(F.col("status").isin("verified", "needs_approval"), raw)}))
    again = F.col("raw_amount").isNotNull()
    return with_policy(wrong, policy, source="source").withColumns({
        "status": F.when(again, F.col("policy_status")).otherwise(F.col("status")),
        "chosen_amount": F.when(again, F.col("chosen_amount")).otherwise(F.col("decided_amount")),
        "amount_source": F.when(again, F.col("policy_source")).otherwise(F.col("amount_source")),
    }).select(*ledger.columns)
