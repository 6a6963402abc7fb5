"""Expense reports: which verified receipts can be filed, report headers and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import number_rows
from ..functions.split import split_repeated
from ..functions.text import money_text, or_default
from ..sources.tables import LEDGER_COLUMNS
from .files import locate_files

MEAL_CATEGORY = "Individual Meals only (around Client Site or While Travelling)"
SNACK_CATEGORY = "Meals - Chocolate/Dessert/Snacks"
DEFAULT_LOCATION = "India"


def select_fileable(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Verified receipts with a fileable flag, the reason for the rest, and display defaults."""
    verified = ledger.filter(F.col("status") == "verified")
    rows = verified.join(locate_files(verified, files), "order_id")
    reason = (F.when(~F.col("found"), F.lit("missing file"))
              .when(F.col("chosen_amount").isNull(), F.lit("no amount"))
              .when(F.col("date").isNull(), F.lit("no date")))
    return rows.select(
        "order_id", "account_id", reason.isNull().alias("fileable"), reason.alias("reason"),
        or_default("merchant", "Unknown").alias("merchant"),
        or_default("currency", "INR").alias("currency"),
        or_default("receipt_type", "snacks").alias("receipt_type"),
        "path", "date", "chosen_amount", "created_at")


def _fileable_rows(ledger: DataFrame, files: DataFrame) -> DataFrame:
    return select_fileable(ledger, files).filter("fileable")


def report_title(merchant, earliest, latest):
    """'<m> - 04 May 2026', '<m> - 04 May - 15 May 2026' or '<m> - 28 Dec 2026 - 03 Jan 2027'."""
    def full(c):
        return F.date_format(c, "dd MMM yyyy")
    short = F.date_format(earliest, "dd MMM")
    span = (F.when(earliest == latest, full(earliest))
            .when(F.year(earliest) == F.year(latest),
                  F.concat(short, F.lit(" - "), full(latest)))
            .otherwise(F.concat(full(earliest), F.lit(" - "), full(latest))))
    return F.concat(merchant, F.lit(" - "), span)


def report_headers(fileable: DataFrame) -> DataFrame:
    """One report per account: first receipt's merchant, date range, line count, title."""
    return (fileable.groupBy("account_id")
            .agg(F.min_by("merchant", F.struct("created_at", "order_id")).alias("merchant"),
                 F.min("date").alias("earliest"), F.max("date").alias("latest"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("title", report_title(F.col("merchant"), F.col("earliest"),
                                              F.col("latest"))))


def report_lines(fileable: DataFrame, location: str = DEFAULT_LOCATION,
                 project_code: str = "") -> DataFrame:
    """Numbered lines per account in (created_at, order_id) order, formatted for the portal."""
    numbered = number_rows(fileable, ["created_at", "order_id"], "line_no", within=["account_id"])
    category = F.when(F.col("receipt_type") == "meal", F.lit(MEAL_CATEGORY)).otherwise(
        F.lit(SNACK_CATEGORY))
    return numbered.select(
        "account_id", F.col("line_no").cast("int").alias("line_no"), "order_id",
        F.date_format("date", "MM/dd/yyyy").alias("date_text"),
        money_text("chosen_amount").alias("amount_text"),
        category.alias("category"), F.lit(location).alias("location"),
        F.lit(project_code).alias("project_code"), F.col("path").alias("attachment"))


def export_lines(ledger: DataFrame, files: DataFrame, location: str,
                 project_code: str) -> DataFrame:
    """Report lines with their report's title, as written by an export."""
    fileable = _fileable_rows(ledger, files)
    headers = report_headers(fileable).select("account_id", "title")
    return (report_lines(fileable, location, project_code)
            .join(headers, "account_id")
            .select("account_id", "title", "line_no", "order_id", "date_text", "amount_text",
                    "category", "location", "project_code", "attachment"))


def mark_drafted(ledger: DataFrame, exported: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger with exported rows, which are verified ones, set to ``drafted`` and ``updated_at = now``."""
    ids = exported.select("order_id", F.lit(True).alias("__exported")).distinct()
    hit = F.coalesce(F.col("__exported"), F.lit(False))
    verified, others = split_repeated(ledger, "order_id", also=F.col("status") == "verified")
    return (verified.join(ids, "order_id", "left").unionByName(others, allowMissingColumns=True)
            .withColumn("status", F.when(hit, F.lit("drafted")).otherwise(F.col("status")))
            .withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at")))
            .select(*LEDGER_COLUMNS))
