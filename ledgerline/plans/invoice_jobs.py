"""Invoice parsing jobs: documents, fields, and the ledger updates they drive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.split import split_repeated
from ..operators import invoices as I
from ..operators.files import LOOKUP_ZONES, locate_files
from ..session import scratch_dir
from ..sources.tables import LEDGER_COLUMNS, Tables
from . import store
from .file_jobs import inventory
from .params import AS_OF, NOW


def documents(pages: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Assembled documents, restricted to ``hashes`` before the pages are grouped."""
    if hashes is not None:
        pages = pages.join(hashes.select("sha256").distinct(), "sha256", "left_semi")
    return I.assemble_documents(pages)


def assemble_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """One text per invoice file: its page texts joined in page order."""
    return documents(Tables(spark, root).invoice_pages)


def classify_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant of each invoice document by the priority rules, or Unknown."""
    return I.classify_merchants(documents(Tables(spark, root).invoice_pages))


def extract_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Invoice total of each document through the four fallback tiers, with the tier or an error."""
    return I.extract_totals(documents(Tables(spark, root).invoice_pages))


def extract_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Invoice date of each document from the six prioritised layouts, with the layout used."""
    return I.extract_dates(documents(Tables(spark, root).invoice_pages))


def parse_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant, date, total and currency of every invoice document in one pass, with error rows."""
    return I.parse_invoices(documents(Tables(spark, root).invoice_pages), AS_OF)


def parse_pending(ledger: DataFrame, files: DataFrame, pages: DataFrame, as_of: dt.date = AS_OF,
                  now: dt.datetime = NOW, rows_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the invoice of every ``fetched`` row; return (outcomes, next ledger).

    With ``rows_path`` the parsed rows are written there first, so that using
    both results parses each invoice once.

    The document is the one whose hash is the located file's content hash.
    Rows without a file are ``missing``; rows whose document has no pages or
    no readable amount are ``failed``; both stay ``fetched`` unchanged.
    """
    fetched = ledger.filter(F.col("status") == "fetched")
    located = locate_files(fetched, files, LOOKUP_ZONES, "sha256").withColumnRenamed("sha256", "file_sha")
    parsed = I.parse_invoices(documents(pages, located.select(F.col("file_sha").alias("sha256"))),
                              as_of)
    rows = (fetched.join(located.select("order_id", "found", "file_sha"), "order_id")
            .join(parsed.select(F.col("sha256").alias("file_sha"),
                                F.col("merchant").alias("p_merchant"),
                                F.col("date").alias("p_date"), F.col("total").alias("p_total"),
                                F.col("error").alias("p_error"), F.lit(True).alias("p_found")),
                  "file_sha", "left"))
    outcome = (F.when(~F.col("found"), F.lit("missing"))
               .when(F.col("p_found").isNull() | F.col("p_error").isNotNull()
                     | F.col("p_total").isNull(), F.lit("failed"))
               .otherwise(F.lit("parsed")))
    ok = F.col("outcome") == "parsed"
    rows = (rows.withColumn("outcome", outcome)
            .withColumn("merchant", F.when(ok, F.col("p_merchant")).otherwise(F.col("merchant")))
            .withColumn("date", F.when(ok, F.col("p_date")).otherwise(F.col("date")))
            .withColumn("pdf_amount", F.when(ok, F.col("p_total")).otherwise(F.col("pdf_amount")))
            .withColumn("currency", F.when(ok, F.lit("INR")).otherwise(F.col("currency")))
            .withColumn("status", F.when(ok, F.lit("parsed")).otherwise(F.col("status")))
            .withColumn("updated_at", F.when(ok, F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at"))))
    if rows_path:
        rows = store.write_table(rows, rows_path)
    outcomes = rows.select("order_id", "outcome", "merchant", "date", "pdf_amount", "currency",
                           "status")
    changed = rows.filter(ok).select(*LEDGER_COLUMNS)
    pending, others = split_repeated(ledger, "order_id", also=F.col("status") == "fetched")
    next_ledger = (pending.join(changed.select("order_id"), "order_id", "left_anti").unionByName(others)
                   .select(*LEDGER_COLUMNS).unionByName(changed))
    return outcomes, next_ledger


def parse_pending_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the invoice of every fetched receipt; writes outcomes and the next ledger version."""
    t = Tables(spark, root)
    run = scratch_dir(spark, "parse")
    outcomes, next_ledger = parse_pending(t.ledger, inventory(t), t.invoice_pages, rows_path=f"{run}/rows")
    written = store.write_table(outcomes, f"{run}/outcomes")
    store.write_table(next_ledger, f"{run}/ledger")
    return written


def merge_parsed(ledger: DataFrame, results: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Apply parse results keyed by file hash to the ledger (update only).

    ``pdf_amount`` is always replaced, even by null; merchant, date and
    currency only by non-null values; ``fetched`` advances to ``parsed``.
    """
    r = results.select(F.col("sha256"), F.col("merchant").alias("r_merchant"),
                       F.col("date").alias("r_date"), F.col("currency").alias("r_currency"),
                       F.col("total").alias("r_total"), F.lit(True).alias("r_hit"))
    hit = F.coalesce(F.col("r_hit"), F.lit(False))
    return (ledger.join(r, "sha256", "left")
            .withColumn("pdf_amount", F.when(hit, F.col("r_total")).otherwise(F.col("pdf_amount")))
            .withColumn("merchant", F.coalesce(F.col("r_merchant"), F.col("merchant")))
            .withColumn("date", F.coalesce(F.col("r_date"), F.col("date")))
            .withColumn("currency", F.coalesce(F.col("r_currency"), F.col("currency")))
            .withColumn("status", F.when(hit & (F.col("status") == "fetched"), F.lit("parsed"))
                        .otherwise(F.col("status")))
            .withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at")))
            .select(*LEDGER_COLUMNS))


def merge_parsed_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply invoice parse results to every ledger row with pages; writes the next ledger version."""
    t = Tables(spark, root)
    hashes = t.ledger.filter(F.col("sha256").isNotNull()).select("sha256")
    results = I.parse_invoices(documents(t.invoice_pages, hashes), AS_OF)
    return store.write_table(merge_parsed(t.ledger, results),
                             f"{scratch_dir(spark, 'merge-parsed')}/ledger")


def merchant_mismatches(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Receipts whose stored merchant differs from the merchant their invoice names.

    Only rows with a readable invoice are compared; names are compared
    trimmed and case-folded, with a missing ledger merchant read as Unknown.
    A mismatch usually means a parser fallback overwrote a good listing value
    or a receipt was filed under the wrong storefront.
    """
    hashes = ledger.filter(F.col("sha256").isNotNull()).select("sha256")
    invoice = I.classify_merchants(documents(pages, hashes)).select(
        "sha256", F.col("merchant").alias("invoice_merchant"))
    stored = F.coalesce(F.nullif(F.trim(F.col("merchant")), F.lit("")), F.lit("Unknown"))
    return (ledger.join(invoice, "sha256")
            .filter(F.lower(stored) != F.lower(F.col("invoice_merchant")))
            .select("order_id", "account_id", F.col("merchant").alias("ledger_merchant"),
                    "invoice_merchant", "status"))


def merchant_mismatch_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose stored merchant differs from the merchant their invoice text names."""
    t = Tables(spark, root)
    return merchant_mismatches(t.ledger, t.invoice_pages)
