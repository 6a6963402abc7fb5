"""Build a ledger from the receipt folders alone, on a first run or after losing it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.invoices import parse_invoices
from ..operators.reconcile import adopted_rows, chosen_files, follow_adoptions
from ..operators.verify import FALLBACK_TYPE, verify_auto
from ..session import scratch_dir, work_dir
from ..sources.tables import Tables, ledger_rows
from . import store
from .file_jobs import inventory
from .invoice_jobs import documents
from .params import AS_OF, NOW


def rebuild_ledger(t: Tables, out: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """Adopt the files of all accounts, parse their invoices and decide what can be decided.

    Zones are taken one after the other, inbox first, and names in order within a
    zone. Receipts without a readable invoice stay 'fetched'. The new ledger is
    written to ``out``/ledger and returned.
    """
    work_dir(t.spark)
    files = (chosen_files(inventory(t)).withColumn("blocked", F.lit(False))
             .withColumn("o", F.struct("zone_rank", "filename", "account_id")).checkpoint())
    adopted = store.write_table(adopted_rows(follow_adoptions(files)), f"{out}/adopted")

    # Unreadable invoices are told apart after the join: a filter on the parsed columns would
    # be moved below the scans of the text and repeat them for each column that it names.
    parsed = parse_invoices(documents(t.invoice_pages, adopted), as_of).select(
        "sha256", F.col("merchant").alias("seller"), "date", "total", "currency", "error")
    readable = F.col("total").isNotNull() & F.col("error").isNull()
    rows = store.write_table(ledger_rows(adopted.join(parsed, "sha256", "left").select(
        "order_id", "account_id", "sha256", "filename", F.when(readable, F.col("seller")).otherwise(F.col("merchant")).alias("merchant"),
        *(F.when(readable, F.col(c)).alias(name) for c, name in (("date", "date"), ("total", "pdf_amount"), ("currency", "currency"))),
        F.lit(FALLBACK_TYPE).alias("receipt_type"), F.when(readable, "parsed").otherwise("fetched").alias("status")),
        now), f"{out}/parsed")
    decided = verify_auto(rows, t.expense_policy, as_of).select(*rows.columns)
    return store.write_table(decided.unionByName(rows.where("status = 'fetched'")), f"{out}/ledger")


def rebuild_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger that the receipt folders and their invoices give by themselves."""
    return rebuild_ledger(Tables(spark, root), scratch_dir(spark, "rebuild")).select(
        "order_id", "account_id", "sha256", "filename", "merchant", "date", "pdf_amount", "status", "chosen_amount",
        "amount_source")
