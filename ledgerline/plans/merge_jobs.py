"""Change-log and legacy back-fill jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merges as M
from ..operators.identities import double_claims, link_identities
from ..session import scratch_dir
from ..sources.tables import Tables
from . import store
from .params import NOW


def apply_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the next ledger version after the change log; return the changed columns."""
    t = Tables(spark, root)
    nxt = store.write_table(M.apply_changes(t.ledger, t.ledger_changes, NOW),
                            f"{scratch_dir(spark, 'changes')}/ledger")
    return nxt.select("order_id", "status", "chosen_amount", "amount_source", "date", "filename",
                      "draft_url", "updated_at")


def import_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Back-fill legacy records into the ledger (upsert by file-name token or hash id); writes the next version."""
    t = Tables(spark, root)
    return store.write_table(M.import_records(t.ledger, t.legacy_records, NOW),
                             f"{scratch_dir(spark, 'import')}/ledger")


def link_receipt_identities_job(spark: SparkSession, root: str) -> DataFrame:
    """Identity group of every ledger row: rows linked by shared bytes or by account and file name."""
    return link_identities(Tables(spark, root).ledger)


def double_claim_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Identity groups with two or more drafted receipts, and the amount claimed beyond one."""
    ledger = Tables(spark, root).ledger
    return double_claims(ledger, link_identities(ledger))


def receipt_aging_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    """How long receipts wait in each status, from the change log."""
    t = Tables(spark, root)
    return M.status_aging(t.ledger, t.ledger_changes, NOW)
