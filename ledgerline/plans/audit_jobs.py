"""Audits over a table folder: claims and model readings against invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.audit import audit_claims, extraction_accuracy
from ..operators.invoices import parse_invoices
from ..operators.uploads import choose_responses, decode_extractions
from ..sources.tables import Tables
from .file_jobs import inventory
from .invoice_jobs import documents
from .params import AS_OF


def audit_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings about verified and drafted claims: file, invoice, limit, date and double claims."""
    t = Tables(spark, root)
    claims = t.ledger.where("status in ('verified', 'drafted') and sha256 is not null")
    return audit_claims(t.ledger, inventory(t), parse_invoices(documents(t.invoice_pages, claims), AS_OF), t.expense_policy)


def extraction_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """How often the vision model reads amount and date as the invoice text has them."""
    t = Tables(spark, root)
    responses = choose_responses(t.model_responses)
    return extraction_accuracy(decode_extractions(responses), parse_invoices(documents(t.invoice_pages, responses), AS_OF))
