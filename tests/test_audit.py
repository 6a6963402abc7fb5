"""Audits against plain loops over the outputs of the single steps."""

from collections import Counter

import pytest

from conftest import _norm, rows_of, sf
from ledgerline.plans import audit_jobs, file_jobs, invoice_jobs, merge_jobs
from ledgerline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_findings_about_claims(spark, folder):
    root = sf(folder)
    found = {r.order_id: r.found for r in file_jobs.locate_files_job(spark, root).collect()}
    invoices = {r.sha256: r for r in invoice_jobs.parse_invoices_job(spark, root).collect()}
    group = {r.order_id: r.group_id for r in merge_jobs.link_receipt_identities_job(spark, root).collect()}
    t = Tables(spark, root)
    limits = {r.receipt_type: r.exact_max for r in t.expense_policy.collect()}
    claims = [r for r in t.ledger.collect() if r.status in ("verified", "drafted")]
    members = Counter(group[r.order_id] for r in claims)
    want = []
    for r in claims:
        x, invoice = r.chosen_amount, invoices.get(r.sha256)
        limit = limits.get(r.receipt_type, limits["snacks"])
        findings = {"no file": x} if not found[r.order_id] else {}
        if x is not None and invoice and invoice.total is not None and x - invoice.total >= 1:
            findings["above invoice"] = x - invoice.total
        if x is not None and x > limit:
            findings["over limit"] = x - limit
        if members[group[r.order_id]] > 1:
            findings["claimed twice"] = x
        if invoice and not invoice.date_defaulted and invoice.date != r.date:
            findings["other date"] = x
        want += [(r.order_id, f, r.account_id, _norm(a)) for f, a in findings.items()]
    assert rows_of(audit_jobs.audit_claims_job(spark, root)) == sorted(want, key=repr)
    assert {f for _, f, *_ in want} >= {"no file", "above invoice", "claimed twice", "other date"}
