import pytest

from conftest import assert_same, sf
from ledgerline.plans import verification as J

CASES = [
    (J.verification_outcome_totals_job, J.OUTCOME_TOTALS_SQL),
    (J.verification_summary_job, J.VERIFICATION_SUMMARY_SQL),
    (J.match_amounts_job, J.MATCH_AMOUNTS_SQL),
    (J.review_queue_job, J.REVIEW_QUEUE_SQL),
    (J.resolve_auto_job, J.RESOLVE_AUTO_SQL),
    (J.apply_policy_job, J.APPLY_POLICY_SQL),
    (J.review_reason_counts_job, J.REVIEW_REASON_COUNTS_SQL),
    (J.verify_receipts_auto_job, J.VERIFY_AUTO_SQL),
    (J.validate_entries_job, J.VALIDATE_ENTRIES_SQL),
    (J.resolve_reviewed_job, J.RESOLVE_REVIEWED_SQL),
    (J.verify_receipts_reviewed_job, J.VERIFY_REVIEWED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = sf(folder)
    assert_same(job(spark, root), root, sql)
