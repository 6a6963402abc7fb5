import contextlib
import datetime as dt
import io
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import sf
from ledgerline.operators import verify as V
from ledgerline.plans import (fetch_jobs, invoice_jobs,
                              merge_jobs)
from ledgerline.sources.tables import SCHEMAS

T = dt.datetime(2026, 5, 1)
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=5000, places=2))


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(money, money, st.booleans(),
                               st.sampled_from(["meal", "snacks", "Meal", None, ""])),
                     min_size=1, max_size=30))
def test_policy_never_raises_the_amount(spark, rows):
    ledger = spark.createDataFrame(
        [(f"O{i}", 1, None, None, None, dt.date(2026, 5, 1) if d else None, None, None, a, b,
          None, None, t, "parsed", None, T, T) for i, (a, b, d, t) in enumerate(rows)],
        SCHEMAS["ledger"])
    policy = spark.createDataFrame([("snacks", D("1000.00"), D("1100.00"), "hold"),
                                    ("meal", D("3000.00"), D("3000.00"), "cap")],
                                   SCHEMAS["expense_policy"])
    decided = V.verify_auto(ledger, policy, dt.date(2026, 6, 1)).collect()
    assert len(decided) == len(rows) and len({r.order_id for r in decided}) == len(rows)
    for r in decided:
        raw = [x for x in (r.listing_amount, r.pdf_amount) if x is not None]
        if r.status == "skipped":
            assert not raw and r.chosen_amount is None
        else:
            assert r.chosen_amount <= max(raw) and r.date is not None
            assert r.status in ("verified", "needs_approval")


@pytest.mark.parametrize("job", [merge_jobs.apply_changes_job, merge_jobs.import_records_job,
                                 fetch_jobs.merge_fetched_job, invoice_jobs.merge_parsed_job,
                                 ])
def test_ledger_ids_stay_unique(spark, job):
    out = job(spark, sf("odd"))
    assert out.count() == out.select("order_id").distinct().count()
