"""Verification jobs over a table folder.

Each ``*_job(spark, root)`` reads the tables it needs from ``root`` and
returns a DataFrame. The SQL constants state the same results for DuckDB over
the same tables and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.split import split_repeated
from ..operators import reviews as R
from ..operators import verify as V
from ..session import scratch_dir
from ..sources.tables import LEDGER_COLUMNS, Tables
from . import store
from .params import AS_OF, NOW


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def match_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each parsed receipt's listing and invoice amounts match (and the invoice amount if so)."""
    return V.match_amounts(_tables(spark, root).ledger)


def review_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed receipts that failed the cross-check, with difference, reason and queue position."""
    return V.review_queue(_tables(spark, root).ledger)


def resolve_auto_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged receipts resolved without a reviewer: listing amount, else invoice amount, else skip."""
    return V.resolve_auto(_tables(spark, root).ledger, AS_OF)


def apply_policy_job(spark: SparkSession, root: str) -> DataFrame:
    """Policy outcome of every invoice amount: filed as is, capped, or held for approval."""
    t = _tables(spark, root)
    return V.apply_policy(t.ledger, t.expense_policy)


def _decided_auto(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return V.verify_auto(t.ledger, t.expense_policy, AS_OF)


def verification_outcome_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """How many receipts awaiting verification are filed, capped, held or skipped, and for how much."""
    return V.outcome_totals(_decided_auto(spark, root))


def verification_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Automatic verification outcomes counted by route (matched or flagged) and outcome."""
    return V.verification_summary(_decided_auto(spark, root))


def review_reason_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Size of the review workload per reason category and missing-date flag."""
    return V.review_reason_counts(V.review_rows(_tables(spark, root).ledger))


def validate_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers' typed amounts and dates, typed or rejected with a reason."""
    return V.validate_entries(_tables(spark, root).review_decisions)


def resolve_reviewed_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged receipts resolved from reviewers' answers; rows without a usable answer stay pending."""
    t = _tables(spark, root)
    return V.resolve_reviewed(t.ledger, t.review_decisions, AS_OF).select(
        "order_id", "outcome", "raw_amount", "date", "reason")


def next_ledger(ledger: DataFrame, decided: DataFrame, now=NOW) -> DataFrame:
    """The ledger with decided rows replaced; decided rows get ``updated_at = now``.

    ``decided`` carries full rows, keyed by order_id, of what is parsed in
    ``ledger``. Only the parsed rows, and rows that share an id, are joined with it.
    """
    changed = decided.filter(F.col("status") != "parsed").select(
        *[F.col(c) for c in LEDGER_COLUMNS if c != "updated_at"],
        F.lit(now).cast("timestamp").alias("updated_at"))
    parsed, others = split_repeated(ledger, "order_id", also=F.col("status") == "parsed")
    kept = parsed.join(changed.select("order_id"), "order_id", "left_anti").unionByName(others)
    return kept.select(*LEDGER_COLUMNS).unionByName(changed.select(*LEDGER_COLUMNS))


def verify_receipts_auto_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide parsed rows automatically; writes the next ledger version and a summary."""
    t = _tables(spark, root)
    run = scratch_dir(spark, "verify-auto")
    # Decide once; the ledger version and the summary both read the written decisions.
    decided = store.write_table(V.verify_auto(t.ledger, t.expense_policy, AS_OF),
                                f"{run}/decided")
    store.write_table(next_ledger(t.ledger, decided), f"{run}/ledger")
    store.write_table(V.verification_summary(decided), f"{run}/summary")
    return decided.select("order_id", "status", "chosen_amount", "amount_source", "date")


def policy_what_if_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of the parsed receipts under each alternative policy, and how many it would change."""
    t = _tables(spark, root)
    return R.policy_outcomes(t.ledger, t.expense_policy, t.policy_candidates)


def reviewer_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    """How long reviewers take to answer flagged receipts, per account and reason."""
    t = _tables(spark, root)
    return R.reviewer_turnaround(t.review_flags, t.review_decisions)


def verify_receipts_reviewed_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide parsed rows with reviewers' answers; writes the next ledger version."""
    t = _tables(spark, root)
    run = scratch_dir(spark, "verify-reviewed")
    decided = store.write_table(
        V.verify_reviewed(t.ledger, t.review_decisions, t.expense_policy, AS_OF),
        f"{run}/decided")
    store.write_table(next_ledger(t.ledger, decided.drop("reason")), f"{run}/ledger")
    return decided.select("order_id", "status", "chosen_amount", "amount_source", "date",
                          "reason")


# ----------------------------------------------------------------- the same results as DuckDB SQL

_AUTO_DECISIONS_SQL = """
WITH parsed AS (
  SELECT *, abs(listing_amount - pdf_amount) AS diff FROM ledger WHERE status = 'parsed'
), flagged AS (
  SELECT *, coalesce(diff < 1.00 AND date IS NOT NULL, false) AS matched FROM parsed
), raw AS (
  SELECT order_id, receipt_type, date,
         CASE WHEN matched THEN pdf_amount ELSE coalesce(listing_amount, pdf_amount) END AS x,
         CASE WHEN matched THEN 'match' WHEN listing_amount IS NOT NULL THEN 'listing'
              WHEN pdf_amount IS NOT NULL THEN 'pdf' END AS src
  FROM flagged
), pol AS (
  SELECT r.*, p.exact_max, p.limit_min, p.over_limit_action AS act
  FROM raw r JOIN expense_policy p
    ON p.receipt_type = CASE WHEN r.receipt_type IN (SELECT receipt_type FROM expense_policy)
                             THEN r.receipt_type ELSE 'snacks' END
)
SELECT order_id,
       CASE WHEN x IS NULL THEN 'skipped'
            WHEN x >= limit_min AND act = 'hold' THEN 'needs_approval' ELSE 'verified' END AS status,
       CAST(CASE WHEN x IS NULL THEN NULL
                 WHEN x >= limit_min THEN CASE WHEN act = 'hold' THEN x ELSE exact_max END
                 WHEN x > exact_max THEN exact_max ELSE x END AS DECIMAL(18,2)) AS chosen_amount,
       CASE WHEN x IS NULL THEN NULL
            WHEN (x >= limit_min AND act <> 'hold') OR (x < limit_min AND x > exact_max)
            THEN src || '+capped' ELSE src END AS amount_source,
       CASE WHEN x IS NULL THEN date ELSE coalesce(date, DATE '2026-06-01') END AS date
FROM pol
"""

VERIFY_AUTO_SQL = _AUTO_DECISIONS_SQL

OUTCOME_TOTALS_SQL = f"""
SELECT status, amount_source, count(*) AS receipts,
       CAST(sum(chosen_amount) AS DECIMAL(28,2)) AS total
FROM ({_AUTO_DECISIONS_SQL}) d GROUP BY status, amount_source
"""

VERIFICATION_SUMMARY_SQL = f"""
SELECT route, outcome, count(*) AS receipts FROM (
  SELECT CASE WHEN amount_source LIKE 'match%' THEN 'matched' ELSE 'flagged' END AS route,
         CASE WHEN amount_source LIKE 'match%' THEN
                CASE WHEN status = 'needs_approval' THEN 'held'
                     WHEN amount_source LIKE '%+capped' THEN 'capped' ELSE 'exact' END
              WHEN status = 'skipped' THEN 'skip'
              ELSE replace(amount_source, '+capped', '') END AS outcome
  FROM ({_AUTO_DECISIONS_SQL}) d) s
GROUP BY route, outcome
"""

MATCH_AMOUNTS_SQL = """
SELECT order_id, CAST(abs(listing_amount - pdf_amount) AS DECIMAL(18,2)) AS difference,
       coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false) AS matched,
       CASE WHEN coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false)
            THEN pdf_amount END AS raw_amount
FROM ledger WHERE status = 'parsed'
"""

_FLAGGED_SQL = """
SELECT * FROM ledger WHERE status = 'parsed'
  AND NOT coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false)
"""

REVIEW_QUEUE_SQL = f"""
SELECT order_id, listing_amount, pdf_amount,
       CAST(abs(listing_amount - pdf_amount) AS DECIMAL(18,2)) AS difference,
       CASE WHEN listing_amount IS NULL AND pdf_amount IS NULL THEN 'amounts missing'
            WHEN listing_amount IS NULL THEN 'PDF only'
            WHEN pdf_amount IS NULL THEN 'listing only'
            ELSE 'mismatch Rs.' || CAST(CAST(abs(listing_amount - pdf_amount) AS DECIMAL(18,2)) AS VARCHAR)
       END || CASE WHEN date IS NULL THEN ' + date missing' ELSE '' END AS reason,
       row_number() OVER (ORDER BY created_at, order_id) AS queue_position
FROM ({_FLAGGED_SQL}) f
"""

RESOLVE_AUTO_SQL = f"""
SELECT order_id, coalesce(listing_amount, pdf_amount) AS raw_amount,
       CASE WHEN listing_amount IS NOT NULL THEN 'listing' WHEN pdf_amount IS NOT NULL THEN 'pdf' END
         AS amount_source,
       CASE WHEN coalesce(listing_amount, pdf_amount) IS NULL THEN date
            ELSE coalesce(date, DATE '2026-06-01') END AS date,
       coalesce(listing_amount, pdf_amount) IS NULL AS skipped
FROM ({_FLAGGED_SQL}) f
"""

APPLY_POLICY_SQL = """
WITH r AS (
  SELECT order_id, pdf_amount AS x, receipt_type FROM ledger WHERE pdf_amount IS NOT NULL
), pol AS (
  SELECT r.*, p.exact_max, p.limit_min, p.over_limit_action AS act
  FROM r JOIN expense_policy p
    ON p.receipt_type = CASE WHEN r.receipt_type IN (SELECT receipt_type FROM expense_policy)
                             THEN r.receipt_type ELSE 'snacks' END
)
SELECT order_id, x AS raw_amount,
       CAST(CASE WHEN x >= limit_min THEN CASE WHEN act = 'hold' THEN x ELSE exact_max END
                 WHEN x > exact_max THEN exact_max ELSE x END AS DECIMAL(18,2)) AS chosen_amount,
       CASE WHEN (x >= limit_min AND act <> 'hold') OR (x < limit_min AND x > exact_max)
            THEN 'pdf+capped' ELSE 'pdf' END AS amount_source,
       CASE WHEN x >= limit_min AND act = 'hold' THEN 'needs_approval' ELSE 'verified' END AS status
FROM pol
"""

REVIEW_REASON_COUNTS_SQL = f"""
SELECT CASE WHEN reason LIKE 'mismatch%' THEN 'mismatch'
            ELSE replace(reason, ' + date missing', '') END AS category,
       reason LIKE '% + date missing' AS date_missing,
       count(*) AS receipts, CAST(sum(difference) AS DECIMAL(28,2)) AS total_difference
FROM ({REVIEW_QUEUE_SQL}) q GROUP BY 1, 2
"""

VALIDATE_ENTRIES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM review_decisions),
p AS (
  SELECT *, replace(trim(amount_text), ',', '') AS a, trim(date_text) AS t FROM d
), q AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN round_even(CAST(a AS DECIMAL(38,12)), 2) END AS num,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(t, '%d-%m-%Y')::DATE END AS dt
  FROM p
)
SELECT order_id, decided_at, amount_text, date_text,
  CASE WHEN a IS NOT NULL AND a <> '' AND num IS NOT NULL AND num > 0 THEN CAST(num AS DECIMAL(18,2)) END AS amount,
  CASE WHEN a IS NULL OR a = '' THEN 'empty' WHEN num IS NULL THEN 'not a number'
       WHEN num <= 0 THEN 'not positive' END AS amount_reason,
  dt AS date,
  CASE WHEN t IS NULL OR t = '' THEN 'empty' WHEN dt IS NULL THEN 'bad date' END AS date_reason
FROM q
"""

RESOLVE_REVIEWED_SQL = r"""
WITH flagged AS (
  SELECT * FROM ledger WHERE status = 'parsed'
    AND NOT coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false)
), ranked AS (
  SELECT order_id, upper(trim(choice)) AS c, amount_text, date_text,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY decided_at DESC, upper(trim(choice)) ASC NULLS FIRST,
                                     amount_text ASC NULLS FIRST, date_text ASC NULLS FIRST) AS rn
  FROM review_decisions
), j AS (
  SELECT f.order_id, f.listing_amount AS l, f.pdf_amount AS p, f.date AS fdate,
         r.order_id IS NOT NULL AS answered,
         coalesce(nullif(r.c, ''), CASE WHEN f.listing_amount IS NOT NULL THEN 'L'
                                        WHEN f.pdf_amount IS NOT NULL THEN 'P' ELSE 'S' END) AS ch,
         CASE WHEN regexp_full_match(replace(replace(r.amount_text, ',', ''), ' ', ''),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN round_even(CAST(replace(replace(r.amount_text, ',', ''), ' ', '')
                                   AS DECIMAL(38,12)), 2) END AS manual,
         CASE WHEN regexp_full_match(trim(r.date_text), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN try_strptime(trim(r.date_text), '%d-%m-%Y')::DATE END AS mdate
  FROM flagged f LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (order_id)
), o AS (
  SELECT *, CASE WHEN NOT answered THEN 'pending'
                 WHEN l IS NULL AND p IS NULL THEN CASE WHEN manual > 0 THEN 'manual' ELSE 'skip' END
                 WHEN ch = 'L' AND l IS NOT NULL THEN 'listing'
                 WHEN ch = 'P' AND p IS NOT NULL THEN 'pdf'
                 WHEN ch = 'S' THEN 'skip' ELSE 'pending' END AS outcome
  FROM j
)
SELECT order_id, outcome,
       CAST(CASE outcome WHEN 'listing' THEN l WHEN 'pdf' THEN p WHEN 'manual' THEN manual END
            AS DECIMAL(18,2)) AS raw_amount,
       CASE WHEN outcome IN ('listing', 'pdf', 'manual')
            THEN coalesce(fdate, mdate, DATE '2026-06-01') ELSE fdate END AS date,
       CASE WHEN NOT answered THEN 'no decision' WHEN outcome = 'pending' THEN 'invalid choice' END
         AS reason
FROM o
"""

VERIFY_REVIEWED_SQL = r"""
WITH resolved AS (
WITH flagged AS (
  SELECT * FROM ledger WHERE status = 'parsed'
    AND NOT coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false)
), ranked AS (
  SELECT order_id, upper(trim(choice)) AS c, amount_text, date_text,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY decided_at DESC, upper(trim(choice)) ASC NULLS FIRST,
                                     amount_text ASC NULLS FIRST, date_text ASC NULLS FIRST) AS rn
  FROM review_decisions
), j AS (
  SELECT f.order_id, f.listing_amount AS l, f.pdf_amount AS p, f.date AS fdate,
         r.order_id IS NOT NULL AS answered,
         coalesce(nullif(r.c, ''), CASE WHEN f.listing_amount IS NOT NULL THEN 'L'
                                        WHEN f.pdf_amount IS NOT NULL THEN 'P' ELSE 'S' END) AS ch,
         CASE WHEN regexp_full_match(replace(replace(r.amount_text, ',', ''), ' ', ''),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN round_even(CAST(replace(replace(r.amount_text, ',', ''), ' ', '')
                                   AS DECIMAL(38,12)), 2) END AS manual,
         CASE WHEN regexp_full_match(trim(r.date_text), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN try_strptime(trim(r.date_text), '%d-%m-%Y')::DATE END AS mdate
  FROM flagged f LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (order_id)
), o AS (
  SELECT *, CASE WHEN NOT answered THEN 'pending'
                 WHEN l IS NULL AND p IS NULL THEN CASE WHEN manual > 0 THEN 'manual' ELSE 'skip' END
                 WHEN ch = 'L' AND l IS NOT NULL THEN 'listing'
                 WHEN ch = 'P' AND p IS NOT NULL THEN 'pdf'
                 WHEN ch = 'S' THEN 'skip' ELSE 'pending' END AS outcome
  FROM j
)
SELECT order_id, outcome,
       CAST(CASE outcome WHEN 'listing' THEN l WHEN 'pdf' THEN p WHEN 'manual' THEN manual END
            AS DECIMAL(18,2)) AS raw_amount,
       CASE WHEN outcome IN ('listing', 'pdf', 'manual')
            THEN coalesce(fdate, mdate, DATE '2026-06-01') ELSE fdate END AS date,
       CASE WHEN NOT answered THEN 'no decision' WHEN outcome = 'pending' THEN 'invalid choice' END
         AS reason
FROM o
), m AS (
  SELECT *, coalesce(abs(listing_amount - pdf_amount) < 1.00 AND date IS NOT NULL, false) AS matched
  FROM ledger WHERE status = 'parsed'
), x AS (
  SELECT m.order_id, m.receipt_type, m.chosen_amount AS old_chosen, m.amount_source AS old_source,
         CASE WHEN m.matched THEN 'match' ELSE r.outcome END AS outcome,
         CASE WHEN m.matched THEN m.pdf_amount ELSE r.raw_amount END AS x,
         CASE WHEN m.matched THEN m.date ELSE r.date END AS date, r.reason
  FROM m LEFT JOIN resolved r USING (order_id)
), pol AS (
  SELECT x.*, p.exact_max, p.limit_min, p.over_limit_action AS act
  FROM x JOIN expense_policy p
    ON p.receipt_type = CASE WHEN x.receipt_type IN (SELECT receipt_type FROM expense_policy)
                             THEN x.receipt_type ELSE 'snacks' END
)
SELECT order_id,
       CASE WHEN outcome = 'pending' THEN 'parsed' WHEN outcome = 'skip' THEN 'skipped'
            WHEN x >= limit_min AND act = 'hold' THEN 'needs_approval' ELSE 'verified' END AS status,
       CAST(CASE WHEN outcome = 'pending' THEN old_chosen WHEN outcome = 'skip' THEN NULL
                 WHEN x >= limit_min THEN CASE WHEN act = 'hold' THEN x ELSE exact_max END
                 WHEN x > exact_max THEN exact_max ELSE x END AS DECIMAL(18,2)) AS chosen_amount,
       CASE WHEN outcome = 'pending' THEN old_source WHEN outcome = 'skip' THEN NULL
            WHEN (x >= limit_min AND act <> 'hold') OR (x < limit_min AND x > exact_max)
            THEN outcome || '+capped' ELSE outcome END AS amount_source,
       date, reason
FROM pol
"""

POLICY_WHAT_IF_SQL = """
WITH base AS (SELECT DISTINCT * FROM expense_policy), cand AS (SELECT DISTINCT * FROM policy_candidates),
names AS (SELECT DISTINCT candidate FROM cand),
rules AS (
  SELECT * FROM cand
  UNION ALL
  SELECT n.candidate, b.* FROM names n, base b
  WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE c.candidate = n.candidate AND c.receipt_type = b.receipt_type)
  UNION ALL
  SELECT NULL, * FROM base
), raw AS (
  SELECT order_id, receipt_type,
         CASE WHEN abs(listing_amount - pdf_amount) < 1 AND date IS NOT NULL THEN pdf_amount
              ELSE coalesce(listing_amount, pdf_amount) END AS x
  FROM ledger WHERE status = 'parsed'
), decided AS (
  SELECT r.order_id, p.candidate,
         CASE WHEN x IS NULL THEN 'skipped'
              WHEN x >= limit_min THEN CASE WHEN over_limit_action = 'cap' THEN 'capped' ELSE 'held' END
              WHEN x > exact_max THEN 'capped' ELSE 'exact' END AS outcome,
         CASE WHEN outcome = 'capped' THEN exact_max ELSE x END AS amount
  FROM raw r JOIN rules p ON p.receipt_type = r.receipt_type
    OR (p.receipt_type = 'snacks' AND NOT EXISTS (
          SELECT 1 FROM rules q WHERE q.candidate IS NOT DISTINCT FROM p.candidate AND q.receipt_type = r.receipt_type))
)
SELECT d.candidate, d.outcome, count(*) AS receipts, sum(d.amount) AS total,
       count(*) FILTER (d.outcome <> b.outcome OR d.amount IS DISTINCT FROM b.amount) AS changed
FROM decided d JOIN decided b ON b.candidate IS NULL AND b.order_id = d.order_id
WHERE d.candidate IS NOT NULL GROUP BY ALL
"""

REVIEWER_TURNAROUND_SQL = """
WITH starts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY flagged_at, account_id, reason) AS rn
                 FROM review_flags) WHERE rn = 1
), times AS (
  SELECT account_id, CASE WHEN reason LIKE 'mismatch%' THEN 'mismatch'
                          ELSE regexp_replace(reason, ' \\+ date missing$', '') END AS category,
         (SELECT min(epoch_us(decided_at)) FROM review_decisions d
          WHERE d.order_id = s.order_id AND d.decided_at >= s.flagged_at) - epoch_us(flagged_at) AS us
  FROM starts s
)
SELECT account_id, category, count(*) AS flagged, count(us) AS answered, avg(us) / 3.6e9 AS avg_hours,
       quantile_disc(us, 0.9) / 3.6e9 AS p90_hours
FROM times GROUP BY ALL
"""
