"""Receipt-folder and report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import files as Fs
from ..operators import reports as R
from ..operators.reconcile import reconcile
from ..session import scratch_dir
from ..sources.tables import Tables
from . import store
from .params import LOCATION, NOW, PROJECT_CODE


def inventory(t: Tables) -> DataFrame:
    """Stored files without their bytes: the shape every file join works on."""
    return Fs.scan_files(t.stored_files)


def scan_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of stored files: account, zone, decoded name, extension, size and content hash."""
    return inventory(Tables(spark, root))


def locate_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored file of each ledger receipt (inbox before processed), or not found."""
    t = Tables(spark, root)
    return Fs.locate_files(t.ledger, inventory(t))


def find_missing_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Ledger receipts whose recorded file is in none of the scanned folders of their account."""
    t = Tables(spark, root)
    return Fs.find_missing_files(t.ledger, inventory(t))


def lookup_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    """For each stored content hash: its first ledger receipt and whether it was already drafted."""
    t = Tables(spark, root)
    return Fs.lookup_receipts(inventory(t), t.ledger, by="sha256")


def known_identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers that mark an order as already downloaded (ledger ids and names, PDF names and tokens)."""
    t = Tables(spark, root)
    return Fs.known_identifiers(t.ledger, inventory(t))


def duplicate_content_report_job(spark: SparkSession, root: str) -> DataFrame:
    """File contents stored more than once, in files or ledger rows, with zones and accounts."""
    t = Tables(spark, root)
    return Fs.duplicate_contents(inventory(t), t.ledger)


def approx_distinct_contents_per_account_job(spark: SparkSession, root: str) -> DataFrame:
    """Files and estimated distinct contents per account folder."""
    return Fs.distinct_contents_per_account(Tables(spark, root).stored_files)


def rename_verified_job(spark: SparkSession, root: str) -> DataFrame:
    """Rename manifest for verified receipts; the ledger is left unchanged."""
    t = Tables(spark, root)
    plan = Fs.rename_verified(t.ledger, inventory(t))
    return store.write_table(plan, f"{scratch_dir(spark, 'rename')}/manifest")


def plan_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """Move manifest for held and drafted receipts still in the inbox."""
    t = Tables(spark, root)
    plan = Fs.plan_moves(t.ledger, inventory(t))
    return store.write_table(plan, f"{scratch_dir(spark, 'moves')}/manifest")


def select_fileable_job(spark: SparkSession, root: str) -> DataFrame:
    """Verified receipts that can go into a report, the reason for the rest, and display defaults."""
    t = Tables(spark, root)
    return R.select_fileable(t.ledger, inventory(t)).select(
        "order_id", "account_id", "fileable", "reason", "merchant", "currency", "receipt_type",
        "path")


def report_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """One report header per account: first merchant, date range, line count and title."""
    t = Tables(spark, root)
    fileable = R.select_fileable(t.ledger, inventory(t)).filter("fileable")
    return R.report_headers(fileable)


def report_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Numbered report lines per account with formatted date, amount, category and attachment."""
    t = Tables(spark, root)
    fileable = R.select_fileable(t.ledger, inventory(t)).filter("fileable")
    return R.report_lines(fileable, LOCATION, PROJECT_CODE)


def export_reports(ledger: DataFrame, files: DataFrame, out: str, run_id: str, now=NOW,
                   location: str = LOCATION, project_code: str = PROJECT_CODE,
                   dry_run: bool = False) -> DataFrame:
    """Write report headers and lines under ``out/run_id``, then the drafted ledger.

    The ledger version that marks exported rows ``drafted`` is written only
    after both report tables are complete, so a failure part-way leaves the
    ledger as it was. A second call with the same run id finds the committed
    tables and returns them without writing; a dry run writes nothing.
    """
    lines = R.export_lines(ledger, files, location, project_code)
    if dry_run:
        return lines
    run = f"{out.rstrip('/')}/{run_id}"
    fileable = R.select_fileable(ledger, files).filter("fileable")
    store.write_table(R.report_headers(fileable), f"{run}/headers")
    written = store.write_table(lines, f"{run}/lines")
    store.write_table(R.mark_drafted(ledger, written, now), f"{run}/ledger")
    return written


def export_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Write reports for all fileable receipts and mark them drafted; returns the lines written."""
    t = Tables(spark, root)
    return export_reports(t.ledger, inventory(t), scratch_dir(spark, "export"), "run-0001")


# ----------------------------------------------------------------- the same results as DuckDB SQL

_FILES_CTE = r"""
files AS (
  SELECT path,
         TRY_CAST(regexp_extract(path, '/srv/receipts/([^/]+)/', 1) AS BIGINT) AS account_id,
         regexp_extract(path, '/srv/receipts/[^/]+/([^/]+)/', 1) AS zone,
         url_decode(regexp_extract(path, '[^/]*$', 0)) AS filename,
         sha256(content) AS sha256
  FROM stored_files
)"""

_LOCATED_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, filename
                               ORDER BY CASE zone WHEN 'inbox' THEN 1 ELSE 2 END, path) AS rn
  FROM files WHERE zone IN ('inbox', 'processed')
), located AS (
  SELECT l.order_id, r.zone, r.path, r.path IS NOT NULL AS found
  FROM ledger l LEFT JOIN ranked r
    ON r.rn = 1 AND r.account_id = l.account_id AND r.filename = nullif(l.filename, '')
)"""

LOCATE_FILES_SQL = f"WITH {_FILES_CTE}, {_LOCATED_CTE} SELECT * FROM located"

FIND_MISSING_FILES_SQL = f"""
WITH {_FILES_CTE}
SELECT order_id, account_id, filename, status FROM ledger l
WHERE nullif(filename, '') IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM files f WHERE f.zone IN ('inbox', 'processed', 'failed')
    AND f.account_id = l.account_id AND f.filename = l.filename)
"""

LOOKUP_RECEIPTS_SQL = f"""
WITH {_FILES_CTE}
SELECT h.sha256, r.order_id, r.status, coalesce(d.drafted, false) AS already_drafted
FROM (SELECT DISTINCT sha256 FROM files) h
LEFT JOIN (SELECT sha256, order_id, status,
                  row_number() OVER (PARTITION BY sha256 ORDER BY created_at, order_id) AS rn
           FROM ledger WHERE sha256 IS NOT NULL) r ON r.sha256 = h.sha256 AND r.rn = 1
LEFT JOIN (SELECT sha256, bool_or(status = 'drafted') AS drafted FROM ledger
           WHERE sha256 IS NOT NULL GROUP BY sha256) d ON d.sha256 = h.sha256
"""

KNOWN_IDENTIFIERS_SQL = rf"""
WITH {_FILES_CTE}, pdfs AS (
  SELECT filename, regexp_replace(filename, '\.[^.]*$', '') AS stem FROM files
  WHERE zone IN ('inbox', 'processed') AND suffix(filename, '.pdf')
)
SELECT DISTINCT identifier FROM (
  SELECT order_id AS identifier FROM ledger
  UNION ALL SELECT filename FROM ledger WHERE filename IS NOT NULL
  UNION ALL SELECT filename FROM pdfs
  UNION ALL SELECT regexp_extract(stem, 'ORD[^_]*', 0) FROM pdfs WHERE contains(stem, 'ORD')
) t
"""

DUPLICATE_CONTENT_SQL = f"""
WITH {_FILES_CTE}, marks AS (
  SELECT sha256, zone, account_id, 1 AS f, 0 AS r FROM files
  UNION ALL SELECT sha256, NULL, account_id, 0, 1 FROM ledger WHERE sha256 IS NOT NULL
)
SELECT sha256, CAST(sum(f) AS BIGINT) AS files, list_sort(list_distinct(list(zone))) AS zones,
       CAST(sum(r) AS BIGINT) AS receipts, count(DISTINCT account_id) AS accounts
FROM marks GROUP BY sha256 HAVING sum(f) >= 2 OR sum(r) >= 2
"""

_FILEABLE_CTE = """
fileable AS (
  SELECT l.order_id, l.account_id,
         coalesce(loc.found AND l.chosen_amount IS NOT NULL AND l.date IS NOT NULL, false)
           AS fileable,
         CASE WHEN NOT loc.found THEN 'missing file' WHEN l.chosen_amount IS NULL THEN 'no amount'
              WHEN l.date IS NULL THEN 'no date' END AS reason,
         coalesce(nullif(l.merchant, ''), 'Unknown') AS merchant,
         coalesce(nullif(l.currency, ''), 'INR') AS currency,
         coalesce(nullif(l.receipt_type, ''), 'snacks') AS receipt_type,
         loc.path, l.date, l.chosen_amount, l.created_at
  FROM ledger l JOIN located loc USING (order_id) WHERE l.status = 'verified'
)"""

SELECT_FILEABLE_SQL = f"""
WITH {_FILES_CTE}, {_LOCATED_CTE}, {_FILEABLE_CTE}
SELECT order_id, account_id, fileable, reason, merchant, currency, receipt_type, path FROM fileable
"""

REPORT_HEADERS_SQL = f"""
WITH {_FILES_CTE}, {_LOCATED_CTE}, {_FILEABLE_CTE}, h AS (
  SELECT account_id, arg_min(merchant, created_at::VARCHAR || order_id) AS merchant,
         min(date) AS earliest, max(date) AS latest, count(*) AS lines
  FROM fileable WHERE fileable GROUP BY account_id
)
SELECT *, merchant || ' - ' || CASE
    WHEN earliest = latest THEN strftime(earliest, '%d %b %Y')
    WHEN year(earliest) = year(latest)
      THEN strftime(earliest, '%d %b') || ' - ' || strftime(latest, '%d %b %Y')
    ELSE strftime(earliest, '%d %b %Y') || ' - ' || strftime(latest, '%d %b %Y') END AS title
FROM h
"""

REPORT_LINES_SQL = f"""
WITH {_FILES_CTE}, {_LOCATED_CTE}, {_FILEABLE_CTE}
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at, order_id) AS INTEGER)
         AS line_no,
       order_id, strftime(date, '%m/%d/%Y') AS date_text,
       CAST(chosen_amount AS VARCHAR) AS amount_text,
       CASE WHEN receipt_type = 'meal'
            THEN 'Individual Meals only (around Client Site or While Travelling)'
            ELSE 'Meals - Chocolate/Dessert/Snacks' END AS category,
       'India' AS location, 'GEN-001' AS project_code, path AS attachment
FROM fileable WHERE fileable
"""


def reconcile_files(t: Tables, out: str, now=NOW) -> DataFrame:
    """Match folders to the ledger; writes the next ledger version and returns file outcomes."""
    outcomes, nxt = reconcile(inventory(t), t.ledger, now)
    written = store.write_table(outcomes, f"{out}/outcomes")
    store.write_table(nxt, f"{out}/ledger")
    return written


def reconcile_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scanned file against the ledger; writes the ledger with adoptions and renames."""
    return reconcile_files(Tables(spark, root), scratch_dir(spark, "reconcile"))

SCAN_FILES_SQL = r"""
SELECT path,
       TRY_CAST(regexp_extract(path, '/srv/receipts/([^/]+)/', 1) AS BIGINT) AS account_id,
       nullif(regexp_extract(path, '/srv/receipts/[^/]+/([^/]+)/', 1), '') AS zone,
       url_decode(regexp_extract(path, '[^/]*$', 0)) AS filename,
       CASE WHEN contains(url_decode(regexp_extract(path, '[^/]*$', 0)), '.')
            THEN lower(regexp_extract(url_decode(regexp_extract(path, '[^/]*$', 0)), '[^.]*$', 0))
       END AS extension,
       CAST(octet_length(content) AS BIGINT) AS length, sha256(content) AS sha256
FROM stored_files
"""
