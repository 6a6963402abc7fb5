"""Storefront capture and incremental fetch jobs over a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.split import split_by_key
from ..operators import captures as C
from ..operators.files import canonical_name, known_identifiers
from ..operators.invoices import extract_totals
from ..session import scratch_dir, work_dir
from ..sources.tables import LEDGER_COLUMNS, Tables
from . import store
from .file_jobs import inventory
from .invoice_jobs import documents
from .params import NOW, REF_YEAR, STOREFRONT_HOST, STOREFRONT_ZONE


def cards(t: Tables) -> DataFrame:
    """Order cards of the folder's storefront captures."""
    return C.extract_listings(t.order_captures, STOREFRONT_HOST)


def classify_captures_job(spark: SparkSession, root: str) -> DataFrame:
    """Flags per storefront capture: login wall, location prompt, order list, order detail."""
    return C.classify_captures(Tables(spark, root).order_captures, STOREFRONT_HOST)


def capture_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Per account, usable captures versus walls, prompts and unusable pages."""
    return C.capture_health(Tables(spark, root).order_captures, STOREFRONT_HOST)


def extract_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Order cards cut from every order-list capture, with short id, amount, date and sample."""
    return cards(Tables(spark, root))


def normalize_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed order cards: listing time, date, HHMM and amount."""
    return C.normalize_listings(cards(Tables(spark, root)), REF_YEAR)


def extract_order_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Order id of every order-detail capture and where it was found."""
    return C.extract_order_ids(Tables(spark, root).order_captures)


def dedupe_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """The first card per account, short id and date text across overlapping captures."""
    return C.dedupe_listings(cards(Tables(spark, root)))


def resolve_cutoffs_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch cutoff per account and merchant from the stored cursors."""
    t = Tables(spark, root)
    return C.resolve_cutoffs(t.order_captures, t.fetch_cursors)


def filter_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Cards at or after their account's cutoff and not on a weekend."""
    t = Tables(spark, root)
    c = cards(t)
    return C.filter_listings(c, C.normalize_listings(c, REF_YEAR),
                             C.resolve_cutoffs(t.order_captures, t.fetch_cursors), True)


def new_downloads(t: Tables, now: dt.datetime = NOW) -> DataFrame:
    """Downloads not yet known to the ledger or the receipt folders, one per new id."""
    candidates = C.canonical_download_ids(t.order_downloads,
                                          C.extract_order_ids(t.order_captures), now)
    known = known_identifiers(t.ledger, inventory(t))
    return C.drop_known_orders(candidates, known)


def drop_known_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Invoice downloads not yet known to the ledger or the folders, one per new id."""
    return new_downloads(Tables(spark, root))


def _list_accounts(t: Tables) -> DataFrame:
    return t.order_captures.select("capture_id", "account_id")


def advance_cursors_job(spark: SparkSession, root: str) -> DataFrame:
    """Next cursor table: written under the run folder, then returned."""
    t = Tables(spark, root)
    new_files = (new_downloads(t).filter(F.col("sha256").isNotNull())
                 .join(_list_accounts(t), "capture_id").select("account_id"))
    nxt = C.advance_cursors(t.fetch_cursors, new_files, NOW)
    return store.write_table(nxt, f"{scratch_dir(spark, 'cursors')}/cursors")


def cursor_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch cursor: newest listed order and how many listed orders lie after the mark."""
    t = Tables(spark, root)
    kept = C.dedupe_listings(cards(t))
    return C.cursor_lag(t.fetch_cursors, kept, C.normalize_listings(kept, REF_YEAR))


def find_missed_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Storefront orders before the fetch cursor that were never downloaded."""
    t = Tables(spark, root)
    return C.missed_orders(cards(t), t.order_downloads, t.fetch_cursors, STOREFRONT_ZONE)


def plan_download_names(new: DataFrame, normalized: DataFrame, totals: DataFrame,
                        prefix: str = "Blinkit") -> DataFrame:
    """Canonical names for fresh downloads from the card's time and the better amount.

    The listing amount wins when the two amounts differ by 1.00 or more,
    otherwise the invoice total; with one amount that one is used. Any gap,
    or a name already planned earlier in the same list capture, keeps the
    download's own name. No policy applies here.
    """
    rows = (new.join(normalized.select("capture_id", "position", "listed_at",
                                       F.col("amount").alias("listing")),
                     ["capture_id", "position"], "left")
            .join(totals.select("sha256", F.col("total").alias("invoice")), "sha256", "left"))
    listing, invoice = F.col("listing"), F.col("invoice")
    amount = (F.when(listing.isNull(), invoice).when(invoice.isNull(), listing)
              .when(F.abs(listing - invoice) >= 1, listing).otherwise(invoice))
    planned = F.when(F.col("order_id").rlike("^ORD[0-9]+$") & F.col("listed_at").isNotNull()
                     & amount.isNotNull(),
                     canonical_name(F.col("order_id"), F.col("listed_at"),
                                    F.date_format("listed_at", "HHmm"), amount, prefix))
    rows = rows.withColumn("__planned", planned)
    first = (rows.filter(F.col("__planned").isNotNull())
             .groupBy("capture_id", "__planned").agg(F.min("position").alias("__first")))
    rows = rows.join(first, ["capture_id", "__planned"], "left")
    new_name = F.when(F.col("__planned").isNotNull() & (F.col("position") == F.col("__first")),
                      F.col("__planned")).otherwise(F.col("filename"))
    return rows.select("capture_id", "position", "filename", new_name.alias("new_name"),
                       (~new_name.eqNullSafe(F.col("filename"))).alias("renamed"))


def plan_download_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names planned for fresh downloads, keeping the old name on a gap or conflict."""
    t = Tables(spark, root)
    work_dir(spark)
    # Used twice below (rows and the invoice hashes to parse): compute once.
    new = new_downloads(t).checkpoint()
    normalized = C.normalize_listings(cards(t), REF_YEAR)
    totals = extract_totals(documents(t.invoice_pages, new.filter(F.col("sha256").isNotNull())))
    return plan_download_names(new, normalized, totals)


def arrivals_from_downloads(downloads: DataFrame, captures: DataFrame) -> DataFrame:
    """Ledger arrivals from invoice downloads whose file name carries an order token."""
    token = C.file_token(F.col("filename"), "_.")
    return (downloads.filter(F.col("sha256").isNotNull() & token.isNotNull())
            .join(captures.select("capture_id", "account_id"), "capture_id")
            .select(token.alias("order_id"), "account_id", "sha256", "filename",
                    F.lit("Blinkit").alias("merchant"),
                    F.lit(None).cast("decimal(18,2)").alias("listing_amount"),
                    F.lit(None).cast("date").alias("date"),
                    F.lit(None).cast("string").alias("order_time"),
                    "capture_id", "position"))


MERGE_FIELDS = ["account_id", "sha256", "filename", "merchant", "date", "order_time",
                "listing_amount"]


def _merged(c: str):
    if c == "account_id":
        return F.coalesce(F.col(c), F.col("n_" + c)).alias(c)
    if c in MERGE_FIELDS:
        return F.coalesce(F.col("n_" + c), F.col(c)).alias(c)
    return F.col(c)


def merge_fetched(ledger: DataFrame, arrivals: DataFrame, now: dt.datetime = NOW,
                  order: tuple[str, ...] = ("capture_id", "position")) -> tuple[DataFrame, DataFrame]:
    """Upsert arrivals as ``fetched`` rows; return (next ledger, changed rows).

    Arrivals are first reduced to one row per order id, each field taking its
    last non-null value in ``order`` (a partial aggregate, so repeated
    arrivals of one id combine map-side). Known ids take only non-null new
    values and keep status and created_at; new ids start as ``fetched``.
    """
    key = F.struct(*order)
    latest = arrivals.groupBy("order_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias("n_" + c)
        for c in MERGE_FIELDS])
    now_ts = F.lit(now).cast("timestamp")
    known, others = split_by_key(ledger, "order_id", arrivals)
    joined = (known.join(latest.withColumn("__new", F.lit(True)), "order_id", "full_outer")
              .unionByName(others, allowMissingColumns=True))
    is_new = F.col("status").isNull()
    out = joined.select(
        "order_id",
        *[_merged(c) for c in LEDGER_COLUMNS if c != "order_id"],
        F.coalesce(F.col("__new"), F.lit(False)).alias("__touched"))
    out = (out.withColumn("status", F.when(is_new, F.lit("fetched")).otherwise(F.col("status")))
           .withColumn("created_at", F.when(is_new, now_ts).otherwise(F.col("created_at")))
           .withColumn("updated_at", F.when(F.col("__touched"), now_ts)
                       .otherwise(F.col("updated_at"))))
    changed = out.filter("__touched").select(*LEDGER_COLUMNS)
    return out.select(*LEDGER_COLUMNS), changed


def merge_fetched_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert downloaded invoices into the ledger as fetched rows; writes the next version."""
    t = Tables(spark, root)
    nxt, changed = merge_fetched(t.ledger, arrivals_from_downloads(t.order_downloads,
                                                                   t.order_captures))
    run = scratch_dir(spark, "merge-fetched")
    store.write_table(changed, f"{run}/changed")
    return store.write_table(nxt, f"{run}/ledger")


def ingest_orders(t: Tables, out: str, now: dt.datetime = NOW, ref_year: int = REF_YEAR,
                  since: str | None = None, resume: bool = True,
                  skip_weekends: bool = False) -> tuple[DataFrame, DataFrame]:
    """Incremental load of captured orders: returns (changed ledger rows, next cursors).

    Downloads are left out only if their card is older than the account's
    cutoff (or, on request, from a weekend) or if they are already known. The
    rest enter the ledger as ``fetched`` rows with the amount, date and time of
    the card they were made from, whichever copy of it that is; where no card
    could be read these stay null. The cursor moves to the run's start only for
    accounts that got a new file. With ``skip_weekends`` it moves past the
    orders left out, so later resumed runs do not load them either.
    """
    kept = cards(t)
    normalized = C.normalize_listings(kept, ref_year)
    cutoffs = C.resolve_cutoffs(t.order_captures, t.fetch_cursors, since, resume)
    passing = C.filter_listings(kept, normalized, cutoffs, skip_weekends)
    place = ["capture_id", "position"]
    stopped = kept.select(*place).join(passing.select(*place), place, "left_anti")
    downloads = t.order_downloads.join(stopped, place, "left_anti")
    candidates = C.canonical_download_ids(downloads, C.extract_order_ids(t.order_captures), now)
    new = C.drop_known_orders(candidates, known_identifiers(t.ledger, inventory(t)))
    arrivals = (new.filter(F.col("sha256").isNotNull())
                .join(t.order_captures.select("capture_id", "account_id").distinct(), "capture_id")
                .join(normalized.select("capture_id", "position",
                                        F.col("amount").alias("listing_amount"),
                                        F.col("listed_date").alias("date"), "order_time"),
                      ["capture_id", "position"], "left")
                .withColumn("merchant", F.lit("Blinkit")))
    arrivals = store.write_table(arrivals, f"{out}/arrivals")
    nxt_ledger, changed = merge_fetched(t.ledger, arrivals, now)
    nxt_ledger = store.write_table(nxt_ledger, f"{out}/ledger")
    cursors = store.write_table(
        C.advance_cursors(t.fetch_cursors, arrivals.select("account_id"), now), f"{out}/cursors")
    return store.write_table(changed, f"{out}/changed"), cursors


def ingest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental storefront load; writes ledger and cursors and returns the changed ledger rows."""
    changed, _ = ingest_orders(Tables(spark, root), scratch_dir(spark, "ingest"))
    return changed


# ----------------------------------------------------------------- the same results as DuckDB SQL

_FLAGS = r"""
flags AS (
  SELECT capture_id, account_id,
    coalesce(contains(text, 'India''s last minute app') OR contains(text, 'Log in or Sign up')
             OR contains(text, 'Enter OTP') OR contains(text, 'Verify'), false) AS login_wall,
    coalesce(contains(lower(text), 'provide your delivery location')
             OR contains(lower(text), 'change location'), false) AS location_prompt,
    coalesce(contains(lower(text), 'order summary') OR contains(lower(text), 'download invoice')
             OR contains(lower(text), 'bill total') OR contains(lower(text), 'item(s) in this order'),
             false) AS order_detail,
    coalesce(contains(url, 'grocer.example') AND contains(url, '/account/orders'), false)
      AS list_url,
    coalesce(contains(lower(text), 'order id') OR regexp_matches(text, '\bORD[0-9]{6,}\b')
             OR (contains(lower(text), 'my orders')
                 AND regexp_matches(text, '(?i)\b[0-9]{1,2}\s+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)')),
             false) AS list_marker
  FROM order_captures
), classified AS (
  SELECT capture_id, account_id, login_wall, location_prompt,
         list_url AND NOT login_wall AND list_marker AS order_list, order_detail
  FROM flags
)"""

CLASSIFY_CAPTURES_SQL = f"""
WITH {_FLAGS}
SELECT capture_id, login_wall, location_prompt, order_list, order_detail FROM classified
"""

CAPTURE_HEALTH_SQL = f"""
WITH {_FLAGS}
SELECT account_id, count(*) AS captures,
       count(*) FILTER (WHERE login_wall) AS login_walls,
       count(*) FILTER (WHERE location_prompt) AS location_prompts,
       count(*) FILTER (WHERE order_list) AS order_lists,
       count(*) FILTER (WHERE order_detail) AS order_details,
       count(*) FILTER (WHERE NOT order_list AND NOT order_detail) AS unusable
FROM classified GROUP BY account_id
"""

EXTRACT_ORDER_IDS_SQL = rf"""
WITH {_FLAGS}, d AS (
  SELECT c.capture_id,
         nullif(regexp_extract(c.text, 'ORD[0-9]{{8,}}', 0), '') AS token,
         nullif(regexp_extract(c.text, '(?i)order\s*id[:\s]+([A-Za-z0-9_-]{{6,}})', 1), '') AS label,
         regexp_extract(regexp_extract(c.url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1),
                        '([^/]*)/*$', 1) AS seg
  FROM order_captures c JOIN classified k USING (capture_id) WHERE k.order_detail
)
SELECT capture_id,
       coalesce(token, label, CASE WHEN regexp_full_match(seg, '[A-Za-z0-9_-]{{6,}}')
                                    AND lower(seg) <> 'orders' THEN seg END) AS order_id,
       CASE WHEN token IS NOT NULL THEN 'token' WHEN label IS NOT NULL THEN 'label'
            WHEN regexp_full_match(seg, '[A-Za-z0-9_-]{{6,}}') AND lower(seg) <> 'orders'
            THEN 'url' END AS source
FROM d
"""

RESOLVE_CUTOFFS_SQL = """
SELECT p.account_id, p.merchant, c.cutoff
FROM (SELECT DISTINCT account_id, merchant FROM order_captures) p
LEFT JOIN (SELECT account_id, merchant, max(last_fetched_at) AS cutoff FROM fetch_cursors
           GROUP BY 1, 2) c ON c.account_id = p.account_id AND c.merchant = p.merchant
"""
