"""Storefront captures: page classes, order cards, order ids and incremental fetch.

A capture is the visible text of one storefront page. Order-list pages are
cut into order cards; detail pages give the order id. Together with the
invoice downloads made from each card they feed the ledger as ``fetched``
rows, and the fetch cursor records how far each account has been loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..functions.text import MONEY, blank_to_null

# Phrases of the storefront's login overlay (matched case-sensitively).
LOGIN_PHRASES = ["India's last minute app", "Log in or Sign up", "Enter OTP", "Verify"]
# Phrases of the delivery-location prompt (matched ignoring case).
LOCATION_PHRASES = ["provide your delivery location", "Change Location"]
# Phrases of an order detail page (matched ignoring case).
DETAIL_PHRASES = ["order summary", "download invoice", "bill total", "item(s) in this order"]
MONTH_ABBR = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"

CARD_HEADER = r"Arrived in\s+\d+\s+minutes?"


def _contains_any(text: Column, phrases: list[str], ignore_case: bool) -> Column:
    t = F.lower(text) if ignore_case else text
    out = F.lit(False)
    for p in phrases:
        out = out | F.contains(t, F.lit(p.lower() if ignore_case else p))
    return F.coalesce(out, F.lit(False))


def capture_flags(host: str) -> dict[str, Column]:
    """Boolean page-class columns of a capture; order lists must be on ``host``."""
    text, url = F.col("text"), F.col("url")
    login = _contains_any(text, LOGIN_PHRASES, ignore_case=False)
    listing_marker = (F.lower(text).contains("order id")
                      | text.rlike(r"\bORD[0-9]{6,}\b")
                      | (F.lower(text).contains("my orders")
                         & text.rlike(r"(?i)\b[0-9]{1,2}\s+(" + MONTH_ABBR + ")")))
    order_list = (F.coalesce(url.contains(host) & url.contains("/account/orders"), F.lit(False))
                  & ~login & F.coalesce(listing_marker, F.lit(False)))
    return {
        "login_wall": login,
        "location_prompt": _contains_any(text, LOCATION_PHRASES, ignore_case=True),
        "order_list": order_list,
        "order_detail": _contains_any(text, DETAIL_PHRASES, ignore_case=True),
    }


def classify_captures(captures: DataFrame, host: str) -> DataFrame:
    """Flag each capture as login wall, location prompt, order list or order detail."""
    flags = capture_flags(host)
    return captures.select("capture_id", *[c.alias(n) for n, c in flags.items()])


def capture_health(captures: DataFrame, host: str) -> DataFrame:
    """Per account: usable order lists and details versus walls, prompts and unusable pages."""
    flags = classify_captures(captures, host).join(captures.select("capture_id", "account_id"),
                                                   "capture_id")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, True))

    return flags.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("captures"), n(F.col("login_wall")).alias("login_walls"),
        n(F.col("location_prompt")).alias("location_prompts"),
        n(F.col("order_list")).alias("order_lists"),
        n(F.col("order_detail")).alias("order_details"),
        n(~F.col("order_list") & ~F.col("order_detail")).alias("unusable"))


# ----------------------------------------------------------------- order cards

_SHORT_ID = "(?is)^" + CARD_HEADER + r".{0,12}?([0-9,]+)"
_AMOUNT = r"(?:₹|Rs\.?|\?|£)\s*([0-9,]+(?:\.[0-9]+)?)"
_DATE_TEXT = (r"(?i)([0-9]{1,2}\s+(?:" + MONTH_ABBR + r")[a-z]*"
              r"(?:,\s*[0-9]{1,2}:[0-9]{2}\s*(?:am|pm))?)")


def extract_listings(captures: DataFrame, host: str) -> DataFrame:
    """Cut order-list captures into cards and read short id, amount, date and a sample.

    Cards start at each 'Arrived in <n> minute(s)' header and run to the next
    one; ``position`` is the header's index in the capture. A card without a
    short id is dropped.
    """
    lists = captures.filter(capture_flags(host)["order_list"])
    pieces = F.split(F.col("text"), "(?i)(?=" + CARD_HEADER + ")")
    cards = F.filter(pieces, lambda p: p.rlike("(?i)^" + CARD_HEADER))
    exploded = lists.select("capture_id", "account_id", "merchant", "captured_at",
                            F.posexplode(cards).alias("position", "card"))
    flat = F.regexp_replace(F.col("card"), r"(?U)\s+", " ")
    return (exploded
            .withColumn("short_id", F.nullif(F.regexp_extract("card", _SHORT_ID, 1), F.lit("")))
            .filter(F.col("short_id").isNotNull())
            .withColumn("flat", flat)
            .select("capture_id", "account_id", "merchant", "captured_at",
                    F.col("position").cast("int"), "short_id",
                    F.nullif(F.regexp_extract("flat", _AMOUNT, 1), F.lit("")).alias("amount_text"),
                    F.nullif(F.regexp_extract("flat", _DATE_TEXT, 1), F.lit("")).alias("date_text"),
                    F.substring("flat", 1, 160).alias("text_sample")))


_LISTED_AT = (r"(?i)^\s*([0-9]{1,2})\s+([a-z]{3})[a-z]*,?\s*([0-9]{1,2}):([0-9]{2})\s*(am|pm)")
_TIME = r"(?i)([0-9]{1,2}):([0-9]{2})\s*(am|pm)"


def _hour24(h: Column, ampm: Column) -> Column:
    return F.pmod(h, F.lit(12)) + F.when(F.lower(ampm) == "pm", 12).otherwise(0)


def listing_values(ref_year: int | Column) -> dict[str, Column]:
    """Typed card values: listed_at (timestamp_ntz), listed_date, order_time, amount."""
    d = F.col("date_text")

    def part(i: int) -> Column:
        return F.regexp_extract(d, _LISTED_AT, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBR.split("|")]),
                             F.lower(part(2)))
    year = ref_year if isinstance(ref_year, Column) else F.lit(ref_year)
    listed_at = F.when(
        d.rlike(_LISTED_AT) & (month > 0),
        F.try_make_timestamp_ntz(year, month.cast("int"), part(1).cast("int"),
                                 _hour24(part(3).cast("int"), part(5)), part(4).cast("int"),
                                 F.lit(0)))
    hh = _hour24(F.regexp_extract(d, _TIME, 1).cast("int"), F.regexp_extract(d, _TIME, 3))
    order_time = F.when(d.rlike(_TIME), F.concat(F.lpad(hh.cast("string"), 2, "0"),
                                                F.regexp_extract(d, _TIME, 2)))
    amount = F.regexp_replace(F.col("amount_text"), ",", "").try_cast(MONEY)
    return {"listed_at": listed_at, "listed_date": F.to_date(listed_at),
            "order_time": order_time, "amount": amount}


def normalize_listings(cards: DataFrame, ref_year: int | Column) -> DataFrame:
    """(capture_id, position) with the typed values of each card."""
    v = listing_values(ref_year)
    return cards.select("capture_id", "position", *[c.alias(n) for n, c in v.items()])


def ordered_at(zone: str) -> Column:
    """The instant of a card's ``date_text``, which has no year, as seen at ``captured_at``.

    The time is read in ``zone`` and lies in the capture's local year, or in the
    year before where it would be later than the capture. Null without a readable
    time, or where that year lacks the day.
    """
    listed = listing_values(2024)["listed_at"]  # a leap year, so that every day of a calendar is valid
    seen = F.from_utc_timestamp("captured_at", zone)
    pattern = "MM-dd HH:mm:ss.SSSSSS"
    year = F.year(seen) - (F.date_format(listed, pattern) > F.date_format(seen, pattern)).cast("int")
    local = F.try_make_timestamp_ntz(year, F.month(listed), F.dayofmonth(listed), F.hour(listed), F.minute(listed), F.lit(0))
    return F.to_utc_timestamp(local.cast("timestamp"), zone)


def missed_orders(cards: DataFrame, downloads: DataFrame, cursors: DataFrame, zone: str) -> DataFrame:
    """Orders that no load will fetch any more: listed before the cursor, and never downloaded.

    An order is all cards of an account with equal short id and date text; the
    first one stands for it. It counts as downloaded if any of its cards brought a
    file. Orders without a readable time are left out, as every load still takes them.
    """
    order = ["account_id", "short_id", "date_text"]
    dated = cards.where("date_text is not null")
    brought = downloads.where("sha256 is not null").select("capture_id", "position").distinct()
    fetched = dated.join(brought, ["capture_id", "position"]).select(*order).distinct()
    marks = cursors.select("account_id", "merchant", "last_fetched_at").distinct()
    return (dedupe_listings(dated).join(fetched, order, "left_anti")
            .withColumn("ordered_at", ordered_at(zone)).where("ordered_at is not null")
            .join(bounded_broadcast(marks), ["account_id", "merchant"]).where("ordered_at < last_fetched_at")
            .select("capture_id", "position", "account_id", "ordered_at", listing_values(2024)["amount"].alias("amount")))


def dedupe_listings(cards: DataFrame, key: tuple[str, ...] = ("short_id", "date_text")) -> DataFrame:
    """Keep the first card per account and key by (captured_at, capture_id, position).

    An aggregation with ``min_by`` rather than a window: partial results are
    combined map-side, so an account with many overlapping captures does not
    pile into one task.
    """
    cols = cards.columns
    first = F.min_by(F.struct(*cols), F.struct("captured_at", "capture_id", "position"))
    return (cards.groupBy("account_id", *key).agg(first.alias("c"))
            .select(*[F.col("c")[c].alias(c) for c in cols]))


# ----------------------------------------------------------------- detail pages

_ORDER_TOKEN = r"ORD[0-9]{8,}"
_ORDER_LABEL = r"(?i)order\s*id[:\s]+([A-Za-z0-9_-]{6,})"


def extract_order_ids(captures: DataFrame) -> DataFrame:
    """Order id of each detail capture: text token, labelled value, then URL segment."""
    details = captures.filter(capture_flags("")["order_detail"])
    token = F.nullif(F.regexp_extract("text", _ORDER_TOKEN, 0), F.lit(""))
    label = F.nullif(F.regexp_extract("text", _ORDER_LABEL, 1), F.lit(""))
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    segments = F.filter(F.split(F.coalesce(path, F.lit("")), "/"), lambda s: s != "")
    last = F.try_element_at(segments, F.lit(-1))
    seg = F.when(last.rlike(r"^[A-Za-z0-9_-]{6,}$") & (F.lower(last) != "orders"), last)
    order_id = F.coalesce(token, label, seg)
    source = (F.when(token.isNotNull(), F.lit("token")).when(label.isNotNull(), F.lit("label"))
              .when(seg.isNotNull(), F.lit("url")))
    return details.select("capture_id", order_id.alias("order_id"), source.alias("source"))


# ----------------------------------------------------------------- incremental fetch

def resolve_cutoffs(captures: DataFrame, cursors: DataFrame, since: str | None = None,
                    resume: bool = True) -> DataFrame:
    """Cutoff per (account, merchant): explicit ``since``, else the stored cursor when resuming."""
    pairs = captures.select("account_id", "merchant").distinct()
    if since is not None:
        cutoff = F.try_to_timestamp(F.lit(since))
        return pairs.select("account_id", "merchant", cutoff.alias("cutoff"))
    if not resume:
        return pairs.select("account_id", "merchant", F.lit(None).cast("timestamp").alias("cutoff"))
    latest = cursors.groupBy("account_id", "merchant").agg(
        F.max("last_fetched_at").alias("cutoff"))
    return pairs.join(latest, ["account_id", "merchant"], "left")


def filter_listings(cards: DataFrame, normalized: DataFrame, cutoffs: DataFrame,
                    skip_weekends: bool = True) -> DataFrame:
    """Drop cards listed before their account's cutoff and, optionally, weekend cards.

    Listing times are wall-clock times as displayed; the cutoff is compared
    with them as written (its UTC wall clock), without zone conversion.
    """
    rows = (cards.select("capture_id", "position", "account_id", "merchant")
            .join(normalized.select("capture_id", "position", "listed_at"),
                  ["capture_id", "position"])
            .join(cutoffs, ["account_id", "merchant"], "left"))
    cutoff_wall = F.to_timestamp_ntz(F.date_format("cutoff", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    before = F.coalesce(F.col("listed_at") < cutoff_wall, F.lit(False))
    weekend = F.coalesce(F.weekday("listed_at") >= 5, F.lit(False)) if skip_weekends else F.lit(False)
    return rows.filter(~before & ~weekend).select("capture_id", "position", "account_id",
                                                  "listed_at")


def file_token(name: Column, stop: str = "_") -> Column:
    """Text from the first upper-case 'ORD' up to the next stop character, if only digits follow."""
    token = F.regexp_extract(name, f"ORD[^{stop}]*", 0)
    return F.when(token.rlike("^ORD[0-9]+$"), token)


def canonical_download_ids(downloads: DataFrame, order_ids: DataFrame,
                           now: dt.datetime) -> DataFrame:
    """Distinct downloads with their extracted id and canonical order id."""
    extracted = F.col("extracted_id")
    canonical = F.coalesce(
        F.when(extracted.rlike("^ORD[0-9]+$"), extracted),
        file_token(F.col("filename"), "_."),
        F.concat(F.lit("manual_"), F.substring(blank_to_null("sha256"), 1, 12)),
        blank_to_null(extracted),
        F.concat(F.lit("unknown_"), F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp()))
                 .cast("string")))
    ids = order_ids.select(F.col("capture_id").alias("detail_capture_id"),
                           F.col("order_id").alias("extracted_id"))
    return (downloads.distinct().join(ids, "detail_capture_id", "left")
            .withColumn("order_id", canonical))


def drop_known_orders(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Drop downloads whose canonical id, file name or extracted id is known; one per new id.

    A row is judged by its own values: several downloads may hang on one card.
    The canonical id comes first, as it is known for most orders that were loaded
    before, so that few rows are left to shuffle for the other two.
    """
    fresh = candidates
    for key in ("order_id", "filename", "extracted_id"):
        # The id stands in for a missing value, else all rows without one would meet in one task.
        fresh = fresh.join(known, F.coalesce(key, "order_id") == F.col("identifier"), "left_anti")
    cols = ["capture_id", "position", "order_id", "filename", "sha256"]
    first = F.min_by(F.struct(*cols), F.struct("capture_id", "position", *cols[2:]))
    return (fresh.groupBy("order_id").agg(first.alias("d"))
            .select(*[F.col("d")[c].alias(c) for c in cols]))


def advance_cursors(cursors: DataFrame, new_files: DataFrame, run_started: dt.datetime,
                    merchant: str = "Blinkit") -> DataFrame:
    """Move the mark to the run's start where at least one new file arrived.

    ``new_files`` has one row per new file with its ``account_id``. Cursors of
    accounts without new files are unchanged; new (account, merchant) pairs
    are added.
    """
    counted = (new_files.groupBy("account_id").agg(F.count(F.lit(1)).alias("new"))
               .withColumn("merchant", F.lit(merchant)))
    current = cursors.distinct()
    moved = F.coalesce(F.col("new"), F.lit(0)) > 0
    return (current.join(counted, ["account_id", "merchant"], "full_outer")
            .select("account_id", "merchant",
                    F.when(moved, F.lit(run_started).cast("timestamp"))
                    .otherwise(F.col("last_fetched_at")).alias("last_fetched_at"),
                    "last_order_id"))


def cursor_lag(cursors: DataFrame, cards: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per cursor: newest listed order and the number of listed orders at or after the mark.

    The cards carry the (small) cursor mark to their rows and are then
    aggregated per (account, merchant) with partial aggregation, so an
    account with many cards is reduced map-side; cursors without cards are
    added back by the final join.
    """
    listed = cards.select("capture_id", "position", "account_id", "merchant").join(
        normalized.select("capture_id", "position", "listed_at"), ["capture_id", "position"])
    cur = cursors.distinct()
    marks = cur.select("account_id", "merchant", F.to_timestamp_ntz(F.date_format(
        "last_fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("__mark"))
    per_pair = (listed.join(marks, ["account_id", "merchant"])
                .groupBy("account_id", "merchant")
                .agg(F.max("listed_at").alias("newest_listed"),
                     F.count(F.when(F.col("listed_at") >= F.col("__mark"), True)).alias("pending")))
    return (cur.join(per_pair, ["account_id", "merchant"], "left")
            .select("account_id", "merchant", "last_fetched_at", "newest_listed",
                    F.coalesce(F.col("pending"), F.lit(0)).alias("pending")))
