"""Keyed merges into the ledger: change logs and legacy back-fills.

Every merge first reduces its input to one row per ledger key with
aggregates that Spark combines map-side (``max_by`` over the change order),
then joins that small per-key table to the ledger once. Replayed input rows
therefore change nothing, and a key with many changes costs no more shuffle
than a key with one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, stem
from ..sources.tables import LEDGER_COLUMNS

STATUS_KINDS = ["verified", "needs_approval", "skipped", "failed", "drafted"]
CHANGE_KINDS = STATUS_KINDS + ["date", "filename"]

# Column -> (condition under which a change sets it, value it sets).
def _setters() -> dict[str, tuple[Column, Column]]:
    kind = F.col("kind")
    decision = kind.isin("verified", "needs_approval")
    drafted = kind == "drafted"
    return {
        "status": (kind.isin(*STATUS_KINDS), kind),
        "chosen_amount": (decision, F.col("chosen_amount")),
        "amount_source": (decision, F.col("amount_source")),
        "draft_url": (drafted & F.col("draft_url").isNotNull(), F.col("draft_url")),
        "filename": ((drafted & F.col("filename").isNotNull()) | (kind == "filename"),
                     F.col("filename")),
        "date": (kind == "date", F.col("date")),
    }


CHANGED_COLUMNS = ["status", "chosen_amount", "amount_source", "draft_url", "filename", "date"]


def change_winners(changes: DataFrame) -> DataFrame:
    """Per order id and column, the (seq, value) of the last change that sets it.

    Output columns: order_id, and for each changed column ``c``: ``c__seq``
    (null when no change sets it) and ``c__val``. The result is itself a
    valid input, so winners of several batches can be merged again.
    """
    known = changes.filter(F.col("kind").isin(*CHANGE_KINDS))
    aggs = []
    for c, (sets, value) in _setters().items():
        seq = F.when(sets, F.col("seq"))
        aggs += [F.max(seq).alias(f"{c}__seq"), F.max_by(value, seq).alias(f"{c}__val")]
    return known.groupBy("order_id").agg(*aggs)


def merge_winners(winners: DataFrame) -> DataFrame:
    """Combine the winners of several batches: per column the highest sequence number wins."""
    aggs = []
    for c in CHANGED_COLUMNS:
        aggs += [F.max(f"{c}__seq").alias(f"{c}__seq"),
                 F.max_by(F.col(f"{c}__val"), F.col(f"{c}__seq")).alias(f"{c}__val")]
    return winners.groupBy("order_id").agg(*aggs)


def apply_winners(ledger: DataFrame, winners: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger with winning changes applied; unknown ids are ignored."""
    w = winners.withColumn("__hit", F.lit(True))
    out = ledger.join(w, "order_id", "left")
    for c in CHANGED_COLUMNS:
        out = out.withColumn(c, F.when(F.col(f"{c}__seq").isNotNull(), F.col(f"{c}__val"))
                             .otherwise(F.col(c)))
    out = out.withColumn("updated_at", F.when(F.col("__hit"), F.lit(now).cast("timestamp"))
                         .otherwise(F.col("updated_at")))
    return out.select(*LEDGER_COLUMNS)


def apply_changes(ledger: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply an ordered change log; per column the change with the largest seq wins."""
    return apply_winners(ledger, change_winners(changes), now)


# ----------------------------------------------------------------- legacy records

def legacy_ids(records: DataFrame) -> Column:
    """File-name order token, else 'sha_' + 16 hash characters; null when neither exists."""
    token = F.regexp_extract(stem(F.col("filename")), "ORD[^_]*", 0)
    return F.coalesce(F.when(token.rlike("^ORD[0-9]+$"), token),
                      F.concat(F.lit("sha_"), F.substring(blank_to_null("sha256"), 1, 16)))


def import_records(ledger: DataFrame, records: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert legacy records in seq order under ids derived from name or hash.

    Hash, name, merchant, date, currency and status take the last record's
    values (nulls included); amount and draft URL only non-null values. New
    ids start with the first record's account and ``created_at = now``.
    """
    recs = records.withColumn("order_id", legacy_ids(records)).filter(F.col("order_id").isNotNull())
    seq = F.col("seq")

    def last_nonnull(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq))

    folded = recs.groupBy("order_id").agg(
        F.min_by("account_id", seq).alias("r_account_id"),
        *[F.max_by(c, seq).alias("r_" + c)
          for c in ["sha256", "filename", "merchant", "date", "currency", "status"]],
        last_nonnull("amount").alias("r_amount"), last_nonnull("draft_url").alias("r_draft_url"),
        F.lit(True).alias("__hit"))
    now_ts = F.lit(now).cast("timestamp")
    j = ledger.join(folded, "order_id", "full_outer")
    hit, known = F.coalesce(F.col("__hit"), F.lit(False)), F.col("created_at").isNotNull()
    cols = {}
    for c in LEDGER_COLUMNS:
        if c == "order_id":
            cols[c] = F.col(c)
        elif c in ("sha256", "filename", "merchant", "date", "currency", "status"):
            cols[c] = F.when(hit, F.col("r_" + c)).otherwise(F.col(c))
        elif c == "chosen_amount":
            cols[c] = F.when(hit, F.coalesce(F.col("r_amount"), F.col(c))).otherwise(F.col(c))
        elif c == "draft_url":
            cols[c] = F.when(hit, F.coalesce(F.col("r_draft_url"), F.col(c))).otherwise(F.col(c))
        elif c == "account_id":
            cols[c] = F.when(known, F.col(c)).otherwise(F.col("r_account_id"))
        elif c == "created_at":
            cols[c] = F.when(known, F.col(c)).otherwise(now_ts)
        elif c == "updated_at":
            cols[c] = F.when(hit, now_ts).otherwise(F.col(c))
        else:
            cols[c] = F.col(c)
    return j.select(*[v.alias(k) for k, v in cols.items()])


def status_aging(ledger: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Time receipts spent in each status, from the change log.

    Each status change of a known receipt lasts until that receipt's next
    status change, or until ``now``. Per status: receipts that passed
    through it, total and average days, and the estimated 90th percentile.
    The window is per receipt (a handful of changes each); the result is one
    aggregate per status.
    """
    status_changes = (changes.filter(F.col("kind").isin(*STATUS_KINDS))
                      .dropDuplicates(["seq"])
                      .join(ledger.select("order_id"), "order_id", "left_semi"))
    w = Window.partitionBy("order_id").orderBy("seq")
    spans = status_changes.select(
        "order_id", F.col("kind").alias("status"),
        ((F.unix_seconds(F.coalesce(F.lead("logged_at").over(w),
                                    F.lit(now).cast("timestamp")))
          - F.unix_seconds("logged_at")) / 86400.0).alias("days"))
    return (spans.groupBy("status")
            .agg(F.count_distinct("order_id").alias("receipts"),
                 F.sum("days").alias("total_days"), F.avg("days").alias("avg_days"),
                 F.percentile_approx("days", 0.9, 10_000).alias("p90_days")))
