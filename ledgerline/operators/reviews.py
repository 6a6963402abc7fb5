"""What tuning and staffing of the review need: other policies, and how long answers take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..functions.sequence import number_rows
from ..functions.text import TOTAL
from .verify import FALLBACK_TYPE, raw_amount

_RULE = ["exact_max", "limit_min", "over_limit_action"]


# ----------------------------------------------------------------- other policies

def _rules(policy: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rule of every candidate for every known receipt type, beside the present one (``now``)."""
    rule = F.struct(*_RULE).alias("rule")
    present = policy.dropDuplicates(["receipt_type"]).select("receipt_type", rule)
    changed = candidates.dropDuplicates(["candidate", "receipt_type"]).select("candidate", "receipt_type", rule)
    by_type = F.map_from_entries(F.collect_list(F.struct("receipt_type", "rule")))  # policies are small
    now = F.coalesce(present.agg(by_type).scalar(), F.create_map().cast(
        "map<string,struct<exact_max:decimal(18,2),limit_min:decimal(18,2),over_limit_action:string>>"))
    types = present.select("receipt_type").union(changed.select("receipt_type")).agg(F.collect_set("receipt_type")).scalar()

    def pick(*maps: str) -> Column:
        return F.coalesce(*(F.try_element_at(F.col(m), key) for key in (F.col("receipt_type"), F.lit(FALLBACK_TYPE)) for m in maps))
    return (changed.groupBy("candidate").agg(by_type.alias("own")).withColumn("all", now)
            .select("candidate", "own", "all", F.explode(F.array_union(types, F.array(F.lit(FALLBACK_TYPE)))).alias("receipt_type"))
            .select("candidate", "receipt_type", pick("own", "all").alias("rule"), pick("all").alias("now")))


def _outcome(x: Column, rule: Column) -> Column:
    over = F.coalesce(x >= rule["limit_min"], F.lit(False))
    capped = F.when(over, rule["over_limit_action"] == "cap").otherwise(F.coalesce(x > rule["exact_max"], F.lit(False)))
    return F.when(x.isNull(), "skipped").when(capped, "capped").when(over, "held").otherwise("exact")


def policy_outcomes(ledger: DataFrame, policy: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate policy and outcome: receipts, their total, and how many the present policy decides differently.

    A candidate replaces or adds the types it lists. The limits of all policies cut
    the amounts into ranges in which every policy treats all receipts alike, so
    receipts are counted once per type and range, and policies are applied to those
    few counts. Their number does not multiply the receipts.
    """
    limits = policy.select(*_RULE).union(candidates.select(*_RULE)).select(F.explode(F.array("exact_max", "limit_min")).alias("l"))
    types = policy.select("receipt_type").union(candidates.select("receipt_type"))
    parsed = ledger.where("status = 'parsed'").select(
        F.when(F.array_contains(types.agg(F.collect_set("receipt_type")).scalar(), F.col("receipt_type")), F.col("receipt_type"))
        .otherwise(FALLBACK_TYPE).alias("receipt_type"),
        raw_amount().alias("x"), limits.agg(F.collect_set("l")).scalar().alias("limits"))
    ranges = parsed.groupBy("receipt_type", F.size(F.filter("limits", lambda b: b < F.col("x"))).alias("below"),
                            F.size(F.filter("limits", lambda b: b <= F.col("x"))).alias("reached"), F.col("x").isNull()).agg(
        F.count("*").alias("n"), F.sum("x").alias("sum"), F.min("x").alias("x"))
    judged = ranges.join(F.broadcast(_rules(policy, candidates)), "receipt_type").select(
        "candidate", "rule", "now", "n", "sum", _outcome(F.col("x"), F.col("rule")).alias("outcome"),
        _outcome(F.col("x"), F.col("now")).alias("before"))
    capped = F.col("outcome") == "capped"
    other = (F.col("outcome") != F.col("before")) | (capped & (F.col("rule.exact_max") != F.col("now.exact_max")))
    return judged.groupBy("candidate", "outcome").agg(
        F.sum("n").alias("receipts"),
        F.sum(F.when(capped, F.col("n") * F.col("rule.exact_max")).otherwise(F.col("sum"))).cast(TOTAL).alias("total"),
        F.sum(F.when(other, F.col("n")).otherwise(0)).alias("changed"))


# ----------------------------------------------------------------- time to an answer

def first_at_or_after(starts: DataFrame, events: DataFrame, key: str, start: str, at: str, spread: int = 16) -> DataFrame:
    """Add the earliest ``at`` of ``events`` with the same key that is not before ``start``; null if there is none.

    ``starts`` has one row per key. The events of each key are spread over
    ``spread`` groups, which are reduced on their own, so that one key with very
    many events does not fall to one task.
    """
    groups = starts.select(key, start, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("group"))
    found = (events.select(key, at, F.pmod(F.xxhash64(at), F.lit(spread)).cast("int").alias("group")).join(groups, [key, "group"])
             .where(F.col(at) >= F.col(start)).groupBy(key, "group").agg(F.min(at).alias(at)).groupBy(key).agg(F.min(at).alias(at)))
    return starts.join(found, key, "left")


def reviewer_turnaround(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per account and reason: flagged receipts, those answered, and the mean and 90th percentile of the hours to it.

    A receipt's clock starts when it is first flagged; answers from before do not
    count. The percentile is the shortest actual time that nine tenths of the
    answered receipts do not exceed.
    """
    starts = flags.groupBy("order_id").agg(F.min(F.struct("flagged_at", "account_id", "reason")).alias("f")).select(
        "order_id", "f.*", F.when(F.startswith("f.reason", F.lit("mismatch")), "mismatch").otherwise(
            F.regexp_replace("f.reason", r" \+ date missing$", "")).alias("category"))
    answered = first_at_or_after(starts, decisions, "order_id", "flagged_at", "decided_at").withColumn(
        "micros", F.unix_micros("decided_at") - F.unix_micros("flagged_at"))
    group = ["account_id", "category"]
    # Unanswered receipts come last, so ranks count the answered ones.
    ranked = number_rows(answered.select("order_id", *group, "micros"), [F.col("micros").asc_nulls_last(), "order_id"], "rank", group)
    totals = ranked.groupBy(*group).agg(F.count("*").alias("flagged"), F.count("micros").alias("answered"),
                                        (F.avg("micros") / 3.6e9).alias("avg_hours"))
    return (ranked.join(bounded_broadcast(totals), group)
            .groupBy(*group, "flagged", "answered", "avg_hours")
            .agg((F.min(F.when(10 * F.col("rank") >= 9 * F.col("answered"), F.col("micros"))) / 3.6e9).alias("p90_hours"))
            .select(*group, "flagged", "answered", "avg_hours", "p90_hours"))
