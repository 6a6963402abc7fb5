"""Receipt identity groups: rows that are the same purchase under different ids.

Two ledger rows are linked when they share a file hash, or an account and a
non-empty file name. Every row is linked to the smallest id that has the same
key, so a key with many rows costs one link per row and rows without a shared
key are set aside at once. Groups are the connected components of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.text import TOTAL, blank_to_null


def _keys(ledger: DataFrame) -> DataFrame:
    by_hash = F.when(F.col("sha256").isNotNull(), F.concat(F.lit("h:"), F.col("sha256")))
    by_name = F.when(blank_to_null("filename").isNotNull(),
                     F.concat(F.lit("n:"), F.col("account_id").cast("string"), F.lit("/"),
                              F.col("filename")))
    return (ledger.select("order_id", F.explode(F.array_compact(F.array(by_hash, by_name)))
                          .alias("key")))


def link_identities(ledger: DataFrame) -> DataFrame:
    """(order_id, group_id, group_size): group_id is the smallest order id of the component."""
    keys = _keys(ledger)
    shared = (keys.groupBy("key").agg(F.min("order_id").alias("first"), F.max("order_id").alias("last"))
              .where("first < last").select("key", "first"))
    groups = connected_components(keys.join(shared, "key").select("order_id", "first")).toDF("order_id", "label")
    linked = ledger.select("order_id").join(groups, "order_id", "left").select(
        "order_id", F.coalesce("label", "order_id").alias("group_id"))
    sizes = linked.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return linked.join(sizes, "group_id").select("order_id", "group_id", "group_size")


def double_claims(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Identity groups with two or more drafted receipts and the amount claimed beyond one."""
    drafted = ledger.filter(F.col("status") == "drafted").join(
        groups.select("order_id", "group_id"), "order_id")
    return (drafted.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("drafted"),
                 F.array_sort(F.collect_list("order_id")).alias("order_ids"),
                 F.sum("chosen_amount").cast(TOTAL).alias("claimed"),
                 F.max("chosen_amount").alias("__max"))
            .filter(F.col("drafted") >= 2)
            .select("group_id", "drafted", "order_ids", "claimed",
                    (F.col("claimed") - F.col("__max")).cast(TOTAL).alias("excess")))
