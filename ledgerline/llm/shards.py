"""Cut a table of documents into contiguous shards of nearly equal size.

Documents stay in the order of their ids. Each range partition adds up its
bytes and rows; the few totals become offsets, so every document learns how
many bytes lie before it in the whole table without a single-task window. The
shard follows from where the document's middle lies between equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path

SHARDS = 40
ROW_BYTES = 16  # what a stored document takes besides its text


def balanced_shards(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot), one row per input row.

    Shards differ from an equal share of all bytes by less than their largest
    documents. ``slot`` counts a shard's documents from 0 in order of their ids.
    Null texts have no bytes; null ids come first; rows with equal ids follow
    each other. Only the id and the text are read, and no text is shuffled.
    """
    spark = docs.sparkSession
    work_dir(spark)
    order = ["doc_id", "text_crc32", "size"]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)) + row_bytes).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: two separately planned range shuffles could cut at different ids.
    rows = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()

    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                      for c in ("bytes", "rows")),
                            F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("bytes_here", F.sum("size").over(within)).withColumn("rows_here", F.count("*").over(within))
              .join(F.broadcast(offsets), "part")
              .withColumn("middle", F.col("bytes_before") + F.col("bytes_here") - F.col("size") / 2)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / F.col("total"))).cast("int"))
              .withColumn("rank", F.col("rows_before") + F.col("rows_here") - 1))
    begins = placed.groupBy("shard").agg(F.min("rank").alias("begin"))  # one row per shard
    return placed.join(F.broadcast(begins), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("begin")).cast("long").alias("slot"))


def balanced_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 40 contiguous shards of nearly equal bytes."""
    return balanced_shards(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
