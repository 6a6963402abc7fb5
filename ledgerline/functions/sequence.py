"""Row numbering without a single-task window.

``row_number().over(Window.orderBy(...))`` with no partition, or partitioned by
an account that holds a large share of the rows, runs in one task. The helper
below numbers rows with a range shuffle instead, so a hot key is spread over
many tasks:

1. range-partition on (group keys, order keys) and sort each partition;
2. tag each row with its partition id and its index within the partition;
3. count rows per (partition, group) - a table of at most
   partitions + groups rows - and turn the counts into offsets with a window
   over that small table;
4. join the offsets back (broadcast when the offsets table is proven small).

The order keys must make the order total (end with a unique column). The
tagged rows are checkpointed before they are counted and joined: the range
partitioner's bounds come from a sample, and two separately planned
exchanges could sample differently, so both branches must read one
materialized tagging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .broadcast import bounded_broadcast

_PID = "__seq_pid"
_IDX = "__seq_idx"


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str,
                within: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` within each ``within`` group (or overall)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*(F.col(c) for c in within), *(F.col(c) if isinstance(c, str) else c for c in order)]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    work_dir(spark)
    tagged = (ranged
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_IDX, F.monotonically_increasing_id()
                          - F.col(_PID).cast("long") * F.lit(1 << 33))
              .checkpoint())
    counts = tagged.groupBy(_PID, *within).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.min(_IDX).alias("__seq_first"))
    before = Window.partitionBy(*within).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, *within, "__seq_first",
        F.coalesce(F.sum("__seq_n").over(before), F.lit(0)).alias("__seq_off"))
    # Without groups the offsets table has one row per partition: always small.
    offsets = F.broadcast(offsets) if not within else bounded_broadcast(offsets)
    joined = tagged.join(offsets, [_PID, *within])
    return joined.withColumn(
        name, F.col("__seq_off") + F.col(_IDX) - F.col("__seq_first") + F.lit(1)
    ).drop(_PID, _IDX, "__seq_first", "__seq_off")
