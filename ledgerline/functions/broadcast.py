"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest side we are willing to ship to every executor by hint. Beyond it the
# join is left to the planner (sort-merge with adaptive skew splitting).
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 for each column, and the length of texts, binaries and nested values."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; in that case the plain DataFrame is
    returned and Spark plans a shuffled join.
    """
    rows, size = df.limit(max_rows + 1).select(_row_bytes(df).alias("size")).agg(F.count("*"), F.sum("size")).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df
