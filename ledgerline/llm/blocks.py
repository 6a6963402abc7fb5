"""Blocks of documents that exchange questions and answers about hashed keys.

Some questions about a text depend on the whole corpus: does this word sequence
start earlier somewhere, how often does this word pair occur? One row per word
would shuffle many times the input. Instead documents are grouped into blocks
of a few megabytes by ranges of their id. A block sends each key it holds once,
as 8-byte hashes packed by their differences, to the bucket that owns that part of the hash space;
the bucket compares what all blocks sent and answers each block. So a key that
occurs millions of times costs at most one entry per block, and no task ever
holds more than one block or one bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def with_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, *more: Column) -> tuple[DataFrame, int]:
    """``docs`` as (doc_id, text, columns in ``more``, block) and the number of blocks.

    Blocks follow the ids: every id of a block is smaller than all ids of the
    next one. The bounds are quantiles of the ids, as for a range shuffle, but
    fixed up front so that every use of the blocks sees the same ones. Null ids
    fall into block 0.
    """
    from pyspark.ml.feature import Bucketizer

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *more)
    names = docs.columns
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    if n == 1:
        return docs.withColumn("block", F.lit(0)), 1
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], F.lit(20 * n))).first()[0]
    splits = [-np.inf, *sorted({float(c) for c in cuts or []}), np.inf]
    if len(splits) < 3:
        return docs.withColumn("block", F.lit(0)), 1
    keyed = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-1.7e308"))))
    cut = Bucketizer(splits=splits, inputCol="__id", outputCol="__block").transform(keyed)
    return cut.select(*names, F.col("__block").cast("int").alias("block")), len(splits) - 1


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted ``keys`` begins; the last entry is their number."""
    width = (1 << 64) // buckets + 1
    bounds = np.array([i * width for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]).astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as the first one and the differences, without the bytes that none of these needs.

    The differences are stored byte by byte, lowest first, so that mostly empty high bytes compress well.
    """
    steps = np.diff(keys)
    width = (int(steps.max(initial=0)).bit_length() + 7) // 8
    return keys[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_keys(data: bytes, n: int) -> np.ndarray:
    """The ``n`` keys that ``pack_keys`` packed."""
    keys = np.zeros(n, np.uint64)
    if n:
        keys[0] = np.frombuffer(data, np.uint64, 1)[0]
    if n > 1:
        planes = np.frombuffer(data, np.uint8, offset=8).reshape(-1, n - 1)
        keys[1:].view(np.uint8).reshape(-1, 8)[:, :len(planes)] = planes.T
    return np.cumsum(keys, dtype=np.uint64)
