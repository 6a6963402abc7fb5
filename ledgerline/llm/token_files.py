"""Write a corpus as compressed token ids and read it back.

Documents are stored in order of their ids. Each row of the Parquet files is a
segment of some million token ids: the documents in it, a frequency table, and
blocks coded with that table. A segment lists where each block begins, its coder
states and a checksum, so readers can decode any block on its own and notice
damage. Parquet carries the segments, so the files can lie in any store that
Spark reaches, and a lost task is simply run again.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import table_path
from .entropy_coding import LANES, decoder, encode_block, frequency_table
from .text_arrays import small_parts, text_bytes
from .tokenize_texts import tokenizer_for

SEGMENT, BLOCK = 1 << 22, 1 << 20  # token ids; a segment ends with the document that fills it
_FORMAT = ("part int, start long, doc_ids array<long>, sizes array<long>, frequencies binary, "
           "block_sizes array<long>, block_words array<long>, checksums array<long>, states binary, words binary")


def _segment(part: int, start: int, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    table = frequency_table(ids)
    blocks = [ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)]
    coded = [encode_block(b, table) for b in blocks]
    return pa.RecordBatch.from_pylist([{
        "part": part, "start": start, "doc_ids": doc_ids, "sizes": sizes.tolist(),
        "frequencies": zlib.compress(table.tobytes(), 1), "block_sizes": [len(b) for b in blocks],
        "block_words": [len(w) for _, w in coded],
        "checksums": [zlib.crc32(w, zlib.crc32(s)) for s, w in coded],
        "states": b"".join(s.tobytes() for s, _ in coded), "words": b"".join(w.tobytes() for _, w in coded),
    }], schema=_ARROW)


_ARROW = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("frequencies", pa.binary()), ("block_sizes", pa.list_(pa.int64())),
                    ("block_words", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())),
                    ("states", pa.binary()), ("words", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` with the tokenizer file ``tokenizer`` and write them to ``path``.

    ``end_id`` follows each document. Null texts count as empty. Documents
    without an id come first; those that share one follow each other. Every
    worker must be able to open the tokenizer file. Other columns are not read.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))

    def encode(batches):
        encoder = tokenizer_for(tokenizer)
        start, part, held = 0, 0, []
        for rows in small_parts(batches, max_bytes=1 << 22):
            part = rows.column("part")[0].as_py()
            ids, counts = encoder.encode(*text_bytes(rows.column("text")))
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            held.append((rows.column("doc_id").to_pylist(), counts + 1, ids))
            if sum(len(h[2]) for h in held) >= SEGMENT:
                yield _segment(part, start, *_joined(held))
                start, held = start + sum(len(h[2]) for h in held), []
        encoder.forget()  # workers live on, and later tasks need the memory
        if held:
            yield _segment(part, start, *_joined(held))

    ordered.mapInArrow(encode, _FORMAT).write.parquet(path)


def _joined(held: list) -> tuple[list, np.ndarray, np.ndarray]:
    return sum((h[0] for h in held), []), np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, ids): each document's token ids and how many come before them in the files.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included. A
    block whose checksum does not match fails the read.
    """
    segments = spark.read.schema(_FORMAT).parquet(path)
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))

    def decode(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = decoder(np.frombuffer(zlib.decompress(row["frequencies"]), np.uint32))
                states = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
                words = np.frombuffer(row["words"], np.uint32)
                ids, at = [], 0
                for size, length, checksum, state in zip(row["block_sizes"], row["block_words"], row["checksums"], states):
                    part = words[at:at + length]
                    at += length
                    if zlib.crc32(part, zlib.crc32(state)) != checksum:
                        raise ValueError(f"damaged block in part {row['part']} after id {row['start']}")
                    ids.append(block(state, part, size))
                ids = np.concatenate(ids).astype("<u4")
                ends = np.cumsum(row["sizes"])
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                for i in range(0, len(ends), 2000):
                    some = slice(i, i + 2000)
                    n = len(ends[some])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, row["part"]), pa.int32()), pa.array(row["doc_ids"][some], pa.int64()),
                         pa.array(row["start"] + ends[some] - np.array(row["sizes"][some]), pa.int64()),
                         pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])[some]],
                        ["part", "doc_id", "start", "ids"])

    return (segments.mapInArrow(decode, "part int, doc_id long, start long, ids binary")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids"))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back, and describe each document's ids.

    Returns (doc_id, start, n_tokens, ids_crc32). The tokenizer file defaults to
    the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and describe what the files hold."""
    return encode_documents(spark.read.parquet(table_path(root, "documents")))
