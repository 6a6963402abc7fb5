"""Remove passages that already occurred earlier in the corpus.

A window is ``min_words`` consecutive words of one document. Every word covered
by a window whose words also start earlier - in a document with a smaller id,
or further up in the same one - is removed; the first occurrence stays. All
windows are judged on the input, so the result does not depend on the order in
which documents are processed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .blocks import BLOCK_BYTES, bucket_edges, pack_keys, unpack_keys, with_blocks
from .text_arrays import covered, hash_runs, hash_words, join_kept, run_starts, split_words, text_bytes

MIN_WORDS = 20


def _windows(docs: pa.Table, n: int):
    """Words of a block, its window starts in hash order, and which hash each belongs to."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if docs.num_rows > 1 else docs
    words = split_words(*text_bytes(docs.column("text")))
    starts = run_starts(words.first, n)
    hashes = hash_runs(hash_words(words), n)[starts] if len(starts) else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return docs, words, starts[order], hashes, new


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text): the kept words joined by one space.

    One row comes back per input row; other columns are not read. Null and empty
    texts have no words and come back empty. Rows that repeat an id are ordered
    by their text. Rows without an id count as the earliest.
    """
    blocks, n = with_blocks(docs, id_col, text_col, block_bytes)

    def ask(table: pa.Table) -> pa.Table:
        _, _, _, hashes, new = _windows(table, min_words)
        keys = hashes[new]
        edges = bucket_edges(keys, n)
        full = np.flatnonzero(np.diff(edges))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table.column("block")[0].as_py()), pa.int32()),
            "n": pa.array(np.diff(edges)[full], pa.int32()),
            "keys": pa.array([pack_keys(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """For each block: which of its keys an earlier block has too."""
        table = table.sort_by("block")
        sent = [unpack_keys(k.as_py(), n.as_py()) for k, n in zip(table.column("keys"), table.column("n"))]
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(len(keys), bool)
        seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        ends = np.cumsum([len(k) for k in sent])
        flags = [seen[e - len(k):e] for e, k in zip(ends, sent)]
        hit = np.array([f.any() for f in flags])
        return pa.table({
            "block": table.column("block").filter(pa.array(hit)),
            "bucket": table.column("bucket").filter(pa.array(hit)),
            "seen": pa.array([np.packbits(f).tobytes() for f, h in zip(flags, hit) if h], pa.binary())})

    def cut(docs_table: pa.Table, answers: pa.Table) -> pa.Table:
        docs_table, words, starts, hashes, new = _windows(docs_table, min_words)
        edges = bucket_edges(hashes[new], n)
        seen = np.zeros(int(edges[-1]), bool)
        for b, bits in zip(answers.column("bucket").to_pylist(), answers.column("seen").to_pylist()):
            size = int(edges[b + 1] - edges[b])
            seen[edges[b]:edges[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        repeated = ~new
        if len(new):
            repeated |= seen[np.cumsum(new) - 1]
        gone = covered(starts[repeated], min_words, len(words.starts))
        texts = len(words.first) - 1
        of = np.repeat(np.arange(texts), words.counts)
        return pa.table({
            "doc_id": docs_table.column("doc_id").combine_chunks(),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.bincount(of[gone], minlength=texts), pa.int64()),
            "text": join_kept(words, ~gone).cast(pa.string())})

    answers = (blocks.groupBy("block").applyInArrow(ask, "bucket int, block int, n int, keys binary")
               .groupBy("bucket").applyInArrow(answer, "block int, bucket int, seen binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(table_path(root, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
