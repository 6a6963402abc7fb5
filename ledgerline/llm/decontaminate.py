"""Find benchmark passages in training documents.

Winnowing: of the hashes of all short word runs in a window, the smallest is
kept as a fingerprint. Two texts that share a whole window share its
fingerprint, so every shared window shows up as an equal fingerprint, while
only a fraction of the runs is compared. Documents are joined with benchmark
items on fingerprints, and each pair found is extended to the exact windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..session import work_dir
from ..sources.tables import table_path
from .text_arrays import (ALPHANUMERIC, LOWER, covered, hash_runs, hash_words, mix, run_starts, small_parts,
                          split_words, text_bytes)

WINDOW = 10
RUN = 5
#: Fingerprints of documents are first looked up in a table of this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 22


def _hashed(texts: pa.Array):
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets, ALPHANUMERIC)
    return words, hash_words(words)


def window_fingerprints(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of ``RUN`` words in each window of ``window`` words, and the text of each window.

    Windows shorter than ``RUN`` have one run: themselves.
    """
    run = min(RUN, window)
    least = hash_runs(hashes, run)
    span, need = 1, window - run + 1
    while 2 * span <= need:
        least = np.minimum(least[:len(least) - span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    if span < need:
        step = need - span
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
    starts = run_starts(first, window)
    text = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - window + 1, 0))
    return mix(least[starts] ^ np.uint64(window)) if len(starts) else least[:0], text


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, n_hit, items), one row per document.

    A window is ``window`` consecutive words of a benchmark item; an item with
    fewer words is one window. ``n_hit`` counts the document's words inside any
    occurrence of a window, ``items`` lists the ids of the items that occur, as
    sorted distinct strings. Words are runs of letters and digits in lower case.
    Null or empty texts have no words and hit nothing, on either side. Rows that
    repeat a document id are judged one by one. Other columns are not read.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).where("text is not null").distinct()

    def item_prints(batches):
        for part in small_parts(batches):
            words, hashes = _hashed(part.column("text"))
            for size in np.unique(np.minimum(words.counts, window)):
                if size:
                    prints, of = window_fingerprints(hashes, words.first, int(size))
                    own = np.minimum(words.counts, window)[of] == size
                    yield pa.RecordBatch.from_arrays(
                        [part.column("item_id").take(pa.array(of[own])), part.column("text").take(pa.array(of[own])),
                         pa.array(np.full(own.sum(), size), pa.int32()), pa.array(prints[own].view(np.int64))],
                        ["item_id", "item_text", "size", "print"])

    known = items.mapInArrow(item_prints, "item_id string, item_text string, size int, print long").distinct().checkpoint()
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # at most ``window`` values
    slots = known.select(F.pmod("print", F.lit(FILTER_BITS)).alias("slot")).distinct().toPandas()["slot"]
    taken = np.zeros(FILTER_BITS, bool)
    taken[slots.to_numpy(np.int64)] = True
    bits = np.packbits(taken).tobytes()

    def doc_prints(batches):
        maybe = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for part in small_parts(batches):
            words, hashes = _hashed(part.column("text"))
            for size in sizes:
                prints, of = window_fingerprints(hashes, words.first, size)
                hit = maybe[prints & np.uint64(FILTER_BITS - 1)]
                prints, of = prints[hit], of[hit]
                new = np.ones(len(of), bool)
                new[1:] = (prints[1:] != prints[:-1]) | (of[1:] != of[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of[new])), pa.array(prints[new].view(np.int64))],
                    ["doc_id", "print"])

    found = (docs.mapInArrow(doc_prints, "doc_id long, print long").join(bounded_broadcast(known), "print")
             .groupBy("doc_id").agg(F.collect_set("item_id").alias("candidates")).checkpoint())
    texts = items.join(found.select(F.explode("candidates").alias("item_id")).distinct(), "item_id", "left_semi")
    found = (found.select("doc_id", F.explode("candidates").alias("item_id")).join(bounded_broadcast(texts), "item_id")
             .groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.collect_list(F.struct("item_id", F.col("text").alias("item_text"))).alias("candidates")).checkpoint())

    def extend(batches):
        for part in small_parts(batches):
            words, hashes = _hashed(part.column("text"))
            candidates = part.column("candidates")
            doc = np.repeat(np.arange(part.num_rows), np.diff(candidates.offsets.to_numpy()))
            flat = candidates.flatten()
            item_words, item_hashes = _hashed(flat.field("item_text"))
            lengths = np.minimum(item_words.counts, window)
            hit, occurs = np.zeros(len(hashes), bool), np.zeros(len(flat), bool)
            for size in np.unique(lengths[lengths > 0]):
                size = int(size)
                own = run_starts(item_words.first, size)
                of = np.repeat(np.arange(len(flat)), np.maximum(item_words.counts - size + 1, 0))
                own, of = own[lengths[of] == size], of[lengths[of] == size]
                here = np.flatnonzero(np.isin(np.arange(part.num_rows), doc[of]))
                starts = run_starts(words.first, size)
                text = np.repeat(np.arange(part.num_rows), np.maximum(words.counts - size + 1, 0))
                some = np.isin(text, here)
                starts, text = starts[some], text[some]
                salt = np.uint64(0x9E3779B97F4A7C15)
                in_doc = mix(hash_runs(hashes, size)[starts] + text.astype(np.uint64) * salt) if len(starts) else hashes[:0]
                in_item = mix(hash_runs(item_hashes, size)[own] + doc[of].astype(np.uint64) * salt)
                hit |= covered(starts[np.isin(in_doc, in_item)], size, len(hashes))
                occurs[of[np.isin(in_item, in_doc)]] = True
            n_hit = np.bincount(np.repeat(np.arange(part.num_rows), words.counts)[hit], minlength=part.num_rows)
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc[occurs], minlength=part.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.field("item_id").filter(pa.array(occurs)))],
                ["doc_id", "n_words", "n_hit", "items"])

    return (docs.join(bounded_broadcast(found), F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "text", F.coalesce("candidates", F.array()).alias("candidates"))
            .mapInArrow(extend, "doc_id long, n_words long, n_hit long, items array<string>")
            .withColumn("items", F.array_sort(F.array_distinct("items"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without any benchmark window, with the columns they came with."""
    gone = mark_contamination(docs, benchmark, id_col=id_col, **options).where("n_hit > 0")
    gone = gone.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("long") == F.col("__gone"), "left_anti")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    marked = mark_contamination(spark.read.parquet(table_path(root, "documents")),
                                spark.read.parquet(table_path(root, "benchmark")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
