"""Find near-duplicate documents and keep one of each group.

Documents are compared by their sets of word shingles. A SetSketch summarises a
set in registers that hold the exponent of the smallest of many random values,
so equal registers are as likely as shared shingles. The steps:

1. documents with equal sets collapse into one node;
2. bands of registers put similar nodes into common buckets;
3. within a bucket, members are compared with a few pivots instead of with each
   other; a pivot is then taken out, and a bucket is done once all its members
   belong to one component. A pair's similarity is first estimated from both
   sketches by maximum likelihood, then confirmed on the full sets;
4. once such a round no longer halves what is open, the members left in each
   bucket are compared with each other on their full sets. Tasks do this block
   against block and return only which components belong together, so no pair
   becomes a row and none that could still join two components is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..functions.components import connected_components
from ..session import scratch_dir, work_dir
from ..sources.tables import table_path
from .text_arrays import LOWER, hash_runs, hash_words, mix, run_starts, small_parts, split_words, text_bytes

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MAX_BROADCAST_BYTES = 32 << 20
BLOCK_ROWS, BLOCK_BYTES = 1024, 16 << 20
BASE, RATE = 1.001, 20.0  # registers are floor(1 - log_BASE(x / RATE)) of exponential minima x
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, in one array, and where each text's set begins."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    hashes = hash_words(words)
    counts = words.counts
    of, found = [], []
    for n in range(1, size + 1):  # a text of fewer words has one shingle: all of them
        starts = run_starts(words.first, n)
        text = np.repeat(np.arange(len(counts)), np.maximum(counts - n + 1, 0))
        if n < size:
            short = counts[text] == n
            starts, text = starts[short], text[short]
        if len(starts):
            of.append(text)
            found.append(hash_runs(hashes, n)[starts])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    of, found = np.concatenate(of), np.concatenate(found)
    order = np.argsort(found)
    order = order[np.argsort(of[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    of, found = of[order], found[order]
    new = np.ones(len(of), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(len(counts) + 1))


def set_sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty set; one row per set."""
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    full = np.flatnonzero(np.diff(first))
    ends = first[full + 1]
    i = 0
    while i < len(full):
        low = first[full[i]]
        j = max(i + 1, int(np.searchsorted(ends, low + 16384, "right")))
        part, at = shingles[low:ends[j - 1]], first[full[i:j]] - low
        least = np.empty((REGISTERS, j - i), np.uint64)
        for r, factor in enumerate(_FACTORS):
            least[r] = np.minimum.reduceat(part * factor, at)
        x = -np.log1p(-np.minimum(least.T / 2.0**64, 1 - 2.0**-53)) + 2.0**-60
        out[full[i:j]] = np.clip(np.floor(1 - np.log(x / RATE) / np.log(BASE)), 0, 65535)
        i = j
    return out


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of set pairs, given their registers and sizes.

    The likelihood depends on how many registers are larger, smaller and equal;
    its logarithm is concave in the similarity, so bisection finds the maximum.
    """
    up, down = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - up - down
    u = size_a / (size_a + size_b)
    v = 1 - u
    scale = (BASE - 1) / BASE

    def slope(j: np.ndarray) -> np.ndarray:
        pa_, pb_ = (-np.log1p(-scale * np.maximum(x, 1e-12)) / np.log(BASE) for x in (u - v * j, v - u * j))
        da, db = (-w * scale / (1 - scale * np.maximum(x, 1e-12)) / np.log(BASE)
                  for w, x in ((v, u - v * j), (u, v - u * j)))
        return up * da / pa_ + down * db / pb_ - same * (da + db) / np.maximum(1 - pa_ - pb_, 1e-12)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        middle = (low + high) / 2
        rising = slope(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    def profile(batches):
        for part in small_parts(batches):
            shingles, first = shingle_sets(part.column("text"), size)
            n = np.diff(first)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)))]) for salt in (1, 2)]
            sketches = set_sketches(shingles, first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()),
                 *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                 pa.array([x.tobytes() for x in sketches], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return docs.mapInArrow(profile, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the components that ``groups`` has merged replaced."""
    return rows.join(groups, "component", "left").withColumn("component", F.coalesce("larger", "component")).drop("larger")


def _live(table: DataFrame, entries: DataFrame, row_bytes: Column) -> DataFrame:
    """The rows of nodes that are still compared; broadcast if they take little memory."""
    rows = table.join(entries.select("node").distinct(), "node", "left_semi")
    return F.broadcast(rows) if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES else rows


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (src, dst) of the pairs (a, b) of nodes whose sets share ``percent`` % of their union."""
    def estimate(batches):
        least = percent / 100 - 4 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("sketch_a", "sketch_b"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                good = likely_similarity(a, b, n_a, n_b) >= least
                yield batch.select(["a", "b", "src", "dst", "n_a", "n_b"]).filter(pa.array(good))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = (pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
             .select("a", "b", "src", "dst", "n_a", "n_b", "sketch_a", "sketch_b")
             .mapInArrow(estimate, "a long, b long, src long, dst long, n_a long, n_b long"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("src", "dst")


def _shared_counts(of: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``; ``of`` names each shingle's set."""
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    of, column = of[common][order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    rows, columns = int(max(left[-1], right[-1])) + 1, int((count > 1).sum())
    width = min(columns, max(64, (1 << 22) // rows))
    for low in range(0, columns, max(width, 1)):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((rows, width), np.float32)
        has[of[part], column[part] - low] = 1
        shared += has[left] @ has[right].T
    return shared.astype(np.int64)


def _forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked item and the smallest item it is connected with, if that is another one."""
    items, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[:len(src)], ends[len(src):]
    label = np.arange(len(items))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            moved = label != np.arange(len(items))
            return items[moved], items[label[moved]]
        label = lower


def _linked_in_blocks(entries: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (src, dst) that some pair of nodes in one band links, after comparing all such pairs."""
    def compare(table: pa.Table) -> pa.Table:
        component, n, block, low, high = (table.column(c).to_numpy() for c in (
            "component", "n_shingles", "block", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        src = dst = np.zeros(0, np.int64)
        if len(left) and len(right):
            shingles = pc.list_flatten(table.column("shingles")).to_numpy()
            shared = _shared_counts(np.repeat(np.arange(len(n)), n), shingles, left, right)
            a, b = np.nonzero(100 * shared >= percent * (n[left][:, None] + n[right] - shared))
            src, dst = _forest(component[left[a]], component[right[b]])
        return pa.table({"src": src, "dst": dst})

    entries = entries.select("band", "node", "component").join(nodes.select("node", "n_shingles"), "node")
    blocks = entries.groupBy("band").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(8 * F.sum("n_shingles") / BLOCK_BYTES)).cast("int").alias("blocks"))
    return (entries.join(blocks, "band")
            .withColumn("block", F.expr("cast(pmod(xxhash64(node, 'block'), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("band", "node", "component", "n_shingles", "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .join(sets, "node").groupBy("band", "low", "high").applyInArrow(compare, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per input row.

    Two documents are linked if their shingle sets share at least ``percent`` %
    of their union; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it. Texts without words have no
    shingles, no links and are kept. Rows that share an id share its component. Rows without
    an id take part in no group: their component is null and they are kept. Other
    columns are not read.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    path = scratch_dir(spark, "set-profiles")
    _profiles(docs, shingle_words).write.parquet(path)
    profiles = spark.read.parquet(path)

    keys = ["set_a", "set_b", "n_shingles"]
    nodes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*keys)
             .agg(F.min("doc_id").alias("node"), F.min("sketch").alias("sketch")))
    nodes = nodes.withColumn("band", F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(sketch, i * {2 * ROWS} + 1, {2 * ROWS})))"))
    entries = nodes.select("node", F.col("node").alias("component"), F.explode("band").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    entries = entries.join(shared, "band").checkpoint()
    # The original of many copies shares more buckets with them than they do with each other.
    central = entries.groupBy("node").agg(F.sum("members").alias("met"))
    entries = entries.drop("members").join(central, "node").checkpoint()

    wanted = bounded_broadcast(entries.select("node").distinct(), 1_000_000)

    def sets_of(batches):
        for part in small_parts(batches):
            shingles, first = shingle_sets(part.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))],
                ["node", "shingles"])

    path = scratch_dir(spark, "shingle-sets")
    (docs.withColumnRenamed("doc_id", "node").join(wanted, "node", "left_semi")
     .mapInArrow(sets_of, "node long, shingles array<long>").write.parquet(path))
    sets = spark.read.parquet(path)
    nodes = nodes.join(wanted, "node", "left_semi").select("node", "n_shingles", "sketch").checkpoint()

    merged = []  # per round: component, and the smaller one it became part of
    pivots, before, still_open = 1, 0, entries.count()
    while still_open:
        if before and 2 * still_open > before:
            merged.append(connected_components(_linked_in_blocks(entries, nodes, sets, percent))
                          .toDF("component", "larger").checkpoint())
            break
        slot = F.pmod(F.xxhash64("node", F.lit(pivots)), F.lit(pivots))
        chosen = (entries.groupBy("band", slot.alias("slot"))
                  .agg(F.max(F.struct("met", "node", "component")).alias("pivot"))
                  .select("band", "pivot.node", "pivot.component").toDF("band", "pivot", "pivot_component"))
        low, high = (f(F.struct("node", "component"), F.struct(
            F.col("pivot").alias("node"), F.col("pivot_component").alias("component"))) for f in (F.least, F.greatest))
        pairs = (entries.join(chosen, "band").where("component != pivot_component")
                 .select(low.alias("low"), high.alias("high"))
                 .selectExpr("low.node as a", "high.node as b", "low.component as src", "high.component as dst").distinct())
        groups = connected_components(_confirmed(
            pairs, _live(nodes, entries, F.lit(2 * REGISTERS + 32)),
            _live(sets, entries, 8 * F.size("shingles") + 32), percent)).toDF("component", "larger").checkpoint()
        merged.append(groups)
        entries = _joined(entries.join(chosen.select("band", F.col("pivot").alias("node")), ["band", "node"], "left_anti"), groups)
        open_bands = (entries.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                      .where("low < high").select("band"))
        entries = entries.join(open_bands, "band").checkpoint()
        before, still_open = still_open, entries.count()
        pivots *= 8

    members = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*keys)
               .agg(F.min("doc_id").alias("component")))
    for groups in merged:
        members = _joined(members, groups)
    members = members.withColumnRenamed("component", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (profiles.select("doc_id", *keys).join(members, keys, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group, with the columns it came with; rows that share an id share their fate."""
    gone = near_duplicate_groups(docs, id_col=id_col, **options).where("not kept")
    gone = gone.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("long") == F.col("__gone"), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), 3, 85)
