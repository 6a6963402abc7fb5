"""Rank documents for queries by the words they share.

The index is a table of segments. A segment holds some thousand documents in the
order of their length, and for each term the documents with its number of
occurrences. How much a length damps a score depends on the whole corpus, so it is
worked out when searching: documents of nearly one length share a normaliser and
form a stratum. Within it, what a term adds depends only on how often it occurs,
so it is computed once per number of occurrences. The highest such values bound the
scores of a stratum for a query; strata are visited from the highest bound down
until none can reach the best documents found so far. Nothing is approximated.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import table_path
from .text_arrays import ALPHANUMERIC, LOWER, hash_words, small_parts, split_words, text_bytes

TOP = 10
DAMPING = 75  # percent of the normaliser that follows a document's length
QUERY_BYTES = 4 << 20  # text of the queries that are answered in one pass over the index
_SEGMENT = ("documents long, words long, ids binary, lengths binary, terms binary, ends binary, "
            "places binary, occurrences binary")
_NO_ID = np.iinfo(np.int64).min


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets, ALPHANUMERIC)
    return hash_words(words), words.first


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index all texts of ``docs`` in one pass and write the segments to ``path``.

    Null and empty texts have no words and are never found. Rows that repeat an id
    are documents of their own. Other columns are not read.
    """
    def segments(batches):
        for part in small_parts(batches):
            hashes, first = _terms(part.column("text"))
            lengths = np.diff(first)
            order = np.argsort(lengths, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            terms, which = np.unique(hashes, return_inverse=True)
            postings, occurrences = np.unique(which * len(order) + np.repeat(place, lengths), return_counts=True)
            ends = np.cumsum(np.bincount(postings // len(order), minlength=len(terms)))
            ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
            yield pa.RecordBatch.from_pylist([{
                "documents": int((lengths > 0).sum()), "words": len(hashes), "ids": ids[order].tobytes(),
                "lengths": lengths[order].astype(np.int64).tobytes(), "terms": terms.tobytes(),
                "ends": ends.astype(np.int64).tobytes(), "places": (postings % len(order)).astype(np.uint32).tobytes(),
                "occurrences": occurrences.astype(np.uint32).tobytes()}], schema=_ARROW)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs.mapInArrow(segments, _SEGMENT).write.parquet(path)


_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in _SEGMENT.split(", ")])


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers; halves of the digits fit into the floats that bincount adds."""
    high, low = np.bincount(at, values >> 24, n), np.bincount(at, values & 0xFFFFFF, n)
    return (high.astype(np.int64) << 24) + low.astype(np.int64)


class Queries:
    """Some queries with the weights of their terms, and the best documents of each so far."""

    def __init__(self, ids: list, hashes: np.ndarray, first: np.ndarray, top: int):
        self.ids, self.top = ids, top
        self.terms = np.unique(hashes)
        self.weights = np.zeros(len(self.terms), np.int64)
        self.parts = []
        for begin, end in zip(first[:-1], first[1:]):
            term, times = np.unique(hashes[begin:end], return_counts=True)
            self.parts.append((np.searchsorted(self.terms, term), times))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def weigh(self, documents: int, frequencies: np.ndarray) -> None:
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequencies], np.int64)

    def visit(self, segment: dict, documents: int, words: int) -> None:
        """Take the best documents of a segment into account."""
        ids, lengths, ends = (np.frombuffer(segment[c], np.int64) for c in ("ids", "lengths", "ends"))
        here, place = _matches(np.frombuffer(segment["terms"], np.uint64), self.terms)
        starts = np.where(place > 0, ends[place - 1], 0)
        postings = _ranges(starts, ends[place] - starts)
        if not len(postings):
            return
        of = np.repeat(here, ends[place] - starts)
        docs = np.frombuffer(segment["places"], np.uint32)[postings].astype(np.int64)
        occurrences = np.frombuffer(segment["occurrences"], np.uint32)[postings].astype(np.int64)

        # Strata: equal normalisers lie side by side, as documents are in order of their length.
        distinct, which = np.unique(lengths, return_inverse=True)
        damped = np.array([100 - DAMPING + DAMPING * int(n) * documents // words for n in distinct], np.int64)
        normalisers, stratum = np.unique(damped, return_inverse=True)
        stratum = stratum[which][docs]
        kinds, kind = np.unique(stratum << 32 | occurrences, return_inverse=True)
        times = kinds & 0xFFFFFFFF
        impacts = (1_000_000_000 * times // (1000 * times + 8 * normalisers[kinds >> 32]))[kind] * self.weights[of]

        # Groups: the postings of one term in one stratum.
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (stratum[1:] != stratum[:-1])
        group = np.flatnonzero(new)
        sizes, bounds, strata = np.diff(np.append(group, len(of))), np.maximum.reduceat(impacts, group), stratum[group]
        edges = np.searchsorted(of[group], np.arange(len(self.terms) + 1))
        for i, (terms, times) in enumerate(self.parts):
            mine = _ranges(edges[terms], edges[terms + 1] - edges[terms])
            if len(mine):
                times = np.repeat(times, edges[terms + 1] - edges[terms])
                self._search(i, mine, times, (group, sizes, bounds, strata), len(normalisers), docs, impacts, ids)

    def _search(self, i, mine, times, groups, n_strata, docs, impacts, ids) -> None:
        group, sizes, bounds, strata = (g[mine] for g in groups)
        bound = _sums(strata, bounds * times, n_strata)
        order = np.argsort(-bound, kind="stable")
        seen, some = 0, 16
        while seen < n_strata:
            found, scores = self.best[i]
            least = max(1, int(scores[-1]) if len(scores) == self.top else 1)
            chosen = order[seen:seen + some]
            chosen = chosen[bound[chosen] >= least]
            if not len(chosen):
                return
            visited = np.zeros(n_strata, bool)
            visited[chosen] = True
            now = visited[strata]
            at = _ranges(group[now], sizes[now])
            total = _sums(docs[at], impacts[at] * np.repeat(times[now], sizes[now]), len(ids))
            hits = np.flatnonzero(total >= least)
            found, scores = np.concatenate([found, ids[hits]]), np.concatenate([scores, total[hits]])
            rank = np.lexsort((found, -scores))[:self.top]
            self.best[i] = found[rank], scores[rank]
            seen, some = seen + some, 2 * some


def _matches(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` hashes are among the sorted ``terms``, and where."""
    place = np.minimum(np.searchsorted(terms, wanted), max(len(terms) - 1, 0))
    here = np.flatnonzero(terms[place] == wanted) if len(terms) else np.zeros(0, np.int64)
    return here, place[here]


def search_index(spark: SparkSession, path: str, queries: DataFrame, top: int = TOP, id_col: str = "item_id",
                 text_col: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``top`` documents of each query, best first.

    Only documents that score above 0 are returned; of equal scores the smaller id
    comes first, one without an id before all. Repeated rows of a query count once;
    different texts under one id are one query. A query without known words has no
    rows. Queries are answered in groups of about ``query_bytes`` of text, each in
    one pass over the index at ``path``.
    """
    index, kind = spark.read.schema(_SEGMENT).parquet(path), queries.schema[id_col].dataType
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    queries = (queries.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text"))
               .where("text is not null").distinct().groupBy("item_id")
               .agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text")))
    groups = int((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes) + 1
    found = [_answers(index, documents or 0, words or 0, top, queries.where(F.pmod(F.hash("item_id"), F.lit(groups)) == g))
             for g in range(groups)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item_id").cast(kind).alias("item_id"), "rank",
                    F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id")).alias("doc_id"), "score"))


def _answers(index: DataFrame, documents: int, words: int, top: int, queries: DataFrame) -> DataFrame:
    """The best documents that each task finds for one group of queries."""
    rows = queries.orderBy("item_id").toPandas()  # about QUERY_BYTES of text
    asked = Queries(rows["item_id"].tolist(), *_terms(pa.array(rows["text"], pa.string())), top)

    def count(batches):
        total = np.zeros(len(asked.terms), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column("terms"), batch.column("ends")):
                here, place = _matches(np.frombuffer(terms.as_buffer(), np.uint64), asked.terms)
                total[here] += np.diff(np.frombuffer(ends.as_buffer(), np.int64), prepend=0)[place]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["term", "documents"])

    counted = (index.select("terms", "ends").mapInArrow(count, "term long, documents long")
               .groupBy("term").agg(F.sum("documents").alias("documents")).toPandas())  # one row per term of the queries
    frequencies = np.zeros(len(asked.terms), np.int64)
    frequencies[counted["term"].to_numpy(np.int64)] = counted["documents"].to_numpy(np.int64)
    asked.weigh(documents, frequencies)

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                asked.visit({c: batch.column(c)[i].as_buffer() for c in batch.schema.names}, documents, words)
        for item, (ids, scores) in zip(asked.ids, asked.best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.string()), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    columns = ["ids", "lengths", "terms", "ends", "places", "occurrences"]
    return index.select(*columns).mapInArrow(search, "item_id string, doc_id long, score long")


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Index all documents and find the ten best for each benchmark item."""
    path = scratch_dir(spark, "search-index")
    write_index(spark.read.parquet(table_path(root, "documents")), path)
    return search_index(spark, path, spark.read.parquet(table_path(root, "benchmark")))
