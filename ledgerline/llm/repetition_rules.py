"""Judge texts by their repetition and a few simple measures.

A suffix array orders the positions of a text by the words that follow them, so
the longest sequence that begins at a position and occurs again is the one it
shares with a neighbour in that order. The intervals of equal common prefixes are
the maximal repeated passages; the union of their spans is what a text repeats.
Texts that repeat too much of themselves, or one passage that is too long, fail.
Only positions whose next few words occur again can start a passage, so the order
is worked out for those alone, for a batch of texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .text_arrays import SPACED, Words, covered, hash_runs, hash_words, mix, run_starts, small_parts, split_words, text_bytes

WINDOW = 5  # words of a window that must not repeat often
PASSAGE = 10  # words that a repeated passage has at least
MAX_COVERED = 0.1  # share of the words in repeated passages
MAX_LONGEST = 50  # words of the longest repeated passage
_BYTES = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_LINE = _BYTES != 10
_BEGINS = (_BYTES & 0xC0) != 0x80  # first bytes of characters
_SALT, _FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "n_longest"]


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Positions of ``tokens`` in the order of the sequences that begin there (a suffix array).

    Each round doubles the length by which positions are told apart and sorts only those still tied.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    slots, keys, rank, span = np.arange(n), tokens[order], np.empty(n, np.int64), 0
    while len(slots):
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new[:-1], slots, 0))
        slots = slots[~(new[:-1] & new[1:])]
        span = max(1, 2 * span)
        at = order[slots]
        after = np.where(at + span < n, rank[np.minimum(at + span, n - 1)], -1)
        keys = rank[at] * (n + 1) + after
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = at[sort], keys[sort]
    return order


def longest_repeats(tokens: np.ndarray, least: int) -> np.ndarray:
    """Length of the longest run that begins at each token and occurs again, or 0 if it is below ``least``."""
    n = len(tokens)
    longest = np.zeros(n, np.int64)
    runs = hash_runs(tokens, least)
    order = suffix_order(tokens)
    order = order[order < len(runs)]
    near = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    if not len(near):
        return longest
    # Sums of tokens times powers give the hash of any run, so common prefixes are found by bisection.
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _FACTOR)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(tokens * powers[:-1], dtype=np.uint64)])
    a, b = (np.sort(np.stack([order[near], order[near + 1]]), axis=0))
    low, high = np.full(len(a), least), n - b
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums[a]) * powers[b - a] == sums[b + middle] - sums[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    np.maximum.at(longest, a, low)
    np.maximum.at(longest, b, low)
    return longest


def _per_text(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many of the ``marked`` items each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[words.first])


def _measures(texts: pa.Array, window: int, passage: int) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    words, lines = split_words(data, offsets), split_words(data, offsets, _LINE)

    def salted(w: Words) -> np.ndarray:  # equal only within a text
        return mix(hash_words(w) + np.repeat(np.arange(1, len(w.first), dtype=np.uint64) * _SALT, w.counts))

    def sums(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])
    in_texts, in_words = sums(_SYMBOL[data])[offsets], sums(SPACED[data])
    hashes = salted(lines)
    _, first = np.unique(hashes, return_index=True)
    again = in_words[lines.ends] > in_words[lines.starts]
    again[first] = False

    tokens = salted(words)
    runs, starts = hash_runs(tokens, window), run_starts(words.first, window)
    _, which, count = np.unique(runs[starts], return_inverse=True, return_counts=True)
    repeated = covered(starts[count[which] > 1], window, len(tokens))
    longest = longest_repeats(tokens, passage)
    begin = np.flatnonzero(longest)
    edges = np.bincount(begin, minlength=len(tokens) + 1) - np.bincount(begin + longest[begin], minlength=len(tokens) + 1)
    most = np.zeros(len(words.first) - 1, np.int64)
    np.maximum.at(most, np.searchsorted(words.first, begin, "right") - 1, longest[begin])
    return [words.counts, np.diff(sums(SPACED[data] & _BEGINS[data])[offsets]), np.diff(in_texts), _per_text(lines, again),
            _per_text(words, repeated), _per_text(words, np.cumsum(edges[:-1]) > 0), most]


def measure_repetition(docs: DataFrame, window: int = WINDOW, passage: int = PASSAGE, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_covered, n_longest).

    One row comes back per input row, with the characters in words, the symbols
    ``#*$%&|<>``, the lines that repeat an earlier one, the words in windows of
    ``window`` words that occur again, and those in passages of at least
    ``passage`` words that occur again; ``n_longest`` is the longest of these.
    Null and empty texts have zeros. Rows are judged one by one, whatever their
    id. Other columns are not read.
    """
    def measure(batches):
        for part in small_parts(batches, max_bytes=1 << 21):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(m, pa.int64()) for m in _measures(part.column("text"), window, passage))],
                ["doc_id", *_MEASURES])
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(measure, "doc_id long, " + ", ".join(f"{m} long" for m in _MEASURES))


def repetition_verdicts(measures: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                        max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Add ``base_failed`` (too short, or too many words in repeated windows) and ``kept`` to ``measure_repetition``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("n_covered") <= max_covered * F.col("n_words")) & (F.col("n_longest") <= max_longest))


def repetition_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents and say which ones to keep."""
    return repetition_verdicts(measure_repetition(spark.read.parquet(table_path(root, "documents")))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered", "n_longest")
