"""Words of many texts at once, as numpy arrays over one byte buffer.

Splitting and hashing words in Python costs a function call per word. Here a
batch of texts is one array of UTF-8 bytes: words are found by a table of
separator bytes, and every word gets a 64-bit hash from prefix sums of a
polynomial, so the cost is a few array operations per byte. All hashes are the
same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 18  # bytes hashed at a time, so that the 8-byte temporaries stay in cache
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWER = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_PIECE, _BASE)]), dtype=np.uint64)
_UNPOWER = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_PIECE, _INVERSE)]), dtype=np.uint64)

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that are separated by white space: all but space and tab to carriage return.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)


@dataclass
class Words:
    """Words of some texts: word i is ``data[starts[i]:ends[i]]``, text t has words ``first[t]:first[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    """Maximal runs of ``kind`` bytes, never across two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    full = np.flatnonzero(np.diff(offsets))
    before[offsets[full]] = False
    after[offsets[full + 1] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        base = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, base + _PIECE, "right")))
        if words.ends[j - 1] - base > _PIECE:  # one very long word: hash it piece by piece
            total = np.uint64(0)
            for at in range(int(base), int(words.ends[i]), _PIECE):
                part = words.data[at:min(at + _PIECE, int(words.ends[i]))]
                total = mix(np.array([total + np.sum(_BYTE[part] * _POWER[:len(part)])]))[0]
            out[i] = total
        else:
            part = words.data[base:words.ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _POWER[:len(part)], out=sums[1:])
            s, e = words.starts[i:j] - base, words.ends[i:j] - base
            out[i:j] = (sums[e] - sums[s]) * _UNPOWER[s]
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive items; the last ``n - 1`` entries are cut off."""
    done, length, step, span = None, 0, hashes, 1
    factor = 0x9E3779B97F4A7C15
    while True:
        if n & span:
            if done is None:
                done, length = step, span
            else:
                size = len(hashes) - length - span + 1
                if size <= 0:
                    return np.zeros(0, np.uint64)
                done = done[:size] * np.uint64(pow(factor, span, 1 << 64)) + step[length:length + size]
                length += span
        if length == n:
            return mix(done + np.uint64(n))
        size = len(step) - span
        if size <= 0:
            return np.zeros(0, np.uint64)
        step = step[:size] * np.uint64(pow(factor, span, 1 << 64)) + step[span:span + size]
        span *= 2


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Indices at which a run of ``n`` items fits into its text."""
    counts = np.diff(first)
    fits = np.maximum(counts - n + 1, 0)
    shift = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(fits)[:-1]]), fits)
    return shift + np.arange(len(shift))


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a run of ``n`` from one of ``starts``."""
    edge = np.zeros(total + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + n, -1)
    return np.cumsum(edge[:-1]) > 0


def join_kept(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    texts = len(words.first) - 1
    of = np.repeat(np.arange(texts), words.counts)[keep]
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    last = np.ones(len(of), bool)
    last[:-1] = of[1:] != of[:-1]
    spans = sizes + ~last  # all but the last word of a text are followed by a space
    ends = np.cumsum(spans)
    total = int(ends[-1]) if len(ends) else 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, spans, texts).astype(np.int64))]).astype(np.int64)
    out = np.full(total, 32, np.uint8)
    for i in range(0, len(of), 1 << 17):
        s = slice(i, i + (1 << 17))
        begin = int(ends[i] - spans[i])
        to = np.arange(int(sizes[s].sum())) + np.repeat((ends - spans)[s] - begin - (np.cumsum(sizes[s]) - sizes[s]), sizes[s])
        source = np.arange(len(to)) + np.repeat(starts[s] - (np.cumsum(sizes[s]) - sizes[s]), sizes[s])
        out[begin + to] = words.data[source]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(out))


def small_parts(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one longer text.

    ``column`` may name a field of a struct column, as in ``document.text``.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(column_of(batch, column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        i = 0
        while i < len(sizes):
            before = int(ends[i - 1]) if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(i, j - i)
            i = j


def column_of(batch: pa.RecordBatch, path: str) -> pa.Array:
    """A column, or a field of a struct column."""
    name, *fields = path.split(".")
    return pc.struct_field(batch.column(name), fields) if fields else batch.column(name)
