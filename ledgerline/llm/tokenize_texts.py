"""Encode many texts with a byte-level tokenizer, each distinct word only once.

A byte-level tokenizer never joins the end of a word with the white space that
follows it. So a text can be cut before such white space and its parts encoded
on their own. Each Python worker remembers the parts it has met, as arrays.
"""

from __future__ import annotations

import os

import numpy as np

from .text_arrays import SPACED, Words, hash_words

CACHE_BYTES = 48 << 20  # of arrays of known parts, beyond which a worker starts afresh
LEARN = 20_000  # parts encoded at a time; the tokenizer's own results take hundreds of bytes for each
_tokenizers: dict[str, "PartTokenizer"] = {}


def tokenizer_for(path: str) -> "PartTokenizer":
    """This worker's tokenizer for the file at ``path``, with the parts it knows so far."""
    if path not in _tokenizers:
        _tokenizers[path] = PartTokenizer(path)
    return _tokenizers[path]


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Last bytes of white-space characters beyond ASCII."""
    at = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    one, two = (data[np.minimum(at + k, len(data) - 1)] for k in (1, 2))
    lead = data[at]
    short = (lead == 0xC2) & ((one == 0x85) | (one == 0xA0))
    long = (((lead == 0xE1) & (one == 0x9A)) | ((lead == 0xE2) & ((one == 0x80) | (one == 0x81)))
            | ((lead == 0xE3) & (one == 0x80))) & (two >= 0x80)
    return np.concatenate([at[short] + 1, np.minimum(at[long] + 2, len(data) - 1)])


class PartTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes_of[i] = len(token)  # one character stands for each byte
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, parts: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts ``which`` and how many each has; those between white space and a word's end in one go."""
        data, starts, ends = parts.data, parts.starts[which], parts.ends[which]
        open_ = ~SPACED[data[starts]] & SPACED[data[ends - 1]]
        sizes = (ends - starts)[open_]
        source = np.arange(int(sizes.sum())) + np.repeat(starts[open_] - (np.cumsum(sizes) - sizes), sizes)
        texts = [data[source].tobytes().decode()] if len(source) else []
        texts += [data[s:e].tobytes().decode() for s, e in zip(starts[~open_], ends[~open_])]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.zeros(len(which), np.int64)
        if len(source):
            until = np.searchsorted(np.cumsum(self.bytes_of[found[0]]), np.cumsum(sizes)) + 1
            size[open_] = np.diff(until, prepend=0)
        size[~open_] = [len(f) for f in found[bool(len(source)):]]
        order = np.concatenate([np.flatnonzero(open_), np.flatnonzero(~open_)])
        at = np.empty(len(which), np.int64)
        at[order] = np.cumsum(size[order]) - size[order]
        ids = np.concatenate(found)
        return ids[np.arange(len(ids)) + np.repeat(at - (np.cumsum(size) - size), size)], size

    def _learn(self, parts: Words, hashes: np.ndarray, which: np.ndarray) -> None:
        found = [self._ids(parts, which[i:i + LEARN]) for i in range(0, len(which), LEARN)]
        size = np.concatenate([s for _, s in found])
        at = len(self.pool) + np.cumsum(size) - size
        self.pool = np.concatenate([self.pool, *(ids for ids, _ in found)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at, self.size = np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        solid = SPACED[data]
        solid[_wide_spaces(data)] = False
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = solid[:-1] & ~SPACED[data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        parts = Words(data, edges[:-1], edges[1:], np.searchsorted(edges, offsets))
        distinct, first, which = np.unique(hash_words(parts), return_index=True, return_inverse=True)
        if sum(a.nbytes for a in (self.known, self.at, self.size, self.pool)) > CACHE_BYTES:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self._learn(parts, distinct[new], first[new])
            place = np.searchsorted(self.known, distinct)
        size, at = self.size[place][which], self.at[place][which]
        ends = np.cumsum(size)
        ids = self.pool[np.arange(int(ends[-1])) + np.repeat(at - (ends - size), size)]
        return ids, np.diff(np.concatenate([[0], ends])[parts.first])
