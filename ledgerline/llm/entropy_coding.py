"""Range asymmetric numeral system for arrays of token ids.

One static frequency table serves many blocks. A block deals its ids to
``LANES`` coders that share one stream of 32-bit words, so each step codes a
whole row of ids with array operations. A block can be decoded on its own from
its place in the stream, its coder states and the table.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
BITS = 20  # frequencies of a table add up to 2**BITS
_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2**BITS``, at least 1 for every id that occurs."""
    counts = np.bincount(ids)
    present = counts > 0
    room = (1 << BITS) - int(present.sum())
    table = present + counts * room // max(len(ids), 1)
    table[counts.argmax()] += (1 << BITS) - table.sum()
    return table.astype(np.uint32)


def encode_block(ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' final states and the stream of 32-bit words."""
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, table.argmax(), np.int64)
    rows[:len(ids)] = ids
    frequency = table.astype(np.uint64)[rows].reshape(steps, LANES)
    before = (np.cumsum(table, dtype=np.uint64) - table)[rows].reshape(steps, LANES)
    state, words = np.full(LANES, _LOW), []
    bits = np.uint64(BITS)
    for f, b in zip(frequency[::-1], before[::-1]):
        full = state >= f << np.uint64(63 - BITS)
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << bits) + (state - whole * f) + b
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decoder(table: np.ndarray):
    """A function that decodes blocks coded with ``table`` from their states, words and length."""
    frequency = table.astype(np.uint64)
    before = np.cumsum(frequency) - frequency
    owner = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    mask, bits = np.uint64((1 << BITS) - 1), np.uint64(BITS)

    def decode(state: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
        state, words, at = state.copy(), words.astype(np.uint64), 0
        out = np.empty((-(-size // LANES), LANES), np.uint32)
        for row in out:
            slot = state & mask
            row[:] = owner[slot]
            state = frequency[row] * (state >> bits) + slot - before[row]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[:size]
    return decode
