"""Score texts with an n-gram language model trained on the same corpus.

The model is a weighted backoff automaton. Its states are the word sequences
seen in training, up to ``order - 1`` words; reading a word follows that word's
arc if the state has one, and otherwise the state's failure arc, at a cost, to
the state without its first word:

    P(w | h) = (1 - backoff) * count(h w) / count(h) + backoff * P(w | h without its first word)

down to smoothed single-word frequencies. For each length of ``h w`` the backoff is
the share of its occurrences in training that are the only one of their kind: as
often, a text goes on in a way that was not seen before. A state depends on the last words
only, so all steps of a left-to-right pass over a block of texts are looked up
at once. The automaton is never held in one place: each block gets just the
arcs its own texts can take.

Single words are told apart by 64-bit hashes. Longer sequences make up most of
what is exchanged, so their hashes are only as wide as the corpus needs: about one
in four hundred thousand sequences that were never seen is taken for another one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .blocks import BLOCK_BYTES, bucket_edges, pack_keys, unpack_keys, with_blocks
from .text_arrays import LOWER, hash_runs, hash_words, mix, split_words, text_bytes

ORDER = 3
ADDED = 0.1  # added to each word's count, and once more for all unseen words together
SPARE_BITS = 17  # width of a sequence's hash beyond that of the corpus size in bytes
_BEGIN, _END = np.uint64(0xB5297A4D3F84D5B5), np.uint64(0x68E31DA4C2B2AE35)


def _lengths(order: int) -> np.uint64:
    """The low bits of a hash that hold the number of words, less one."""
    return np.uint64((1 << (order - 1).bit_length()) - 1)


def _unused_bits(corpus_bytes: int, order: int) -> int:
    """How many low bits of a longer sequence's hash are left out; its length takes their place."""
    return max(64 - corpus_bytes.bit_length() - SPARE_BITS, int(_lengths(order)).bit_length())


def _ngrams(table: pa.Table, order: int, unused: int):
    """All n-grams of a block: hashes per order and position, distinct ones, and training counts.

    Every text is begin, its words, end. The low bits of a hash tell its length, see ``_lengths``;
    hashes of two words and more have no others among the ``unused`` lowest.
    """
    words = split_words(*(lambda d, o: (LOWER[d], o))(*text_bytes(table.column("text"))))
    texts = np.arange(table.num_rows)
    of_word = np.repeat(texts, words.counts)
    tokens = np.empty(len(words.starts) + 2 * len(texts), np.uint64)
    tokens[np.arange(len(of_word)) + 2 * of_word + 1] = hash_words(words)
    begin = words.first[:-1] + 2 * texts
    tokens[begin], tokens[words.first[1:] + 2 * texts + 1] = _BEGIN, _END
    of = np.repeat(texts, words.counts + 2)
    place = np.arange(len(tokens)) - begin[of]
    grams = []
    for n in range(1, order + 1):
        runs = np.zeros(len(tokens), np.uint64)
        low = _lengths(order) if n == 1 else np.uint64((1 << unused) - 1)
        runs[n - 1:] = hash_runs(tokens, n) & ~low | np.uint64(n - 1)
        grams.append((runs, place >= n - 1))
    keys, which = np.unique(np.concatenate([g[ok] for g, ok in grams]), return_inverse=True)
    learn = table.column("learn").to_numpy()[of].astype(np.float64)
    counts = np.bincount(which, np.concatenate([learn[ok] for _, ok in grams]), len(keys)).astype(np.int64)
    return of, place, grams, keys, which, counts


def _packed_keys(keys: np.ndarray, order: int, unused: int) -> tuple[list[int], list[bytes]]:
    """How many of the ascending ``keys`` there are of each length, and these packed without unused bits."""
    parts = [keys[keys & _lengths(order) == np.uint64(n)] >> np.uint64(unused if n else 0) for n in range(order)]
    return [len(p) for p in parts], [pack_keys(p) for p in parts]


def _unpacked_keys(sizes: list[int], packed: list[bytes], unused: int) -> np.ndarray:
    """The keys that ``_packed_keys`` packed, ascending."""
    parts = [unpack_keys(data, size) for size, data in zip(sizes, packed)]
    longer = [p << np.uint64(unused) | np.uint64(n) for n, p in enumerate(parts[1:], 1)]
    return np.sort(np.concatenate([parts[0], *longer]), kind="stable")


def _packed(counts: np.ndarray) -> bytes:
    """One bit for each count that tells whether it is 1, as most are; then the others, byte by byte, lowest first."""
    other = counts != 1
    rest = counts[other].astype("<u8")
    width = (int(rest.max(initial=0)).bit_length() + 7) // 8
    return np.packbits(other).tobytes() + rest.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` counts that ``_packed`` packed."""
    flags = (n + 7) // 8
    other = np.unpackbits(np.frombuffer(data, np.uint8, flags), count=n).astype(bool)
    rest = np.zeros(np.count_nonzero(other), "<u8")
    if len(data) > flags:
        planes = np.frombuffer(data, np.uint8, offset=flags).reshape(-1, len(rest))
        rest.view(np.uint8).reshape(-1, 8)[:, :len(planes)] = planes.T
    counts = np.ones(n, np.int64)
    counts[other] = rest
    return counts


def _bucket_totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    totals = np.empty(len(keys), np.int64)
    totals[order] = sums[np.cumsum(new) - 1]
    return totals, keys[order][new], sums


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, backoff: float | None = None,
                id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    The model learns from the rows where ``learn`` is true and scores all of
    them. Tokens are lower-cased words and one end per text; ``n_known`` counts
    those seen in training, ``train_tokens`` all tokens of the training rows.
    ``base_score`` and ``score`` are log10 probabilities of the text under single
    word frequencies and under the model. Null and empty texts consist of their
    end. With no training rows every token is equally likely. Repeated rows
    count as often as they occur. Without ``backoff`` it follows from the counts.
    Other columns are not read.
    """
    blocks, n = with_blocks(docs, id_col, text_col, block_bytes, F.coalesce(learn, F.lit(False)).alias("learn"))
    unused = _unused_bits(n * block_bytes, order)
    begin_key = int(hash_runs(np.array([_BEGIN]), 1)[0] & ~_lengths(order))

    def ask(table: pa.Table) -> pa.Table:
        *_, keys, _, counts = _ngrams(table, order, unused)
        edges = bucket_edges(keys, n)
        full = np.flatnonzero(np.diff(edges))
        cut = [slice(edges[b], edges[b + 1]) for b in full]
        sizes, packed = zip(*(_packed_keys(keys[c], order, unused) for c in cut))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table.column("block")[0].as_py()), pa.int32()),
            "sizes": pa.array(sizes, pa.list_(pa.int32())),
            "keys": pa.array(packed, pa.list_(pa.binary())),
            "counts": pa.array([_packed(counts[c]) for c in cut], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """For each block: how often its keys occur elsewhere; and, for each length, the bucket's totals.

        Totals are all occurrences in training and, of single words, the distinct ones; of longer
        sequences, those that occur once.
        """
        sent = [_unpacked_keys(n.as_py(), k.as_py(), unused) for n, k in zip(table.column("sizes"), table.column("keys"))]
        counts = np.concatenate([_unpacked(c.as_py(), len(k)) for c, k in zip(table.column("counts"), sent)])
        totals, distinct, sums = _bucket_totals(np.concatenate(sent), counts)
        length = np.where(distinct == np.uint64(begin_key), order, distinct & _lengths(order)).astype(np.int64)
        per_length = [(int(sums[length == n].sum()), int((sums[length == n] == 1).sum() if n else (sums[length == n] > 0).sum()))
                      for n in range(order)]
        at, more, end = [], [], 0
        for keys in sent:
            begin, end = end, end + len(keys)
            other = totals[begin:end] - counts[begin:end]
            at.append(np.packbits(other > 0).tobytes())
            more.append(_packed(other[other > 0]))
        own = [[x for pair in per_length for x in pair], *([[0] * 2 * order] * (len(sent) - 1))]
        return pa.table({
            "block": table.column("block"), "bucket": table.column("bucket"),
            "at": pa.array(at, pa.binary()), "more": pa.array(more, pa.binary()),
            "totals": pa.array(own, pa.list_(pa.int64()))})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        of, place, grams, keys, which, counts = _ngrams(table, order, unused)
        edges = bucket_edges(keys, n)
        for b, at, more in zip(*(answers.column(c).to_pylist() for c in ("bucket", "at", "more"))):
            some = edges[b] + np.flatnonzero(np.unpackbits(np.frombuffer(at, np.uint8)))
            counts[some] += _unpacked(more, len(some))
        tokens, words, *longer = answers.column("all")[0].as_py()
        # One more of each kind keeps the backoff above 0 and below 1.
        backoffs = [(once + 1) / (total + 2) if backoff is None else backoff for total, once in zip(longer[::2], longer[1::2])]
        context, begin, chance = None, 0, None
        for (runs, ok), back in zip(grams, [None, *backoffs]):
            seen = np.zeros(len(of))
            seen[ok] = counts[which[begin:begin + ok.sum()]]
            begin += ok.sum()
            if chance is None:
                known = seen > 0
                base = chance = (seen + ADDED) / (tokens + ADDED * (words + 1))
            else:
                state = np.concatenate([[0.0], context[:-1]])
                arc = ok & (state > 0)
                chance = np.where(arc, (1 - back) * seen / np.maximum(state, 1) + back * chance, chance)
            context = seen
        real = place > 0
        total = lambda x: np.bincount(of[real], x[real], table.num_rows)
        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_tokens": pa.array(total(np.ones(len(of))).astype(np.int64)),
            "n_known": pa.array(total(known).astype(np.int64)),
            "train_tokens": pa.array(np.full(table.num_rows, tokens), pa.int64()),
            "base_score": pa.array(total(np.log10(base))), "score": pa.array(total(np.log10(chance)))})

    answers = (blocks.groupBy("block").applyInArrow(ask, "bucket int, block int, sizes array<int>, keys array<binary>, counts binary")
               .groupBy("bucket").applyInArrow(
                   answer, "block int, bucket int, at binary, more binary, totals array<long>"))
    sums = answers.agg(F.array(*(F.sum(F.get("totals", F.lit(i))) for i in range(2 * order)))).scalar()
    answers = answers.select("block", "bucket", "at", "more", sums.alias("all"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = spark.read.parquet(table_path(root, "documents"))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
