"""Fingerprint documents so that likeness follows edit distance.

Order MinHash: plain MinHash compares sets, so it cannot see that words were
moved or repeated. Here every word pair of a text carries the number of its
occurrence, the smallest hashes of each of ``BINS`` parts of the hash space are
selected, and those of one part are put back into text order and hashed
together. Two texts agree in a part only if they share the selected pairs, as
often and in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
PICKED = 2  # hashes selected in each bin
_SURE = 12  # hashes expected in each bin among those that are sorted at all


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(rows: Column, key: Callable[[Column], Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of each run of sorted ``rows`` with equal keys."""
    def cut(starts: Column) -> Column:
        return F.transform(starts, lambda at, i: use(F.slice(
            rows, at + 1, F.coalesce(F.get(starts, i + 1), F.size(rows)) - at)))
    places = F.sequence(F.lit(0), F.size(rows) - 1)
    return _let(F.filter(places, lambda i: (i == 0) | (key(F.get(rows, i)) != key(F.get(rows, i - 1)))), cut)


def order_fingerprint(text: Column) -> Column:
    """Signature of a text: one hash for each bin that has any word pair, in order of the bins."""
    def numbered(pairs: Column) -> Column:
        return F.flatten(_runs(pairs, lambda p: p["hash"], lambda run: F.transform(run, lambda p, i: F.struct(
            F.xxhash64(p["hash"], i).alias("hash"), p["at"].alias("at")))))

    def signed(found: Column) -> Column:
        # Only small hashes can be selected, so the others need not be sorted.
        small = F.lit(float(_SURE * BINS * (1 << 40))) / F.size(found)
        rows = F.array_sort(F.transform(
            F.filter(found, lambda p: F.shiftrightunsigned(p["hash"], 24) < small),
            lambda p: F.struct(F.pmod(p["hash"], F.lit(BINS)).alias("bin"),
                               F.shiftrightunsigned(p["hash"], 24).alias("hash"), p["at"].alias("at"))))
        ordered = lambda run: F.transform(F.array_sort(F.transform(
            F.slice(run, 1, PICKED), lambda p: F.struct(p["at"].alias("at"), p["hash"].alias("hash")))),
            lambda p: p["hash"])
        return _let(rows, lambda rs: _runs(rs, lambda p: p["bin"], lambda run: F.xxhash64(
            F.get(run, F.lit(0))["bin"], ordered(run))))

    def paired(words: Column) -> Column:
        return F.array_sort(F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1)).alias("hash"), i.alias("at"))))

    return _let(F.split(text, " "), lambda words: _let(paired(words), lambda pairs: _let(numbered(pairs), signed)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in which two signatures agree, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(signature: Column) -> Column:
    """A signature as one string of hexadecimal digits, 16 for each bin."""
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, signature), one row per input row.

    Equal texts have equal signatures. Null texts count as empty, and an empty
    text has a signature of its own. Other columns are not read.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       order_fingerprint(F.coalesce(F.col(text_col), F.lit(""))).alias("signature"))
