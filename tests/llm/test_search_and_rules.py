"""Ranked search, repetition rules and the filter audit against brute-force versions.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from ledgerline.llm import filter_audit, ranked_search, repetition_rules

R = random.Random(23)


def prose(n, vocabulary=400):
    return " ".join(f"{R.choice(['Ab', 'été', 'cd', 'x,', '—y'])}{R.randrange(vocabulary)}" for _ in range(n))


PASSAGE = prose(70)
TEXTS = [None, "", " \n\t\n ", "one", "One ONE one", "#tag $5 100% a|b", "SHOUTING IN CAPITALS", PASSAGE, PASSAGE, PASSAGE + " end",
         PASSAGE + "\n" + prose(900) + "\n" + PASSAGE, "same line\n" * 30, "same " * 2000, "x" * 200_000,
         *(prose(R.randrange(1, 300)) for _ in range(60)), "\r\nline\n \nline\n  line"]
ROWS = [(5 * i + 2, t, ["s0", "s1", None, ""][i % 4], "clash") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = R.sample(ROWS, len(ROWS))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(4).cache()


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def best_documents(rows, queries, top):
    """Scores of every document for every query, one by one."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n, words = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    want = []
    for item, text in queries:
        scores = []
        for i, c in found:
            damp = 25 + 75 * sum(c.values()) * n // words
            scores.append((sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damp))
                               for t in terms(text) if c[t]), i))
        ranked = sorted(((-s, i) for s, i in scores if s > 0))[:top]
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return sorted(want)


@pytest.mark.parametrize("query_bytes", [1 << 22, 300])
def test_search_finds_the_best_documents(spark, docs, tmp_path, query_bytes):
    queries = [("a", PASSAGE), ("b", "one ONE été1 ab7 ab7"), ("c", prose(40)), ("d", "nowhere to be seen"), ("e", None), ("f", "!!")]
    table = spark.createDataFrame([*queries, queries[1]], "item_id string, text string")
    ranked_search.write_index(docs, f"file://{tmp_path}/index")
    got = ranked_search.search_index(spark, f"file://{tmp_path}/index", table, 5, query_bytes=query_bytes)
    assert sorted(map(tuple, got.collect())) == best_documents(ROWS, queries, 5)


def test_search_without_documents_or_ids(spark, docs, tmp_path):
    queries = spark.createDataFrame([(1, "one")], "item_id int, text string")
    ranked_search.write_index(docs.where("false"), f"file://{tmp_path}/none")
    assert ranked_search.search_index(spark, f"file://{tmp_path}/none", queries).count() == 0
    ranked_search.write_index(spark.createDataFrame([(None, "one"), (1, "one"), (1, "one")], "doc_id long, text string"),
                              f"file://{tmp_path}/same")
    got = ranked_search.search_index(spark, f"file://{tmp_path}/same", queries).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [(1, 1, None), (1, 2, 1), (1, 3, 1)]
    assert ranked_search.search_index(spark, f"file://{tmp_path}/same", queries.where("false")).count() == 0


def repeated(words, n):
    """Positions in runs of ``n`` words that occur again."""
    seen = Counter(tuple(words[p:p + n]) for p in range(len(words) - n + 1))
    return {q for p in range(len(words) - n + 1) if seen[tuple(words[p:p + n])] > 1 for q in range(p, p + n)}


def test_repetition_measures_match_a_scan(docs):
    got = {r.doc_id: tuple(r)[1:] for r in repetition_rules.measure_repetition(docs).collect()}
    assert len(got) == len(ROWS)
    for i, text, *_ in ROWS:
        words, lines, copies = spaced(text), set(), 0
        for line in (text or "").split("\n"):
            if spaced(line):
                copies += line in lines
                lines.add(line)
        longest = 0
        if len(words) > 1500:
            longest = len(words) - 1  # one word only
        else:
            while repeated(words, max(longest + 1, 10)):
                longest = max(longest + 1, 10)
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies,
                          len(repeated(words, 5)), len(repeated(words, 10)), longest), i


def test_repetition_verdicts(docs):
    got = {r.doc_id: r for r in repetition_rules.repetition_verdicts(repetition_rules.measure_repetition(docs)).collect()}
    by_text = {t: got[i] for i, t, *_ in ROWS}
    assert by_text[PASSAGE].kept and not by_text[PASSAGE].base_failed
    twice = by_text[PASSAGE + "\n" + ROWS[10][1][len(PASSAGE) + 1:]]
    assert not twice.base_failed and not twice.kept and twice.n_longest == 70
    assert all(by_text[t].base_failed and not by_text[t].kept for t in (None, "", "one", "same " * 2000))


def test_filter_audit_matches_a_simulation(spark, docs):
    marks = {i: (k % 2, int(k % 3 == 0)) for k, (i, *_) in enumerate(ROWS) if k % 4}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(counts).collect()}
    fails, first = {}, {}
    for i, text, *_ in ROWS:
        text = text or ""
        words = spaced(text)
        fails[i] = {c for c, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), first.setdefault(text, i) < i)) if bad}
    parts = {s or "" for _, _, s, _ in ROWS}
    assert len(got) == 600 * len(parts)
    for part in parts:
        mine, total, rows = [i for i, _, s, _ in ROWS if (s or "") == part], Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = set(mine)
            for step, c in enumerate(order, 1):
                gone = {i for i in left if c in fails[i]}
                left -= gone
                total[c] += len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), sum(c in fails[i] for i in mine) - len(gone), sum(fails[i] == {c} for i in mine),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone))
        for key, row in rows.items():
            assert got[key] == (*row, total[key[1][key[2] - 1]])


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repetition_rules.measure_repetition(none).count() == 0
    assert filter_audit.audit_filters(filter_audit.failure_counts(none, labels)).count() == 0
    assert filter_audit.failure_counts(docs, labels).count() > 0
