"""The corpus operators against brute-force versions, on small tables built here.

All texts, credentials and insults below are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (decontaminate, language_model, mixing, near_duplicates, repeated_passages, secrets, shards,
                            token_files, toxicity)
from ledgerline.llm.blocks import pack_keys, unpack_keys
from ledgerline.llm.fuzzy_lexicon import EXACT, MISSPELLED, FuzzyLexicon
from ledgerline.llm.order_fingerprints import fingerprint_documents, likeness

R = random.Random(5)
WORDS = ["alpha", "beta", "Gamma", "delta", "été", "zeta", "x1", "—", "omega.", "naïve"]


def prose(n, vocabulary=300):
    return " ".join(f"{R.choice(WORDS)}{R.randrange(vocabulary)}" for _ in range(n))


def edited(text, k):
    words = text.split(" ")
    for i in R.sample(range(len(words)), k):
        words[i] = "edit"
    return " ".join(words)


BASE = prose(200)
TEXTS = ([None, "", " \n\t ", "one", "one two", "One TWO", "a b  c"] + [prose(R.randrange(1, 80)) for _ in range(40)]
         + [BASE, BASE, BASE.upper()] + [edited(BASE, k) for k in (1, 2, 3, 5, 9, 12, 30)]
         + [prose(30) + " " + BASE[300:900] + "\n" + prose(5) for _ in range(6)] + ["same " * 3000, "x" * 300_000])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 + 3, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(TEXTS)]
    R.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block string").repartition(5).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def texts():
    return [(i * 7 + 3, t or "") for i, t in enumerate(TEXTS)]


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def all_pairs_groups(rows, size, percent):
    """What grouping must return for (id, text) rows, found by comparing every pair."""
    sets = {}
    for i, t in rows:
        w = spaced(lower(t))
        sets[i] = {tuple(w[p:p + size]) for p in range(max(len(w) - size + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    got = by_id(near_duplicates.near_duplicate_groups(docs, size, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == all_pairs_groups(texts(), size, percent)


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_variants_of_one_text_that_are_rarely_linked(spark, monkeypatch, block_rows):
    compared = []
    in_blocks = near_duplicates._linked_in_blocks
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_duplicates, "_linked_in_blocks", lambda *a: compared.append(1) or in_blocks(*a))
    rows = []
    for i in range(60):
        variant = edited(BASE, R.randrange(4, 7))
        rows += [(3 * i + 1, variant)] + [(3 * i + 2, edited(variant, 2))] * (i % 4 == 0)
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == all_pairs_groups(rows, 3, 85)
    assert compared


def test_sketches_estimate_similarity():
    a, b = (np.sort(np.frombuffer(R.randbytes(8 * 1000), np.uint64)) for _ in range(2))
    mixed = np.concatenate([a[:800], b[:200]])
    sketch = near_duplicates.set_sketches(np.concatenate([a, mixed]), np.array([0, 1000, 2000]))
    n = np.array([1000])
    assert abs(near_duplicates.likely_similarity(sketch[:1], sketch[1:], n, n)[0] - 800 / 1200) < 0.15


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_repeated_passages_match_a_scan(docs, block_bytes):
    seen, want = set(), {}
    for i, t in texts():
        w, gone = spaced(t), set()
        for p in range(len(w) - 19):
            window = tuple(w[p:p + 20])
            if window in seen:
                gone.update(range(p, p + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = by_id(repeated_passages.remove_repeats(docs, block_bytes=block_bytes))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == want


@pytest.mark.parametrize("block_bytes,options", [(1 << 22, {}), (3000, {}), (3000, {"order": 2, "backoff": 0.9})])
def test_language_model_probabilities(docs, block_bytes, options):
    got = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes=block_bytes, **options))
    order = options.get("order", 3)
    tokens = {i: [None, *spaced(lower(t)), ""] for i, t in texts()}
    seen = {n: Counter() for n in range(1, order + 1)}
    for i, t in tokens.items():
        if i % 3:
            for n in seen:
                seen[n].update(tuple(t[p:p + n]) for p in range(len(t) - n + 1))
    one = {w: k for (w,), k in seen[1].items() if w is not None}
    total = sum(one.values())
    backoff = {n: options.get("backoff", (sum(k == 1 for k in c.values()) + 1) / (sum(c.values()) + 2)) for n, c in seen.items()}
    for i, t in tokens.items():
        base = score = 0.0
        for at in range(1, len(t)):
            p = q = (one.get(t[at], 0) + 0.1) / (total + 0.1 * (len(one) + 1))
            for n in range(2, min(order, at + 1) + 1):
                run = tuple(t[at - n + 1:at + 1])
                if seen[n - 1][run[:-1]]:
                    q = (1 - backoff[n]) * seen[n][run] / seen[n - 1][run[:-1]] + backoff[n] * q
            base, score = base + math.log10(p), score + math.log10(q)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) - 1, sum(w in one for w in t[1:]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_contamination_matches_a_scan(spark, docs):
    items = [("b", BASE[200:700]), ("a", prose(40)), ("c", "One, two"), ("d", None), ("e", "!!"), ("c", "one TWO")]
    table = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for p in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[p:p + 10])].add(i)
    got = by_id(decontaminate.mark_contamination(docs, table))
    for i, t in texts():
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if tuple(w[p:p + n]) in windows:
                    hit.update(range(p, p + n))
                    found |= windows[tuple(w[p:p + n])]
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))


def test_documents_with_another_id_column_are_dropped(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "nothing like it", "c"), (None, None, "d")],
                                 "page int, text string, doc_id string")
    kept = near_duplicates.drop_near_duplicates(docs, id_col="page")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {"a", "c", "d"}
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([("q", text)], "item_id string, text string"), id_col="page")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {"c", "d"}


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(shards.balanced_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r, (_, t) in zip(rows, texts()):
        assert (r.size, r.text_crc32) == (len(t.encode()) + 16, zlib.crc32(t.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    share = sum(sizes.values()) / 4
    assert all(abs(s - share) <= max(r.size for r in rows) for s in sizes.values())


def test_mixture_meets_its_targets(docs):
    target = {"source": {"s0": 0.5, "s1": 0.25, "s2": 0.25}}
    mixed = mixing.mixing_weights(docs.where("doc_id < 320"), target).collect()
    expected = Counter()
    for r in mixed:
        expected[r.source] += r.tokens * r.probability
    assert abs(expected["s0"] / sum(expected.values()) - 0.5) < 0.01
    assert max(r.probability for r in mixed) == 1.0
    assert mixing.sample_mixture(docs).columns == docs.columns


def test_a_rare_document_barely_changes_the_mixture(spark, docs):
    def kept(table, **options):
        rows = mixing.mixing_weights(table, **options).collect()
        assert all(0 <= r.probability <= 1 for r in rows)
        return sum(r.tokens * r.probability for r in rows) / sum(r.tokens for r in rows)
    usual = docs.where("doc_id < 320")
    rare = usual.union(spark.createDataFrame([(1000, "word", "xx", "new", "")], docs.schema))
    share = kept(rare)
    assert abs(kept(usual) - share) < 0.01 and share >= mixing.KEEP - 1e-9
    target = {"source": {"s0": 0.5, "s1": 0.25, "s2": 0.24, "new": 0.01}}
    assert kept(rare, targets=target) > 0.5
    assert math.isclose(kept(rare, targets=target, keep=0.9), 0.9)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"file://{tmp_path}/tokens", file)
    got, start, plain = by_id(token_files.read_token_files(spark, f"file://{tmp_path}/tokens")), 0, Tokenizer.from_file(file)
    for i, t in texts():
        ids = plain.encode(t, add_special_tokens=False).ids + [0]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].start == start
        start += len(ids)


def test_secrets_by_pattern_and_by_randomness(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    key = "".join(R.choice(letters) for _ in range(44)) + "7q"
    rows = [(1, f"é {key} end"), (2, 'Password: "abcdefghijkl" token=short'), (3, "AKIA" + "Q7" * 8), (4, "0123456789abcdef" * 2),
            (5, "path_to_some_component_configuration_file_2 zzzzzzzzzzzzzzzzzzzzzzzzzzzz1"), (6, None), (7, "")]
    got = by_id(secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")))
    spans = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in got.items()}
    assert spans == {1: [("random", 2, 48)], 2: [("assign", 0, 23)], 3: [("access", 0, 20)], 4: [("hex", 0, 32)], 5: [], 6: [], 7: []}


def test_spans_of_patterns_match_a_plain_search(spark):
    """All credentials here are made up; one text is a dump of many thousand strings."""
    made_up = random.Random(17)

    def piece():
        run = "".join(made_up.choices("0123456789abcdef", k=made_up.randrange(8, 40)))
        return made_up.choice(["é", "\n", "word", run, run.upper(), f"Token = '{run}'", f"api_key:{run[:11]}", f"password={run}", f"AKIA{run.upper()}"])
    texts = [" ".join(piece() for _ in range(made_up.randrange(60))) for _ in range(200)]
    texts += [texts[0], " ".join("".join(made_up.choices("0123456789abcdef", k=20)) for _ in range(100_000))]
    want = []
    for text in texts:
        spans = [(m.start(), order, m.end(), kind) for order, (kind, (rule, group, least)) in enumerate(secrets.PATTERNS.items())
                 for m in re.finditer(rule, text)
                 if len(m.group(group)) >= least]
        want.append(sorted(spans))
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    assert len(rows) == len(texts)
    for i, spans in enumerate(want):
        assert [s for s in got[i] if s[3] != "random"] == spans
        patterns = iter([*spans, (1 << 60,) * 3])
        at = next(patterns)
        for start, _, end, _ in (s for s in got[i] if s[3] == "random"):  # both lists are sorted
            while at[2] <= start:
                at = next(patterns)
            assert at[0] >= end


def test_a_very_long_string_does_not_hide_short_keys(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    made_up = random.Random(11)
    rows = [(i, "".join(made_up.choices(letters, k=38)) + "7q") for i in range(20)]
    blob = (1000, "".join(made_up.choices(letters, k=20_000)))

    def found(table):
        return {i for i, r in by_id(secrets.find_secrets(spark.createDataFrame(table, "doc_id int, text string"))).items() if r.spans}
    alone = found(rows)
    assert len(alone) >= 19 and found([*rows, blob]) - {1000} == alone


def test_fingerprints_follow_order(spark):
    words = prose(400).split(" ")
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:380])), (4, " ".join(R.sample(words, 400))), (5, None), (6, "")]
    prints = fingerprint_documents(spark.createDataFrame(rows, "doc_id int, text string"))
    one = prints.where("doc_id = 1").select(F.col("signature").alias("first"))
    near = {r.doc_id: r.near for r in prints.crossJoin(one).select("doc_id", likeness(F.col("signature"), F.col("first")).alias("near")).collect()}
    assert near[2] == 1 and near[3] > 0.6 and near[4] < 0.1 and near[5] == near[6] == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_packed_keys_come_back(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 64, size, np.uint64, endpoint=False) if size else np.zeros(0, np.uint64))
    for some in (keys, keys >> np.uint64(40), np.append(keys, np.uint64((1 << 64) - 1))):
        some = np.unique(some)
        assert (unpack_keys(pack_keys(some), len(some)) == some).all()
    assert size < 5000 or len(pack_keys(keys)) < 8 * size


@pytest.mark.parametrize("order,unused", [(2, 1), (3, 17), (5, 40)])
def test_packed_sequences_come_back(order, unused):
    random = np.random.default_rng(order)
    length = random.integers(0, order, 3000).astype(np.uint64)
    low = np.where(length > 0, np.uint64((1 << unused) - 1), language_model._lengths(order))
    keys = np.unique(random.integers(0, 1 << 64, 3000, np.uint64) & ~low | length)
    for some in (keys, keys[:1], keys[:0]):
        sizes, packed = language_model._packed_keys(some, order, unused)
        assert (language_model._unpacked_keys(sizes, packed, unused) == some).all()


@pytest.mark.parametrize("counts", [[], [0], [1] * 9, [0, 0, 1], [1, 255, 256, 0, 1, 70_000, 1 << 40, 1, 2]])
def test_packed_counts_come_back(counts):
    assert language_model._unpacked(language_model._packed(np.array(counts, np.int64)), len(counts)).tolist() == counts


def test_lexicon_allows_one_misspelling():
    lexicon = FuzzyLexicon(["stupid", "scum", "vorwei*"])
    cases = {"stupid": EXACT, "stupd": MISSPELLED, "stuppid": MISSPELLED, "stup1d": MISSPELLED, "sptuid": 0, "stupidly": 0,
             "scum": EXACT, "scun": 0, "vorweichen": EXACT, "vorwachen": 0, "": 0}
    assert {w: lexicon.match(w) for w in cases} == cases


def test_toxicity_learns_and_keeps_clean_documents(spark):
    rows = [(i, prose(60) + (" you idiot " if i % 5 == 0 else " ") + prose(20), int(i % 5 == 0)) for i in range(400)]
    rows += [(1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r[0]: r[1] for r in toxicity.toxicity_scores(
        table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic")).select("document.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows if y is not None)
    assert scores[1000] == scores[1001] < 0.5


def test_empty_tables(spark, docs):
    none = docs.where("false")
    bench = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeats(none),
                   language_model.score_texts(none, F.lit(True)), decontaminate.mark_contamination(none, bench),
                   shards.balanced_shards(none), mixing.mixing_weights(none), secrets.find_secrets(none),
                   toxicity.toxicity_scores(none, docs.selectExpr("doc_id", "0 as toxic")), token_files.encode_documents(none)):
        assert result.count() == 0
    assert hashlib.sha256(b"").hexdigest() == by_id(docs.where("text = ''").select("doc_id", F.sha2("text", 256).alias("h"))).popitem()[1].h
