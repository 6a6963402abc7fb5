"""Score documents for toxicity with a lexicon learned from labelled ones.

Words, and stems shared by several words, that stand almost only in toxic
documents make up the lexicon. Documents are searched for its entries, misspelled
ones included. What surrounds a hit decides how much it counts: insults that are
quoted or reported weigh less than those that address the reader. A logistic
regression over the hits of the labelled documents turns them into a score.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import work_dir
from ..sources.tables import table_path
from .fuzzy_lexicon import EXACT, FuzzyLexicon
from .text_arrays import column_of, small_parts

#: About so many labelled documents are learned from, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
SHORTEST, PURE, FEWEST = 3, 0.5, 5  # letters of an entry; toxic share of its contexts, at least; toxic contexts
WINDOW = 60  # characters looked at before and after a hit
MAX_KNOWN = 200_000  # words whose match a worker remembers
QUOTED = 0.3  # what a quoted or reported hit counts
WORD = re.compile(r"\w+")
QUOTES = re.compile(r"[\"“”„«»‘’]")
REPORTED = re.compile(r"\b(said|says|wrote|called|quote[ds]?|reported|the word|sagte|schrieb|dit|écrit|dijo|escribió)\b", re.I)
_FEATURES = ["exact", "exact_sum", "misspelled", "misspelled_sum"]


def _lexicon(sample: DataFrame) -> list[str]:
    """Entries whose contexts are mostly toxic, by distinct pairs of neighbouring words.

    Counting contexts instead of documents keeps copies of one toxic document
    from making all of its words suspicious.
    """
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}_]+").alias("w"))
    near = F.transform("w", lambda w, i: F.struct(w.alias("word"), F.xxhash64(
        F.get("w", i - 1), F.get("w", i + 1)).alias("context")))
    found = words.select("toxic", F.explode(near).alias("n")).select("toxic", "n.*").where(F.length("word") >= SHORTEST)
    counts = found.distinct().groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    stems = counts.select("bad", "all", F.explode(F.concat(F.transform(F.sequence(F.lit(SHORTEST), F.least(
        F.length("word"), F.lit(12))), lambda n: F.substring(F.col("word"), F.lit(1), n)), F.array(
            F.concat("word", F.lit("$"))))).alias("stem"))
    stems = stems.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    share, z = F.col("bad") / F.col("all"), 1.96
    spread = z * F.sqrt(share * (1 - share) / F.col("all") + z * z / (4 * F.col("all") * F.col("all")))
    lower = (share + z * z / (2 * F.col("all")) - spread) / (1 + z * z / F.col("all"))  # Wilson's bound
    pure = {r.stem: r.bad for r in stems.where((F.col("bad") >= FEWEST) & (lower >= PURE)).collect()}

    entries = []
    for stem in sorted(pure):
        if stem.endswith("$") or (len(stem) > SHORTEST and stem[:-1] in pure):
            continue
        while True:  # follow the letters while nearly all hits agree on the next one
            longer = max((s for s in pure if len(s) == len(stem) + 1 and s.startswith(stem)), key=pure.get, default=None)
            if longer is None or pure[longer] < 0.9 * pure[stem]:
                entries.append(stem + "*")
                break
            if longer.endswith("$"):
                entries.append(stem)
                break
            stem = longer
    return entries


def _features(docs: DataFrame, entries: list[str]) -> DataFrame:
    """Hits of each text: the weightiest and the sum, for exact and misspelled ones.

    Rows come back whole as ``document``, so that their text is sent only once.
    """
    def measure(batches):
        lexicon, known = FuzzyLexicon(entries), {}
        for batch in small_parts(batches, "document.text"):
            rows = np.zeros((batch.num_rows, 4))
            for row, text in zip(rows, column_of(batch, "document.text")):
                text = text.as_py() or ""
                lower = text.lower()
                words = {m[0] for m in WORD.finditer(lower)}  # a long text has few distinct words
                for word in words.difference(known):
                    known[word] = lexicon.match(word)
                hits = {w for w in words if known[w]}
                if hits:
                    for m in re.finditer(r"\b(?:" + "|".join(map(re.escape, hits)) + r")\b", lower):
                        before, after = lower[max(0, m.start() - WINDOW):m.start()], lower[m.end():m.end() + WINDOW]
                        told = REPORTED.search(before) or (QUOTES.search(before) and QUOTES.search(after))
                        weight = QUOTED if told else 1.0
                        at = 0 if known[m[0]] == EXACT else 2
                        row[at] = max(row[at], weight)
                        row[at + 1] += weight
                if len(known) > MAX_KNOWN:
                    known.clear()
            rows[:, 1::2] = np.log1p(rows[:, 1::2])
            yield pa.RecordBatch.from_arrays([batch.column("document"), *(pa.array(c) for c in rows.T)], ["document", *_FEATURES])
    rows = docs.select(F.struct("*").alias("document"))
    schema = StructType([*rows.schema, *(StructField(f, DoubleType()) for f in _FEATURES)])
    return rows.mapInArrow(measure, schema)


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, constant first (Newton's method)."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights = weights + np.linalg.solve(hessian, x.T @ (y - p) - penalty @ weights)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return (document, score), one row per input row; ``document`` is the row as a struct.

    ``labels`` gives ``toxic`` (0 or 1) for some ``doc_id``; of those for which
    ``learn`` holds, about ``sample_rows`` are learned from. Only the text enters
    a score. Null and empty texts have no hits and get the score of a text
    without any. Without usable labels every score is 0.
    """
    work_dir(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    labels = (labels if learn is None else labels.where(learn)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = (docs.select(F.col("doc_id"), F.col("text")).join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
              .select("toxic", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["text"]).checkpoint())
    entries = _lexicon(sample)
    hits = _features(sample, entries).select("document.toxic", *_FEATURES).toPandas()
    weights = _regression(hits[_FEATURES].to_numpy(), hits["toxic"].to_numpy()) if len(hits) else None
    found = _features(docs, entries)
    if weights is None:
        return found.select("document", F.lit(0.0).alias("score"))
    evidence = F.lit(float(weights[0]))
    for name, weight in zip(_FEATURES, weights[1:]):
        evidence += F.col(name) * float(weight)
    return found.select("document", (1 / (1 + F.exp(-evidence))).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, **options) -> DataFrame:
    """The documents that score below ``limit``, with the columns they came with."""
    return toxicity_scores(docs, labels, **options).where(F.col("score") < limit).select("document.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity_scores(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"),
                             spark.read.parquet(table_path(root, "labels")), learn=~held_out)
    return scored.select("document.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
