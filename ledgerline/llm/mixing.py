"""Sample documents so that sources, languages and topics reach target shares.

Iterative proportional fitting (raking): the corpus is summed up into cells, one
per combination of source, language and topic. The cells' weights are scaled to
the target shares of each dimension in turn until all of them hold. A document
is then kept with a probability in proportion to its cell's weight per token, so
the sample meets the targets in expectation and no document appears twice. Cells
too small for their weight are kept whole: they fall short of it rather than
shrink the sample of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.broadcast import MAX_BROADCAST_ROWS, bounded_broadcast
from ..session import work_dir
from ..sources.tables import table_path

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the corpus shares to this power, so large categories shrink and small ones grow.
FLATTEN = 0.9
#: Without given targets, at least this share of the corpus's tokens is kept.
KEEP = 0.75
#: The sample is as large as it can be while cells kept whole lack at most this share of the total weight.
SHORT = 0.01
#: Kinds of text, by the first expression found; everything else is prose.
TOPICS = {
    "legal": r"[Ll]icen[sc]e|[Cc]opyright|LICENSE",
    "table": r"\|",
    "web": r"https?://|www\.|@",
    "markup": r"[#*$%&]{3}|</",
}
TOLERANCE, MAX_SWEEPS = 1e-4, 60


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """Name of the first topic whose expression occurs in the text, else ``prose``."""
    named = F.lit("prose")
    for name, expression in reversed((TOPICS if topics is None else topics).items()):
        named = F.when(text.rlike(expression), name).otherwise(named)
    return named


def _raked(cells: DataFrame, targets: dict[str, dict[str, float]] | None, flatten: float) -> DataFrame:
    """Cells with a ``weight`` whose sums meet the target share of every category."""
    spark = cells.sparkSession
    if cells.count() <= MAX_BROADCAST_ROWS:  # a table this small needs no shuffle between the sweeps
        cells = cells.coalesce(1)
    for d in DIMENSIONS:
        if targets and d in targets:
            goal = spark.createDataFrame(list(targets[d].items()), f"{d} string, goal_{d} double")
            cells = cells.join(goal, d, "left").fillna(0.0, [f"goal_{d}"])
        else:
            cells = cells.withColumn(f"goal_{d}", F.pow(F.sum("tokens").over(Window.partitionBy(d)), F.lit(flatten)))
        first = F.row_number().over(Window.partitionBy(d).orderBy(*DIMENSIONS)) == 1
        cells = cells.withColumn("first", first.cast("double"))
        total = F.sum(F.col(f"goal_{d}") * F.col("first")).over(Window.partitionBy())
        cells = cells.withColumn(f"goal_{d}", F.col(f"goal_{d}") / total).drop("first")
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    for sweep in range(0, MAX_SWEEPS, 4):
        for _ in range(4):
            off = F.lit(0.0)
            for d in DIMENSIONS:
                cells = cells.withColumn("scale", F.col(f"goal_{d}") / F.sum("weight").over(Window.partitionBy(d)))
                off = F.greatest("off", F.abs(F.col("scale") - 1)) if d != DIMENSIONS[0] else F.abs(F.col("scale") - 1)
                cells = cells.withColumn("off", off).withColumn("weight", F.col("weight") * F.coalesce("scale", F.lit(0.0)))
        cells = cells.checkpoint()
        if (cells.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return cells


def _probabilities(cells: DataFrame, keep: float) -> DataFrame:
    """Cells with a ``probability``: their weight per token times one scale for all, 1 at most.

    The kept tokens are the least sum over all choices of cells to keep whole.
    So a scale is large enough if it is for every run of cells in the order of
    their rates, and the same holds for what the cells kept whole lack.
    """
    rate = F.col("weight") / F.col("tokens")
    ranked = Window.orderBy(rate.desc(), *DIMENSIONS)
    so_far, rest = (ranked.rowsBetween(*ends) for ends in (
        (Window.unboundedPreceding, 0), (0, Window.unboundedFollowing)))
    everything = Window.partitionBy()
    fits = (F.sum("weight").over(so_far) - SHORT * F.sum("weight").over(everything)) / F.sum("tokens").over(so_far)
    missing = keep * F.sum("tokens").over(everything) - F.sum("tokens").over(so_far) + F.col("tokens")
    cells = cells.withColumns({"fits": fits, "keeps": F.try_divide(missing, F.sum("weight").over(rest))})
    scale = F.greatest(F.try_divide(F.lit(1.0), F.max("fits").over(everything)), F.max("keeps").over(everything))
    return cells.select(*DIMENSIONS, F.coalesce(F.least(F.lit(1.0), rate * scale), F.lit(0.0)).alias("probability"))


def mixing_weights(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, flatten: float = FLATTEN,
                   topic: Column | None = None, seed: int = 7, keep: float | None = None) -> DataFrame:
    """Return (document, source, lang, topic, tokens, probability, selected), one row per input row.

    ``document`` is the whole input row as a struct, so its columns cannot clash
    with the new ones. ``targets`` may give shares by dimension and category;
    categories it leaves out get none. Where a dimension has no targets, its
    shares are the corpus shares to the power ``flatten``. Tokens are words, at
    least one per document. Null and empty categories count as one. A document
    is selected by a hash of its id and text: repeated rows share their fate, and
    the same seed gives the same sample. If the targets contradict each other,
    the weights after the last sweep are used. At least the share ``keep`` of all
    tokens is kept in expectation, even if the sample then misses its targets; by
    default that is ``KEEP``, or nothing if there are ``targets``.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in DIMENSIONS[:2]),
        (topic_of(text) if topic is None else topic).alias("topic"),
        F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).cast("long").alias("tokens"))
    cells = _raked(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint(), targets, flatten)
    if keep is None:
        keep = 0.0 if targets else KEEP
    rates = _probabilities(cells, keep)
    chance = F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(bounded_broadcast(rates), list(DIMENSIONS)).select(
        "document", *DIMENSIONS, "tokens", "probability", (chance < F.col("probability")).alias("selected"))


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The selected documents, with the columns they came with; see ``mixing_weights``."""
    return mixing_weights(docs, **options).where("selected").select("document.*")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document its cell, its tokens, the probability to keep it and the decision."""
    mixed = mixing_weights(spark.read.parquet(table_path(root, "documents")))
    return mixed.select("document.doc_id", *DIMENSIONS, "tokens", "probability", "selected")
