"""Find credentials in texts: by fixed patterns, and by how random a string looks.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Beyond them, every long string of letters and digits is tested for
randomness in the alphabet it seems to be written in: are its characters spread
evenly (chi-squared), do they change between the alphabet's halves as often as
chance has it (runs), and are neighbours independent (serial correlation)? A
string is only let go if the tests reject randomness under false-discovery
control over all strings of the corpus, in which longer strings, on which the
tests are more powerful, must show stronger evidence. The weights for that are
bounded and average 1, so a few very long strings do not change what is found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sequence import number_rows
from ..session import work_dir
from ..sources.tables import table_path

#: Kind: expression, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Strings to test: at least this many characters, with a letter and a digit.
LONG = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets in the order they are tried: expression, number of characters.
ALPHABETS = {"hex": (r"^[0-9a-f]+$|^[0-9A-F]+$", 16), "base32": (r"^[A-Z2-7]+$", 32),
             "base36": (r"^[a-z0-9]+$|^[A-Z0-9]+$", 36), "base64": (r"", 64)}
FALSE_DISCOVERIES = 0.05
#: Strings longer than this need no stronger evidence than strings of this length.
LONGEST_WEIGHTED = 80


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, kind: str, expression: str, group: int) -> Column:
    """Non-overlapping matches in turn, each with the number of code points since the one before."""
    order = list(PATTERNS).index(kind) if kind in PATTERNS else len(PATTERNS)
    hits = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(expression), F.lit(group)) if group else hits
    gaps = F.slice(F.split(text, expression, -1), F.lit(1), F.size(hits))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), groups.alias("group")), lambda m, i: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"),
        F.length(m["hit"]).alias("size"), F.length(m["group"]).alias("measured"),
        (m["hit"] if kind == "random" else F.lit(None).cast("string")).alias("string")))
    return F.when(text.rlike(expression), found)


def _placed(found: DataFrame) -> DataFrame:
    """Matches with their place in the text; random-looking candidates that overlap a pattern's span are left out.

    Places are running sums, and overlaps are seen from the nearest spans on either
    side, so the work grows with the number of a text's matches.
    """
    least = F.create_map(*(F.lit(x) for kind, rule in PATTERNS.items() for x in (kind, rule[2])))
    in_turn = Window.partitionBy("row", "order").orderBy("i")
    ahead = Window.partitionBy("row").orderBy("start")
    behind = Window.partitionBy("row").orderBy(F.desc("start"))
    pattern = F.col("kind") != "random"
    return (found.select("row", "doc_id", F.inline("matches"))
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_turn))
            .withColumn("start", F.col("end") - F.col("size"))
            .where(~pattern & F.col("string").rlike("[0-9]") & F.col("string").rlike("[A-Za-z]")
                   | pattern & (F.col("measured") >= F.element_at(least, F.col("kind"))))
            .withColumns({"reached": F.max(F.when(pattern, F.col("end"))).over(ahead),
                          "next": F.min(F.when(pattern, F.col("start"))).over(behind)})
            .where(pattern | (F.coalesce(F.col("reached") <= F.col("start"), F.lit(True))
                              & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))))
            .select("row", "doc_id", "start", "order", "end", "kind", "size", "string"))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * z + 0.070566 * z * z * z)))


def _randomness(string: Column) -> Column:
    """Combined p-value of the three tests under the hypothesis that the string is random."""
    size = F.lit(64)
    for expression, letters in reversed([a for a in ALPHABETS.values() if a[0]]):
        size = F.when(string.rlike(expression), letters).otherwise(size)

    def tested(s: Column) -> Column:
        codes, n, k = s["codes"], s["n"].cast("double"), s["k"].cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda a, c: a + F.pow(
            F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
        chi, free = k / n * squares - n, k - 1
        # Wilson and Hilferty: the cube root of a chi-squared value is close to normal.
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.arrays_zip(F.slice(codes, 1, s["n"] - 1).alias("a"), F.slice(codes, 2, s["n"] - 1).alias("b"))
        mean = s["mean"]
        above = F.size(F.filter(codes, lambda x: x > mean)).cast("double")
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > mean) != (p["b"] > mean))).cast("double")
        expected = 2 * above * (n - above) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
        variance = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean)) / F.greatest(
            variance, F.lit(0.01)) * F.sqrt(n)
        both = lambda z: 2 * _tail(F.abs(z))
        return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), both((changes - expected) / spread), both(serial)))

    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c).cast("double"))
    # The mean is computed before the tests: inside them it would be summed up again for every character.
    return _let(F.struct(codes.alias("codes"), F.length(string).alias("n"), size.alias("k")), lambda s: _let(F.struct(
        *(s[c].alias(c) for c in ("codes", "n", "k")),
        (F.aggregate(s["codes"], F.lit(0.0), lambda a, x: a + x) / s["n"]).alias("mean")), tested))


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, spans), one row per input row.

    A span has start, order, end and kind; spans are sorted by start, then by kind
    in the order of ``PATTERNS``, with kind ``random`` last. Positions count code
    points and the end is exclusive. Random strings that overlap a pattern's span
    are not listed again. Null and empty texts have no spans; repeated rows have
    equal spans. Other columns are not read.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = [(kind, *rule[:2]) for kind, rule in PATTERNS.items()] + [("random", LONG, 0)]
    # Written down before use, so that the row numbers stay the same; the texts are not needed any more.
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.flatten(F.array_compact(F.array(*(_matches(text, *rule) for rule in rules)))).alias("matches")).checkpoint()
    spans = _placed(found).withColumn("p", F.when(F.col("kind") == "random", _randomness(F.col("string")))).drop("string").checkpoint()

    # Benjamini and Hochberg with weights: a p-value is divided by its string's weight, which falls with the length.
    capped = F.least("size", F.lit(LONGEST_WEIGHTED)).cast("double")
    strings = spans.where("kind = 'random'")
    count, mean = strings.agg(F.count("*"), F.avg(1 / capped)).first()
    weighted = F.col("p") * capped * F.lit(float(mean or 1))
    ranked = number_rows(strings.withColumn("weighted", weighted), ["weighted", "doc_id", "start"], "rank")
    limit = ranked.where(F.col("weighted") <= F.col("rank") * false_discoveries / max(count, 1)).agg(
        F.max("weighted")).first()[0]
    kept = (spans.where((F.col("kind") != "random") | (weighted > F.lit(-1.0 if limit is None else limit)))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("spans")))
    none = F.array().cast(kept.schema["spans"].dataType)
    return found.select("row", "doc_id").join(kept, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, where, and a digest of the patterns' spans."""
    spans = F.col("spans")
    listed = lambda s: F.array_join(F.transform(s, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", *(count(kind) for kind in PATTERNS),
        F.sha2(listed(F.filter(spans, lambda m: m["kind"] != "random")), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
