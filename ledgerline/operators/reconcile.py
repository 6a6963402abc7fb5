"""Reconcile the receipt folders with the ledger.

Every file of the scanned zones is matched to the ledger by, in order:

1. its order token being a ledger id             -> ``tracked``
2. its content hash being a ledger hash           -> ``renamed`` (that row takes its name)
3. its adoption id (token, else ``manual_`` + 12 hash characters) being a ledger id
                                                  -> ``tracked``
4. otherwise it is adopted as a new ``fetched`` row -> ``adopted``

Files are taken one after the other (account, zone rank, name), and each adoption
changes what later files meet: a file with the same bytes is ``renamed`` onto the
adopted row, until a different file with the same adoption id takes that row
over. ``follow_adoptions`` gives the result of that walk without taking all files
in turn.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.split import split_repeated
from ..functions.text import stem
from ..session import work_dir
from ..sources.tables import LEDGER_COLUMNS, ledger_rows
from .captures import file_token
from .files import SCANNED_ZONES


def _rank(zones: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(z) for z in zones]), F.col("zone"))


def chosen_files(files: DataFrame, zones: list[str] = SCANNED_ZONES) -> DataFrame:
    """The files of the scanned zones with their adoption ids; of equal names in an account the later zone's."""
    token = file_token(stem(F.col("filename")))
    return (files.filter(F.col("zone").isin(*zones)).withColumn("zone_rank", _rank(zones))
            .groupBy("account_id", "filename")
            .agg(F.max_by(F.struct("path", "zone_rank", "sha256"), "zone_rank").alias("w"))
            .select("account_id", "filename", "w.path", "w.zone_rank", "w.sha256", token.alias("token"))
            .withColumn("aid", F.coalesce("token", F.concat(F.lit("manual_"), F.substring("sha256", 1, 12)))))


def _walk(batches):
    """Take the files of each component in order; memory holds one component's rows, not its files."""
    component, holder, held = None, {}, {}  # hash -> row that has it, row -> its hash
    for batch in batches:
        outcomes, rows = [], []
        for part, sha, aid, blocked in zip(*(batch.column(c).to_pylist() for c in ("component", "sha256", "aid", "blocked"))):
            if part != component:
                component, holder, held = part, {}, {}
            if sha in holder:
                outcomes.append("renamed")
                rows.append(holder[sha])
                continue
            rows.append(aid)
            outcomes.append("tracked" if blocked else "adopted")
            if not blocked:
                holder.pop(held.get(aid), None)
                holder[sha], held[aid] = aid, sha
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(outcomes, pa.string()), pa.array(rows, pa.string())],
                                         ["path", "outcome", "order_id"])


def follow_adoptions(files: DataFrame) -> DataFrame:
    """Add ``outcome``, ``order_id`` and ``alone`` to files that the ledger does not know when the walk begins.

    ``files`` has one row per path with ``sha256``, adoption id ``aid``, ``blocked``
    (the ledger has a row with that id, which keeps its content) and ``o``, the
    order of the walk. It is read several times. Most files share neither content nor id with
    another one: they are ``alone`` and get the row of their id. Where no id stands for two contents, the first file of a
    content that may be adopted gets the row and later copies are renamed onto it:
    one aggregate per content, however often it occurs. Only contents that share an
    id with others depend on the order of events. They fall into components,
    which are walked in parallel.
    """
    files, single = split_repeated(files, "sha256", "aid")
    single = single.select("*", F.when(F.col("blocked"), "tracked").otherwise("adopted").alias("outcome"),
                           F.col("aid").alias("order_id"), F.lit(True).alias("alone"))
    files = files.checkpoint()

    open_ = files.where("not blocked").select("aid", "sha256")
    shared = open_.groupBy("aid").agg(F.min("sha256").alias("a"), F.max("sha256").alias("b")).where("a < b")
    disputed = open_.join(shared, "aid", "left_semi").select("sha256").distinct().checkpoint()

    plain = files.join(disputed, "sha256", "left_anti")
    first = plain.where("not blocked").groupBy("sha256").agg(F.min("o").alias("first"), F.min_by("aid", "o").alias("row"))
    later = F.coalesce(F.col("o") > F.col("first"), F.lit(False))
    plain = plain.join(first, "sha256", "left").select(
        "path", F.when(later, "renamed").when(F.col("blocked"), "tracked").otherwise("adopted").alias("outcome"),
        F.when(later, F.col("row")).otherwise(F.col("aid")).alias("order_id"))

    contents = files.join(disputed, "sha256", "left_semi")
    edges = contents.where("not blocked").select(F.concat(F.lit("content "), "sha256"), F.concat(F.lit("row "), "aid"))
    parts = connected_components(edges).where("node like 'content %'").select(
        F.substring_index("node", " ", -1).alias("sha256"), "component")
    walked = (contents.join(parts, "sha256").repartition("component").sortWithinPartitions("component", "o")
              .select("path", "component", "sha256", "aid", "blocked").mapInArrow(_walk, "path string, outcome string, order_id string"))
    return files.join(plain.unionByName(walked), "path").withColumn("alone", F.lit(False)).unionByName(single)


def adopted_rows(files: DataFrame) -> DataFrame:
    """What adopted rows hold after the walk: the last adopted content, the last name, the first file's account."""
    adopted, name = F.col("outcome") == "adopted", F.col("filename")
    merchant = F.when(name.contains("ORD"), "Blinkit").otherwise("Unknown").alias("merchant")
    begun, taken = F.when(adopted, F.col("o")), F.when(F.col("outcome").isin("adopted", "renamed"), F.col("o"))
    several = (files.where("not alone").withColumn("merchant", merchant).groupBy("order_id").agg(
        F.min_by("account_id", begun).alias("account_id"), F.max_by("sha256", begun).alias("sha256"),
        F.max_by("filename", taken).alias("filename"), F.min_by("merchant", begun).alias("merchant"),
        F.max(adopted).alias("new")).where("new").drop("new"))
    return several.unionByName(files.where(F.col("alone") & adopted).select(
        "order_id", "account_id", "sha256", "filename", merchant))


def reconcile(files: DataFrame, ledger: DataFrame, now: dt.datetime,
              zones: list[str] = SCANNED_ZONES) -> tuple[DataFrame, DataFrame]:
    """Return (outcome per file: path, outcome, order_id; next ledger)."""
    work_dir(files.sparkSession)
    ids = ledger.select(F.col("order_id").alias("__id")).distinct()
    by_hash = (ledger.filter(F.col("sha256").isNotNull()).groupBy("sha256")
               .agg(F.min(F.struct("created_at", "order_id")).alias("first"))
               .select("sha256", F.col("first.order_id").alias("__target")))
    f = (chosen_files(files, zones).join(ids, F.col("aid") == F.col("__id"), "left")
         .withColumn("blocked", F.col("__id").isNotNull()).drop("__id").checkpoint())
    by_token = F.col("token").isNotNull() & F.col("blocked")
    tracked = f.where(by_token).select("path", F.lit("tracked").alias("outcome"), F.col("token").alias("order_id"))
    # Most files are tracked by their token, so only the others are looked up by their content.
    f = (f.where(~by_token).join(by_hash, "sha256", "left")
         .withColumn("o", F.struct("account_id", "zone_rank", "filename")).checkpoint())
    known = f.where(F.col("__target").isNotNull()).select(
        "*", F.lit("renamed").alias("outcome"), F.col("__target").alias("order_id"))
    rest = follow_adoptions(f.where(F.col("__target").isNull()))
    # Files of rows that the ledger has already take no part in new rows.
    f = known.withColumn("alone", F.lit(True)).unionByName(rest).checkpoint()

    named = (f.where("outcome = 'renamed'").groupBy("order_id").agg(F.max_by("filename", "o").alias("n_filename")))
    now_ts = F.lit(now).cast("timestamp")
    hit_row = F.col("n_filename").isNotNull()
    old = ledger.join(named, "order_id", "left").select(*[
        F.when(hit_row, F.col("n_filename")).otherwise(F.col(c)).alias(c) if c == "filename"
        else F.when(hit_row, now_ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c) for c in LEDGER_COLUMNS])
    new = adopted_rows(f).withColumn("status", F.lit("fetched"))
    return tracked.unionByName(f.select("path", "outcome", "order_id")), old.unionByName(ledger_rows(new, now))
