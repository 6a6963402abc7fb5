"""Receipt folders: inventory, lookups and file plans.

Stored files live under ``<root>/<account_id>/<zone>/<url-encoded name>``.
The inventory keeps only the hash of each file's bytes, so file content is
dropped before any shuffle; every join below is an equi-join on
(account_id, filename) or on the content hash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (blank_to_null, extension, path_account, path_name,
                              path_zone, stem)

ZONES = ["inbox", "processed", "needs-approval", "failed"]
# Zones that a ledger receipt's file is looked up in, in order of preference.
LOOKUP_ZONES = ["inbox", "processed"]
# Zones that the reconcile and missing-file checks scan; needs-approval is not
# scanned, so held files there are reported missing.
SCANNED_ZONES = ["inbox", "processed", "failed"]

NAMED_FILES = 5_000
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_receipt_folders(spark: SparkSession, root: str | list[str], glob: str | None = None) -> DataFrame:
    """Read a receipt folder tree as binary files, in the stored-files layout.

    Spark's binary-file source skips empty files and names starting with '_'
    or '.', so those never appear in the inventory.
    """
    reader = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def refresh_inventory(spark: SparkSession, root: str, previous: DataFrame | None = None) -> DataFrame:
    """Inventory of a receipt folder tree, with ``modification_time``, that reads only new and changed files.

    ``previous`` is the result of an earlier call. Files with the path, time and size
    they had there keep their hash unread. Few others are opened by name; if there
    are more than ``NAMED_FILES``, all files at least as new as the oldest of them are.
    """
    found = read_receipt_folders(spark, root)
    if previous is None:
        return _hashed(found)
    same = ["path", "modification_time", "length"]
    listed = found.select(*same)  # without the content, files are listed but not opened
    kept = previous.join(listed, same, "left_semi")
    changed = listed.join(previous, same, "left_anti")
    names = [r.path for r in changed.select("path").limit(NAMED_FILES + 1).collect()]
    if not names:
        return kept
    if len(names) <= NAMED_FILES:
        opened = read_receipt_folders(spark, [re.sub(r"([\\{}\[\]*?,^])", r"\\\1", name) for name in names])
    else:
        oldest = changed.agg(F.min("modification_time")).first()[0]
        opened = found.where(F.col("modification_time") >= F.lit(oldest)).join(changed.select("path"), "path", "left_semi")
    return kept.unionByName(_hashed(opened))


def _hashed(stored_files: DataFrame) -> DataFrame:
    return scan_files(stored_files, "modification_time")


def scan_files(stored_files: DataFrame, *more: str) -> DataFrame:
    """One typed row per stored file: account, zone, decoded name, extension, size, hash, and columns in ``more``."""
    name = path_name("path")
    return stored_files.select(
        "path",
        path_account("path").alias("account_id"),
        path_zone("path").alias("zone"),
        name.alias("filename"),
        extension(name).alias("extension"),
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"), *more)


def _zone_rank(zones: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(z) for z in zones]), F.col("zone"))


def locate_files(ledger: DataFrame, files: DataFrame, zones: list[str] = LOOKUP_ZONES, *more: str) -> DataFrame:
    """Each ledger row's file: the first zone in ``zones`` holding its name, else missing; with its columns in ``more``."""
    best = (files.filter(F.col("zone").isin(*zones))
            .groupBy("account_id", "filename")
            .agg(F.min(F.struct(_zone_rank(zones).alias("rank"), "path", "zone", *more)).alias("f")))
    rows = ledger.select("order_id", "account_id", blank_to_null("filename").alias("filename"))
    return (rows.join(best, ["account_id", "filename"], "left")
            .select("order_id", F.col("f.zone").alias("zone"), F.col("f.path").alias("path"),
                    F.col("f").isNotNull().alias("found"), *(F.col("f")[c].alias(c) for c in more)))


def find_missing_files(ledger: DataFrame, files: DataFrame,
                       zones: list[str] = SCANNED_ZONES) -> DataFrame:
    """Ledger rows whose recorded name is in none of the scanned zones of their account."""
    present = files.filter(F.col("zone").isin(*zones)).select("account_id", "filename")
    rows = ledger.filter(blank_to_null("filename").isNotNull()).select(
        "order_id", "account_id", "filename", "status")
    return rows.join(present, ["account_id", "filename"], "left_anti")


def lookup_receipts(keys: DataFrame, ledger: DataFrame, by: str = "sha256") -> DataFrame:
    """Per distinct key (an order id, file hash or file name): its first ledger receipt.

    ``keys`` has a column named ``by``. The receipt is the ledger row with
    that key first by (created_at, order_id); ``already_drafted`` tells
    whether any row with the key is drafted (false on a miss). Null keys
    match nothing.
    """
    wanted = keys.select(by).distinct()
    by_key = (ledger.filter(F.col(by).isNotNull())
              .groupBy(by)
              .agg(F.min_by(F.struct(F.col("order_id").alias("o"), F.col("status").alias("s")),
                            F.struct("created_at", "order_id")).alias("r"),
                   F.max((F.col("status") == "drafted").cast("int")).alias("drafted")))
    return (wanted.join(by_key, by, "left")
            .select(by, F.col("r.o").alias("order_id"), F.col("r.s").alias("status"),
                    F.coalesce(F.col("drafted") == 1, F.lit(False)).alias("already_drafted")))


def known_identifiers(ledger: DataFrame, files: DataFrame,
                      zones: list[str] = LOOKUP_ZONES) -> DataFrame:
    """Identifiers that mark an order as downloaded: ledger ids and names, PDF names and tokens."""
    pdfs = files.filter(F.col("zone").isin(*zones) & F.col("filename").endswith(".pdf"))
    token = F.regexp_extract(stem("filename"), "ORD[^_]*", 0)
    return (ledger.select(F.col("order_id").alias("identifier"))
            .unionByName(ledger.filter(F.col("filename").isNotNull())
                         .select(F.col("filename").alias("identifier")))
            .unionByName(pdfs.select(F.col("filename").alias("identifier")))
            .unionByName(pdfs.select(F.nullif(token, F.lit("")).alias("identifier"))
                         .filter(F.col("identifier").isNotNull()))
            .distinct())


def duplicate_contents(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Content hashes stored more than once: in several files or several ledger rows."""
    marks = (files.select("sha256", "zone", "account_id", F.lit(1).alias("f"), F.lit(0).alias("r"))
             .unionByName(ledger.filter(F.col("sha256").isNotNull()).select(
                 "sha256", F.lit(None).cast("string").alias("zone"), "account_id",
                 F.lit(0).alias("f"), F.lit(1).alias("r"))))
    return (marks.groupBy("sha256")
            .agg(F.sum("f").cast("bigint").alias("files"),
                 F.array_sort(F.collect_set("zone")).alias("zones"),
                 F.sum("r").cast("bigint").alias("receipts"),
                 F.count_distinct("account_id").alias("accounts"))
            .filter((F.col("files") >= 2) | (F.col("receipts") >= 2)))


def distinct_contents_per_account(stored_files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Files and estimated distinct contents per account folder (HyperLogLog++)."""
    return (stored_files.select(path_account("path").alias("account_id"), "content")
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.approx_count_distinct(F.xxhash64("content"), rsd).cast("double")
                 .alias("distinct_contents")))


# ----------------------------------------------------------------- rename and move plans

CANONICAL_NAME = r"^Blinkit_ORD[A-Za-z0-9]+_\d{4}-\d{2}-\d{2}_\d{4}_\d+\.pdf$"
NAME_PREFIX = "Blinkit"


def canonical_name(order_id: Column, date: Column, hhmm: Column, amount: Column,
                   prefix: str = NAME_PREFIX) -> Column:
    """``<prefix>_<id>_<yyyy-MM-dd>_<HHMM>_<amount rounded half-even>.pdf``."""
    whole = F.bround(amount, 0).cast("decimal(38,0)").cast("string")
    return F.concat(F.lit(prefix + "_"), order_id, F.lit("_"), F.date_format(date, "yyyy-MM-dd"),
                    F.lit("_"), hhmm, F.lit("_"), whole, F.lit(".pdf"))


def rename_verified(ledger: DataFrame, files: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Rename plan for verified receipts: outcome, reason and target name per row."""
    verified = ledger.filter(F.col("status") == "verified")
    located = locate_files(verified, files)
    rows = verified.join(located, "order_id")
    target = canonical_name(F.col("order_id"), F.col("date"),
                            F.coalesce(F.col("order_time"), F.lit("0000")),
                            F.col("chosen_amount"), prefix)
    taken = (files.select("account_id", "zone", F.col("filename").alias("__target")).distinct()
             .withColumn("__taken", F.lit(True)))
    rows = (rows.withColumn("__target", target)
            .join(taken, ["account_id", "zone", "__target"], "left"))
    name = F.col("filename")
    outcome_reason = (
        F.when(blank_to_null(name).isNull(), F.array(F.lit("failed"), F.lit("no filename")))
        .when(~F.col("found"), F.array(F.lit("failed"), F.lit("missing")))
        .when(F.coalesce(extension(name), F.lit("")) != "pdf",
              F.array(F.lit("skipped"), F.lit("not pdf")))
        .when(name.rlike(CANONICAL_NAME), F.array(F.lit("skipped"), F.lit("canonical")))
        .when(F.col("date").isNull(), F.array(F.lit("failed"), F.lit("no date")))
        .when(F.col("chosen_amount").isNull(), F.array(F.lit("failed"), F.lit("no amount")))
        .when(F.coalesce(F.col("__taken"), F.lit(False)) & (F.col("__target") != name),
              F.array(F.lit("failed"), F.lit("conflict")))
        .otherwise(F.array(F.lit("renamed"), F.lit(None).cast("string"))))
    return (rows.withColumn("__or", outcome_reason)
            .select("order_id", "zone", "filename",
                    F.when(F.col("__or")[1].isNull() | (F.col("__or")[1] == "conflict"),
                           F.col("__target")).alias("target_name"),
                    F.col("__or")[0].alias("outcome"), F.col("__or")[1].alias("reason")))


def plan_moves(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Moves of held receipts to needs-approval and drafted ones to processed, collision-safe."""
    rows = ledger.filter(F.col("status").isin("needs_approval", "drafted"))
    located = locate_files(rows, files).filter(F.col("zone") == "inbox")
    rows = (rows.join(located, "order_id")
            .withColumn("to_zone", F.when(F.col("status") == "needs_approval",
                                          F.lit("needs-approval")).otherwise(F.lit("processed"))))
    taken = files.select("account_id", F.col("zone").alias("to_zone"), "filename",
                         F.lit(True).alias("__taken")).distinct()
    rows = rows.join(taken, ["account_id", "to_zone", "filename"], "left")
    name = F.col("filename")
    ext = F.when(F.instr(name, ".") > 0, F.concat(F.lit("."), F.substring_index(name, ".", -1))
                 ).otherwise(F.lit(""))
    suffix = F.when(F.col("status") == "needs_approval", F.lit("_dup")).otherwise(
        F.coalesce(F.concat(F.lit("_"), F.substring(blank_to_null("sha256"), 1, 8)), F.lit("_dup")))
    target = F.when(F.coalesce(F.col("__taken"), F.lit(False)),
                    F.concat(stem(name), suffix, ext)).otherwise(name)
    return rows.select("order_id", F.col("path").alias("from_path"), "to_zone",
                       target.alias("target_name"))
