"""The ledger change log as a stream.

Each micro-batch is reduced to per-column winners (largest seq per order id and
column), and only these are written. A ledger version is the base ledger with the
winners of all micro-batches up to it applied, so writing one costs what the batch
holds, not what the ledger holds. A replayed batch or change (same seq) leaves the
winners as they were: the final ledger equals applying the whole log at once,
whatever the batch boundaries or restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.merges import apply_winners, change_winners, merge_winners
from ..sources.tables import SCHEMAS
from .batches import BatchTable


def ledger_version(spark: SparkSession, ledger: DataFrame, out: str, now: dt.datetime,
                   before: int | None = None) -> DataFrame:
    """``ledger`` with the changes of all micro-batches under ``out``, or of those before one."""
    winners = BatchTable(spark, f"{out}/winners", merge_winners).read(before)
    return ledger if winners is None else apply_winners(ledger, winners, now)


def run_ledger_changes(spark: SparkSession, source: str, ledger: DataFrame, out: str,
                       checkpoint: str, now: dt.datetime, name_filter: str | None = None,
                       max_files_per_trigger: int | None = None,
                       recursive: bool = True) -> DataFrame:
    """Apply every available change file under ``source``; return the newest ledger version."""
    reader = spark.readStream.schema(SCHEMAS["ledger_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    winners = BatchTable(spark, f"{out}/winners", merge_winners)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda changes, batch_id: winners.append(change_winners(changes), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return ledger_version(spark, ledger, out, now)
