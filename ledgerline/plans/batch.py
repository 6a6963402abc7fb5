"""The end-to-end batch run and its stage summary.

``run_receipt_batch`` chains the stages of one run - reconcile the folders,
ingest storefront orders, parse pending invoices, verify, plan renames and
moves, export reports, count statuses. Every stage writes its result under
the run folder and the next stage reads it back from there, so a run that
stops part-way resumes from the last committed stage when started again with
the same folder, and no stage recomputes the lineage of the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import files as Fs
from ..operators import ledger as L
from ..operators import verify as V
from ..operators.reconcile import reconcile
from ..session import scratch_dir, work_dir
from ..sources.tables import Tables
from . import store
from .fetch_jobs import ingest_orders, new_downloads
from .file_jobs import export_reports, inventory
from .invoice_jobs import parse_pending
from .params import AS_OF, NOW
from .verification import next_ledger

# (stage, outcome) pairs reported by the stage summary, in display order.
STAGE_OUTCOMES = [("reconcile", "added"), ("reconcile", "tracked"), ("reconcile", "missing"),
                  ("fetch", "new"), ("parse", "parsed"), ("parse", "failed"),
                  ("parse", "missing"), ("rename", "renamed"), ("rename", "skipped"),
                  ("rename", "failed")]


def stage_summary(reconciled: DataFrame, missing: DataFrame, new: DataFrame,
                  parse_outcomes: DataFrame, renames: DataFrame) -> DataFrame:
    """Counts per (stage, outcome), including the outcomes that did not occur."""
    counted = (reconciled.select(F.lit("reconcile").alias("stage"),
                                 F.when(F.col("outcome") == "adopted", "added")
                                 .otherwise("tracked").alias("outcome"))
               .unionByName(missing.select(F.lit("reconcile").alias("stage"),
                                           F.lit("missing").alias("outcome")))
               .unionByName(new.select(F.lit("fetch").alias("stage"), F.lit("new").alias("outcome")))
               .unionByName(parse_outcomes.select(F.lit("parse").alias("stage"), "outcome"))
               .unionByName(renames.select(F.lit("rename").alias("stage"), "outcome"))
               .groupBy("stage", "outcome").agg(F.count(F.lit(1)).alias("receipts")))
    labels = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(o).alias("outcome"))
                                for s, o in STAGE_OUTCOMES]))
    grid = reconciled.sparkSession.range(1).select(labels)
    return (grid.join(F.broadcast(counted), ["stage", "outcome"], "left")
            .select("stage", "outcome",
                    F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts")))


def stage_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts per batch stage and outcome (reconcile, fetch, parse, rename), zeros included."""
    t = Tables(spark, root)
    work_dir(spark)
    files = inventory(t).checkpoint()
    outcomes, _ = reconcile(files, t.ledger, NOW)
    parse_outcomes, _ = parse_pending(t.ledger, files, t.invoice_pages, AS_OF, NOW)
    return stage_summary(outcomes, Fs.find_missing_files(t.ledger, files), new_downloads(t),
                         parse_outcomes, Fs.rename_verified(t.ledger, files))


def run_receipt_batch(t: Tables, out: str, run_id: str = "run-0001",
                      use_decisions: bool = True, fetch: bool = True,
                      export: bool = True) -> DataFrame:
    """Run every batch stage under ``out``; return the final status counts.

    Besides the ledger versions, the run folder holds the reconcile outcomes,
    the fetch arrivals, the parse outcomes, the verification summary, the
    rename and move manifests, the stage summary and the exported reports.

    ``fetch=False`` skips the storefront ingest, ``export=False`` stops
    before filing reports, and ``use_decisions=False`` verifies without
    reviewers' answers.
    """
    # Hash the stored files once; every stage joins on this inventory.
    files = store.write_table(inventory(t), f"{out}/00-inventory")
    rec, led1 = reconcile(files, t.ledger, NOW)
    rec = store.write_table(rec, f"{out}/10-reconcile/outcomes")
    led1 = store.write_table(led1, f"{out}/10-reconcile/ledger")
    missing = store.write_table(Fs.find_missing_files(t.ledger, files),
                                f"{out}/10-reconcile/missing")

    if fetch:
        ingest_orders(t.replace(ledger=led1), f"{out}/20-fetch", NOW)
        led2 = t.spark.read.schema(led1.schema).parquet(f"{out}/20-fetch/ledger")
        new = t.spark.read.parquet(f"{out}/20-fetch/arrivals")
    else:
        led2, new = led1, files.limit(0)

    parse_out, led3 = parse_pending(led2, files, t.invoice_pages, AS_OF, NOW, f"{out}/30-parse/rows")
    parse_out = store.write_table(parse_out, f"{out}/30-parse/outcomes")
    led3 = store.write_table(led3, f"{out}/30-parse/ledger")

    if use_decisions:
        decided = V.verify_reviewed(led3, t.review_decisions, t.expense_policy, AS_OF)
        decided = store.write_table(decided, f"{out}/40-verify/decided").drop("reason")
    else:
        decided = store.write_table(V.verify_auto(led3, t.expense_policy, AS_OF),
                                    f"{out}/40-verify/decided")
    led4 = store.write_table(next_ledger(led3, decided), f"{out}/40-verify/ledger")
    store.write_table(V.verification_summary(decided.filter(F.col("status") != "parsed")),
                      f"{out}/40-verify/summary")

    renames = store.write_table(Fs.rename_verified(led4, files), f"{out}/50-plan/renames")
    store.write_table(Fs.plan_moves(led4, files), f"{out}/50-plan/moves")
    store.write_table(stage_summary(rec, missing, new, parse_out, renames),
                      f"{out}/55-summary")

    if export:
        export_reports(led4, files, f"{out}/60-export", run_id)
        led5 = t.spark.read.schema(led4.schema).parquet(f"{out}/60-export/{run_id}/ledger")
    else:
        led5 = led4
    return store.write_table(L.status_counts(led5), f"{out}/70-status/counts")


def run_receipt_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch run in a fresh run folder; returns the final status counts."""
    return run_receipt_batch(Tables(spark, root), scratch_dir(spark, "batch"))
