"""Run one job from the command line (for example under spark-submit).

    python -m ledgerline list
    python -m ledgerline run verification_outcome_totals --tables /data/receipts --out /data/out/totals

``run`` writes the job's result as Parquet to ``--out`` (which must not
exist yet). Jobs that keep versions or manifests write those under the
session's ``spark.checkpoint.dir`` as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["verification", "ledger_jobs", "file_jobs", "invoice_jobs", "fetch_jobs",
               "chat_jobs", "merge_jobs", "batch", "stream_jobs"]


def jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` function of the plans modules, by name."""
    found = {}
    for mod in JOB_MODULES:
        module = importlib.import_module(f"ledgerline.plans.{mod}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: ``list`` the jobs or ``run`` one and write its result."""
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from .session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.out)
    print(f"{args.job}: wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
