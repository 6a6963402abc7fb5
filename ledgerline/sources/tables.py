"""Explicit schemas and readers for the input tables.

Every table is read with its schema spelled out, so nothing is inferred from
the files and a column that an old writer did not produce comes back as null
instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "DECIMAL(18,2)"

SCHEMAS: dict[str, str] = {
    "ledger": (
        "order_id STRING, account_id BIGINT, sha256 STRING, filename STRING, merchant STRING, "
        "date DATE, order_time STRING, currency STRING, listing_amount DECIMAL(18,2), "
        "pdf_amount DECIMAL(18,2), chosen_amount DECIMAL(18,2), amount_source STRING, "
        "receipt_type STRING, status STRING, draft_url STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"
    ),
    "stored_files": "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY",
    "invoice_pages": "sha256 STRING, page_no INT, text STRING",
    "order_captures": (
        "capture_id BIGINT, account_id BIGINT, merchant STRING, captured_at TIMESTAMP, "
        "url STRING, text STRING"
    ),
    "order_downloads": (
        "capture_id BIGINT, position INT, detail_capture_id BIGINT, filename STRING, sha256 STRING"
    ),
    "fetch_cursors": (
        "account_id BIGINT, merchant STRING, last_fetched_at TIMESTAMP, last_order_id STRING"
    ),
    "chat_messages": (
        "message_id BIGINT, account_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, kind STRING, "
        "text STRING, filename STRING, mime_type STRING, content BINARY"
    ),
    "model_responses": "sha256 STRING, payload STRING, attempts INT, error STRING",
    "review_decisions": (
        "order_id STRING, choice STRING, amount_text STRING, date_text STRING, decided_at TIMESTAMP"
    ),
    "ledger_changes": (
        "seq BIGINT, order_id STRING, kind STRING, chosen_amount DECIMAL(18,2), "
        "amount_source STRING, date DATE, filename STRING, draft_url STRING, logged_at TIMESTAMP"
    ),
    "legacy_records": (
        "seq BIGINT, account_id BIGINT, sha256 STRING, filename STRING, merchant STRING, date DATE, "
        "amount DECIMAL(18,2), currency STRING, status STRING, draft_url STRING"
    ),
    "expense_policy": (
        "receipt_type STRING, exact_max DECIMAL(18,2), limit_min DECIMAL(18,2), "
        "over_limit_action STRING"
    ),
    "review_flags": "order_id STRING, account_id BIGINT, reason STRING, flagged_at TIMESTAMP",
    "policy_candidates": (
        "candidate STRING, receipt_type STRING, exact_max DECIMAL(18,2), limit_min DECIMAL(18,2), "
        "over_limit_action STRING"
    ),
}


def columns(name: str) -> list[str]:
    """Column names of a table, in schema order."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]


LEDGER_COLUMNS = columns("ledger")


def ledger_rows(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """New ledger rows from some of their columns; the others are null, both times are ``now``."""
    rows = rows.withColumns({c: F.lit(now).cast("timestamp") for c in ("created_at", "updated_at")})
    empty = rows.sparkSession.createDataFrame([], SCHEMAS["ledger"])
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in empty.schema))


def table_path(root: str, name: str) -> str:
    """Path of one table file under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path by which a file stream reads one table, be it a single file or a folder of part files.

    A stream takes a single file only from a pattern, so the name is written as one that nothing else matches.
    """
    return table_path(root, f"{{{name}}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Stored instants are UTC and business days are UTC days; pin the
        # session zone so date and time formatting agree with the data.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            override = self.__dict__.get("overrides", {}).get(name)
            return override if override is not None else read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Tables":
        """A view of the same folder with some tables replaced (e.g. a newer ledger)."""
        out = Tables(self.spark, self.root)
        out.overrides = {**self.__dict__.get("overrides", {}), **tables}
        return out
