import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from ledgerline.session import build_session

DATA = os.environ["TEST_DATA_DIR"]

TABLES = ["ledger", "stored_files", "invoice_pages", "order_captures", "order_downloads",
          "fetch_cursors", "chat_messages", "model_responses", "review_decisions",
          "ledger_changes", "legacy_records", "expense_policy", "review_flags", "policy_candidates"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "ledgerline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerline-tests-"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


def sf(name: str) -> str:
    return os.path.join(DATA, name)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root, sql, columns):
    cols, rows = duck(root, sql)
    idx = [cols.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(df, root, sql):
    got = rows_of(df)
    want = duck_rows(root, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
