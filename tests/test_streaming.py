import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D
from pyspark.sql import functions as F

from ledgerline.operators import merges as M
from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming.changes import run_ledger_changes

NOW = dt.datetime(2026, 6, 1)
T0 = dt.datetime(2026, 5, 1, 10, 0)


def _msg(mid, acct, sec, kind, text=None, name=None, content=None, late=0):
    ts = T0 + dt.timedelta(seconds=sec)
    return (mid, acct, ts, ts + dt.timedelta(seconds=late), kind, text, name, None, content)


# Made-up chat traffic: two accounts, a late delivery, a duplicate delivery and an idle gap.
MESSAGES = [
    _msg(1, 7, 0, "photo", content=b"\xff\xd8 one"), _msg(2, 7, 20, "text", "Y"),
    _msg(3, 7, 40, "text", "1,250"), _msg(4, 7, 60, "text", "14-05-2026", late=7200),
    _msg(5, 8, 0, "document", name="bill.PDF", content=b"%PDF two"),
    _msg(6, 8, 400, "text", "no"),
    _msg(7, 8, 500, "photo", content=b"\xff\xd8 three"), _msg(8, 8, 530, "text", "n"),
    _msg(8, 8, 530, "text", "n", late=60),
    _msg(9, 7, 900, "photo", content=b"\xff\xd8 one"), _msg(10, 7, 905, "text", "/cancel"),
]


def test_stream_changes_equal_batch_changes(spark):
    folder = tempfile.mkdtemp(prefix="changes-stream-")
    ledger = spark.createDataFrame(
        [("A", 1, None, "a.pdf", None, None, None, None, None, None, None, None, "snacks",
          "parsed", None, T0, T0),
         ("B", 1, None, "b.pdf", None, None, None, None, None, None, None, None, "snacks",
          "parsed", None, T0, T0)], SCHEMAS["ledger"])
    changes = [(5, "A", "verified", D("10.00"), "match", None, None, None, T0),
               (3, "A", "needs_approval", D("20.00"), "pdf", None, None, None, T0),
               (4, "A", "filename", None, None, None, "x.pdf", None, T0),
               (9, "B", "drafted", None, None, None, None, "url", T0),
               (9, "B", "drafted", None, None, None, None, "url", T0),
               (1, "Z", "failed", None, None, None, None, None, T0)]
    # A later file carries smaller seq values, and one change is replayed.
    for i, chunk in enumerate([changes[:1], changes[1:4], changes[4:]]):
        spark.createDataFrame(chunk, SCHEMAS["ledger_changes"]).coalesce(1).write.parquet(
            os.path.join(folder, "src", f"part-{i}"))
    got = run_ledger_changes(spark, os.path.join(folder, "src"), ledger,
                             os.path.join(folder, "out"), os.path.join(folder, "ck"), NOW,
                             max_files_per_trigger=1)
    want = M.apply_changes(ledger, spark.createDataFrame(changes, SCHEMAS["ledger_changes"]), NOW)
    cols = ["order_id", "status", "chosen_amount", "filename", "draft_url", "updated_at"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(
        map(tuple, want.select(cols).collect()))
    a = got.filter(F.col("order_id") == "A").first()
    assert (a.status, a.chosen_amount, a.filename) == ("verified", D("10.00"), "x.pdf")
