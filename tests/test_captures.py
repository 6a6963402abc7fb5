import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf

from ledgerline.operators import captures as C

HOST = "grocer.example"
T = dt.datetime(2026, 5, 20, 10, 0)

# Storefront page texts below are made up for the tests.
LIST_TEXT = ("My Orders\nArrived in 13 minutes\nRs 726.67\n19 Sep, 8:56 am\n8 items\nReorder\n"
             "Arrived in 1 minute\n?1,247\n14 May\n2 items\n"
             "Arrived in 5 minutes\nno id here at all\n"
             "Arrived in 9 minutes\n₹2,999.99\n29 Feb, 1:00 pm\n")


def captures(spark, rows):
    return spark.createDataFrame(rows, "capture_id bigint, account_id bigint, merchant string, "
                                       "captured_at timestamp, url string, text string")


def test_classify(spark):
    df = captures(spark, [
        (1, 7, "Blinkit", T, f"https://{HOST}/account/orders", "My Orders\n4 May, 1:00 pm"),
        (2, 7, "Blinkit", T, f"https://{HOST}/account/orders", "Log in or Sign up\norder id"),
        (3, 7, "Blinkit", T, "https://other.example/account/orders", "order id"),
        (4, 7, "Blinkit", T, f"https://{HOST}/x", "Order Summary\nChange location"),
        (5, 7, "Blinkit", T, f"https://{HOST}/account/orders", ""),
    ])
    got = {r.capture_id: tuple(r)[1:] for r in C.classify_captures(df, HOST).collect()}
    assert got[1] == (False, False, True, False)
    assert got[2] == (True, False, False, False)
    assert got[3] == (False, False, False, False)
    assert got[4] == (False, True, False, True)
    assert got[5] == (False, False, False, False)


def test_cards_and_normalize(spark):
    df = captures(spark, [(1, 7, "Blinkit", T, f"https://{HOST}/account/orders", LIST_TEXT)])
    cards = C.extract_listings(df, HOST)
    got = {r.position: (r.short_id, r.amount_text, r.date_text) for r in cards.collect()}
    # The card at position 2 has no digits near its header and is dropped.
    assert got == {0: ("726", "726.67", "19 Sep, 8:56 am"), 1: ("1,247", "1,247", "14 May"),
                   3: ("2,999", "2,999.99", "29 Feb, 1:00 pm")}
    sample = cards.filter("position = 1").first().text_sample
    assert sample == "Arrived in 1 minute ?1,247 14 May 2 items "
    norm = {r.position: (r.listed_at, r.order_time, r.amount)
            for r in C.normalize_listings(cards, 2026).collect()}
    assert norm[0][0] == dt.datetime(2026, 9, 19, 8, 56) and norm[0][1] == "0856"
    assert norm[1][:2] == (None, None) and str(norm[1][2]) == "1247.00"
    assert norm[3][:2] == (None, "1300")


def test_filter_listings_examples(spark):
    rows = [(1, i, 7, "Blinkit", d) for i, d in enumerate(
        ["14 May, 2:30 pm", "14 May, 12:05 am", "16 May, 12:00 pm", "29 Feb, 1:00 pm", "14 May"])]
    cards = spark.createDataFrame(rows, "capture_id bigint, position int, account_id bigint, "
                                        "merchant string, date_text string")
    cards = cards.withColumn("amount_text", F.lit(None).cast("string"))
    cutoffs = spark.createDataFrame([(7, "Blinkit", dt.datetime(2026, 5, 14, 14, 30))],
                                    "account_id bigint, merchant string, cutoff timestamp")
    kept = C.filter_listings(cards, C.normalize_listings(cards, 2026), cutoffs, True)
    assert sorted(r.position for r in kept.collect()) == [0, 3, 4]


def test_order_ids(spark):
    df = captures(spark, [
        (1, 7, "Blinkit", T, f"https://{HOST}/account/orders/ORD51000000874",
         "Order summary\nOrder ID\nORD51000000874"),
        (2, 7, "Blinkit", T, f"https://{HOST}/account/orders/details?ref=1", "Order summary\n"
         "Order id: 5100-001576"),
        (3, 7, "Blinkit", T, f"https://{HOST}/account/orders/AB12CD34#x", "Bill total 5"),
        (4, 7, "Blinkit", T, f"https://{HOST}/account/orders", "Bill total 5"),
    ])
    got = {r.capture_id: (r.order_id, r.source) for r in C.extract_order_ids(df).collect()}
    assert got == {1: ("ORD51000000874", "token"), 2: ("5100-001576", "label"),
                   3: ("AB12CD34", "url"), 4: (None, None)}


def test_dedupe_keeps_first_card(spark):
    rows = [(2, 7, "B", T, 0, "5", "5", "1 May", "a"), (1, 7, "B", T, 3, "5", "5", "1 May", "b"),
            (1, 7, "B", T, 4, "5", "5", None, "c"), (3, 7, "B", T, 0, "5", "5", None, "d")]
    cards = spark.createDataFrame(rows, "capture_id bigint, account_id bigint, merchant string, "
                                        "captured_at timestamp, position int, short_id string, "
                                        "amount_text string, date_text string, text_sample string")
    assert sorted(r.text_sample for r in C.dedupe_listings(cards).collect()) == ["b", "c"]


def test_cursor_lag_counts_cards_at_or_after_the_mark(spark):
    cards = spark.createDataFrame(
        [(1, 0, 7, "Blinkit"), (1, 1, 7, "Blinkit"), (1, 2, 7, "Blinkit"), (2, 0, 8, "Blinkit")],
        "capture_id bigint, position int, account_id bigint, merchant string")
    normalized = spark.createDataFrame(
        [(1, 0, dt.datetime(2026, 5, 14, 14, 30)), (1, 1, dt.datetime(2026, 5, 14, 14, 29)),
         (1, 2, None), (2, 0, dt.datetime(2026, 1, 1))],
        "capture_id bigint, position int, listed_at timestamp_ntz")
    cursors = spark.createDataFrame(
        [(7, "Blinkit", dt.datetime(2026, 5, 14, 14, 30), None),
         (9, "Blinkit", dt.datetime(2026, 5, 1), None)], SCHEMA_CURSORS)
    got = {r.account_id: (r.newest_listed, r.pending)
           for r in C.cursor_lag(cursors, cards, normalized).collect()}
    assert got == {7: (dt.datetime(2026, 5, 14, 14, 30), 1), 9: (None, 0)}


SCHEMA_CURSORS = "account_id bigint, merchant string, last_fetched_at timestamp, last_order_id string"


def _cards_by_rule(captures):
    """Order cards cut from capture text by plain string rules, independently of Spark."""
    import re
    header = re.compile(r"Arrived in\s+\d+\s+minutes?", re.I)
    out = {}
    for c in captures:
        text = c["text"] or ""
        starts = [m.start() for m in header.finditer(text)]
        for pos, (a, b) in enumerate(zip(starts, starts[1:] + [len(text)])):
            card = text[a:b]
            head = header.match(card)
            window = card[head.end():head.end() + 12 + 200]
            m = re.match(r"(.{0,12}?)([0-9,]+)", window, re.S)
            if not m:
                continue
            flat = re.sub(r"\s+", " ", card)
            amount = re.search(r"(?:₹|Rs\.?|\?|£)\s*([0-9,]+(?:\.[0-9]+)?)", flat)
            date = re.search(r"([0-9]{1,2}\s+(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
                             r"[a-z]*(?:,\s*[0-9]{1,2}:[0-9]{2}\s*(?:am|pm))?)", flat, re.I)
            out[(c["capture_id"], pos)] = (m.group(2), amount.group(1) if amount else None,
                                           date.group(1) if date else None, flat[:160])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cards_match_plain_string_rules(spark, folder):
    root = sf(folder)
    caps = spark.read.parquet(f"{root}/order_captures.parquet")
    lists = C.classify_captures(caps, HOST).filter("order_list").select("capture_id")
    rows = [r.asDict() for r in caps.join(lists, "capture_id").collect()]
    want = _cards_by_rule(rows)
    got = {(r.capture_id, r.position): (r.short_id, r.amount_text, r.date_text, r.text_sample)
           for r in C.extract_listings(caps, HOST).collect()}
    assert got == want and len(got) > 100
