import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from ledgerline.plans.invoice_jobs import merchant_mismatches
from ledgerline.sources.tables import SCHEMAS

# Invoice texts below are made up for the tests.
TOTAL_CASES = [
    ("Zepto voucher on Swiggy\nRs. 10.00", "Swiggy", Decimal("10.00"), 4, None),
    ("Blink Commerce\nTotal 2 9.00 400.50\nAmount in Words: x\nTotal 1 605.75\nAmount in Words: y",
     "Blinkit", Decimal("1006.25"), 1, None),
    ("blinkit\nTotal 5 1.42 255.855\n\nAmount in Words: Rupees only", "Blinkit",
     Decimal("255.86"), 1, None),
    ("blinkit\nTotal 5 1,23,456.00\nAmount in Words", "Blinkit", Decimal("23456.00"), 1, None),
    ("Order Total: 90\nGrand Total: Rs. 1,250.50", "Unknown", Decimal("90.00"), 2, None),
    ("Net Payable:\r\n Rs 417.41", "Unknown", Decimal("417.41"), 2, None),
    ("Rs. 900.00 list, INR 262.00 only", "Unknown", Decimal("262.00"), 3, None),
    ("₹40.00 and ₹310.25", "Unknown", Decimal("310.25"), 4, None),
    ("open hours 9.30", "Unknown", Decimal("9.30"), 4, None),
    ("Total amount, Rs. 50.00", "Unknown", None, 2, "bad amount"),
    ("Thank you", "Unknown", None, None, "no amount"),
    ("Swiggy Instamart\nBill Total ₹1,171.10", "Swiggy Instamart", Decimal("1171.10"), 2, None),
    ("grofers order\nItem total 10.00", "Blinkit", None, None, "no amount"),
]

DATE_CASES = [
    ("01/01/2020 Invoice Date: 14/05/26", dt.date(2026, 5, 14), 1),
    ("Invoice Date: 31-02-2026, sent 3 March 2026", dt.date(2026, 3, 3), 4),
    ("31/02/2026 then 01/03/2026", None, None),
    ("2026-05-14", dt.date(2026, 5, 14), 6),
    ("Invoice Date - 4 Sept 2025", dt.date(2025, 9, 4), 2),
    ("Invoice: 04-Jan-2026", dt.date(2026, 1, 4), 3),
    ("Date 31/7/2025", dt.date(2025, 7, 31), 5),
    ("no date here", None, None),
]


def test_merchant_mismatches(spark):
    t = dt.datetime(2026, 5, 1)
    ledger = spark.createDataFrame(
        [(oid, 1, sha, None, m, None, None, None, None, None, None, None, None, "parsed", None,
          t, t) for oid, sha, m in [("A", "h1", " zepto "), ("B", "h2", None), ("C", "h3", "Zepto"),
                                    ("D", None, "Zepto")]], SCHEMAS["ledger"])
    # Invoice texts are made up for the test.
    pages = spark.createDataFrame([("h1", 1, "Zepto invoice"), ("h2", 1, "Swiggy bill"),
                                   ("h3", 1, "blinkit")], SCHEMAS["invoice_pages"])
    got = {r.order_id: r.invoice_merchant for r in merchant_mismatches(ledger, pages).collect()}
    assert got == {"B": "Swiggy", "C": "Blinkit"}
