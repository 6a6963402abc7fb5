"""Column helpers for text, names, money and dates.

All helpers return Spark Columns built from built-in functions, so they run
inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Root folder of the receipt store inside stored file paths.
RECEIPT_ROOT = "/srv/receipts/"


def col(c: str | Column) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """The text without white space of any kind around it."""
    return F.btrim(col(c), F.lit(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes null, so that coalesce treats an empty value as missing."""
    return F.nullif(col(c), F.lit(""))


def merchant_key(c: str | Column = "merchant") -> Column:
    """Merchant for grouping: trimmed, lower-cased, 'unknown' when missing."""
    return F.coalesce(blank_to_null(F.lower(F.trim(col(c)))), F.lit("unknown"))


def or_default(c: str | Column, default: str) -> Column:
    """The value, or ``default`` when it is null or empty."""
    return F.coalesce(blank_to_null(col(c)), F.lit(default))


# ----------------------------------------------------------------- paths

def path_account(path: str | Column = "path", root: str = RECEIPT_ROOT) -> Column:
    """Account id: the path segment right after the receipt root."""
    seg = F.regexp_extract(col(path), _root_pattern(root) + r"([^/]+)/", 1)
    return F.nullif(seg, F.lit("")).try_cast("bigint")


def path_zone(path: str | Column = "path", root: str = RECEIPT_ROOT) -> Column:
    """Zone folder: the second path segment after the receipt root."""
    return F.nullif(F.regexp_extract(col(path), _root_pattern(root) + r"[^/]+/([^/]+)/", 1),
                    F.lit(""))


def _root_pattern(root: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in root)


def url_decode(c: str | Column) -> Column:
    """Percent-decoding of a path segment ('+' stays a plus sign)."""
    return F.try_url_decode(F.replace(col(c), F.lit("+"), F.lit("%2B")))


def path_name(path: str | Column = "path") -> Column:
    """Last path segment, URL-decoded."""
    return url_decode(F.substring_index(col(path), "/", -1))


def extension(name: str | Column) -> Column:
    """Text after the last '.', lower-cased, without the dot; null without a dot."""
    n = col(name)
    return F.when(F.instr(n, ".") > 0, F.lower(F.substring_index(n, ".", -1)))


def stem(name: str | Column) -> Column:
    """Name without its last extension."""
    return F.regexp_replace(col(name), r"\.[^.]*$", "")


# ----------------------------------------------------------------- money

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def to_money(text: Column) -> Column:
    """Decimal text to DECIMAL(18,2), rounding half to even; null if unreadable."""
    wide = F.when(text.rlike(DECIMAL_TEXT), text).try_cast("decimal(38,12)")
    return F.bround(wide, 2).try_cast(MONEY)


def above_zero(text: Column) -> Column:
    """True if the text is a number above zero, before it is rounded to money."""
    return F.coalesce(F.when(text.rlike(DECIMAL_TEXT), text).try_cast("decimal(38,12)") > 0, F.lit(False))


def money_text(c: str | Column) -> Column:
    """Two decimals, no digit grouping: 1250 -> '1250.00'."""
    return col(c).cast(MONEY).cast("string")


# ----------------------------------------------------------------- dates

def make_date(y: Column, m: Column, d: Column) -> Column:
    """Calendar date from parts; null for impossible dates."""
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_dmy(text: Column, sep: str = "-") -> Column:
    """'d-M-yyyy' (one or two digit day and month, four-digit year) to a date."""
    s = "\\" + sep if sep in "-/." else sep
    pattern = rf"^([0-9]{{1,2}}){s}([0-9]{{1,2}}){s}([0-9]{{4}})$"
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")
    return F.when(text.rlike(pattern), make_date(part(3), part(2), part(1)))


def parse_ymd(text: Column, sep: str = "-") -> Column:
    """'yyyy-M-d' to a date."""
    s = "\\" + sep if sep in "-/." else sep
    pattern = rf"^([0-9]{{4}}){s}([0-9]{{1,2}}){s}([0-9]{{1,2}})$"
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")
    return F.when(text.rlike(pattern), make_date(part(1), part(2), part(3)))
