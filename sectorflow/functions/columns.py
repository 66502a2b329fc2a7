"""Cleaning, parsing and exact-rounding column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation.  Money and percentages stay decimal end to end; Spark rounds
decimals half away from zero, which is the rounding the sector figures use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of codes, names and link text.
WHITESPACE = " \t\n\r\f\u000b"

# A security code: six digits, a dot, and the exchange (Shanghai, Shenzhen, Beijing).
TS_CODE_PATTERN = r"^[0-9]{6}\.(SH|SZ|BJ)\z"
# A sector code: BK and four digits.
BK_CODE_PATTERN = r"^BK[0-9]{4}\z"
# A stock code: exactly six digits.
STOCK_CODE_PATTERN = r"^[0-9]{6}\z"
# A day as delivered by the feeds.
DAY_TEXT_PATTERN = r"^[0-9]{8}\z"

# Sector type labels by kind: industry, concept, region.
SECTOR_TYPE_LABELS = {"industry": "行业板块", "concept": "概念板块", "region": "地区板块"}

CAP = "decimal(18,2)"
WEIGHT = "decimal(9,3)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space (including new lines) from both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code, the form in which codes are compared."""
    return F.upper(strip(c))


def parse_day(c: str | Column) -> Column:
    """Read yyyyMMdd text as a date; anything else, impossible days included, is NULL."""
    c = col_(c)
    return F.when(c.rlike(DAY_TEXT_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def format_day(c: str | Column) -> Column:
    """Write a date back as yyyyMMdd text, the stored series' format."""
    return F.date_format(col_(c), "yyyyMMdd")


def is_ts_code(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(TS_CODE_PATTERN), F.lit(False))


def is_bk_code(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(BK_CODE_PATTERN), F.lit(False))


def is_stock_code(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(STOCK_CODE_PATTERN), F.lit(False))


def cap_in_100m(total_mv: str | Column) -> Column:
    """A stock cap in 10,000 yuan rescaled to 100 million yuan, rounded to 2 places."""
    divisor = F.lit(10000).cast("decimal(5,0)")
    return F.round(col_(total_mv) / divisor, 2).cast(CAP)


def pct_change(cur: str | Column, prev: str | Column) -> Column:
    """(cur / prev - 1) * 100 rounded to 2 places; NULL on a NULL side or a zero base.

    The ratio of two decimal(18,2) values keeps 20 decimal places, so the
    rounding to 2 places is exact for any realistic cap.
    """
    ratio = F.try_divide(col_(cur).cast(CAP), col_(prev).cast(CAP))
    return F.round((ratio - F.lit(1)) * F.lit(100).cast("decimal(3,0)"), 2).try_cast(CAP)


def weight(part: str | Column, total: str | Column) -> Column:
    """part / total rounded to 3 places; NULL on a NULL side or a zero total."""
    ratio = F.try_divide(col_(part).cast(CAP), col_(total).cast(CAP))
    return F.round(ratio, 3).try_cast(WEIGHT)


def sector_type_label(kind: str) -> str:
    """The stored label of a sector kind; an unknown kind is an error."""
    try:
        return SECTOR_TYPE_LABELS[kind]
    except KeyError:
        raise ValueError(f"unknown sector kind {kind!r}; expected one of "
                         f"{sorted(SECTOR_TYPE_LABELS)}") from None
