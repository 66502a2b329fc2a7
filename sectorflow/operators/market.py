"""Sector market caps built from member caps.

The plan for all sectors at once is: latest cap per security and day
(aggregate keyed by security and day) -> join to listed members on ts_code
(members are the small side) -> per-stock rounding -> sum per (sector, day)
with map-side combine -> previous-day lookup over the aggregated sector-day
rows only.  The only window runs on one row per sector and day, so its
partitions are bounded by the number of trading days, however many stocks a
sector has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import CAP, cap_in_100m, pct_change
from sectorflow.operators.feeds import latest_caps
from sectorflow.operators.membership import listed_members_of, sector_names

DEFAULT_START = dt.date(2023, 1, 3)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def member_caps(listed: DataFrame, caps: DataFrame, start: dt.date | str,
                inclusive: bool = True, *others: str) -> DataFrame:
    """(bk_code, ts_code, trade_date, total_mv) with each cap rescaled and rounded.

    ``listed`` has (bk_code, ts_code); ``caps`` is one row per security and day,
    of which the columns ``others`` are kept too.
    """
    start = as_date(start)
    day = F.col("trade_date")
    caps = caps.where(day >= F.lit(start) if inclusive else day > F.lit(start))
    # Rescale once per security and day, before the join fans each row out to its sectors.
    scaled = caps.select("ts_code", "trade_date", cap_in_100m("total_mv").alias("total_mv"), *others)
    return (scaled.join(listed.select("bk_code", "ts_code"), "ts_code")
            .select("bk_code", "ts_code", "trade_date", "total_mv", *others))


def sector_caps(member_caps_df: DataFrame) -> DataFrame:
    """Sum of rounded member caps per (bk_code, trade_date); NULL when all are NULL."""
    return (member_caps_df.groupBy("bk_code", "trade_date")
            .agg(F.sum("total_mv").cast(CAP).alias("total_mv")))


def with_previous_day(sector_days: DataFrame) -> DataFrame:
    """Number each sector's days and attach the previous day's date and cap."""
    w = Window.partitionBy("bk_code").orderBy("trade_date")
    return (sector_days
            .withColumn("rownum", F.row_number().over(w))
            .withColumn("last_date", F.lag("trade_date").over(w))
            .withColumn("last_mv", F.lag("total_mv").over(w)))


def sector_daily_series(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                        start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Daily sector cap and its change from the previous observed day.

    Columns: bk_code, bk_name, trade_date, total_mv, pct_chg.  A sector's first
    day on or after ``start`` only serves as the base of the next change.
    """
    listed = listed_members_of(members, listings)
    days = sector_caps(member_caps(listed, latest_caps(stock_caps, as_date(start)), start))
    names = sector_names(members)
    paired = with_previous_day(days).where(F.col("last_date").isNotNull())
    return (paired.join(names, "bk_code")
            .select("bk_code", "bk_name", "trade_date", "total_mv",
                    pct_change("total_mv", "last_mv").alias("pct_chg")))
