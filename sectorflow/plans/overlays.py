"""Date-aligned series for charts: a stock or the index against a stored sector cap.

Only days present on both sides are kept and ``pos`` numbers them from 0, so
days missing on either side leave no gap on the chart's x axis.  The window
that numbers the rows is keyed by series (a stock-sector pair or a sector)
and only holds one trailing year of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import clean_code, parse_day
from sectorflow.operators.feeds import index_series, latest_quotes
from sectorflow.operators.market import as_date
from sectorflow.operators.membership import latest_snapshot_rows, member_rows, of_pairs, of_sectors
from sectorflow.sources.raw import Tables

DEFAULT_AS_OF = dt.date(2024, 12, 31)
MAIN_INDEX = "000001.SH"


def one_year_before(as_of: dt.date) -> dt.date:
    """The same calendar day a year earlier; 29 February becomes 28 February."""
    try:
        return as_of.replace(year=as_of.year - 1)
    except ValueError:
        return as_of.replace(year=as_of.year - 1, day=28)


def _stored_days(sector_series: DataFrame, cutoff: dt.date) -> DataFrame:
    stored = sector_series.select(clean_code("bk_code").alias("bk_code"),
                                  parse_day("trade_date").alias("trade_date"), "total_mv")
    # Rows repeated in the store are copies; keep one per key.
    return (stored.where(F.col("trade_date") > F.lit(cutoff))
            .dropDuplicates(["bk_code", "trade_date"]))


def stock_sector_overlay(stock_quotes: DataFrame, members: DataFrame, sector_series: DataFrame,
                         as_of: dt.date | str = DEFAULT_AS_OF, pairs: DataFrame | None = None) -> DataFrame:
    """Each member stock's close beside its sector's stored cap over the trailing year.

    ``pairs`` (ts_code, bk_code) restricts the run to these, which get the same rows as in a run for all.

    Pairs are (ts_code, bk_code) where the security code without its
    exchange suffix is in the sector's latest snapshot; listings are not
    consulted.  Non-members and sectors without stored rows give nothing.
    """
    cutoff = one_year_before(as_of_date(as_of))
    stored = _stored_days(sector_series, cutoff)
    # Sectors without stored days are left out before the quotes fan out to them.
    held = (latest_snapshot_rows(member_rows(members)).select("bk_code", "stock_code").distinct()
            .join(stored.select("bk_code").distinct(), "bk_code", "left_semi"))
    quotes = (latest_quotes(stock_quotes, cutoff).where(F.col("trade_date") > F.lit(cutoff))
              .select("ts_code", "trade_date", "close",
                      F.expr("substring(ts_code, 1, length(ts_code) - 3)").alias("stock_code")))
    if pairs is not None:
        quotes = quotes.join(pairs.select(clean_code("ts_code").alias("ts_code")), "ts_code", "left_semi")
    rows = of_pairs(quotes.join(held, "stock_code"), pairs).join(stored, ["bk_code", "trade_date"])
    w = Window.partitionBy("ts_code", "bk_code").orderBy("trade_date")
    return rows.select("ts_code", "bk_code",
                       (F.row_number().over(w) - 1).cast("int").alias("pos"),
                       "trade_date", "close", "total_mv")


def index_sector_overlay(index_quotes: DataFrame, sector_series: DataFrame,
                         as_of: dt.date | str = DEFAULT_AS_OF, index: str = MAIN_INDEX,
                         bk_codes: list[str] | None = None) -> DataFrame:
    """The index close beside the stored cap of every sector, or of those in ``bk_codes``, over the trailing year."""
    cutoff = one_year_before(as_of_date(as_of))
    ix = index_series(index_quotes, index).where(F.col("trade_date") > F.lit(cutoff))
    rows = _stored_days(of_sectors(sector_series, bk_codes), cutoff).join(ix.select("trade_date", "close"), "trade_date")
    w = Window.partitionBy("bk_code").orderBy("trade_date")
    return rows.select("bk_code", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                       "trade_date", "close", "total_mv")


def as_of_date(value: dt.date | str | None) -> dt.date:
    return dt.date.today() if value is None else as_date(value)


def stock_sector_overlay_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_sector_overlay(t.stock_quotes, t.members, t.sector_series)


def index_sector_overlay_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return index_sector_overlay(t.index_quotes, t.sector_series)
