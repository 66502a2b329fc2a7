"""What happens inside a sector on a day: where money trades, and how many members take part in a move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import CAP
from sectorflow.operators.feeds import latest_quotes, latest_turnover, listed_securities
from sectorflow.operators.market import DEFAULT_START, as_date
from sectorflow.operators.membership import listed_members_of, of_sectors
from sectorflow.sources.raw import Tables

AMOUNTS_PER_100M = 100_000  # traded amounts come in 1,000 yuan


def sector_turnover_daily(members: DataFrame, listings: DataFrame, stock_turnover: DataFrame, stock_quotes: DataFrame,
                          start: dt.date | str = DEFAULT_START, bk_codes: list[str] | None = None) -> DataFrame:
    """Each sector's traded amount (100 million yuan), its share of the market's, and its amount-weighted return.

    The market counts every listed security once.  The return is over members with both an amount and a quote.
    Quotes are joined while there is one row per security and day, before the fan-out to sectors.  Columns: bk_code,
    trade_date, amount, share, pct_chg_tw.
    """
    start = as_date(start)
    since = F.col("trade_date") >= F.lit(start)
    traded = latest_turnover(stock_turnover, start).where(since)
    quotes = latest_quotes(stock_quotes, start).where(since).select("ts_code", "trade_date", "pct_chg")
    market = (traded.join(listed_securities(listings).select("ts_code").distinct(), "ts_code", "left_semi")
              .groupBy("trade_date").agg(F.sum("amount").cast("double").alias("market")))
    rows = (traded.join(quotes, ["ts_code", "trade_date"], "left")
            .withColumn("moved", F.col("amount") * F.col("pct_chg"))
            .join(listed_members_of(of_sectors(members, bk_codes), listings).select("bk_code", "ts_code"), "ts_code"))
    days = rows.groupBy("bk_code", "trade_date").agg(
        F.sum("amount").alias("total"), F.sum("moved").cast("double").alias("moved"),
        F.sum(F.when(F.col("moved").isNotNull(), F.col("amount"))).cast("double").alias("quoted"))
    hundred_million = F.lit(AMOUNTS_PER_100M).cast("decimal(6,0)")
    return days.join(market, "trade_date", "left").select(
        "bk_code", "trade_date", F.round(F.col("total").cast("decimal(28,3)") / hundred_million, 2).cast(CAP).alias("amount"),
        F.try_divide(F.col("total").cast("double"), "market").alias("share"), F.try_divide("moved", "quoted").alias("pct_chg_tw"))


def sector_breadth_daily(members: DataFrame, listings: DataFrame, stock_quotes: DataFrame,
                         start: dt.date | str = DEFAULT_START, bk_codes: list[str] | None = None) -> DataFrame:
    """How many of each sector's members rose, fell or stood still per day, and the one that rose most.

    Members without a change that day don't count; ties for the lead go to the smaller code.  Columns: bk_code,
    trade_date, n_up, n_down, n_flat, leader, leader_pct_chg.
    """
    start = as_date(start)
    quotes = (latest_quotes(stock_quotes, start).where((F.col("trade_date") >= F.lit(start)) & F.col("pct_chg").isNotNull())
              .select("ts_code", "trade_date", "pct_chg"))
    listed = listed_members_of(of_sectors(members, bk_codes), listings).select("bk_code", "ts_code")
    change = F.col("pct_chg")
    days = quotes.join(listed, "ts_code").groupBy("bk_code", "trade_date").agg(
        *[F.count(F.when(sign, 1)).cast("int").alias(name)
          for name, sign in (("n_up", change > 0), ("n_down", change < 0), ("n_flat", change == 0))],
        F.min(F.struct((-change).alias("fall"), "ts_code")).alias("first"))
    return days.select("bk_code", "trade_date", "n_up", "n_down", "n_flat", F.col("first.ts_code").alias("leader"),
                       (-F.col("first.fall")).cast("decimal(12,4)").alias("leader_pct_chg"))


# --- jobs --------------------------------------------------------------------------------

def sector_turnover_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_turnover_daily(t.members, t.listings, t.stock_turnover, t.stock_quotes)


def sector_breadth_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_breadth_daily(t.members, t.listings, t.stock_quotes)
