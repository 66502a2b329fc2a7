"""How closely sectors move together, and how closely stocks follow their sectors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import clean_code
from sectorflow.operators.feeds import latest_quotes
from sectorflow.operators.market import DEFAULT_START, as_date, sector_daily_series
from sectorflow.operators.membership import listed_members_of, of_pairs
from sectorflow.plans.overlays import DEFAULT_AS_OF, one_year_before
from sectorflow.sources.raw import Tables

BLOCKS = 8  # sectors are dealt into so many blocks; each pair of blocks is one task's work


def _year_returns(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, as_of: dt.date) -> DataFrame:
    """Sector returns that are not NULL, of the year up to ``as_of``."""
    return (sector_daily_series(members, listings, stock_caps, DEFAULT_START)
            .where((F.col("trade_date") > F.lit(one_year_before(as_of))) & (F.col("trade_date") <= F.lit(as_of)))
            .where(F.col("pct_chg").isNotNull()).select("bk_code", "trade_date", "pct_chg"))


def correlate(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one series with each row of ``others``; missing values are NaN.

    Values are whole numbers, so sums are exact and a series that is constant on the common days is found as such.
    """
    common = ~np.isnan(others) & ~np.isnan(series)
    n = common.sum(axis=1)
    x, y = (np.where(common, values, 0.0) for values in (series, others))
    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = (np.where(common, values - (values.sum(axis=1) / n)[:, None], 0.0) for values in (x, y))
        corr = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return n, np.clip(corr, -1.0, 1.0)


def _correlate_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of sectors between two blocks, or within one."""
    series = np.full((len(rows), 1 + max(max(days) for days in rows["days"])), np.nan)
    for i, (days, returns) in enumerate(zip(rows["days"], rows["returns"])):
        series[i, days] = returns
    codes, blocks = rows["bk_code"].to_numpy(), rows["block"].to_numpy()
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    found = []
    for i, code in enumerate(codes):
        partners = np.flatnonzero((codes > code) & (within | (blocks != blocks[i])))
        n, corr = correlate(series[i], series[partners])
        found.append(pd.DataFrame({"bk_a": code, "bk_b": codes[partners], "n_days": n, "corr": corr})[n >= 2])
    return pd.concat(found)


def sector_return_correlation(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                              as_of: dt.date | str = DEFAULT_AS_OF, blocks: int = BLOCKS) -> DataFrame:
    """Correlation of the daily cap-change returns of every pair of sectors over the year up to ``as_of``.

    Each pair counts the days on which both have a return, two at least; corr is NULL if one of them never changes
    on those days.  A sector's year is one row of at most 366 numbers.  These rows are dealt into blocks, and each
    pair of blocks is compared in one task, so no day is joined with itself.  Columns: bk_a, bk_b, n_days, corr.
    """
    as_of = as_date(as_of)
    returns = _year_returns(members, listings, stock_caps, as_of)
    day = F.date_diff("trade_date", F.lit(one_year_before(as_of))).alias("day")
    years = (returns.groupBy("bk_code").agg(F.sort_array(F.collect_list(F.struct(day, (F.col("pct_chg") * 100).cast("double").alias("ret")))).alias("r"))
             .select("bk_code", F.col("r.day").alias("days"), F.col("r.ret").alias("returns"),
                     F.pmod(F.xxhash64("bk_code"), F.lit(blocks)).alias("block")))
    dealt = (years.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return dealt.groupBy("low", "high").applyInPandas(_correlate_blocks, "bk_a string, bk_b string, n_days int, corr double")


def stock_sector_tracking(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, stock_quotes: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF, pairs: DataFrame | None = None) -> DataFrame:
    """Correlation and slope of each stock's daily change on its sector's, over the year up to ``as_of``.

    ``pairs`` (ts_code, bk_code) restricts the run; pairs that are no listed members give no row.  Days count if
    both have a change, two at least.  Both figures are NULL if the sector never changes on these days, corr also if
    the stock doesn't.  All come from sums that combine before the shuffle.  Columns: ts_code, bk_code, n_days,
    corr, beta.
    """
    as_of = as_date(as_of)
    if pairs is not None:  # other sectors need no series
        sectors = pairs.select(clean_code("bk_code").alias("chosen"))
        members = members.join(sectors, clean_code(members["bk_code"]) == F.col("chosen"), "left_semi")
    listed = of_pairs(listed_members_of(members, listings), pairs).select("ts_code", "bk_code")
    cutoff = one_year_before(as_of)
    quotes = (latest_quotes(stock_quotes, cutoff).where((F.col("trade_date") > F.lit(cutoff)) & (F.col("trade_date") <= F.lit(as_of)))
              .where(F.col("pct_chg").isNotNull()).select("ts_code", "trade_date", F.col("pct_chg").cast("double").alias("stock")))
    sector = _year_returns(members, listings, stock_caps, as_of).withColumn("sector", F.col("pct_chg").cast("double"))
    sums = (quotes.join(listed, "ts_code").join(sector, ["bk_code", "trade_date"])
            .groupBy("ts_code", "bk_code")
            .agg(F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.covar_pop("stock", "sector").alias("together"), F.var_pop("sector").alias("spread"),
                 F.var_pop("stock").alias("own")))
    moves = F.col("spread") > 0
    return sums.where("n_days >= 2").select(
        "ts_code", "bk_code", "n_days", F.when(moves & (F.col("own") > 0), F.col("together") / F.sqrt(F.col("spread") * F.col("own"))).alias("corr"),
        F.when(moves, F.col("together") / F.col("spread")).alias("beta"))


# --- jobs --------------------------------------------------------------------------------

def sector_return_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_return_correlation(t.members, t.listings, t.stock_caps)


def stock_sector_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_sector_tracking(t.members, t.listings, t.stock_caps, t.stock_quotes)
