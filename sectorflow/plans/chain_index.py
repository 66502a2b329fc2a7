"""A sector index that compares like with like, with a momentum test and yearly figures built on it.

A plain sum of caps jumps when a member joins, leaves or misses a delivery.
The chained index only compares, from one of the sector's days to the next, the
caps of the members that have one on both days, and multiplies these ratios up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import cap_in_100m
from sectorflow.operators.feeds import index_series, latest_caps
from sectorflow.operators.market import DEFAULT_START, as_date
from sectorflow.operators.membership import member_spans, of_sectors, on_valid_days
from sectorflow.plans.returns import MAIN_INDEX
from sectorflow.session import ensure_checkpoint_dir
from sectorflow.sources.raw import Tables

# A cap more than this many times the one before, or the other way round, is taken for a unit error.
MOST_CHANGE = 10
PERFORMANCE_DAY = dt.date(2024, 12, 31)


def _matched_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of members with believable caps on both days and the sums of these caps."""
    mv, base = F.col("mv"), F.col("base_mv")
    alike = (mv <= MOST_CHANGE * base) & (base <= MOST_CHANGE * mv)
    return rows.groupBy(*keys).agg(F.count(F.when(alike, 1)).alias("n"), F.sum(F.when(alike, mv)).alias("now"),
                                   F.sum(F.when(alike, base)).alias("before"))


def sector_chain_index(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                       start: dt.date | str = DEFAULT_START, base: float = 1000.0,
                       bk_codes: list[str] | None = None) -> DataFrame:
    """Each sector's chained index per day, ``base`` on its first day with a cap.

    Members are those of the snapshot in force on the day.  Caps that are NULL or not above 0 count as missing.
    From one of the sector's days to its next, the level moves by the summed caps of the members that have one on
    both days; without any it stays.  Columns: bk_code, trade_date, n_matched (those members), level.

    A security's previous cap is looked up once, before its row fans out to sectors.  That is nearly always the cap
    on the sector's previous day.  If it is later, because the sector had no member with a cap in between, the cap
    on the sector's day is joined for these few days alone.  To tell, the sums per sector and day are computed and
    checkpointed when this function is called.
    """
    start = as_date(start)
    own = Window.partitionBy("ts_code").orderBy("trade_date")
    caps = (latest_caps(stock_caps, start).where(F.col("trade_date") >= F.lit(start))
            .select("ts_code", "trade_date", cap_in_100m("total_mv").alias("mv")).where("mv > 0"))
    chained = caps.withColumns({"base_date": F.lag("trade_date").over(own), "base_mv": F.lag("mv").over(own)})
    spans = member_spans(of_sectors(members, bk_codes), listings)
    sums = _matched_sums(on_valid_days(chained, spans, "ts_code"), "bk_code", "trade_date", "base_date")
    ensure_checkpoint_dir(sums.sparkSession)
    sums = sums.checkpoint()  # from here on a few rows per sector and day
    earlier = (Window.partitionBy("bk_code").orderBy(F.unix_date("trade_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    sums = sums.withColumn("last_date", F.max("trade_date").over(earlier))
    skipped = sums.where("base_date > last_date").select("bk_code", "trade_date", "last_date").distinct()
    direct = F.col("base_date") == F.col("last_date")
    parts = sums.select("bk_code", "trade_date", *[F.when(direct, F.col(c)).alias(c) for c in ("n", "now", "before")])
    if not skipped.isEmpty():
        then = caps.select("ts_code", F.col("trade_date").alias("last_date"), F.col("mv").alias("base_mv"))
        looked_up = (on_valid_days(skipped, spans, "bk_code")
                     .join(chained.drop("base_mv"), ["ts_code", "trade_date"]).where("base_date > last_date")
                     .join(then, ["ts_code", "last_date"]))
        parts = parts.unionByName(_matched_sums(looked_up, "bk_code", "trade_date"))
    days = (parts.groupBy("bk_code", "trade_date")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("int").alias("n_matched"),
                 (F.sum("now").cast("double") / F.sum("before").cast("double")).alias("ratio")))
    up_to = Window.partitionBy("bk_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("bk_code", "trade_date", "n_matched",
                       (F.lit(float(base)) * F.product(F.coalesce("ratio", F.lit(1.0))).over(up_to)).alias("level"))


def _monthly_returns(levels: DataFrame, *keys: str) -> DataFrame:
    """Last ``level`` of each calendar month and its percent change from the month before (NULL if that has none)."""
    ends = (levels.groupBy(*keys, F.trunc("trade_date", "month").alias("month"))
            .agg(F.max(F.struct("trade_date", "level"))["level"].alias("level")))
    w = Window.partitionBy(*keys).orderBy("month")  # one row per month
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    return ends.select(*keys, "month", F.when(follows, (F.col("level") / F.lag("level").over(w) - 1) * 100).alias("ret"))


def sector_momentum_backtest(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, index_quotes: DataFrame,
                             k: int = 10, index: str = MAIN_INDEX) -> DataFrame:
    """Month by month, the mean return of the ``k`` sectors that were strongest in the month before.

    Returns are those of the chained index, compared to 6 places, ties to the smaller code.  A picked sector
    without a return in the month is left out; a month without any gives no row.  Columns: month (its first day),
    n_held, ret, index_ret and value (what 1 invested at the start has become).
    """
    returns = _monthly_returns(sector_chain_index(members, listings, stock_caps), "bk_code")
    own = Window.partitionBy("bk_code").orderBy("month")
    next_month = F.add_months("month", 1)
    # Each pick carries its own sector's return of the month after, so nothing is joined back.
    ranked = returns.select("bk_code", "ret", "month",
                            F.when(F.lead("month").over(own) == next_month, F.lead("ret").over(own)).alias("next_ret"))
    best = Window.partitionBy("month").orderBy(F.round("ret", 6).desc(), "bk_code")
    picks = ranked.where(F.col("ret").isNotNull()).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    held = (picks.groupBy(next_month.alias("month"))
            .agg(F.count("next_ret").cast("int").alias("n_held"), F.avg("next_ret").alias("ret")).where("n_held > 0"))
    closes = index_series(index_quotes, index).select(F.lit(index).alias("index"), "trade_date", F.col("close").cast("double").alias("level"))
    market = _monthly_returns(closes, "index").select("month", F.col("ret").alias("index_ret"))
    # One row per month is left, so a single window partition is enough.
    up_to = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (held.join(market, "month", "left")
            .select("month", "n_held", "ret", "index_ret", F.product(1 + F.col("ret") / 100).over(up_to).alias("value")))


def sector_performance(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, index_quotes: DataFrame,
                       as_of: dt.date | str = PERFORMANCE_DAY, index: str = MAIN_INDEX) -> DataFrame:
    """Past returns, volatility and worst fall of every sector's chained index, and of the market index, at ``as_of``.

    Returns go back 1, 3 and 12 calendar months from ``as_of`` to the last day on or before then; without one they
    are NULL.  volatility (standard deviation of the daily changes) and max_fall (the largest fall from a level to a
    later one) cover the year's days.  All are in percent, rounded to 6 places.  Series without a day in the last
    12 months are left out.  The market index appears under its own code.  Columns: bk_code, last_date, ret_1m,
    ret_3m, ret_1y, volatility, max_fall.
    """
    as_of = F.lit(as_date(as_of))
    market = index_series(index_quotes, index).where("close > 0").select(
        F.lit(index.strip().upper()).alias("bk_code"), "trade_date", F.col("close").cast("double").alias("level"))
    levels = (sector_chain_index(members, listings, stock_caps).select("bk_code", "trade_date", "level")
              .union(market).where(F.col("trade_date") <= as_of))
    # All windows are keyed by series and hold its days, so the levels are shuffled once.
    whole = Window.partitionBy("bk_code")
    w = whole.orderBy("trade_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.struct("trade_date", "level")
    bases = {f"base_{k}": F.max(F.when(F.col("trade_date") <= F.add_months(as_of, -k), point)).over(whole) for k in (1, 3, 12)}
    year = (levels.withColumns(bases | {"last": F.max(point).over(whole)})
            .where((F.col("last.trade_date") > F.add_months(as_of, -12))
                   & (F.col("base_12").isNull() | (F.col("trade_date") >= F.col("base_12.trade_date"))))
            .withColumns({"change": (F.col("level") / F.lag("level").over(w) - 1) * 100,
                          "fall": (1 - F.col("level") / F.max("level").over(so_far)) * 100}))

    def since(months):
        base = F.col(f"base_{months}")
        return F.when(base["trade_date"] < F.col("last.trade_date"), F.round((F.col("last.level") / base["level"] - 1) * 100, 6))

    return (year.groupBy("bk_code", "last", *bases)
            .agg(F.round(F.stddev_samp("change"), 6).alias("volatility"), F.round(F.max("fall"), 6).alias("max_fall"))
            .select("bk_code", F.col("last.trade_date").alias("last_date"), since(1).alias("ret_1m"), since(3).alias("ret_3m"),
                    since(12).alias("ret_1y"), "volatility", "max_fall"))


# --- jobs --------------------------------------------------------------------------------

def sector_chain_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_chain_index(t.members, t.listings, t.stock_caps)


def sector_momentum_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_momentum_backtest(t.members, t.listings, t.stock_caps, t.index_quotes)


def sector_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_performance(t.members, t.listings, t.stock_caps, t.index_quotes)
