"""Member weights and the weighted, cap-based and index returns of each sector.

For sector b, member security i and day t:

    weight(b, i, t)  = round(cap(i, t) / MV(b, t), 3)       same-day caps
    pct_chg_wt(b, t) = round(sum of pct_chg(i, t) * weight(b, i, t), 2)

Weights use the same day's caps and are not rescaled when a member has no
quote that day, so they need not sum to one (see weight_sum_audit).
The per-day sector total is a sum keyed by (sector, day), combined map-side,
and joined back to the members a month at a time; no window is keyed by sector alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import CAP, cap_in_100m, pct_change, weight
from sectorflow.operators.feeds import index_series, latest_caps, latest_quotes
from sectorflow.operators.market import DEFAULT_START, as_date, member_caps, sector_caps, sector_daily_series
from sectorflow.operators.membership import listed_members_of, of_sectors, sector_names
from sectorflow.sources.raw import Tables

DEFAULT_EXCLUSIVE_START = dt.date(2023, 1, 2)
MAIN_INDEX = "000001.SH"


def _weighted(listed: DataFrame, caps: DataFrame, totals: DataFrame, start: dt.date | str,
              others: tuple[str, ...] = (), names: tuple[str, ...] = ()) -> DataFrame:
    """Every member's cap per day > start, with its sector's cap of that day (bk_mv) and its share of it (weight).

    Columns ``others`` of the caps and ``names`` of the listed members are kept.  A security's days travel to its
    sectors as arrays of one month each, so codes and names are shuffled once a month instead of once a day, and the
    sectors' totals, which are few, are the hashed side: no member row is sorted.
    """
    values = ["trade_date", "total_mv", *others]
    month = F.trunc("trade_date", "month").alias("month")
    months = (caps.where(F.col("trade_date") > F.lit(as_date(start)))
              .withColumn("total_mv", cap_in_100m("total_mv"))
              .repartition("ts_code")  # serves both the months and the join to the security's sectors
              .groupBy("ts_code", month).agg(F.collect_list(F.struct(*values)).alias("days"))
              .select("ts_code", "month", *[F.col(f"days.{v}").alias(v) for v in values]))
    sector_months = (totals.groupBy("bk_code", month)
                     .agg(F.map_from_entries(F.collect_list(F.struct("trade_date", "total_mv"))).alias("totals")))
    days = F.transform(F.arrays_zip(*values),
                       lambda day: day.withField("bk_mv", F.try_element_at("totals", day["trade_date"])))
    return (months.join(listed.select("bk_code", "ts_code", *names), "ts_code")
            .join(sector_months.hint("shuffle_hash"), ["bk_code", "month"])
            .select("bk_code", "ts_code", *names, F.inline(days))
            .withColumn("weight", weight("total_mv", "bk_mv")))


def member_weights(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                   start: dt.date | str = DEFAULT_EXCLUSIVE_START) -> DataFrame:
    """Each listed member security's share of its sector's same-day cap (days > start)."""
    listed = listed_members_of(members, listings)
    caps = latest_caps(stock_caps, as_date(start))
    totals = sector_caps(member_caps(listed, caps, start, inclusive=False))
    return (_weighted(listed, caps, totals, start, names=("bk_name", "stock_name"))
            .select("bk_code", "bk_name", "ts_code", "stock_name", "trade_date",
                    F.col("total_mv").alias("stock_mv"), "bk_mv", "weight"))


def quoted_members(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, stock_quotes: DataFrame,
                   start: dt.date | str) -> DataFrame:
    """Every member's cap per day > start with its weight, its sector's cap (bk_mv) and its quote's pct_chg.

    Quotes are left-joined to the caps with a match marker (quoted) while there is one row per security and day,
    before each row fans out to its sectors.
    """
    listed = listed_members_of(members, listings)
    caps = latest_caps(stock_caps, as_date(start))
    totals = sector_caps(member_caps(listed, caps, start, inclusive=False))
    quotes = (latest_quotes(stock_quotes, as_date(start))
              .select("ts_code", "trade_date", "pct_chg", F.lit(1).alias("quoted")))
    return _weighted(listed, caps.join(quotes, ["ts_code", "trade_date"], "left"), totals, start, ("pct_chg", "quoted"))


def _weighted_days(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, stock_quotes: DataFrame,
                   start: dt.date | str) -> DataFrame:
    """Per sector and day > start: total cap, sum of weight times return (not rounded), and number of quoted members."""
    return (quoted_members(members, listings, stock_caps, stock_quotes, start)
            .groupBy("bk_code", "trade_date")
            .agg(F.first("bk_mv").alias("total_mv"),
                 F.sum(F.col("pct_chg") * F.col("weight")).alias("wsum"),
                 F.count("quoted").alias("n_quotes")))


def sector_weighted_return(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                           stock_quotes: DataFrame,
                           start: dt.date | str = DEFAULT_EXCLUSIVE_START) -> DataFrame:
    """Same-day cap-weighted sum of member returns per sector and day (first day included)."""
    days = _weighted_days(members, listings, stock_caps, stock_quotes, start).where(F.col("n_quotes") > 0)
    return (days.join(sector_names(members), "bk_code")
            .select("bk_code", "bk_name", "trade_date", F.round("wsum", 2).cast(CAP).alias("pct_chg")))


def weight_sum_audit(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                     start: dt.date | str = DEFAULT_EXCLUSIVE_START) -> DataFrame:
    """How far each sector's rounded weights are from summing to one, per day."""
    weights = member_weights(members, listings, stock_caps, start)
    return (weights.groupBy("bk_code", "trade_date")
            .agg(F.sum("weight").cast("decimal(12,3)").alias("weight_sum"),
                 F.count(F.lit(1)).cast("int").alias("n_members"),
                 F.count("weight").cast("int").alias("n_weighted")))


def sector_return_comparison(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                             stock_quotes: DataFrame, index_quotes: DataFrame,
                             start: dt.date | str = DEFAULT_EXCLUSIVE_START,
                             index: str = MAIN_INDEX, bk_codes: list[str] | None = None) -> DataFrame:
    """Weighted member return, cap-change return and index return side by side, for all sectors or ``bk_codes``.

    The previous-day lookup runs before dropping days without quotes or without an index row, so such a
    day still serves as the base of the next change.
    """
    members = of_sectors(members, bk_codes)
    weighted = _weighted_days(members, listings, stock_caps, stock_quotes, start)
    w = Window.partitionBy("bk_code").orderBy("trade_date")
    paired = (weighted.withColumn("last_date", F.lag("trade_date").over(w))
              .withColumn("last_mv", F.lag("total_mv").over(w))
              .where(F.col("last_date").isNotNull() & (F.col("n_quotes") > 0)))
    ix = index_series(index_quotes, index).select("trade_date", F.col("pct_chg").alias("pct_chg_ix"))
    return (paired.join(ix, "trade_date")
            .join(sector_names(members), "bk_code")
            .select("bk_code", "bk_name", "trade_date",
                    F.round("wsum", 2).cast(CAP).alias("pct_chg_wt"),
                    pct_change("total_mv", "last_mv").alias("pct_chg_mv"),
                    "pct_chg_ix"))


def sector_index_excess(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                        index_quotes: DataFrame, start: dt.date | str = DEFAULT_START,
                        index: str = MAIN_INDEX) -> DataFrame:
    """Daily cap-change return minus the index return, and its running sum per sector.

    The running sum is a window over one row per sector and day, so a window
    partition never exceeds the number of trading days.
    """
    daily = sector_daily_series(members, listings, stock_caps, start).where(F.col("pct_chg").isNotNull())
    ix = index_series(index_quotes, index).select("trade_date", F.col("pct_chg").alias("pct_chg_ix"))
    joined = daily.join(ix, "trade_date").withColumn(
        "excess", (F.col("pct_chg") - F.col("pct_chg_ix")).cast("decimal(14,4)"))
    w = (Window.partitionBy("bk_code").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("bk_code", "trade_date", "pct_chg", "pct_chg_ix", "excess",
                         F.sum("excess").over(w).cast("decimal(20,4)").alias("cum_excess"))


# --- jobs --------------------------------------------------------------------------------

def member_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return member_weights(t.members, t.listings, t.stock_caps)


def sector_weighted_return_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_weighted_return(t.members, t.listings, t.stock_caps, t.stock_quotes)


def weight_sum_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weight_sum_audit(t.members, t.listings, t.stock_caps)


def sector_return_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_return_comparison(t.members, t.listings, t.stock_caps, t.stock_quotes,
                                    t.index_quotes)


def sector_index_excess_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_index_excess(t.members, t.listings, t.stock_caps, t.index_quotes)
