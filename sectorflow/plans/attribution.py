"""Where a sector's daily move comes from, and what joining a sector does to a stock.

The weighted return splits exactly into its members' contributions.  The cap
change splits into price moves, caps that appear or go missing, and a rest, which
explains why the two returns of a sector can disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import CAP, cap_in_100m, clean_code, parse_day
from sectorflow.operators.feeds import conform_quotes, index_series, landed_since, latest_caps
from sectorflow.operators.market import DEFAULT_START, as_date
from sectorflow.operators.membership import listed_members_of, member_rows
from sectorflow.plans.returns import DEFAULT_EXCLUSIVE_START, MAIN_INDEX, quoted_members
from sectorflow.sources.raw import Tables

SPLIT = "decimal(28,8)"


def member_contribution(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, stock_quotes: DataFrame,
                        start: dt.date | str = DEFAULT_EXCLUSIVE_START) -> DataFrame:
    """How many percentage points each quoted member added to its sector's weighted return, per day > start.

    The contributions of a sector and day, summed and rounded to 2 places, are its weighted return.
    Columns: bk_code, ts_code, trade_date, weight, pct_chg, contribution (NULL if either factor is).
    """
    rows = quoted_members(members, listings, stock_caps, stock_quotes, start).where(F.col("quoted").isNotNull())
    return rows.select("bk_code", "ts_code", "trade_date", "weight", "pct_chg",
                       (F.col("weight") * F.col("pct_chg")).cast("decimal(21,7)").alias("contribution"))


def sector_cap_breakdown(members: DataFrame, listings: DataFrame, stock_caps: DataFrame, stock_quotes: DataFrame,
                         start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Each sector's cap change since its previous observed day, split by cause.

    mv_change = mv_in - mv_out + price + other, where mv_in are the caps of members that had none on the previous
    day, mv_out the previous caps of members that have none now, and price what the quoted moves of the others
    explain (a missing quote counts as no move).  other holds share issues, misreported caps and missing quotes.
    A NULL cap counts as missing.

    A security's previous cap is looked up once, before its row fans out to sectors.  As a sector's days include all
    days of its members, a member had a cap on the sector's previous day if and only if its own previous cap is of
    that day, so members are never joined to themselves.
    """
    start = as_date(start)
    quotes = conform_quotes(landed_since(stock_quotes, start))[0].select("ts_code", "trade_date", "pct_chg")
    caps = (latest_caps(stock_caps, start).where(F.col("trade_date") >= F.lit(start))
            .select("ts_code", "trade_date", cap_in_100m("total_mv").alias("mv")))
    earlier = Window.partitionBy("ts_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("mv").isNotNull(), F.struct("trade_date", "mv"))
    paired = (caps.join(quotes, ["ts_code", "trade_date"], "left")
              .withColumn("base", F.when(F.col("mv").isNotNull(), F.last(known, ignorenulls=True).over(earlier)))
              .select("ts_code", "trade_date", "mv", F.col("base.trade_date").alias("base_date"), F.col("base.mv").alias("base_mv"),
                      (F.col("base.mv") * F.coalesce("pct_chg", F.lit(0).cast("decimal(12,4)")) * F.lit("0.01").cast("decimal(2,2)"))
                      .alias("price")))
    sums = (paired.join(listed_members_of(members, listings).select("bk_code", "ts_code"), "ts_code")
            .groupBy("bk_code", "trade_date", "base_date")
            .agg(F.sum("mv").alias("mv"), F.sum("base_mv").alias("base_mv"), F.sum("price").cast(SPLIT).alias("price")))
    before = Window.partitionBy("bk_code").orderBy(F.unix_date("trade_date")).rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("bk_code").orderBy("trade_date")
    stayed = F.col("base_date") == F.col("last_date")

    def total(column, where=None):
        return F.coalesce(F.sum(F.when(where, F.col(column)) if where is not None else F.col(column)), F.lit(0))

    days = (sums.withColumn("last_date", F.max("trade_date").over(before))
            .groupBy("bk_code", "trade_date", "last_date")
            .agg(total("mv").alias("mv"), total("mv", stayed).alias("kept_mv"), total("base_mv", stayed).alias("kept_base"),
                 total("price", stayed).cast(SPLIT).alias("price"))
            .withColumn("last_mv", F.lag("mv").over(own)).where(F.col("last_date").isNotNull()))
    return days.select("bk_code", "trade_date", "last_date", (F.col("mv") - F.col("last_mv")).cast(CAP).alias("mv_change"),
                       (F.col("mv") - F.col("kept_mv")).cast(CAP).alias("mv_in"),
                       (F.col("last_mv") - F.col("kept_base")).cast(CAP).alias("mv_out"), "price",
                       ((F.col("kept_mv") - F.col("kept_base")).cast(CAP) - F.col("price")).cast(SPLIT).alias("other"))


def sector_join_effect(members: DataFrame, listings: DataFrame, stock_quotes: DataFrame, index_quotes: DataFrame,
                       index: str = MAIN_INDEX, span: int = 20) -> DataFrame:
    """Mean return of stocks over the index's on each of the ``span`` days before and after they join a sector.

    A stock joins a sector on its first snapshot there, unless that is the sector's own first.  Day 0 is the first
    index day from then on.  Joins too close to either end of the index's days, and securities not listed before the
    window, are left out.  Columns: bk_type (of the sector), day (-span to span), n (joins with a return that day),
    mean_excess and cum_excess (its running sum).
    """
    rows = member_rows(members).groupBy("bk_code", "stock_code").agg(F.min("update_date").alias("joined"), F.min("bk_type").alias("bk_type"))
    sectors = rows.groupBy("bk_code").agg(F.min("joined").alias("began"), F.min("bk_type").alias("bk_type"))
    joins = rows.drop("bk_type").join(sectors, "bk_code").where(F.col("joined") > F.col("began"))
    # The index has one row per day and joins happen on snapshot days, so one window partition is enough for either.
    by_day = Window.orderBy("trade_date")
    calendar = index_series(index_quotes, index).select(
        "trade_date", F.col("pct_chg").alias("index_pct"), F.row_number().over(by_day).alias("number"),
        F.lag("trade_date", span).over(by_day).alias("first_day"), F.lead("trade_date", span).over(by_day).alias("end_day"))
    marks = calendar.select("trade_date", F.struct("number", "first_day", "end_day").alias("at"), F.lit(False).alias("asked")).union(
        joins.select("joined", F.lit(None), F.lit(True)).distinct())
    from_then = Window.orderBy(F.unix_date("trade_date")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    zero = (marks.withColumn("at", F.first("at", ignorenulls=True).over(from_then)).where("asked")
            .where(F.col("at.first_day").isNotNull() & F.col("at.end_day").isNotNull())
            .select(F.col("trade_date").alias("joined"), F.col("at.number").alias("zero"), "at.first_day"))
    securities = (listings.select(clean_code("ts_code").alias("ts_code"), parse_day("list_date").alias("list_date"))
                  .groupBy("ts_code").agg(F.min("list_date").alias("list_date"))
                  .withColumn("stock_code", F.substring("ts_code", 1, 6)))
    events = (joins.join(zero, "joined").join(securities, "stock_code").where(F.col("list_date") < F.col("first_day"))
              .select("bk_type", "ts_code", "zero"))
    excess = (conform_quotes(stock_quotes)[0].where(F.col("pct_chg").isNotNull()).join(calendar, "trade_date")
              .select("ts_code", "number", (F.col("pct_chg") - F.col("index_pct")).alias("excess")))
    day = F.col("number") - F.col("zero")
    means = (events.join(excess, "ts_code").where(day.between(-span, span))
             .groupBy("bk_type", day.cast("int").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), (F.sum("excess").cast("double") / F.count(F.lit(1))).alias("mean_excess")))
    up_to = Window.partitionBy("bk_type").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.withColumn("cum_excess", F.sum("mean_excess").over(up_to))


# --- jobs --------------------------------------------------------------------------------

def member_contribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return member_contribution(t.members, t.listings, t.stock_caps, t.stock_quotes)


def sector_cap_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_cap_breakdown(t.members, t.listings, t.stock_caps, t.stock_quotes)


def sector_join_effect_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_join_effect(t.members, t.listings, t.stock_quotes, t.index_quotes)
