"""Sector market caps and their daily changes, for every sector in one plan.

For sector b, listed member security i and observed day t (t' the sector's
previous observed day):

    cap(i, t)  = round(total_mv(i, t) / 10000, 2)        per security, first
    MV(b, t)   = sum of cap(i, t), NULLs skipped
    pct(b, t)  = round((MV(b, t) / MV(b, t') - 1) * 100, 2), NULL on a zero base

Membership is each sector's latest snapshot applied to all history, except
in :func:`sector_daily_point_in_time`.  A missing cap row is not filled, so
it shows up as a fall and a rebound of the sector total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import CAP, cap_in_100m, clean_code, format_day, parse_day, pct_change
from sectorflow.operators.feeds import first_and_latest_caps, landed_since, latest_caps, listed_securities
from sectorflow.operators.market import (
    DEFAULT_START, as_date, member_caps, sector_caps, sector_daily_series, with_previous_day)
from sectorflow.operators.membership import (
    listed_members_of, member_rows, member_spans, of_sectors, on_valid_days, sector_names, validity_spans)
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import append_new_groups, keyed_append, replace_table

SERIES_KEYS = ["bk_code", "trade_date"]


# --- building blocks exposed as queries -------------------------------------------------

def member_daily_caps(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                      start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Each listed member security's cap per day on or after ``start``, in 100 million yuan."""
    listed = listed_members_of(members, listings)
    return member_caps(listed, latest_caps(stock_caps, as_date(start)), start)


def sector_market_cap(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                      start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Sum of each sector's rounded member caps per day, the first day included."""
    days = sector_caps(member_daily_caps(members, listings, stock_caps, start))
    return (days.join(sector_names(members), "bk_code")
            .select("bk_code", "bk_name", "trade_date", "total_mv"))


def sector_turnover_share(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                          start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Each sector's share of the whole market's cap per day, which shows money rotating between sectors.

    The market counts every listed security once, whether or not a sector holds it.
    """
    sectors = sector_market_cap(members, listings, stock_caps, start)
    securities = listed_securities(listings).select(F.lit("market").alias("bk_code"), "ts_code").distinct()
    market = sector_caps(member_caps(securities, latest_caps(stock_caps, as_date(start)), start)).select(
        "trade_date", F.col("total_mv").alias("market_mv"))
    share = F.when(F.col("market_mv") != 0, F.col("total_mv").cast("double") / F.col("market_mv").cast("double"))
    return (sectors.join(market, "trade_date")
            .select("bk_code", "trade_date", "total_mv", "market_mv", share.alias("share")))


def sector_cap_change(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                      start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Each sector day numbered from 1 and paired with the previous observed day."""
    days = sector_caps(member_daily_caps(members, listings, stock_caps, start))
    return (with_previous_day(days).where(F.col("rownum") > 1)
            .select("bk_code", "trade_date", F.col("rownum").cast("int").alias("rownum"),
                    "total_mv", "last_date", "last_mv",
                    pct_change("total_mv", "last_mv").alias("pct_chg")))


def sector_daily(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                 start: dt.date | str = DEFAULT_START, bk_codes: list[str] | None = None) -> DataFrame:
    """Daily sector cap and percent change from the previous observed day (first day dropped).

    ``bk_codes`` restricts the run to these sectors, which get the same rows as in a run for all.
    """
    return sector_daily_series(of_sectors(members, bk_codes), listings, stock_caps, start)


def sector_daily_rebuild(members: DataFrame, listings: DataFrame, stock_caps: DataFrame) -> DataFrame:
    """The whole series from all caps history.

    Starting at the earliest readable caps day is the same as not bounding
    the start at all, so no scan of the feed is needed to find that day.
    """
    listed = listed_members_of(members, listings)
    caps = (latest_caps(stock_caps).select("ts_code", "trade_date", cap_in_100m("total_mv").alias("total_mv"))
            .join(listed.select("bk_code", "ts_code"), "ts_code"))
    days = sector_caps(caps.select("bk_code", "trade_date", "total_mv"))
    paired = with_previous_day(days).where(F.col("last_date").isNotNull())
    return (paired.join(sector_names(members), "bk_code")
            .select("bk_code", "bk_name", "trade_date", "total_mv",
                    pct_change("total_mv", "last_mv").alias("pct_chg")))


# --- stored series ----------------------------------------------------------------------

def stored_series(sector_series: DataFrame) -> DataFrame:
    """Stored series with comparable keys: bk_code cleaned, trade_date as a date (NULL if unreadable)."""
    return sector_series.select(clean_code("bk_code").alias("bk_code"), "bk_name",
                                parse_day("trade_date").alias("trade_date"), "total_mv", "pct_chg")


def sector_last_date(sector_series: DataFrame) -> DataFrame:
    """Each stored sector's last stored day (the resume point) and its row count."""
    return (stored_series(sector_series).groupBy("bk_code")
            .agg(F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")))


def sector_daily_refresh(sector_series: DataFrame, members: DataFrame, listings: DataFrame,
                         stock_caps: DataFrame, through: dt.date | str | None = None,
                         min_start: dt.date | None = None, bk_codes: list[str] | None = None) -> DataFrame:
    """New days of every stored sector, or of those in ``bk_codes``, resuming from its last stored day.

    For a sector whose last stored day is L the rows are exactly those of
    :func:`sector_daily` with start L: L (or the first day after it that has
    caps) is recomputed from the feed and only serves as the base of the
    first change.  ``min_start``, the smallest L, may be passed as a literal
    so the caps scan can skip older files.
    """
    members = of_sectors(members, bk_codes)
    last = (sector_last_date(of_sectors(sector_series, bk_codes)).where(F.col("last_date").isNotNull())
            .select("bk_code", F.col("last_date").alias("resume_from")))
    listed = listed_members_of(members, listings).join(last, "bk_code")
    caps = latest_caps(stock_caps, min_start)
    if min_start is not None:
        caps = caps.where(F.col("trade_date") >= F.lit(min_start))
    if through is not None:
        caps = caps.where(F.col("trade_date") <= F.lit(as_date(through)))
    scaled = caps.select("ts_code", "trade_date", cap_in_100m("total_mv").alias("total_mv"))
    rows = (scaled.join(listed.select("bk_code", "ts_code", "resume_from"), "ts_code")
            .where(F.col("trade_date") >= F.col("resume_from"))
            .select("bk_code", "trade_date", "total_mv"))
    paired = with_previous_day(sector_caps(rows)).where(F.col("last_date").isNotNull())
    return (paired.join(sector_names(members), "bk_code")
            .select("bk_code", "bk_name", "trade_date", "total_mv",
                    pct_change("total_mv", "last_mv").alias("pct_chg")))


def sector_series_seed(sector_series: DataFrame, members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                       bk_codes: list[str] | None = None, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """The first rows of the stored series for sectors that have none yet, all or those in ``bk_codes``.

    A refresh only extends sectors that are stored already.  A sector with any stored row, readable or not, is left
    out; every other one gets its :func:`sector_daily` rows from ``start`` on.
    """
    stored = sector_series.select(clean_code("bk_code").alias("stored")).distinct()
    new = of_sectors(members, bk_codes).join(stored, clean_code("bk_code") == F.col("stored"), "left_anti")
    return sector_daily_series(new, listings, stock_caps, start)


def append_seed(rows: DataFrame, series_path: str) -> int:
    """Append new sectors' rows to the stored series, each sector whole or not at all; stored sectors are skipped."""
    return append_new_groups(as_stored(rows), series_path, "bk_code")


def smallest_resume_day(sector_series: DataFrame) -> dt.date | None:
    """The earliest per-sector resume day, one scalar, used as a scan bound."""
    row = sector_last_date(sector_series).agg(F.min("last_date").alias("d")).first()
    return row["d"] if row else None


def as_stored(df: DataFrame) -> DataFrame:
    """Sector rows in the stored series' layout (trade_date as yyyyMMdd text)."""
    return df.select("bk_code", "bk_name", format_day("trade_date").alias("trade_date"),
                     "total_mv", "pct_chg")


def append_series(rows: DataFrame, series_path: str, on_conflict: str = "error") -> int:
    """Append sector rows to the stored series keyed by (bk_code, trade_date).

    Fails before writing if a key is already stored, or skips stored keys with
    ``on_conflict="skip"``.  Rows are written grouped by sector.
    """
    return keyed_append(as_stored(rows), series_path, SERIES_KEYS, on_conflict, group_by="bk_code")


def rebuild_series(rows: DataFrame, series_path: str) -> str:
    """Replace the stored series with ``rows`` as one committed version."""
    return replace_table(as_stored(rows), series_path)


# --- point-in-time membership -----------------------------------------------------------

def sector_daily_point_in_time(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                               start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Sector caps and changes with the membership snapshot in force on each day.

    The members of sector b on day t are b's rows at its greatest snapshot
    date <= t.  A stock's neighbouring snapshots in a sector make one validity
    span, and a cap is joined to the spans of its security that hold its day,
    so neither members nor days are expanded.
    """
    start = as_date(start)
    rows = member_rows(members)
    caps = (latest_caps(stock_caps, start).where(F.col("trade_date") >= F.lit(start))
            .select("ts_code", "trade_date", cap_in_100m("total_mv").alias("total_mv")))
    days = sector_caps(on_valid_days(caps, member_spans(members, listings), "ts_code"))
    paired = with_previous_day(days).where(F.col("last_date").isNotNull())
    names = validity_spans(rows.groupBy("bk_code", "update_date").agg(F.min("bk_name").alias("bk_name")), "bk_name")
    return (on_valid_days(paired, names, "bk_code")
            .select("bk_code", "bk_name", "trade_date", "total_mv",
                    pct_change("total_mv", "last_mv").alias("pct_chg")))


# --- what later deliveries changed ------------------------------------------------------

def sector_daily_revisions(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                           start: dt.date | str = DEFAULT_START, lag: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Sector days whose cap or change differs from what was known ``lag`` after the day began (UTC).

    A refresh stores a day once and never revises it; this shows which stored days late or re-sent caps have made
    stale.  Both versions come from one pass over the feed: every security day and sector day carries its first and
    its latest value, and each version refers to its own previous day.  first_mv and first_pct are NULL on days that
    the first version lacks.  Columns: bk_code, trade_date, first_mv, total_mv, first_pct, pct_chg.
    """
    start = as_date(start)
    caps = first_and_latest_caps(stock_caps, lag, start).where(F.col("trade_date") >= F.lit(start))
    scaled = caps.select("ts_code", "trade_date", cap_in_100m("total_mv").alias("total_mv"),
                         cap_in_100m("first_mv").alias("first_mv"), "in_first")
    days = (scaled.join(listed_members_of(members, listings).select("bk_code", "ts_code"), "ts_code")
            .groupBy("bk_code", "trade_date")
            .agg(F.sum("total_mv").cast(CAP).alias("total_mv"), F.sum("first_mv").cast(CAP).alias("first_mv"),
                 F.max("in_first").alias("in_first")))
    w = Window.partitionBy("bk_code").orderBy("trade_date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    first_day = F.when(F.col("in_first"), F.struct("trade_date", F.col("first_mv").alias("mv")))
    paired = days.select("*", F.lag("trade_date").over(w).alias("last_date"), F.lag("total_mv").over(w).alias("last_mv"),
                         F.last(first_day, ignorenulls=True).over(earlier).alias("last_first"))
    known = F.col("in_first") & F.col("last_first").isNotNull()  # a version's first day only serves as a base
    both = paired.where(F.col("last_date").isNotNull()).select(
        "bk_code", "trade_date", known.alias("known"), F.when(known, F.col("first_mv")).alias("first_mv"), "total_mv",
        F.when(known, pct_change("first_mv", "last_first.mv")).alias("first_pct"), pct_change("total_mv", "last_mv").alias("pct_chg"))
    same = F.col("first_mv").eqNullSafe(F.col("total_mv")) & F.col("first_pct").eqNullSafe(F.col("pct_chg"))
    return both.where(~(F.col("known") & same)).drop("known")


# --- reports on the daily series --------------------------------------------------------

def top_sectors_daily(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                      k: int = 10, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """The k sectors with the best cap-change return on each trading day.

    The ranking window is keyed by day over one row per sector, so each
    window partition holds at most the number of sectors.
    """
    daily = sector_daily_series(members, listings, stock_caps, start).where(F.col("pct_chg").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.col("pct_chg").desc(), F.col("bk_code").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("trade_date", F.col("rank").cast("int").alias("rank"), "bk_code", "bk_name",
                    "pct_chg", "total_mv"))


def sector_return_quantiles(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                            start: dt.date | str = DEFAULT_START, accuracy: int = 10000) -> DataFrame:
    """Per sector: count, exact min and max, and approximate 5th/50th/95th percentiles
    of the daily cap-change return (rank error at most n / accuracy)."""
    daily = sector_daily_series(members, listings, stock_caps, start).where(F.col("pct_chg").isNotNull())
    q = F.percentile_approx("pct_chg", [0.05, 0.5, 0.95], accuracy)
    return (daily.groupBy("bk_code")
            .agg(F.count(F.lit(1)).alias("n"), F.min("pct_chg").alias("min_pct"),
                 q.alias("q"), F.max("pct_chg").alias("max_pct"))
            .select("bk_code", "n", "min_pct",
                    F.col("q")[0].cast(CAP).alias("p05"), F.col("q")[1].cast(CAP).alias("p50"),
                    F.col("q")[2].cast(CAP).alias("p95"), "max_pct"))


def sector_daily_reconcile(sector_series: DataFrame, members: DataFrame, listings: DataFrame,
                           stock_caps: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Stored series against a fresh recomputation, over each stored sector's stored span."""
    stored = (stored_series(sector_series).where(F.col("trade_date").isNotNull())
              .groupBy("bk_code", "trade_date")
              .agg(F.first("total_mv").cast("double").alias("stored_mv"),
                   F.first("pct_chg").cast("double").alias("stored_pct")))
    span = (stored.groupBy("bk_code")
            .agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")))
    computed = (sector_daily_series(members, listings, stock_caps, start)
                .join(span, "bk_code")
                .where(F.col("trade_date").between(F.col("lo"), F.col("hi")))
                .select("bk_code", "trade_date", F.col("total_mv").alias("computed_mv"),
                        F.col("pct_chg").alias("computed_pct"), F.lit(True).alias("in_computed")))
    both = stored.withColumn("in_stored", F.lit(True)).join(computed, SERIES_KEYS, "full_outer")
    status = (F.when(F.col("in_stored") & F.col("in_computed"), "both")
              .when(F.col("in_stored"), "stored_only").otherwise("computed_only"))
    return both.select(
        "bk_code", "trade_date", status.alias("status"), "stored_mv", "computed_mv", "stored_pct",
        "computed_pct",
        (F.col("computed_mv").cast("double") - F.col("stored_mv")).alias("mv_diff"))


def sector_cap_coverage(members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                        start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Per sector and trading day: listed members, those with a cap row, those with a NULL cap.

    The sector x day grid is built by expanding each sector over the calendar
    span of the feed and keeping trading days with a join, so no cross join
    is needed.
    """
    start = as_date(start)
    listed = listed_members_of(members, listings).select("bk_code", "ts_code")
    raw_days = (landed_since(stock_caps, start).select(parse_day("trade_date").alias("trade_date"))
                .where(F.col("trade_date") >= F.lit(start)).distinct())
    span = raw_days.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    n_listed = listed.groupBy("bk_code").agg(F.count(F.lit(1)).cast("int").alias("n_listed"))
    if span is None or span["lo"] is None:
        return n_listed.select("bk_code", F.lit(None).cast("date").alias("trade_date"), "n_listed",
                               F.lit(0).alias("n_with_row"), F.lit(0).alias("n_null")).limit(0)
    grid = (n_listed.select("bk_code", "n_listed",
                            F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("trade_date"))
            .join(raw_days, "trade_date", "left_semi"))
    caps = latest_caps(stock_caps, start).where(F.col("trade_date") >= F.lit(start))
    counts = (caps.join(listed, "ts_code")
              .groupBy("bk_code", "trade_date")
              .agg(F.count(F.lit(1)).cast("int").alias("n_with_row"),
                   F.count(F.when(F.col("total_mv").isNull(), 1)).cast("int").alias("n_null")))
    return (grid.join(counts, ["bk_code", "trade_date"], "left")
            .select("bk_code", "trade_date", "n_listed",
                    F.coalesce("n_with_row", F.lit(0)).alias("n_with_row"),
                    F.coalesce("n_null", F.lit(0)).alias("n_null")))


# --- jobs: (spark, root) -> DataFrame ---------------------------------------------------

def member_daily_caps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return member_daily_caps(t.members, t.listings, t.stock_caps)


def sector_market_cap_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_market_cap(t.members, t.listings, t.stock_caps)


def sector_turnover_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_turnover_share(t.members, t.listings, t.stock_caps)


def sector_cap_change_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_cap_change(t.members, t.listings, t.stock_caps)


def sector_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily(t.members, t.listings, t.stock_caps)


def sector_daily_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily_rebuild(t.members, t.listings, t.stock_caps)


def sector_daily_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily_refresh(t.sector_series, t.members, t.listings, t.stock_caps,
                                min_start=smallest_resume_day(t.sector_series))


def sector_last_date_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_last_date(Tables(spark, root).sector_series)


def sector_daily_point_in_time_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily_point_in_time(t.members, t.listings, t.stock_caps)


def sector_daily_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily_revisions(t.members, t.listings, t.stock_caps)


def sector_series_seed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_series_seed(t.sector_series, t.members, t.listings, t.stock_caps)


def top_sectors_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_sectors_daily(t.members, t.listings, t.stock_caps)


def sector_return_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_return_quantiles(t.members, t.listings, t.stock_caps)


def sector_daily_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_daily_reconcile(t.sector_series, t.members, t.listings, t.stock_caps)


def sector_cap_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_cap_coverage(t.members, t.listings, t.stock_caps)
