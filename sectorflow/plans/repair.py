"""Bringing the stored sector series in line with caps and memberships corrected since.

A refresh only appends days; it never revises stored ones.  A repair compares the
stored rows with a fresh computation, reports every day that differs, and commits
all corrections as one new version of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import clean_code, parse_day
from sectorflow.operators.market import as_date
from sectorflow.operators.membership import of_sectors
from sectorflow.plans.market import SERIES_KEYS, as_stored, sector_daily_rebuild, stored_series
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import read_table, replace_table


def sector_series_repair(sector_series: DataFrame, members: DataFrame, listings: DataFrame, stock_caps: DataFrame,
                         bk_codes: list[str] | None = None, start: dt.date | str | None = None) -> DataFrame:
    """Every stored day that is wrong, from ``start`` (or the sector's first stored day) to its last stored one.

    action is 'added' for a missing day, 'removed' for one that should not exist, and 'changed' where the name or a
    number differs or a day is stored more than once.  Stored numbers have single precision, so they are compared with
    the right ones at that precision.  Right values are those of the whole rebuilt series, so a change may refer to a
    day before ``start``.  Columns: bk_code, trade_date, action, bk_name, old_mv, total_mv, old_pct, pct_chg.
    """
    stored = (stored_series(of_sectors(sector_series, bk_codes)).where(F.col("trade_date").isNotNull())
              .groupBy("bk_code", "trade_date")
              .agg(F.max("bk_name").alias("old_name"), F.max("total_mv").alias("old_mv"), F.max("pct_chg").alias("old_pct"),
                   F.count(F.lit(1)).alias("n_stored")))
    span = stored.groupBy("bk_code").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    right = (sector_daily_rebuild(of_sectors(members, bk_codes), listings, stock_caps).join(span, "bk_code")
             .where(F.col("trade_date").between(F.col("lo") if start is None else F.lit(as_date(start)), F.col("hi")))
             .select(*SERIES_KEYS, "bk_name", "total_mv", "pct_chg", F.lit(True).alias("is_right")))
    if start is not None:
        stored = stored.where(F.col("trade_date") >= F.lit(as_date(start)))
    same = (F.col("bk_name").eqNullSafe(F.col("old_name")) & F.col("total_mv").cast("float").eqNullSafe(F.col("old_mv"))
            & F.col("pct_chg").cast("float").eqNullSafe(F.col("old_pct")) & (F.col("n_stored") == 1))
    action = (F.when(F.col("n_stored").isNull(), "added").when(F.col("is_right").isNull(), "removed")
              .when(~same, "changed"))
    return (stored.join(right, SERIES_KEYS, "full_outer").withColumn("action", action).where(F.col("action").isNotNull())
            .select(*SERIES_KEYS, "action", "bk_name", "old_mv", "total_mv", "old_pct", "pct_chg"))


def repair_series(repairs: DataFrame, series_path: str) -> str:
    """Apply the rows of :func:`sector_series_repair` to the stored series; return the new version's folder.

    All other stored rows, unreadable ones too, stay as they are, and so do the column types.  Readers see the old
    rows until the whole new version is committed, so a stopped run repairs nothing and can simply be repeated.
    """
    stored = read_table(repairs.sparkSession, series_path)
    repairs = repairs.checkpoint()  # it is read twice below
    wrong = repairs.where("action <> 'added'").select(F.col("bk_code").alias("wrong_code"), F.col("trade_date").alias("wrong_day"))
    kept = stored.join(wrong, (clean_code(stored["bk_code"]) == F.col("wrong_code"))
                       & (parse_day(stored["trade_date"]) == F.col("wrong_day")), "left_anti")
    types = {field.name: field.dataType for field in stored.schema}
    new = as_stored(repairs.where("action <> 'removed'"))
    return replace_table(kept.unionByName(new.select(*[F.col(c).cast(types[c]) for c in new.columns]), allowMissingColumns=True), series_path)


def sector_series_repair_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sector_series_repair(t.sector_series, t.members, t.listings, t.stock_caps)
