"""Membership snapshots: the latest snapshot per sector and the pairs in it.

A sector can hold a large share of all stocks, so nothing here groups or
windows by sector alone over member rows.  Per-sector facts (latest snapshot
date, name, type) come from a two-level aggregate whose first level is keyed
by (sector, snapshot date) and is combined map-side; the resulting table has
one row per sector and is joined back, which adaptive execution turns into a
broadcast join after measuring it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import WHITESPACE, clean_code, strip
from sectorflow.operators.feeds import listed_securities


# Last day of a span that no later snapshot ends.
OPEN_END = dt.date(9999, 12, 31)


def of_sectors(rows: DataFrame, bk_codes: Iterable[str] | None) -> DataFrame:
    """The rows of the sectors ``bk_codes``, or all for None; codes compare trimmed and upper-cased.

    Everything a sector gets is computed from its own member or series rows, so a
    run on them gives the same rows for these sectors as a run for all.
    """
    if bk_codes is None:
        return rows
    return rows.where(clean_code("bk_code").isin(sorted({code.strip(WHITESPACE).upper() for code in bk_codes})))


def of_pairs(rows: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """The rows whose ts_code and bk_code are in ``pairs``, or all for None; the pairs' codes are cleaned first."""
    if pairs is None:
        return rows
    chosen = pairs.select(clean_code("ts_code").alias("ts_code"), clean_code("bk_code").alias("bk_code"))
    return rows.join(chosen, ["ts_code", "bk_code"], "left_semi")


def member_rows(members: DataFrame) -> DataFrame:
    """Members with comparable codes: bk_code trimmed and upper-cased, stock_code trimmed."""
    return members.select(
        clean_code("bk_code").alias("bk_code"),
        "bk_name", "bk_type",
        strip("stock_code").alias("stock_code"),
        "stock_name", "update_date",
    )


def sector_snapshots(rows: DataFrame) -> DataFrame:
    """One row per sector: its latest non-null snapshot date and that snapshot's
    smallest non-null name and type."""
    per_date = (rows.where(F.col("update_date").isNotNull())
                .groupBy("bk_code", "update_date")
                .agg(F.min("bk_name").alias("bk_name"), F.min("bk_type").alias("bk_type")))
    return (per_date.groupBy("bk_code")
            .agg(F.max(F.struct("update_date", "bk_name", "bk_type")).alias("s"))
            .select("bk_code", F.col("s.update_date").alias("snapshot_date"),
                    F.col("s.bk_name").alias("bk_name"), F.col("s.bk_type").alias("bk_type")))


def latest_snapshot_rows(rows: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Member rows belonging to each sector's latest snapshot (repeats kept)."""
    snapshots = snapshots if snapshots is not None else sector_snapshots(rows)
    keys = snapshots.select("bk_code", F.col("snapshot_date").alias("update_date"))
    return rows.join(keys, ["bk_code", "update_date"], "left_semi")


def current_pairs(rows: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """(bk_code, stock_code) pairs of each sector's latest snapshot, each once,
    with the pair's smallest non-null names and type."""
    snap_rows = latest_snapshot_rows(rows, snapshots)
    return (snap_rows.groupBy("bk_code", "stock_code")
            .agg(F.min("bk_name").alias("bk_name"), F.min("bk_type").alias("bk_type"),
                 F.min("stock_name").alias("stock_name"),
                 F.max("update_date").alias("update_date")))


def sector_names(members: DataFrame) -> DataFrame:
    """(bk_code, bk_name): each sector's smallest non-null name in its latest snapshot."""
    return sector_snapshots(member_rows(members)).select("bk_code", "bk_name")


def listed_members_of(members: DataFrame, listings: DataFrame) -> DataFrame:
    """Current members resolved to listed securities.

    One row per (bk_code, ts_code): every listing whose first six characters
    equal the member's stock code, so a dual-listed code gives two rows and an
    unlisted one none.  bk_name is the sector's name in its latest snapshot,
    stock_name the pair's smallest non-null stored name.
    """
    rows = member_rows(members)
    snapshots = sector_snapshots(rows)
    pairs = current_pairs(rows, snapshots).select("bk_code", "stock_code", "stock_name")
    listed = pairs.join(listed_securities(listings), "stock_code")
    names = snapshots.select("bk_code", "bk_name")
    return listed.join(names, "bk_code").select("bk_code", "bk_name", "ts_code", "stock_name")


def validity_spans(rows: DataFrame, value: str) -> DataFrame:
    """Spans of days over which a sector's snapshots in force agree in holding ``value``.

    ``rows`` has bk_code, update_date and ``value``.  A snapshot is in force from its date until the sector's
    next one.  Neighbouring snapshots that hold the value share one span, so a value held all along has a single
    row, however many snapshots there are.  Returns bk_code, ``value``, valid_from and valid_to (both inclusive;
    OPEN_END while the newest snapshot holds the value).
    """
    held = rows.where(F.col("update_date").isNotNull()).select("bk_code", "update_date", value).distinct()
    w = Window.partitionBy("bk_code").orderBy("update_date")
    # One row per sector and snapshot, so the window holds no more than a sector's snapshots.
    snapshots = (held.select("bk_code", "update_date").distinct()
                 .select("bk_code", "update_date", F.row_number().over(w).alias("seq"),
                         F.coalesce(F.date_sub(F.lead("update_date").over(w), 1), F.lit(OPEN_END)).alias("until")))
    own = Window.partitionBy("bk_code", value).orderBy("update_date")
    return (held.join(snapshots, ["bk_code", "update_date"])
            .withColumn("island", F.col("seq") - F.row_number().over(own))
            .groupBy("bk_code", value, "island")
            .agg(F.min("update_date").alias("valid_from"), F.max("until").alias("valid_to"))
            .drop("island"))


def member_spans(members: DataFrame, listings: DataFrame) -> DataFrame:
    """When each listed security was in each sector: bk_code, ts_code, valid_from, valid_to."""
    return (validity_spans(member_rows(members), "stock_code")
            .join(listed_securities(listings), "stock_code")
            .select("bk_code", "ts_code", "valid_from", "valid_to"))


def on_valid_days(days: DataFrame, spans: DataFrame, *keys: str) -> DataFrame:
    """``days`` joined on ``keys`` to the spans that hold their trade_date."""
    return (days.join(spans, list(keys))
            .where(F.col("trade_date").between(F.col("valid_from"), F.col("valid_to")))
            .drop("valid_from", "valid_to"))
