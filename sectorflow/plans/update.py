"""The daily entry point: conform the feeds, load the crawl, extend the series.

:func:`daily_sector_update` states the rows a daily run appends (pure, lazy).
:func:`run_daily_sector_update` performs the run against a store folder.
Every step is keyed and idempotent, so a run that stopped partway is simply
run again: clean tables are replaced as committed versions, the members
snapshot and the sector days are appended with stored keys skipped, and the
overlay tables are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sectorflow.operators.feeds import conform_caps, conform_quotes
from sectorflow.plans import feeds, overlays
from sectorflow.plans.extract import append_snapshot, members_load
from sectorflow.plans.market import append_series, sector_daily_refresh, smallest_resume_day
from sectorflow.plans.membership import write_current_members
from sectorflow.sources.raw import RAW_SCHEMAS, Tables, table_path
from sectorflow.sources.store import current_location, read_table, replace_table


def members_with_crawl(member_pages: DataFrame, members: DataFrame,
                       update_date: dt.date | None = None) -> DataFrame:
    """Stored snapshots plus the crawl as the newest snapshot of each crawled sector."""
    snapshot = members_load(member_pages, members, update_date)
    return members.unionByName(snapshot.select(*RAW_SCHEMAS["members"].fieldNames()))


def daily_sector_update(member_pages: DataFrame, members: DataFrame, listings: DataFrame,
                        stock_caps: DataFrame, sector_series: DataFrame,
                        update_date: dt.date | None = None) -> DataFrame:
    """Sector rows a daily run appends: the refresh with the crawl as current membership."""
    membership = members_with_crawl(member_pages, members, update_date)
    return sector_daily_refresh(sector_series, membership, listings, stock_caps,
                                min_start=smallest_resume_day(sector_series))


def _seed(spark: SparkSession, raw_root: str, store_root: str, name: str) -> str:
    """Store path of a maintained table, first copied from the landed table if absent."""
    path = table_path(store_root, name)
    if current_location(spark, path) is None:
        replace_table(Tables(spark, raw_root).__getattr__(name), path)
    return path


def run_daily_sector_update(spark: SparkSession, raw_root: str, store_root: str,
                            update_date: dt.date | None = None) -> DataFrame:
    """Run every step of the daily update and return the sector rows appended by this run."""
    t = Tables(spark, raw_root)
    caps_clean, caps_bad = conform_caps(t.stock_caps)
    quotes_clean, quotes_bad = conform_quotes(t.stock_quotes)
    feeds.write_clean(caps_clean, caps_bad, f"{store_root}/clean_caps", f"{store_root}/quarantine_caps")
    feeds.write_clean(quotes_clean, quotes_bad, f"{store_root}/clean_quotes",
                      f"{store_root}/quarantine_quotes")
    feeds.write_index_quotes(t.index_quotes, f"{store_root}/clean_index_quotes", f"{store_root}/quarantine_index_quotes")
    feeds.write_listings(t.listings, f"{store_root}/clean_listings", f"{store_root}/quarantine_listings")

    members_path = _seed(spark, raw_root, store_root, "members")
    series_path = _seed(spark, raw_root, store_root, "sector_series")
    stored_members = read_table(spark, members_path)
    snapshot = members_load(t.member_pages, stored_members, update_date)
    append_snapshot(snapshot, members_path, on_conflict="skip")

    store = Tables(spark, store_root)
    write_current_members(store.members, f"{store_root}/current_members")
    rows = sector_daily_refresh(store.sector_series, store.members, t.listings, t.stock_caps,
                                min_start=smallest_resume_day(store.sector_series)).checkpoint(eager=True)
    append_series(rows, series_path, on_conflict="skip")

    fresh = Tables(spark, store_root)
    replace_table(overlays.stock_sector_overlay(t.stock_quotes, fresh.members, fresh.sector_series),
                  f"{store_root}/stock_sector_overlay")
    replace_table(overlays.index_sector_overlay(t.index_quotes, fresh.sector_series),
                  f"{store_root}/index_sector_overlay")
    return rows


def daily_sector_update_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_sector_update(t.member_pages, t.members, t.listings, t.stock_caps, t.sector_series)
