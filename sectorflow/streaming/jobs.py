"""Streaming jobs run to completion over a data folder, returning their result.

Each run gets its own folder under the session's checkpoint directory (a
shared folder on a cluster), holding the stream checkpoint and the tables
the stream maintains.  The feed files of the data folder are the stream's
source, read with ``availableNow`` so the run processes what has landed and
stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.session import ensure_checkpoint_dir
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import exists, is_folder, replace_table
from sectorflow.streaming import ingest, pages, refresh


def run_folder(spark: SparkSession, name: str) -> str:
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/streams/{name}-{uuid.uuid4().hex[:12]}"


def feed_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file-name filter that stream a landed table, stored as one file or as a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (root, f"{name}.parquet")


def stream_caps_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "caps_ingest")
    folder, files = feed_source(spark, root, "stock_caps")
    ingest.run_feed_ingest(spark, folder, "stock_caps", f"{run}/store", f"{run}/checkpoint",
                           file_filter=files)
    return ingest.read_clean(spark, f"{run}/store").select(
        "ts_code", "trade_date", "total_mv", "ingested_at", "n_deliveries")


def stream_quotes_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "quotes_ingest")
    folder, files = feed_source(spark, root, "stock_quotes")
    ingest.run_feed_ingest(spark, folder, "stock_quotes", f"{run}/store", f"{run}/checkpoint",
                           file_filter=files)
    return ingest.read_clean(spark, f"{run}/store").select(
        "ts_code", "trade_date", "close", "pct_chg", "ingested_at", "n_deliveries")


def stream_sector_daily_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "sector_refresh")
    t = Tables(spark, root)
    series_path = f"{run}/sector_series"
    replace_table(t.sector_series, series_path)
    folder, files = feed_source(spark, root, "stock_caps")
    refresh.run_stream_refresh(spark, folder, f"{run}/store", series_path, t.members, t.listings,
                               f"{run}/checkpoint", file_filter=files)
    log = f"{run}/store/appended"
    if not exists(spark, log):
        schema = "bk_code string, bk_name string, trade_date date, total_mv decimal(18,2), pct_chg decimal(18,2)"
        return spark.createDataFrame([], schema)
    return refresh.read_appended(spark, log).select("bk_code", "bk_name", "trade_date", "total_mv", "pct_chg")


def stream_member_pages_extract_job(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "member_pages")
    folder, files = feed_source(spark, root, "member_pages")
    pages.run_page_extract(spark, folder, f"{run}/store", f"{run}/checkpoint", file_filter=files)
    return spark.read.schema(pages.RECORD).parquet(f"{run}/store/records")
