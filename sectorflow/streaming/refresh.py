"""Extending the stored sector series as the cap feed streams in.

A trading day d is complete once a cap row with ingested_at >= d + lateness
has arrived; from then on its sector rows are appended and never revised.
Each micro-batch is landed (replay-safe, see :mod:`sectorflow.streaming.ingest`),
then the refresh is run over the landed rows that arrived in time
(ingested_at < trade_date + lateness), through the last complete day.  The
refresh resumes from the store's last day per sector and appends with stored
keys skipped, so a restart neither repeats nor skips a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import parse_day
from sectorflow.plans.market import append_series, sector_daily_refresh, smallest_resume_day
from sectorflow.sources.raw import check_schema
from sectorflow.sources.store import read_table
from sectorflow.streaming.ingest import read_feed_stream

DEFAULT_LATENESS = dt.timedelta(days=16)


def in_time(caps: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Cap rows that arrived before their day closed (ingested_at < trade_date + lateness)."""
    due = F.to_timestamp(parse_day("trade_date")) + F.make_dt_interval(
        F.lit(lateness.days), F.lit(0), F.lit(0), F.lit(lateness.seconds))
    return caps.where(F.col("ingested_at") < due)


def last_complete_day(latest_arrival: dt.datetime, lateness: dt.timedelta) -> dt.date:
    """The newest day d with d 00:00 UTC + lateness <= latest_arrival."""
    if latest_arrival.tzinfo is not None:
        latest_arrival = latest_arrival.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (latest_arrival - lateness).date()


def refresh_batch(spark: SparkSession, landed: DataFrame, series_path: str, members: DataFrame,
                  listings: DataFrame, lateness: dt.timedelta, log_path: str | None = None) -> int:
    """Append every complete day not yet stored; returns the number of rows appended.

    With ``log_path`` the exact (decimal) rows are also appended to a log
    before they reach the store, so every stored row has a log entry; a
    replayed batch can only add identical copies, which readers drop.
    """
    newest = landed.agg(F.max("ingested_at").alias("t")).first()
    if newest is None or newest["t"] is None:
        return 0
    through = last_complete_day(newest["t"], lateness)
    series = check_schema(read_table(spark, series_path), "sector_series")
    rows = sector_daily_refresh(series, members, listings, in_time(landed, lateness), through=through,
                                min_start=smallest_resume_day(series))
    stored = series.select(F.upper(F.trim("bk_code")).alias("bk_code"),
                           parse_day("trade_date").alias("trade_date"))
    new = rows.join(stored, ["bk_code", "trade_date"], "left_anti").checkpoint(eager=True)
    if log_path is not None:
        new.write.mode("append").parquet(log_path)
    return append_series(new, series_path, on_conflict="skip")


def read_appended(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows appended by the stream, exact, one per (bk_code, trade_date)."""
    return spark.read.parquet(log_path).dropDuplicates(["bk_code", "trade_date"])


def run_stream_refresh(spark: SparkSession, source: str, store: str, series_path: str,
                       members: DataFrame, listings: DataFrame, checkpoint: str,
                       lateness: dt.timedelta = DEFAULT_LATENESS,
                       max_files_per_trigger: int | None = None, file_filter: str | None = None) -> None:
    """Process all cap files under ``source`` and stop; the series at ``series_path`` grows."""
    landing = f"{store}/landing"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id}")
        landed = check_schema(batch.sparkSession.read.parquet(landing).drop("batch"), "stock_caps")
        refresh_batch(batch.sparkSession, landed, series_path, members, listings, lateness,
                      log_path=f"{store}/appended")

    stream = read_feed_stream(spark, source, "stock_caps", max_files_per_trigger, file_filter)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
