"""Continuous ingestion of the daily feeds with Structured Streaming.

Each micro-batch is first landed as-is under ``landing/batch=<id>``,
overwriting that one folder, so replaying a batch after a failure writes the
same rows again instead of adding them twice.  The clean table is then
recomputed for the trade dates the batch touched, from every landed row of
those dates, and those date partitions are overwritten.  The clean table is
therefore always the conform of everything landed so far: a late or re-sent
row replaces the earlier delivery of its key, and delivery counts stay exact
across restarts.  Progress is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import parse_day
from sectorflow.operators.feeds import conform_caps, conform_quotes
from sectorflow.sources.raw import RAW_SCHEMAS


def read_feed_stream(spark: SparkSession, source: str, name: str,
                     max_files_per_trigger: int | None = None,
                     file_filter: str | None = None) -> DataFrame:
    """The landed feed files in folder ``source`` as a stream with the declared schema.

    ``file_filter`` is a file-name glob selecting the feed's files when the
    folder holds other tables too.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(source)


def _merge_batch(conform: Callable[[DataFrame], tuple[DataFrame, DataFrame]], store: str):
    landing = f"{store}/landing"
    clean_path = f"{store}/clean"
    quarantine_path = f"{store}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id}")
        landed = spark.read.parquet(landing).drop("batch")
        touched = (batch.select(parse_day("trade_date").alias("trade_date"))
                   .where(F.col("trade_date").isNotNull()).distinct())
        rows = landed.where(parse_day("trade_date").isNotNull())
        affected = rows.join(touched.select(F.date_format("trade_date", "yyyyMMdd").alias("trade_date")),
                             "trade_date", "left_semi")
        clean, _ = conform(affected)
        (clean.withColumn("day", F.col("trade_date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(clean_path))
        _, bad = conform(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    return merge


def run_feed_ingest(spark: SparkSession, source: str, name: str, store: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, file_filter: str | None = None) -> None:
    """Ingest all files currently under ``source`` and stop (``availableNow``)."""
    conform = {"stock_caps": conform_caps, "stock_quotes": conform_quotes}[name]
    stream = read_feed_stream(spark, source, name, max_files_per_trigger, file_filter)
    query = (stream.writeStream.foreachBatch(_merge_batch(conform, store))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean(spark: SparkSession, store: str) -> DataFrame:
    """The clean table kept by :func:`run_feed_ingest`."""
    return spark.read.parquet(f"{store}/clean").drop("day")
