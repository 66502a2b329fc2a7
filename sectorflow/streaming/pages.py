"""Member records extracted from crawled pages as the crawl lands them.

Pages are parsed in the stream (one parse per page), then a stateful
operator keyed by sector keeps the lowest stop page so far and the pages that
wait.  The crawl fetches a sector's pages in page order, but they may land out
of order.  So a page is emitted only when the watermark says that none fetched
before it can still land, and when it is not after the stop page; emitted
records are never withdrawn.  The result equals the batch extraction.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sectorflow.functions.html import page_links
from sectorflow.plans.extract import MEMBER_TABLE
from sectorflow.sources.raw import RAW_SCHEMAS
from sectorflow.sources.store import exists

# The stateful function travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = T.StructType([
    T.StructField("bk_code", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("stock_name", T.StringType()),
])
STATE = T.StructType([T.StructField("stop_page_no", T.IntegerType()), T.StructField("held_pages", T.StringType())])
DELAY = "10 minutes"  # how much later than its successors a page may land


def parsed_pages(pages: DataFrame, *others: str | Column) -> DataFrame:
    """Per page: sector, page number, whether it stops paging, table found, and its records as JSON."""
    parsed = pages.select("page_id", "bk_code", "page_no", *others,
                          page_links(F.col("html"), [MEMBER_TABLE], with_pager=True).alias("p"))
    stop = ~F.col("p.pager.present") | F.coalesce(F.col("p.pager.cls") == "nolink", F.lit(False))
    n_groups = F.floor(F.size("p.c0.links") / 5).cast("int")
    groups = F.when(n_groups > 0, F.sequence(F.lit(0), n_groups - 1)).otherwise(F.array().cast("array<int>"))
    links = F.col("p.c0.links")
    recs = F.transform(groups, lambda i: F.struct(links[i * 5]["text"].alias("c"),
                                                  links[i * 5 + 1]["text"].alias("n")))
    return parsed.select(*[c for c in parsed.columns if c != "p"], stop.alias("is_stop"),
                         F.col("p.c0.found").alias("found"), F.to_json(recs).alias("records"))


def _emit(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a sector's pages in page order, each once the watermark has passed its fetch."""
    stop, held = state.get if state.exists else (None, "[]")
    pages = json.loads(held)
    for batch in batches:
        pages += [[int(p.page_no), int(p.fetched_ms), bool(p.is_stop), p.records] for p in batch.itertuples(index=False)]
    pages.sort()
    arrived, out = state.getCurrentWatermarkMs(), []
    while pages and pages[0][1] <= arrived:
        page_no, _, is_stop, records = pages.pop(0)
        if stop is None or page_no <= stop:
            out += [(key[0], page_no, pos, r.get("c"), r.get("n")) for pos, r in enumerate(json.loads(records or "[]"))]
        if is_stop:
            stop = page_no if stop is None else min(stop, page_no)
    state.update((stop, json.dumps(pages)))
    if pages:
        state.setTimeoutTimestamp(pages[0][1])
    yield pd.DataFrame(out, columns=RECORD.fieldNames())


def member_records_stream(pages: DataFrame, delay: str = DELAY) -> DataFrame:
    """Streaming member records (bk_code, page_no, pos, stock_code, stock_name).

    Pages may land up to ``delay`` after pages that were fetched later.  A page waits in the sector's state until
    none fetched before it can still land, so a stop page that lands late still holds back the pages after it.
    """
    parsed = parsed_pages(pages.withWatermark("fetched_at", delay), "fetched_at", F.unix_millis("fetched_at").alias("fetched_ms"))
    return parsed.groupBy("bk_code").applyInPandasWithState(_emit, RECORD, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def close_crawl(spark: SparkSession, source: str, marks: str, delay: str = DELAY) -> None:
    """Let the pages still held go: a mark dated ``delay`` after the newest page says that no other is to come."""
    last = spark.read.schema(RAW_SCHEMAS["member_pages"]).parquet(source).agg(F.max("fetched_at").alias("last"))
    mark = last.where("last IS NOT NULL").select(
        F.lit(-1).cast("long").alias("page_id"), F.lit(None).cast("string").alias("bk_code"), F.lit(0).alias("page_no"),
        F.expr(f"last + INTERVAL '{delay}' + INTERVAL '1 second'").alias("fetched_at"), F.lit("").alias("html"))
    mark.write.mode("append").parquet(marks)


def run_page_extract(spark: SparkSession, source: str, store: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, file_filter: str | None = None,
                     delay: str = DELAY, crawl_ended: bool = True) -> None:
    """Extract records from all page files under ``source`` and stop.

    Records go to ``store/records`` and pages without the member table to
    ``store/rejects``; the file sink's own log makes each batch count once.
    While a crawl goes on, pass ``crawl_ended=False``: its newest pages, of the
    last ``delay``, then wait for the next run.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["member_pages"])
    marks = f"{store}/crawl_ends"
    if not exists(spark, marks):
        spark.createDataFrame([], RAW_SCHEMAS["member_pages"]).write.parquet(marks)
    ends = reader.parquet(marks)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    pages = reader.parquet(source)

    def extract() -> None:
        (member_records_stream(pages.unionByName(ends), delay).writeStream.format("parquet")
         .option("path", f"{store}/records").option("checkpointLocation", f"{checkpoint}/records")
         .outputMode("append").trigger(availableNow=True).start().awaitTermination())

    extract()
    if crawl_ended:
        close_crawl(spark, source, marks, delay)
        extract()
    rejects = (parsed_pages(pages).where(~F.col("found"))
               .select(F.lit("member_pages").alias("source"), "page_id", F.lit("members").alias("kind"),
                       F.lit("missing_container").alias("reason"))
               .writeStream.format("parquet").option("path", f"{store}/rejects")
               .option("checkpointLocation", f"{checkpoint}/rejects")
               .trigger(availableNow=True).start())
    rejects.awaitTermination()
