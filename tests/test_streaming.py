"""Streaming jobs end equal to their batch counterparts, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from oracle import norm_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorflow.plans import extract, feeds
from sectorflow.sources.raw import RAW_SCHEMAS, Tables
from sectorflow.streaming import ingest, pages


def split_by_arrival(df, folder, parts, order_col):
    """Land a feed as several files in arrival order, like a feed that arrives over time."""
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order_col)).alias("b"), *df.columns)
    for b in range(1, parts + 1):
        bounds.where(F.col("b") == b).drop("b").coalesce(1).write.parquet(os.path.join(folder, f"part{b:03d}"))


def test_caps_stream_equals_batch_after_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    caps = Tables(spark, root).stock_caps
    landing = str(tmp_path / "landing")
    split_by_arrival(caps, landing, 4, "ingested_at")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    # First run sees two files, the restart picks up the rest from the checkpoint.
    source = f"{landing}/part*"
    ingest.run_feed_ingest(spark, source, "stock_caps", store, ckpt, max_files_per_trigger=1)
    ingest.run_feed_ingest(spark, source, "stock_caps", store, ckpt, max_files_per_trigger=1)
    got = ingest.read_clean(spark, store).select("ts_code", "trade_date", "total_mv", "ingested_at", "n_deliveries")
    assert norm_rows(map(tuple, got.collect())) == norm_rows(map(tuple, feeds.caps_ingest(caps).collect()))


def test_member_pages_stream_equals_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    member_pages = Tables(spark, root).member_pages
    landing = str(tmp_path / "pages")
    split_by_arrival(member_pages, landing, 3, "fetched_at")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    pages.run_page_extract(spark, f"{landing}/part*", store, ckpt, max_files_per_trigger=1)
    got = spark.read.schema(pages.RECORD).parquet(f"{store}/records")
    want = extract.sector_members(member_pages)
    assert norm_rows(map(tuple, got.collect())) == norm_rows(map(tuple, want.collect()))


def test_late_stop_page_still_ends_its_sector(spark, tmp_path):
    """Made-up pages: sector BK0001's stop page 2 lands after page 3, which was fetched later."""
    def html(code, pager):
        return (f"<div id='dataview'><table><tbody><tr><td><a>{code}</a><a>N</a><a>1</a><a>2</a><a>3</a></td></tr></tbody></table>"
                f"</div><a class='{pager}'>下一页</a>")

    start = dt.datetime(2025, 1, 6, 9, tzinfo=dt.timezone.utc)

    def page(i, sector, no, minute, pager):
        return i, sector, no, start + dt.timedelta(minutes=minute), html(f"60000{i}", pager)

    landings = [[page(1, "BK0001", 1, 0, "next"), page(3, "BK0001", 3, 2, "next")], [page(4, "BK0002", 1, 3, "nolink")],
                [page(2, "BK0001", 2, 1, "nolink")], [page(5, "BK0003", 1, 30, "next")]]
    source, store, checkpoint = (str(tmp_path / name) for name in ("pages", "store", "checkpoint"))
    everything = spark.createDataFrame([p for rows in landings for p in rows], RAW_SCHEMAS["member_pages"])
    found = []
    for n, rows in enumerate(landings):
        spark.createDataFrame(rows, RAW_SCHEMAS["member_pages"]).coalesce(1).write.mode("append").parquet(source)
        pages.run_page_extract(spark, source, store, checkpoint, crawl_ended=n == len(landings) - 1)
        found.append({r.stock_code for r in spark.read.schema(pages.RECORD).parquet(f"{store}/records").collect()})
    # Nothing goes out while an earlier page may still land; in the end page 3 stays out.
    assert found == [set(), set(), set(), {"600001", "600002", "600004", "600005"}]
    got = spark.read.schema(pages.RECORD).parquet(f"{store}/records")
    assert norm_rows(map(tuple, got.collect())) == norm_rows(map(tuple, extract.sector_members(everything).collect()))
