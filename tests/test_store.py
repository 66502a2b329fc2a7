"""Stored tables after stopped replacements, and streams over tables stored as folders."""

from __future__ import annotations

import os

import pytest

from sectorflow.plans import feeds
from sectorflow.sources import store
from sectorflow.streaming import jobs


def _stop_before_commit(df, path):
    """What a replacement leaves behind that stops before its commit marker."""
    df.write.parquet(f"{path}/{store.VERSIONS}/000-stopped")


def test_uncommitted_version_of_a_new_table_is_no_table(spark, tmp_path):
    path = str(tmp_path / "t")
    _stop_before_commit(spark.range(3), path)
    assert store.read_table(spark, path) is None
    store.replace_table(spark.range(5), path)
    assert store.read_table(spark, path).count() == 5


def test_uncommitted_version_of_an_appended_table_is_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    assert store.keyed_append(spark.range(2), path, ["id"]) == 2
    _stop_before_commit(spark.range(10, 20), path)
    assert sorted(r.id for r in store.read_table(spark, path).collect()) == [0, 1]
    with pytest.raises(store.KeyConflict):
        store.keyed_append(spark.range(1, 4), path, ["id"])
    assert store.keyed_append(spark.range(1, 4), path, ["id"], on_conflict="skip") == 2
    assert sorted(r.id for r in store.read_table(spark, path).collect()) == [0, 1, 2, 3]


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path)
    for name in os.listdir(source):
        if name.startswith(("stock_caps", "stock_quotes", "member", "listings", "sector_series")):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{root}/{name}")
    for stream, batch in ((jobs.stream_caps_ingest_job, feeds.caps_ingest_job), (jobs.stream_quotes_ingest_job, feeds.quotes_ingest_job)):
        got, expected = stream(spark, root), batch(spark, source)
        columns = ["ts_code", "trade_date"]
        assert got.count() == expected.count() > 0
        assert got.select(columns).exceptAll(expected.select(columns)).isEmpty()
    for stream in (jobs.stream_member_pages_extract_job, jobs.stream_sector_daily_refresh_job):
        assert stream(spark, root).count() == stream(spark, source).count() > 0
