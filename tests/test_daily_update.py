"""The whole daily run: what it appends, and that a rerun appends nothing."""

from __future__ import annotations

import os

import pytest
from oracle import norm_rows
from pyspark.sql import functions as F

from sectorflow.functions.columns import STOCK_CODE_PATTERN
from sectorflow.plans import feeds, membership, update
from sectorflow.plans.update import run_daily_sector_update
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import read_table

STORED = ["clean_caps", "clean_index_quotes", "current_members", "members.parquet", "sector_series.parquet",
          "stock_sector_overlay", "index_sector_overlay"]


def _stored(spark, store):
    return {name: norm_rows(map(tuple, read_table(spark, f"{store}/{name}").collect())) for name in STORED}


@pytest.fixture(scope="module")
def whole_run(spark, data_dir, tmp_path_factory):
    """The tables that a run without a stop leaves."""
    store = str(tmp_path_factory.mktemp("whole"))
    run_daily_sector_update(spark, os.path.join(data_dir, "sf0.001"), store)
    return store, _stored(spark, store)


def test_clean_tables_hold_the_conformed_rows(spark, data_dir, whole_run):
    store, tables = whole_run
    index_quotes = Tables(spark, os.path.join(data_dir, "sf0.001")).index_quotes
    assert tables["clean_index_quotes"] == norm_rows(map(tuple, feeds.index_quotes_ingest(index_quotes).collect()))
    assert tables["current_members"] == norm_rows(map(tuple, membership.current_members(Tables(spark, store).members).collect()))


@pytest.mark.parametrize("step", ["append_snapshot", "write_current_members", "append_series"])
def test_a_run_after_a_stop_ends_like_a_whole_one(spark, data_dir, tmp_path, monkeypatch, whole_run, step):
    root, done = os.path.join(data_dir, "sf0.001"), getattr(update, step)

    def stop_after(*args, **kwargs):
        done(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(update, step, stop_after)
    with pytest.raises(RuntimeError, match="stopped"):
        run_daily_sector_update(spark, root, str(tmp_path))
    monkeypatch.undo()
    run_daily_sector_update(spark, root, str(tmp_path))
    assert _stored(spark, str(tmp_path)) == whole_run[1]


def test_daily_run_returns_the_appended_rows_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first = run_daily_sector_update(spark, root, str(tmp_path))
    types = dict(first.dtypes)
    assert (types["trade_date"], types["total_mv"], types["pct_chg"]) == ("date", "decimal(18,2)", "decimal(18,2)")
    assert first.count() > 0
    assert run_daily_sector_update(spark, root, str(tmp_path)).count() == 0


def test_a_code_with_a_line_break_is_no_code(spark):
    codes = spark.createDataFrame([("600000",), ("600000\n",)], "code string")
    assert [r[0] for r in codes.select(F.col("code").rlike(STOCK_CODE_PATTERN)).collect()] == [True, False]
