"""Properties checked against brute-force or exact versions of the same result."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

from pyspark.sql import functions as F

from sectorflow.plans import feeds, market, membership, returns
from sectorflow.sources.raw import RAW_SCHEMAS, Tables


def test_overlap_estimate_meets_its_error_bounds(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    exact = {(r.bk_a, r.bk_b): r.jaccard for r in membership.sector_overlap(t.members).collect()}
    est = {(r.bk_a, r.bk_b): r.jaccard_est for r in membership.sector_overlap_estimate(t.members).collect()}
    must = {k for k, j in exact.items() if j >= 0.2}
    assert must <= set(est)
    assert all(exact.get(k, 0.0) >= 0.05 for k in est)
    errors = [abs(est[k] - exact[k]) for k in est]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_all_sectors_equal_the_union_of_single_sector_runs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    full = market.sector_daily(t.members, t.listings, t.stock_caps)
    codes = [r.bk_code for r in full.select("bk_code").distinct().limit(3).collect()]
    for code in codes:
        one = market.sector_daily(t.members.where(t.members.bk_code.contains(code[2:])), t.listings, t.stock_caps)
        assert sorted(map(tuple, one.where(one.bk_code == code).collect())) == sorted(
            map(tuple, full.where(full.bk_code == code).collect()))


def test_repartitioning_changes_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    a = market.sector_daily(t.members, t.listings, t.stock_caps)
    b = market.sector_daily(t.members.repartition(7), t.listings, t.stock_caps.repartition(5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_no_cartesian_product_or_python_in_the_sector_plans(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = market.sector_daily(t.members, t.listings, t.stock_caps)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_member_caps_travel_to_their_sector_by_month(spark):
    landed = dt.datetime(2024, 3, 1)
    members = spark.createDataFrame([("BK0001", "甲", "t", code, f"n{code}", dt.date(2024, 1, 1)) for code in ("600001", "600002")],
                                    RAW_SCHEMAS["members"])
    listings = spark.createDataFrame([(f"{code}.SH", "n", "20200101", None) for code in ("600001", "600002")], RAW_SCHEMAS["listings"])
    caps = spark.createDataFrame(
        [(f"{code}.SH", day, None if mv is None else Decimal(mv), landed) for code, day, mv in [
            ("600001", "20240131", 10000), ("600002", "20240131", 30000), ("600001", "20240201", 20000), ("600002", "20240201", None)]],
        RAW_SCHEMAS["stock_caps"])
    weights = returns.member_weights(members, listings, caps)
    assert sorted((r.trade_date.isoformat(), r.ts_code, r.stock_name, r.bk_mv, r.weight) for r in weights.collect()) == [
        ("2024-01-31", "600001.SH", "n600001", Decimal(4), Decimal("0.25")),
        ("2024-01-31", "600002.SH", "n600002", Decimal(4), Decimal("0.75")),
        ("2024-02-01", "600001.SH", "n600001", Decimal(2), Decimal(1)),
        ("2024-02-01", "600002.SH", "n600002", Decimal(2), None)]
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Join \[bk_code#\d+, (trade_date|ts_code)#\d+", plan)
    assert not re.search(r"hashpartitioning\(ts_code#\d+, (month|_groupingexpression)#\d+", plan)


def test_rule_reports_count_few_keys_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_ROWS", 100)
    day = dt.date(2024, 1, 1)
    rows = [("BK0001", "a", "t", f"{i:06d}", "s", day) for i in range(500)] * 2
    report = feeds.members_violations(spark.createDataFrame(rows, RAW_SCHEMAS["members"]).coalesce(1))
    found = report.select("rule", "stock_code", "n_rows", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.rule, r.stock_code, r.n_rows) for r in found) == [("repeated_key", f"{i:06d}", 2) for i in range(500)]
    assert len({r.task for r in found}) > 5
