"""Date bounds reach the scans of the landed feeds."""

from __future__ import annotations

import os
import re

import pytest

from sectorflow.plans import market, overlays


@pytest.mark.parametrize("job, first_day", [
    (market.sector_daily_job, "20230103"), (market.sector_daily_refresh_job, "2024"), (overlays.stock_sector_overlay_job, "20231231")])
def test_feed_scan_gets_the_first_day(spark, data_dir, job, first_day):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PushedFilters: \[[^\]]*GreaterThanOrEqual\(trade_date,{first_day}", plan)
