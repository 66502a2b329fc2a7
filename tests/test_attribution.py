"""Contributions, cap breakdown, join effect, yearly figures and series repair on rows worked out by hand.

All codes, names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sectorflow.plans import attribution, chain_index, market, repair, returns
from sectorflow.sources.raw import RAW_SCHEMAS
from sectorflow.sources.store import read_table

ARRIVED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def make(spark):
    return lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name])


def caps_of(make, caps):
    """{security: {day: cap in 100 million yuan}} as the landed feed."""
    return make("stock_caps", [(code, d, None if mv is None else D(mv) * 10000, ARRIVED)
                               for code, days in caps.items() for d, mv in days.items()])


def quotes_of(make, quotes):
    return make("stock_quotes", [(code, d, D(1), None if pct is None else D(str(pct)), ARRIVED)
                                 for code, days in quotes.items() for d, pct in days.items()])


def members_of(make, snapshots):
    """(sector, snapshot day, stock codes) triples as member rows."""
    return make("members", [(sector, f"N{sector}", "T", code, "x", dt.datetime.strptime(d, "%Y%m%d").date())
                            for sector, d, codes in snapshots for code in codes])


@pytest.fixture(scope="module")
def listings(make):
    return make("listings", [(f"60000{i}.SH", "x", "20000101" if i < 4 else "20240104", None) for i in range(1, 5)])


def test_contributions_add_up_to_the_weighted_return(make, listings):
    members = members_of(make, [("BK0001", "20230101", ["600001", "600002", "600003"])])
    caps = caps_of(make, {"600001.SH": {"20240102": 100}, "600002.SH": {"20240102": 200}, "600003.SH": {"20240102": None}})
    quotes = quotes_of(make, {"600001.SH": {"20240102": "3.3333"}, "600002.SH": {"20240102": "-1"}, "600003.SH": {"20240102": 5}})
    got = {r.ts_code: (r.weight, r.contribution) for r in attribution.member_contribution(members, listings, caps, quotes).collect()}
    assert got == {"600001.SH": (D("0.333"), D("1.1099889")), "600002.SH": (D("0.667"), D("-0.667")), "600003.SH": (None, None)}
    assert returns.sector_weighted_return(members, listings, caps, quotes).first().pct_chg == D("0.44")


def test_cap_breakdown_names_each_cause(make, listings):
    members = members_of(make, [("BK0001", "20230101", ["600001", "600002", "600003"])])
    caps = caps_of(make, {
        "600001.SH": {"20240102": 100, "20240103": 115, "20240104": 115},
        "600002.SH": {"20240102": 50, "20240103": None, "20240104": 60},   # missing for a day
        "600003.SH": {"20240103": 7}})
    quotes = quotes_of(make, {"600001.SH": {"20240103": 10, "20240104": None}, "600002.SH": {"20240104": 20}})
    got = {r.trade_date.day: tuple(r)[3:] for r in attribution.sector_cap_breakdown(members, listings, caps, quotes).collect()}
    # mv_change, mv_in, mv_out, price, other
    assert got == {3: (D(-28), D(7), D(50), D(10), D(5)), 4: (D(53), D(60), D(7), D(0), D(0))}


def test_join_effect_counts_days_of_the_index(make, listings):
    days = ["20240102", "20240103", "20240104", "20240108", "20240109"]
    members = members_of(make, [("BK0001", "20231201", ["600001"]), ("BK0001", "20240105", ["600001", "600002", "600003", "600004"]),
                                ("BK0002", "20231201", ["600001"]), ("BK0002", "20240109", ["600003"])])  # too close to the end
    index = make("index_quotes", [("000001.SH", d, D(1), D(1)) for d in days] * 2)
    quotes = quotes_of(make, {"600002.SH": dict(zip(days, (9, 9, 2, 4, 0))), "600003.SH": dict(zip(days, (9, 9, 4, None, 0))),
                              "600004.SH": dict.fromkeys(days, 50)})  # listed only just before it joined
    # Day 0 is 8 January.  The second stock has no return then; the third is listed too late to count.
    want = [("T", -1, 2, 2.0, 2.0), ("T", 0, 1, 3.0, 5.0), ("T", 1, 2, -1.0, 4.0)]
    for listed in (listings, listings.union(listings)):
        got = attribution.sector_join_effect(members, listed, quotes, index, span=1).orderBy("day").collect()
        assert [tuple(r) for r in got] == want


def test_performance_of_sectors_and_index(make, listings):
    members = members_of(make, [("BK0001", "20230101", ["600001"]), ("BK0002", "20230101", ["600002"]), ("BK0003", "20230101", ["600003"])])
    caps = caps_of(make, {"600001.SH": {"20230228": 100, "20231129": 200, "20240131": 150, "20240228": 300, "20240301": 900},
                          "600002.SH": {"20240115": 10},
                          "600003.SH": {"20230201": 10}})  # no day in the year before
    index = make("index_quotes", [("000001.SH", "20240129", D(100), D(0)), ("000001.SH", "20240229", D(90), D(0)), ("000001.SH", "20240228", D(0), D(0))])
    got = {r.bk_code: tuple(r)[1:] for r in chain_index.sector_performance(members, listings, caps, index, as_of="2024-02-29").collect()}
    # Changes in the year: +100, -25 and +100 percent.
    assert got == {"BK0001": (dt.date(2024, 2, 28), 50.0, 50.0, 200.0, pytest.approx(72.168784), 25.0),
                   "BK0002": (dt.date(2024, 1, 15), None, None, None, None, 0.0),
                   "000001.SH": (dt.date(2024, 2, 29), -10.0, None, None, None, 10.0)}


def test_repair_mends_only_what_differs(spark, make, listings, tmp_path):
    days = ["20240102", "20240103", "20240104", "20240105", "20240108"]
    members = members_of(make, [("BK0001", "20230101", ["600001"]), ("BK0002", "20230101", ["600002"])])
    caps = caps_of(make, {code: dict(zip(days, (100, 110, 121, 121, 121))) for code in ("600001.SH", "600002.SH")})
    stored = make("sector_series", [
        (" bk0001", "NBK0001", "20240103", 110.0, 10.0), ("BK0001", "NBK0001", "20240105", 120.0, 0.0),   # a day missing, one wrong
        ("BK0001", "NBK0001", "20231230", 1.0, 1.0), ("BK0001", "old", "no day", 5.0, None),             # a day without caps
        ("BK0002", "NBK0002", "20240103", 110.0, 10.0), ("BK0002", "NBK0002", "20240103", 110.0, 10.0)])  # stored twice
    path = str(tmp_path / "series")
    stored.write.parquet(path)
    run = lambda table, **k: repair.sector_series_repair(table, members, listings, caps, **k)
    rows = run(read_table(spark, path)).collect()
    got = {(r.bk_code, r.trade_date.strftime("%m%d")): (r.action, r.old_mv, r.total_mv) for r in rows}
    assert got == {("BK0001", "0104"): ("added", None, D(121)), ("BK0001", "0105"): ("changed", 120.0, D(121)),
                   ("BK0001", "1230"): ("removed", 1.0, None), ("BK0002", "0103"): ("changed", 110.0, D(110))}
    assert sorted(run(stored, bk_codes=["bk0002 "]).collect()) == [r for r in rows if r.bk_code == "BK0002"]
    assert {r.trade_date.day for r in run(stored, start="2024-01-05").collect()} == {5}
    repair.repair_series(run(read_table(spark, path)), path)
    after = read_table(spark, path)
    assert after.dtypes == stored.dtypes and run(after).isEmpty()
    assert sorted(tuple(map(str, r)) for r in after.collect()) == sorted(tuple(map(str, r)) for r in [
        (" bk0001", "NBK0001", "20240103", 110.0, 10.0), ("BK0001", "NBK0001", "20240104", 121.0, 10.0),
        ("BK0001", "NBK0001", "20240105", 121.0, 0.0), ("BK0001", "old", "no day", 5.0, None), ("BK0002", "NBK0002", "20240103", 110.0, 10.0)])
    assert market.stored_series(after).where("bk_code = 'BK0002'").count() == 1
