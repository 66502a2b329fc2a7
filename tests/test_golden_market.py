"""A market small enough to check by hand: sector caps, changes, weights and overlays.

All codes, names and numbers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sectorflow.plans import market, overlays, returns
from sectorflow.sources.raw import RAW_SCHEMAS
from sectorflow.sources.store import KeyConflict

DAYS = ["20240102", "20240103", "20240104", "20240105", "20240108", "20240109"]
SNAP = dt.date(2023, 12, 25)
T0 = dt.datetime(2024, 2, 1, 12, 0, 0)

CAPS = {
    "600001.SH": [1000050, 1100000, 1210000, 1210000, 1149500, 1200000],
    "000002.SZ": [2000050, 1900000, "-", 2090000, 2090000, 2000000],
    "300003.SZ": [500000, 40, 500000, None, 550000, 605000],
}
PCT = {
    "600001.SH": [0, 10, 10, 0, -5, "4.39"],
    "000002.SZ": [0, -5, "-", 10, 0, "-"],
    "300003.SZ": [0, 1, 2, 3, 4, 10],
}
CLOSE_600001 = ["10", "11", "12.1", "12.1", "11.5", "12"]
INDEX = {"20240102": ("3000", "0.1"), "20240103": ("3006", "0.2"), "20240104": ("2997", "-0.3"),
         "20240108": ("3012", "0.5"), "20240109": ("3030", "0.6")}


def dec(v):
    return None if v is None else D(str(v))


@pytest.fixture(scope="module")
def tables(spark):
    members = [("BK0001", "银行", "行业板块", s, f"N{s}", SNAP) for s in ["600001", "000002", "999999"]]
    members += [("BK0002", "软件", "行业板块", "300003", "N300003", SNAP),
                ("BK0003", "退市", "行业板块", "999999", "N999999", SNAP),
                ("BK0004", "上海", "地区板块", "600001", "N600001", SNAP)]
    listings = [(c, f"L{c}", "20000101", None) for c in ["600001.SH", "000002.SZ", "300003.SZ"]]
    caps, quotes = [], []
    for code in CAPS:
        for i, day in enumerate(DAYS):
            if CAPS[code][i] != "-":
                caps.append((code, day, dec(CAPS[code][i]), T0))
            if PCT[code][i] != "-":
                close = CLOSE_600001[i] if code == "600001.SH" else "1"
                quotes.append((code, day, dec(close), dec(PCT[code][i]), T0))
    index = [("000001.SH", d, dec(c), dec(p)) for d, (c, p) in INDEX.items()]
    index.append(("399001.SZ", "20240105", D("1"), D("9")))
    series = [("BK0001", "银行", d, 1.0, 0.0) for d in ["20240104", "20240105", "20240108", "20240109"]]
    make = spark.createDataFrame
    return {
        "members": make(members, RAW_SCHEMAS["members"]),
        "listings": make(listings, RAW_SCHEMAS["listings"]),
        "stock_caps": make(caps, RAW_SCHEMAS["stock_caps"]),
        "stock_quotes": make(quotes, RAW_SCHEMAS["stock_quotes"]),
        "index_quotes": make(index, RAW_SCHEMAS["index_quotes"]),
        "sector_series": make(series, RAW_SCHEMAS["sector_series"]),
    }


def d(day):
    return dt.datetime.strptime(f"2024-{day}", "%Y-%m-%d").date()


EXPECTED = [  # bk_code, day, total_mv, pct_chg_mv, pct_chg_wt, pct_chg_ix ('-' = no comparison row)
    ("BK0001", "01-03", "300.00", "-0.01", "0.51", "0.2"),
    ("BK0001", "01-04", "121.00", "-59.67", "10.00", "-0.3"),
    ("BK0001", "01-05", "330.00", "172.73", "-", "-"),
    ("BK0001", "01-08", "323.95", "-1.83", "-1.78", "0.5"),
    ("BK0001", "01-09", "320.00", "-1.22", "1.65", "0.6"),
    ("BK0002", "01-03", "0.00", "-100.00", None, "0.2"),
    ("BK0002", "01-04", "50.00", None, "2.00", "-0.3"),
    ("BK0002", "01-05", None, None, "-", "-"),
    ("BK0002", "01-08", "55.00", None, "4.00", "0.5"),
    ("BK0002", "01-09", "60.50", "10.00", "10.00", "0.6"),
    ("BK0004", "01-03", "110.00", "9.99", "10.00", "0.2"),
    ("BK0004", "01-04", "121.00", "10.00", "10.00", "-0.3"),
    ("BK0004", "01-05", "121.00", "0.00", "-", "-"),
    ("BK0004", "01-08", "114.95", "-5.00", "-5.00", "0.5"),
    ("BK0004", "01-09", "120.00", "4.39", "4.39", "0.6"),
]


def test_sector_daily_by_hand(tables):
    t = tables
    got = {(r.bk_code, r.trade_date): (r.total_mv, r.pct_chg) for r in
           market.sector_daily(t["members"], t["listings"], t["stock_caps"], "2024-01-02").collect()}
    want = {(b, d(day)): (dec(mv), dec(pct)) for b, day, mv, pct, _, _ in EXPECTED}
    assert got == want


def test_staged_rounding_of_the_first_day(tables):
    t = tables
    rows = market.sector_market_cap(t["members"], t["listings"], t["stock_caps"], "2024-01-02").collect()
    first = {r.bk_code: r.total_mv for r in rows if r.trade_date == dt.date(2024, 1, 2)}
    assert first["BK0001"] == D("300.02")


def test_return_comparison_by_hand(tables):
    t = tables
    got = {(r.bk_code, r.trade_date): (r.pct_chg_mv, r.pct_chg_wt, r.pct_chg_ix) for r in
           returns.sector_return_comparison(t["members"], t["listings"], t["stock_caps"], t["stock_quotes"],
                                            t["index_quotes"], "2024-01-01").collect()}
    want = {(b, d(day)): (dec(mv_pct), dec(wt), dec(ix)) for b, day, _, mv_pct, wt, ix in EXPECTED
            if wt != "-"}
    assert got == want


def test_exclusive_start_loses_one_more_day(tables):
    t = tables
    rows = returns.sector_return_comparison(t["members"], t["listings"], t["stock_caps"], t["stock_quotes"],
                                            t["index_quotes"], "2024-01-02").collect()
    assert len(rows) == 9 and min(r.trade_date for r in rows) == dt.date(2024, 1, 4)


def test_missing_quote_keeps_base_day(spark, tables):
    t = tables
    quotes = t["stock_quotes"].where("NOT (ts_code = '300003.SZ' AND trade_date = '20240108')")
    rows = {(r.bk_code, r.trade_date): r.pct_chg_mv for r in returns.sector_return_comparison(
        t["members"], t["listings"], t["stock_caps"], quotes, t["index_quotes"], "2024-01-01").collect()}
    assert ("BK0002", dt.date(2024, 1, 8)) not in rows
    assert rows[("BK0002", dt.date(2024, 1, 9))] == D("10.00")


def test_overlays_by_hand(tables):
    t = tables
    stock = [(r.pos, r.trade_date, r.close, r.total_mv) for r in overlays.stock_sector_overlay(
        t["stock_quotes"], t["members"], t["sector_series"], "2025-01-03")
        .where("ts_code = '600001.SH' AND bk_code = 'BK0001'").orderBy("pos").collect()]
    assert [(p, day.strftime("%m-%d"), c) for p, day, c, _ in stock] == [
        (0, "01-04", D("12.1")), (1, "01-05", D("12.1")), (2, "01-08", D("11.5")), (3, "01-09", D("12"))]
    non_member = overlays.stock_sector_overlay(t["stock_quotes"], t["members"], t["sector_series"],
                                               "2025-01-03").where("ts_code = '300003.SZ' AND bk_code = 'BK0001'")
    assert non_member.isEmpty()
    index = [(r.pos, r.trade_date.strftime("%m-%d"), r.close) for r in overlays.index_sector_overlay(
        t["index_quotes"], t["sector_series"], "2025-01-03").orderBy("pos").collect()]
    assert index == [(0, "01-04", D("2997")), (1, "01-08", D("3012")), (2, "01-09", D("3030"))]


def test_cutoff_is_one_calendar_year():
    assert overlays.one_year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert overlays.one_year_before(dt.date(2025, 1, 3)) == dt.date(2024, 1, 3)


def test_refresh_resumes_and_appends_once(spark, tables, tmp_path):
    t = tables
    full = market.sector_daily(t["members"], t["listings"], t["stock_caps"], "2024-01-02")
    stored = full.where("trade_date <= DATE '2024-01-04'")
    path = str(tmp_path / "series")
    assert market.append_series(stored, path) == 6
    from sectorflow.sources.store import read_table
    series = read_table(spark, path)
    new = market.sector_daily_refresh(series, t["members"], t["listings"], t["stock_caps"])
    assert new.count() == 9
    assert sorted(map(tuple, new.collect())) == sorted(
        map(tuple, full.where("trade_date > DATE '2024-01-04'").collect()))
    assert market.append_series(new, path) == 9
    again = market.sector_daily_refresh(read_table(spark, path), t["members"], t["listings"], t["stock_caps"])
    assert again.count() == 0


def test_refresh_without_store_gives_nothing(spark, tables):
    t = tables
    empty = spark.createDataFrame([], RAW_SCHEMAS["sector_series"])
    assert market.sector_daily_refresh(empty, t["members"], t["listings"], t["stock_caps"]).count() == 0


def test_appending_twice_fails_before_writing(spark, tables, tmp_path):
    t = tables
    rows = market.sector_daily(t["members"], t["listings"], t["stock_caps"], "2024-01-02")
    path = str(tmp_path / "series")
    market.append_series(rows, path)
    with pytest.raises(KeyConflict):
        market.append_series(rows, path)
    from sectorflow.sources.store import read_table
    assert read_table(spark, path).count() == 15
    assert market.append_series(rows, path, on_conflict="skip") == 0


def test_dual_listing_joins_twice(spark, tables):
    from sectorflow.plans import membership
    t = tables
    listings = t["listings"].unionByName(spark.createDataFrame([("000002.SH", "L", "20000101", None)],
                                                               RAW_SCHEMAS["listings"]))
    rows = membership.listed_members(t["members"], listings).where("bk_code = 'BK0001'").collect()
    assert sorted(r.ts_code for r in rows) == ["000002.SH", "000002.SZ", "600001.SH"]
