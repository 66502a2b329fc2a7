"""Chained index, momentum, co-movement, trading activity, revisions and seeding on rows worked out by hand.

All codes, names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sectorflow.plans import activity, chain_index, comovement, market, overlays, returns
from sectorflow.sources.raw import RAW_SCHEMAS
from sectorflow.sources.store import KeyConflict, read_table

ARRIVED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def day(text):
    return dt.datetime.strptime(text, "%Y%m%d").date()


@pytest.fixture(scope="module")
def make(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return table


def caps_of(make, caps):
    """{security: {day: cap in 100 million yuan}} as the landed feed."""
    return make("stock_caps", [(code, d, None if mv is None else D(mv) * 10000, ARRIVED)
                               for code, days in caps.items() for d, mv in days.items()])


def quotes_of(make, quotes):
    return make("stock_quotes", [(code, d, D(1), None if pct is None else D(str(pct)), ARRIVED)
                                 for code, days in quotes.items() for d, pct in days.items()])


def members_of(make, snapshots):
    """(sector, snapshot day, stock codes) triples as member rows."""
    return make("members", [(sector, f"N{sector}", "行业板块", code, "x", day(d)) for sector, d, codes in snapshots for code in codes])


@pytest.fixture(scope="module")
def listings(make):
    return make("listings", [(f"60000{i}.SH", "x", "20000101", None) for i in range(1, 7)])


def test_chain_index_matches_members(make, listings):
    members = members_of(make, [("BK0001", "20240101", ["600001"]), ("BK0001", "20240104", ["600001", "600002"]),
                                ("BK0002", "20240101", ["600003"]), ("BK0002", "20240105", ["600002"])])
    caps = caps_of(make, {
        "600001.SH": {"20240102": 100, "20240103": 110, "20240104": 121, "20240105": 12},  # the last looks like a unit error
        "600002.SH": {"20240102": 50, "20240103": 60, "20240104": 66, "20240105": 55},
        "600003.SH": {"20240102": 7, "20240103": 0, "20240104": None}})
    rows = chain_index.sector_chain_index(members, listings, caps).collect()
    got = {(r.bk_code, r.trade_date): (r.n_matched, r.level) for r in rows}
    want = {("BK0001", "20240102"): (0, 1000), ("BK0001", "20240103"): (1, 1100),
            ("BK0001", "20240104"): (2, 1210), ("BK0001", "20240105"): (1, 1210 * 55 / 66),
            # No member had a cap in between, so the joiner is compared with its cap of three days before.
            ("BK0002", "20240102"): (0, 1000), ("BK0002", "20240105"): (1, 1100)}
    assert {k: v[0] for k, v in got.items()} == {(b, day(d)): v[0] for (b, d), v in want.items()}
    for (sector, d), (_, level) in want.items():
        assert got[sector, day(d)][1] == pytest.approx(level, rel=1e-12)
    chosen = chain_index.sector_chain_index(members, listings, caps, bk_codes=[" bk0002"]).collect()
    assert sorted(chosen) == sorted(r for r in rows if r.bk_code == "BK0002")


def test_momentum_holds_last_months_best(make, listings):
    members = members_of(make, [(f"BK000{i}", "20221201", [f"60000{i}"]) for i in (1, 2, 3)])
    ends = ["20230131", "20230228", "20230331", "20230428"]
    levels = {1: [100, 120, 132, None], 2: [100, 110, 99, 198], 3: [100, 90, 180, 180]}
    caps = caps_of(make, {f"60000{i}.SH": {d: v for d, v in zip(ends, values) if v} for i, values in levels.items()})
    index = make("index_quotes", [("000001.SH", d, D(c), D(0)) for d, c in zip(ends, (100, 100, 110, 99))])
    got = chain_index.sector_momentum_backtest(members, listings, caps, index, k=1).orderBy("month").collect()
    # February's best is sector 1 (+10 % in March); March's best is sector 3 (0 % in April).
    assert [(r.month, r.n_held) for r in got] == [(dt.date(2023, 3, 1), 1), (dt.date(2023, 4, 1), 1)]
    assert [x for r in got for x in (r.ret, r.index_ret, r.value)] == pytest.approx([10, 10, 1.1, 0, -10, 1.1])
    two = chain_index.sector_momentum_backtest(members, listings, caps, index, k=2).orderBy("month").collect()
    # In April sector 1, second in March, has no level and is left out of the mean.
    assert [(r.n_held, round(r.ret, 9)) for r in two] == [(2, 0.0), (1, 0.0)]


def test_correlation_counts_common_days(make, listings):
    days = ["20240102", "20240103", "20240104", "20240105", "20240108"]
    members = members_of(make, [(f"BK000{i}", "20230101", [f"60000{i}"]) for i in (1, 2, 3, 4)])
    caps = caps_of(make, {
        "600001.SH": dict(zip(days, (100, 110, 99, 99, 198))),       # +10, -10, 0, +100 %
        "600002.SH": dict(zip(days, (100, 120, 96, 96, 288))),       # twice that: correlation 1
        "600003.SH": dict(zip(days[:4], (100, 90, 99, 99))),         # the opposite on three days: -1
        "600004.SH": dict(zip(days, (50, 50, 50, 50, 50)))})         # never moves
    for blocks in (1, 3, 8):
        got = {(r.bk_a, r.bk_b): (r.n_days, r.corr) for r in
               comovement.sector_return_correlation(members, listings, caps, blocks=blocks).collect()}
        assert {k: v[0] for k, v in got.items()} == {("BK0001", "BK0002"): 4, ("BK0001", "BK0003"): 3, ("BK0001", "BK0004"): 4,
                                                     ("BK0002", "BK0003"): 3, ("BK0002", "BK0004"): 4, ("BK0003", "BK0004"): 3}
        assert got["BK0001", "BK0002"][1] == pytest.approx(1) and got["BK0001", "BK0003"][1] == pytest.approx(-1)
        assert all(got[pair][1] is None for pair in got if "BK0004" in pair)


def test_tracking_slope_and_chosen_pairs(spark, make, listings):
    days = ["20240102", "20240103", "20240104", "20240105"]
    members = members_of(make, [("BK0001", "20230101", ["600001", "600002"]), ("BK0002", "20230101", ["600002"])])
    caps = caps_of(make, {"600001.SH": dict(zip(days, (100, 110, 99, 99))), "600002.SH": dict(zip(days, (0, 0, 0, 0)))})
    quotes = quotes_of(make, {"600001.SH": dict(zip(days, (9, 20, -20, 0))), "600002.SH": dict(zip(days, (9, 1, 1, None)))})
    rows = comovement.stock_sector_tracking(members, listings, caps, quotes).collect()
    got = {(r.ts_code, r.bk_code): r for r in rows}
    assert set(got) == {("600001.SH", "BK0001"), ("600002.SH", "BK0001")}  # the other sector's changes are all NULL
    assert (got["600001.SH", "BK0001"].n_days, got["600001.SH", "BK0001"].corr, got["600001.SH", "BK0001"].beta) == (
        3, pytest.approx(1), pytest.approx(2))
    still = got["600002.SH", "BK0001"]
    assert (still.n_days, still.corr, still.beta) == (2, None, 0)
    pairs = spark.createDataFrame([(" 600001.sh", "bk0001 "), ("600001.SH", "BK0001"), ("600003.SH", "BK0001")], "ts_code string, bk_code string")
    assert comovement.stock_sector_tracking(members, listings, caps, quotes, pairs=pairs).collect() == [got["600001.SH", "BK0001"]]


def test_turnover_and_breadth(make, listings):
    members = members_of(make, [("BK0001", "20230101", ["600001", "600002", "600003"]), ("BK0002", "20230101", ["600003"])])
    traded = make("stock_turnover", [(code, "20240102", D(1), None if a is None else D(a), ARRIVED) for code, a in
                                     [("600001.SH", "500"), ("600002.sh ", "1500"), ("600003.SH", None), ("600004.SH", "2000"), ("999999.SH", "9")]])
    quotes = quotes_of(make, {"600001.SH": {"20240102": 2}, "600002.SH": {"20240102": None}, "600003.SH": {"20240102": 2}})
    got = {r.bk_code: tuple(r)[2:] for r in activity.sector_turnover_daily(members, listings, traded, quotes).collect()}
    assert got == {"BK0001": (D("0.02"), 0.5, 2.0), "BK0002": (None, None, None)}
    flat = quotes_of(make, {"600001.SH": {"20240102": 2, "20240103": 0}, "600002.SH": {"20240102": None, "20240103": "-1.5"},
                            "600003.SH": {"20240102": 2}})
    breadth = {(r.bk_code, r.trade_date.day): tuple(r)[2:] for r in activity.sector_breadth_daily(members, listings, flat).collect()}
    assert breadth == {("BK0001", 2): (2, 0, 0, "600001.SH", D(2)), ("BK0001", 3): (0, 1, 1, "600001.SH", D(0)),
                       ("BK0002", 2): (1, 0, 0, "600003.SH", D(2))}


def test_revisions_show_what_arrived_late(make, listings):
    members = members_of(make, [("BK0001", "20230101", ["600001", "600002"])])
    on_time, late = "{}T20:00:00+00:00", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

    def row(code, d, cap, when=None):
        arrived = when or dt.datetime.fromisoformat(on_time.format(day(d)))
        return code, d, D(cap) * 10000, arrived

    caps = make("stock_caps", [
        row("600001.SH", "20240102", 100), row("600001.SH", "20240103", 110), row("600001.SH", "20240104", 121),
        row("600001.SH", "20240105", 121), row("600001.SH", "20240105", 121, late),  # an exact repeat revises nothing
        row("600002.SH", "20240103", 90, late),                                      # late: the day's cap was 110
        row("600001.SH", "20240108", 133, late), row("600001.SH", "20240109", 133)])  # a day that was missing at first
    got = {r.trade_date.day: tuple(r)[2:] for r in market.sector_daily_revisions(members, listings, caps).collect()}
    assert got == {3: (D(110), D(200), D(10), D(100)), 4: (D(121), D(121), D(10), D("-39.5")),
                   8: (None, D(133), None, D("9.92")), 9: (D(133), D(133), D("9.92"), D(0))}


def test_seed_adds_whole_new_sectors_once(spark, make, listings, tmp_path):
    members = members_of(make, [(f"BK000{i}", "20230101", [f"60000{i}"]) for i in (1, 2, 3, 4)])
    days = ["20240102", "20240103", "20240104"]
    caps = caps_of(make, {f"60000{i}.SH": dict(zip(days, (100, 110, 121))) for i in (1, 2, 3, 4)})
    stored = make("sector_series", [(" bk0001", None, "no day", 1.0, None)])
    path = str(tmp_path / "series")
    stored.write.parquet(path)
    rows = market.sector_series_seed(stored, members, listings, caps, bk_codes=["bk0001", "BK0002 ", "BK0002", "BK0003", "BK9999"])
    everything = market.sector_daily(members, listings, caps).where("bk_code IN ('BK0002', 'BK0003')")
    assert sorted(rows.collect()) == sorted(everything.collect()) and rows.count() == 4
    assert market.append_seed(rows, path) == 4 and market.append_seed(rows, path) == 0
    files = read_table(spark, path).where("bk_code LIKE 'BK%'").select("bk_code", F.input_file_name()).distinct()
    assert sorted(r.bk_code for r in files.collect()) == ["BK0002", "BK0003"]  # each in a single file
    # What a stopped run would have left: one sector whole, the other absent.  The next run adds the missing one alone.
    partly = str(tmp_path / "partly")
    market.as_stored(rows.where("bk_code = 'BK0002'")).write.parquet(partly)
    assert market.append_seed(rows, partly) == 2 and read_table(spark, partly).count() == 4


def test_stored_keys_compare_cleaned(spark, make, listings, tmp_path):
    members = members_of(make, [("BK0001", "20230101", ["600001"])])
    rows = market.sector_daily(members, listings, caps_of(make, {"600001.SH": {"20240102": 1, "20240103": 2, "20240104": 3}}))
    path = str(tmp_path / "series")
    make("sector_series", [(" bk0001\n", "N", "20240103", 1.0, 1.0)]).write.parquet(path)
    with pytest.raises(KeyConflict):
        market.append_series(rows, path)
    assert read_table(spark, path).count() == 1
    assert market.append_series(rows, path, on_conflict="skip") == 1


def test_chosen_sectors_and_pairs_get_the_same_rows(spark, make, listings):
    members = members_of(make, [(f"BK000{i}", "20230101", ["600001", f"60000{i}"]) for i in (1, 2, 3)])
    days = ["20240102", "20240103", "20240104"]
    caps = caps_of(make, {f"60000{i}.SH": dict(zip(days, (100, 110 + i, 121))) for i in (1, 2, 3)})
    quotes = quotes_of(make, {f"60000{i}.SH": dict(zip(days, (1, 2, i))) for i in (1, 2, 3)})
    index = make("index_quotes", [("000001.SH", d, D(1), D(0)) for d in days])
    series = make("sector_series", [(f"BK000{i}", "N", d, 1.0, 1.0) for i in (1, 2) for d in days[:2]])
    chosen = ["bk0001 ", "BK0003"]
    for run in (lambda **k: market.sector_daily(members, listings, caps, **k),
                lambda **k: returns.sector_return_comparison(members, listings, caps, quotes, index, **k),
                lambda **k: market.sector_daily_refresh(series, members, listings, caps, **k),
                lambda **k: overlays.index_sector_overlay(index, series, **k)):
        everything = run().collect()
        assert sorted(run(bk_codes=chosen).collect()) == sorted(r for r in everything if r.bk_code in ("BK0001", "BK0003"))
        assert {r.bk_code for r in everything} > {"BK0001"} and run(bk_codes=[]).count() == 0
    pairs = spark.createDataFrame([("600001.sh", "BK0002"), ("600003.SH", "BK0001")], "ts_code string, bk_code string")
    everything = overlays.stock_sector_overlay(quotes, members, series).collect()
    got = overlays.stock_sector_overlay(quotes, members, series, pairs=pairs).collect()
    assert sorted(got) == sorted(r for r in everything if (r.ts_code, r.bk_code) == ("600001.SH", "BK0002")) and len(got) == 2
