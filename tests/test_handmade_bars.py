"""Daily measures and treemap summaries on a small hand-made set of bars.

Expected values follow the formulas: the return runs from the first close to
the last close, volatility is the population std-dev of closes over their
mean, both in percent rounded half to even.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators.daily import daily_returns, daily_volatility, latest_day
from candela.operators.grid import volatility_grid_cells
from candela.operators.metadata import industry_enrich, sector_enrich
from candela.operators.resample import resample_all
from candela.operators.treemap import industry_rollup
from candela.plans.equity import latest_bars


def ts(s):
    return dt.datetime.fromisoformat(s)


# (symbol, timestamp, close, fetched_at): fetched_at orders versions
BARS = [
    ("AAA", "2024-01-31 09:15", 100.0, "2024-02-01 00:00"),
    ("AAA", "2024-01-31 09:16", 102.0, "2024-02-01 00:00"),
    ("AAA", "2024-01-31 15:29", 90.0, "2024-02-01 00:00"),
    ("AAA", "2024-01-31 15:29", 104.0, "2024-02-02 00:00"),
    ("AAA", "2024-02-01 09:15", 200.0, "2024-02-02 00:00"),
    ("AAA", "2024-02-01 15:29", 190.0, "2024-02-02 00:00"),
    ("BBB", "2024-01-31 09:15", 50.0, "2024-02-01 00:00"),
    ("CCC", "2024-02-01 09:15", 800.0, "2024-02-02 00:00"),
    ("CCC", "2024-02-01 15:29", 801.0, "2024-02-02 00:00"),
    ("ZZZ", "2024-02-01 09:15", 0.0, "2024-02-02 00:00"),
    ("ZZZ", "2024-02-01 15:29", 10.0, "2024-02-02 00:00"),
]

LISTS = [
    ("VX50", 0, "AAA", "A Co", "Tech", "EQ", "X1"),
    ("VX50", 1, "BBB", "B Co", "Energy", "EQ", "X2"),
    ("VX50", 2, "CCC", "C Co", "Tech", "EQ", "X3"),
    ("VX100", 0, "AAA", "A Co", "Tech", "EQ", "X1"),
    ("VX100", 1, "BBB", "B Co", "Energy", "EQ", "X2"),
    ("VX100", 2, "CCC", "C Co", "Tech", "EQ", "X3"),
]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        (s, 1, "NSE", ts(t), c, c, c, c, 10, int(t[:4] + t[5:7]), ts(f)) for s, t, c, f in BARS
    ]
    schema = (
        "symbol string, instrument_token bigint, exchange string, timestamp timestamp_ntz, open double, "
        "high double, low double, close double, volume bigint, yyyymm int, fetched_at timestamp_ntz"
    )
    return latest_bars(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def lists(spark):
    from candela.schemas import INDEX_LISTS

    return spark.createDataFrame(LISTS, INDEX_LISTS)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_daily_returns_and_volatility(bars):
    ret = {(r.symbol, str(r.date)): (r.open_price, r.close_price, r.daily_return) for r in daily_returns(bars).collect()}
    assert ret == {
        ("AAA", "2024-01-31"): (100.0, 104.0, 4.0),
        ("AAA", "2024-02-01"): (200.0, 190.0, -5.0),
        ("BBB", "2024-01-31"): (50.0, 50.0, 0.0),
        ("CCC", "2024-02-01"): (800.0, 801.0, 0.12),
        ("ZZZ", "2024-02-01"): (0.0, 10.0, None),
    }
    vol = {(r.symbol, str(r.date)): r.volatility for r in daily_volatility(bars).collect()}
    assert vol == {
        ("AAA", "2024-01-31"): 1.6,
        ("AAA", "2024-02-01"): 2.56,
        ("BBB", "2024-01-31"): 0.0,
        ("CCC", "2024-02-01"): 0.06,
        ("ZZZ", "2024-02-01"): 100.0,
    }


def test_results_are_ordered(bars):
    keys = [(r.symbol, r.date) for r in daily_returns(bars).collect()]
    assert keys == sorted(keys)


def test_sectors_and_industries(bars, lists):
    syms = bars.select("symbol")
    assert as_dict(sector_enrich(syms, lists), "symbol", "sector")["ZZZ"] == "Other"
    assert as_dict(industry_enrich(syms, lists), "symbol", "industry")["ZZZ"] is None


def test_latest_day_and_industry_rollup(bars, lists):
    snap = latest_day(daily_returns(bars, ordered=False))
    assert sorted(r.symbol for r in snap.collect()) == ["AAA", "CCC", "ZZZ"]
    roll = industry_rollup(snap, industry_enrich(snap.select("symbol"), lists))
    got = {(r.level, r.industry, r.symbol): (r.weight, r.daily_return) for r in roll.collect()}
    assert got[("industry", "Tech", None)] == (2, pytest.approx(-2.44))
    assert got[("industry", "Other", None)] == (1, None)
    assert got[("symbol", "Tech", "AAA")] == (1, -5.0)
    assert {r.date for r in roll.collect()} == {dt.date(2024, 2, 1)}


def test_volatility_grid_has_null_gaps(bars):
    cells = volatility_grid_cells(daily_volatility(bars, ordered=False))
    nulls = {(r.symbol, r.date_label) for r in cells.collect() if r.volatility is None}
    assert nulls == {("BBB", "2024-02-01"), ("CCC", "2024-01-31"), ("ZZZ", "2024-01-31")}
    assert cells.count() == 8


def test_rounding_is_half_even(spark):
    from candela.functions.numeric import percent_round

    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (-0.001,), (2.675,)], "x double")
    got = [r[0] for r in df.select(percent_round(F.col("x"))).collect()]
    assert got[:4] == [0.12, 1.01, 0.55, 0.0]
    assert str(got[3]) == "0.0"
    # 2.675 is stored just below the tie, but scaling by 100 lands on it;
    # values this close to a tie may round either way
    assert got[4] in (2.67, 2.68)


def test_bars_of_every_interval(spark):
    """Six made-up minute bars over two days; all intervals come from the same few bars."""
    rows = [
        ("AAA", ts("2024-01-02 09:15"), 1.0, 5.0, 1.0, 2.0, 10),
        ("AAA", ts("2024-01-02 09:16"), 2.0, 9.0, 2.0, 3.0, None),
        ("AAA", ts("2024-01-02 09:19"), 3.0, 4.0, 0.5, 4.0, 5),
        ("AAA", ts("2024-01-02 09:20"), 6.0, 7.0, 6.0, 7.0, 1),
        ("AAA", ts("2024-01-03 10:00"), 8.0, 8.0, 8.0, 8.0, None),
        ("aaa", ts("2024-01-02 09:15"), 50.0, 50.0, 50.0, 50.0, 1),
    ]
    schema = "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume long"
    made = resample_all(spark.createDataFrame(rows, schema)).where("symbol = 'AAA'").collect()
    got = {(r.interval, str(r.window_start)[5:16]): tuple(r)[4:] for r in made}
    assert got["m", "01-02 09:16"] == (2.0, 9.0, 2.0, 3.0, None, 1)
    assert got["3m", "01-02 09:15"] == (1.0, 9.0, 1.0, 3.0, 10, 2)
    assert got["5m", "01-02 09:15"] == (1.0, 9.0, 0.5, 4.0, 15, 3)
    assert got["10m", "01-02 09:10"] == (1.0, 9.0, 0.5, 4.0, 15, 3)
    assert got["15m", "01-02 09:15"] == got["h", "01-02 09:00"] == got["d", "01-02 00:00"] == (1.0, 9.0, 0.5, 7.0, 16, 4)
    assert got["d", "01-03 00:00"] == (8.0, 8.0, 8.0, 8.0, None, 1)
    # Windows of 5 and 21 days are counted from 1970: one of 5 days ends on 2 January.
    assert got["w", "12-29 00:00"] == got["d", "01-02 00:00"] and got["w", "01-03 00:00"] == got["d", "01-03 00:00"]
    assert got["mo", "12-28 00:00"] == (1.0, 9.0, 0.5, 8.0, 16, 5)
    assert {k[0] for k in got} == {"m", "3m", "5m", "10m", "15m", "30m", "h", "4h", "d", "w", "mo"}
