"""Futures, options and history analytics on small made-up bars with values worked out by hand."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from candela.operators import options as option_chains
from candela.operators.backtest import crossover_backtest
from candela.operators.coverage import session_gaps
from candela.operators.futures import continuous_series, spot_basis
from candela.operators.index import equal_weight_index
from candela.operators.performance import period_performance, return_correlations

at = dt.datetime.fromisoformat
day = dt.date.fromisoformat
BARS = "symbol string, timestamp timestamp_ntz, close double"
FUTURES = "symbol string, expiry date, timestamp timestamp_ntz, close double, volume long, oi long"
OPTIONS = "exchange string, symbol string, expiry date, strike double, opt_type string, timestamp timestamp_ntz, close double, oi long"


def test_spot_basis(spark):
    futures = [
        ("A", day("2024-01-25"), at(f"2024-01-02 {t}"), c, 1, 1)
        for t, c in [("09:15", 100.0), ("09:16", 101.0), ("09:18", 104.0), ("09:20", 90.0)]
    ] + [("a", day("2024-01-25"), at("2024-01-02 09:20"), 5.0, 1, 1), ("A", day("2024-02-29"), at("2024-01-03 09:15"), 7.0, 1, 1)]
    spot = [("A", at("2024-01-02 09:16"), 100.0), ("A", at("2024-01-02 09:17"), 0.0), ("A", at("2024-01-02 09:19"), 80.0), ("A", at("2024-01-02 09:21"), 1.0)]
    got = spot_basis(spark.createDataFrame(futures, FUTURES), spark.createDataFrame(spot, BARS)).collect()
    assert {(r.symbol, r.timestamp): r[4:] for r in got} == {
        ("A", at("2024-01-02 09:15")): (None,) * 4,
        ("A", at("2024-01-02 09:16")): (at("2024-01-02 09:16"), 100.0, 1.0, 1.0),
        ("A", at("2024-01-02 09:18")): (at("2024-01-02 09:16"), 100.0, 4.0, 4.0),
        ("A", at("2024-01-02 09:20")): (at("2024-01-02 09:19"), 80.0, 10.0, 12.5),
        ("a", at("2024-01-02 09:20")): (None,) * 4,
        ("A", at("2024-01-03 09:15")): (None,) * 4,
    }


def test_continuous_series_with_two_rolls(spark):
    jan, feb, mar = day("2024-01-25"), day("2024-02-29"), day("2024-03-28")
    rows = [
        (jan, "2024-01-24 09:15", 90.0), (jan, "2024-01-24 15:00", 100.0), (jan, "2024-01-25 10:00", 110.0),
        (feb, "2024-01-24 10:00", 120.0), (feb, "2024-01-26 10:00", 130.0), (feb, "2024-02-27 10:00", 200.0),
        (mar, "2024-02-29 10:00", 210.0), (mar, "2024-03-01 10:00", 220.0),
    ]
    rows = [("A", e, at(t), c, 10, int(c)) for e, t, c in rows]
    got = continuous_series(spark.createDataFrame(rows, FUTURES)).orderBy("date").collect()
    # The first roll meets a price of the new contract, 120 on the 24th, against 110 on the 25th.
    # The second contract has no price by the 27th, so the last roll changes nothing.
    ratio = 120 / 110
    assert [(str(r.date), r.expiry, r.close, r.volume, r.oi, r.rolled) for r in got] == [
        ("2024-01-24", jan, 100.0, 20, 100, False),
        ("2024-01-25", jan, 110.0, 10, 110, False),
        ("2024-01-26", feb, 130.0, 10, 130, True),
        ("2024-02-27", feb, 200.0, 10, 200, False),
        ("2024-03-01", mar, 220.0, 10, 220, True),
    ]
    assert [r.adjusted_close for r in got] == pytest.approx([100 * ratio, 110 * ratio, 130, 200, 220])


def test_chain_open_interest_is_carried_forward(spark):
    row = lambda strike, kind, time, oi: ("NFO", "A", day("2024-01-25"), float(strike), kind, at(time), 1.0, oi)
    rows = [
        row(100, "CE", "2024-01-01 10:00", 5), row(100, "CE", "2024-01-01 11:00", 8), row(100, "CE", "2024-01-03 10:00", 2),
        row(100, "PE", "2024-01-02 10:00", 4), row(110, "PE", "2024-01-03 09:15", 2),
    ]
    got = option_chains.chain_open_interest(spark.createDataFrame(rows, OPTIONS)).collect()
    assert sorted((r.date.day, int(r.strike), r.opt_type, r.oi, r.oi_time.day, r.put_call_ratio) for r in got) == [
        (1, 100, "CE", 8, 1, 0.0),
        (2, 100, "CE", 8, 1, 0.5), (2, 100, "PE", 4, 2, 0.5),
        (3, 100, "CE", 2, 3, 3.0), (3, 100, "PE", 4, 2, 3.0), (3, 110, "PE", 2, 3, 3.0),
    ]


def black(kind, forward, strike, spread):
    normal = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    d1 = math.log(forward / strike) / spread + spread / 2
    call = forward * normal(d1) - strike * normal(d1 - spread)
    return call if kind == "CE" else call - forward + strike


def test_implied_volatility_round_trip(spark):
    """Prices made from known volatilities give them back."""
    rng = random.Random(3)
    options, futures, expected = [], [], {}
    for i in range(400):
        expiry, kind = day("2024-01-02") + dt.timedelta(days=rng.choice([1, 7, 30, 300])), rng.choice(["CE", "PE"])
        forward, vol = rng.choice([20.0, 900.0, 48_000.0]), rng.choice([0.01, 0.1, 0.25, 0.8, 3.0])
        strike = round(forward * rng.choice([0.5, 0.9, 0.999, 1.0, 1.05, 1.5]), 2)
        price = black(kind, forward, strike, vol * math.sqrt((expiry - day("2024-01-02")).days / 365))
        options.append(("NFO", f"S{i}", expiry, strike, kind, at("2024-01-02 15:00"), price, 1))
        futures += [(f"S{i}", expiry, at(f"2024-01-02 {t}"), c, 1, 1) for t, c in [("14:59", forward), ("15:01", 1.0)]]
        low, high = (max(forward - strike, 0), forward) if kind == "CE" else (max(strike - forward, 0), strike)
        expected[f"S{i}"] = vol if low + 0.001 < price < high - 0.001 else None
    options = spark.createDataFrame(options, OPTIONS)
    got = option_chains.implied_volatility(options, spark.createDataFrame(futures, FUTURES)).collect()
    assert len(got) == 400 and sum(v is None for v in expected.values()) < 200
    for r in got:
        vol = expected[r.symbol]
        # Digits of a price near its bound are lost when it is made, not when it is solved.
        assert r.iv is None if vol is None else r.iv == pytest.approx(vol, rel=1e-4), r


def test_implied_volatility_without_an_answer(spark):
    expiry = day("2024-01-05")
    row = lambda symbol, kind, time, close: ("NFO", symbol, expiry, 100.0, kind, at(time), close, 1)
    options = [
        row("no future", "CE", "2024-01-02 10:00", 3.0), row("late future", "CE", "2024-01-02 10:00", 3.0),
        row("expires", "CE", "2024-01-05 10:00", 3.0), row("other type", "XX", "2024-01-02 10:00", 3.0),
        row("too cheap", "CE", "2024-01-02 10:00", 2.0), row("too dear", "PE", "2024-01-02 10:00", 100.0),
    ]
    futures = [(o[1], expiry, o[5] + dt.timedelta(minutes=o[1] == "late future"), 102.0, 1, 1) for o in options[1:]]
    got = option_chains.implied_volatility(spark.createDataFrame(options, OPTIONS), spark.createDataFrame(futures, FUTURES))
    assert {(r.symbol, r.forward, r.iv) for r in got.collect()} == {
        (o[1], None if o[1] in ("no future", "late future") else 102.0, None) for o in options
    }


def test_solver_holds_its_bracket():
    low, high = np.array([100.0, 1.0, 99.99]), np.array([100.0, 50_000.0, 100.0])
    spread = np.array([1e-6, 9.0, 0.002])
    price = option_chains._out_of_money_price(low, high, spread)
    assert option_chains.implied_spread(low, high, price) == pytest.approx(spread, rel=1e-6)


def test_session_gaps(spark):
    days = [("A", day("2024-01-02")), ("A", day("2024-01-02")), ("A", day("2024-01-03")), ("A", day("2024-01-04")), ("B", day("2024-01-02"))]
    minutes = [m for m in range(375) if m not in (0, 10, 11, 374)]
    bars = [("A", at("2024-01-02 09:15") + dt.timedelta(minutes=m, seconds=m % 50), 1.0) for m in minutes]
    bars += [("A", at("2024-01-02 08:00"), 1.0), ("C", at("2024-01-03 16:00"), 1.0)]
    got = session_gaps(spark.createDataFrame(days, "symbol string, day date"), spark.createDataFrame(bars, BARS)).collect()
    assert {(r.symbol, r.gap_start, r.gap_end, r.missing_minutes) for r in got} == {
        ("A", at("2024-01-02 09:15"), at("2024-01-02 09:15"), 1),
        ("A", at("2024-01-02 09:25"), at("2024-01-02 09:26"), 2),
        ("A", at("2024-01-02 15:29"), at("2024-01-02 15:29"), 1),
        ("A", at("2024-01-03 09:15"), at("2024-01-03 15:29"), 375),
        ("B", at("2024-01-02 09:15"), at("2024-01-02 15:29"), 375),
    } and len(got) == 5


def test_period_performance_across_months(spark):
    rows = [
        ("A", at("2024-01-02 09:15"), 50.0), ("A", at("2024-01-31 09:15"), 200.0), ("A", at("2024-02-01 09:15"), 100.0),
        ("A", at("2024-03-01 09:15"), 150.0), ("A", at("2024-03-01 09:16"), 100.0), ("A", at("2024-03-04 09:15"), 0.0),
        ("B", at("2024-01-02 09:15"), 1.0), ("B", at("2024-02-02 09:15"), 2.0), ("C", at("2024-01-02 09:15"), 0.0),
    ]
    got = {r.symbol: tuple(r)[1:] for r in period_performance(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {"A": (50.0, 100.0, 100.0, 50.0, at("2024-02-01 09:15")), "B": (1.0, 2.0, 100.0, 0.0, None)}


def test_correlations_over_common_days(spark):
    """Blocks of two symbols against numpy on each pair's own days."""
    rng = random.Random(1)
    changes = {s: {d: rng.gauss(0, 0.01) for d in range(1, 29) if rng.random() < 0.4} for s in "abcdeFé"}
    changes["flat"] = {d: 0.25 for d in range(1, 29)}
    changes["twin"] = {d: 2 * x for d, x in changes["a"].items()}
    changes["far"] = {d: 0.5 + 1e-7 * rng.random() for d in range(1, 5)}
    rows = [
        (s, at(f"2024-02-{d:02} 09:15") + dt.timedelta(minutes=m), 1.0 + m * x)
        for s, days in changes.items() for d, x in days.items() for m in (0, 1)
    ]
    got = return_correlations(spark.createDataFrame(rows, BARS), symbols_per_block=2).collect()
    expected = {}
    for a in changes:
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            if a < b and len(common) >= 2:
                x, y = ([(1.0 + changes[s][d]) - 1.0 for d in common] for s in (a, b))
                equal = min(np.ptp(x), np.ptp(y)) <= 1e-12
                expected[a, b] = (len(common), None if equal else np.corrcoef(x, y)[0, 1])
    assert len(got) == len(expected) and ("a", "twin") in expected
    for r in got:
        n, value = expected[r.symbol_a, r.symbol_b]
        assert r.n_days == n and (r.correlation is None if value is None else r.correlation == pytest.approx(value, abs=1e-9))


def test_crossover_of_two_averages(spark):
    """Averages of 1 and 2 bars, in blocks of a few bars: held after every rise."""
    closes = [10.0, 12.0, 15.0, 12.0, 12.0, 18.0, 9.0, 0.0]
    rows = [("A", at(f"2024-01-{2 + i // 3:02} 09:{15 + i % 3}"), c) for i, c in enumerate(closes)] + [("B", at("2024-01-02 09:15"), 5.0)]
    for block in (5, 1000):
        (row,) = crossover_backtest(spark.createDataFrame(rows, BARS), averages=(1, 2), block=block).collect()
        # After 12, 15 and 18 the stock is held for the next step; the first two are one purchase.
        assert (row.symbol, row.fast, row.slow, row.bars_held, row.trades) == ("A", 1, 2, 3, 2)
        assert row.strategy_factor == pytest.approx(15 / 12 * 12 / 15 * 9 / 18) and row.hold_factor == 9 / 12


def test_index_of_two_members(spark):
    rows = [
        ("A", at("2024-01-02 09:15"), 100.0), ("B", at("2024-01-03 09:15"), 50.0), ("A", at("2024-01-03 09:16"), 110.0),
        ("B", at("2024-01-04 09:15"), 40.0), ("A", at("2024-01-04 09:15"), 121.0), ("B", at("2024-01-04 09:16"), 50.0),
        ("other", at("2024-01-04 09:20"), 1.0),
    ]
    members = spark.createDataFrame([("A",), ("B",), ("B",), ("C",)], "symbol string")
    got = equal_weight_index(spark.createDataFrame(rows, BARS), members).orderBy("timestamp").collect()
    assert [(r.timestamp.day, r.members, r.advancing, r.declining) for r in got] == [(2, 0, 0, 0), (3, 1, 0, 0), (3, 1, 1, 0), (4, 2, 1, 1), (4, 2, 1, 0)]
    assert [r.change for r in got] == pytest.approx([1, 1, 1.1, 0.95, 1.05])
    assert [r.level for r in got] == pytest.approx([1000, 1000, 1100, 1045, 1155])
