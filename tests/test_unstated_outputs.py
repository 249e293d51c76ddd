"""Queries whose output no SQL statement fixes, checked against plain Python."""

import os

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from candela.operators.daily import daily_volatility
from candela.operators.grid import volatility_matrix
from candela.operators.resample import resample_bars
from candela.operators.resolution import resolve_tokens
from candela.plans import resampling
from candela.plans.equity import equity_bars_at
from candela.schemas import INSTRUMENT_DUMP


def test_volatility_matrix_is_the_pivoted_grid(spark, data_dir):
    bars = equity_bars_at(spark, os.path.join(data_dir, "sf0.001"))
    daily = daily_volatility(bars, ordered=False)
    wide = volatility_matrix(daily).toPandas().set_index("symbol")
    long = daily.toPandas()
    long["date_label"] = pd.to_datetime(long["date"]).dt.strftime("%Y-%m-%d")
    expected = long.pivot(index="symbol", columns="date_label", values="volatility")
    assert list(wide.columns) == sorted(expected.columns)
    assert list(wide.index) == sorted(expected.index)
    pd.testing.assert_frame_equal(
        wide.astype(float), expected.loc[wide.index, wide.columns].astype(float), check_names=False
    )


def test_sub_minute_intervals_relabel_each_bar(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bars = equity_bars_at(spark, root).toPandas()
    out = resampling.sub_minute_bars_at(spark, root).toPandas()
    assert sorted(out["interval"].unique()) == ["30s", "s"]
    for name, secs in (("s", 1), ("30s", 30)):
        part = out[out["interval"] == name]
        assert len(part) == len(bars)
        assert (part["n_bars"] == 1).all()
        width = (part["window_end"] - part["window_start"]).dt.total_seconds()
        assert (width == secs).all()
        merged = part.merge(bars, left_on=["symbol", "window_start"], right_on=["symbol", "timestamp"])
        assert len(merged) == len(bars)
        assert (merged["close_x"] == merged["close_y"]).all()


def test_all_intervals_are_the_single_interval_results(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    every = resampling.all_intervals_at(spark, root)
    bars = equity_bars_at(spark, root)
    for name in ("m", "15m", "d", "mo"):
        one = resample_bars(bars, name)
        sub = every.where(every["interval"] == name).drop("interval")
        assert sub.exceptAll(one).count() == 0 and one.exceptAll(sub).count() == 0


def _brute_force(symbol, rows):
    """The first cash-equity row on NSE equal to ``symbol``, else containing ``symbol + '-'``."""
    eq = sorted((r for r in rows if r[2] == "EQ" and r[3] == "NSE"), key=lambda r: r[4])
    for r in eq:
        if r[1] == symbol:
            return ("exact", r[0])
    for r in eq:
        if (symbol + "-") in r[1]:
            return ("fallback", r[0])
    return ("none", None)


NAMES = st.text(alphabet="AB-C ", min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(
    names=st.lists(st.tuples(NAMES, st.sampled_from(["EQ", "FUT"]), st.sampled_from(["NSE", "BSE"])), max_size=6),
    symbols=st.lists(st.text(alphabet="AB-C ", min_size=0, max_size=3), min_size=1, max_size=4),
)
def test_resolution_matches_brute_force(spark, names, symbols):
    rows = [(i + 1, n, t, e, i) for i, (n, t, e) in enumerate(names)]
    full = [(tok, tok, name, name, 1.0, "", 0.0, 0.05, 1, typ, ex, ex, pos) for tok, name, typ, ex, pos in rows]
    dump = spark.createDataFrame(full, INSTRUMENT_DUMP)
    pairs = spark.createDataFrame([(s, "NSE") for s in symbols], "symbol string, exchange string")
    got = {r.symbol: (r.match_kind, r.instrument_token) for r in resolve_tokens(pairs, dump).collect()}
    assert got == {s: _brute_force(s, rows) for s in set(symbols)}
