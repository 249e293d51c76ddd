"""Releases of the market store: all tables at once, whole after a stop, and later rows taken up."""

import os

import pytest
from pyspark.sql import functions as F

from candela.plans import store
from candela.plans.derivatives import latest_bars
from candela.plans.equity import bar_history, equity_bar_history_at, equity_bars, read_equity_inputs
from candela.schemas import FUTURES_BARS
from candela.sources import generations
from candela.sources.tables import read_input
from test_bar_tables import same


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def land(spark, small, folder, bars):
    """The tables of ``small`` in ``folder``, with other futures bars."""
    os.makedirs(folder)
    for name in ("load_requests", "instrument_dump", "equity_candles", "option_bars"):
        os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    bars.write.parquet(f"{folder}/future_bars.parquet")
    return folder


def test_releases_move_all_tables_at_once(spark, small, tmp_path, monkeypatch):
    bars = read_input(spark, small, "future_bars")
    early = land(spark, small, str(tmp_path / "early"), bars.where("minute(timestamp) % 2 = 0"))
    path = str(tmp_path / "store")
    assert store.release(spark, early, path) and not store.release(spark, early, path)
    first = store.manifest(spark, path).toPandas()
    assert set(first["table"]) == {"equity", "futures", "options"}

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(generations, "follow", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        store.release(spark, small, path)
    assert same(store.manifest(spark, path), spark.createDataFrame(first, store.manifest(spark, path).schema))

    # The other half of every known load has arrived since.
    assert store.release(spark, small, path)
    released = store.read_released(spark, path, "futures").select(*FUTURES_BARS.columns)
    assert same(released, latest_bars(bars, FUTURES_BARS))
    assert not store.release(spark, small, path)


def test_history_gives_every_past_state(spark, small):
    requests, dump, candles = read_equity_inputs(spark, small)
    history = equity_bar_history_at(spark, small).cache()
    times = [r[0] for r in candles.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for t in (times[len(times) // 3], times[-1]):
        at = F.lit(t).cast("timestamp_ntz")
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        past = equity_bars(requests, dump, candles.where(F.col("fetched_at") <= at)).drop("yyyymm")
        assert same(valid.select(*past.columns), past)


def test_history_of_one_bar(spark):
    """A made-up bar: fetched again unchanged, corrected, and set back."""
    rows = [("A", 7, "NSE", f"2024-01-0{day}", c, v) for day, c, v in [(2, 5.0, None), (3, 5.0, None), (4, 6.0, None), (4, 4.0, 9), (5, 5.0, None)]]
    frame = spark.createDataFrame(rows, "symbol string, instrument_token long, exchange string, day string, close double, volume long")
    frame = frame.withColumns(
        {c: F.lit(1.0) for c in ("open", "high", "low")}
        | {"timestamp": F.lit("2024-01-02 09:15").cast("timestamp_ntz"), "fetched_at": F.col("day").cast("timestamp_ntz")}
    )
    got = bar_history(frame.drop("day")).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in got] == [(2, 4, 5.0), (4, 5, 6.0), (5, None, 5.0)]
