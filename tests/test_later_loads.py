"""Later runs into an existing table take up everything that has arrived since."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candela.plans.derivatives import latest_bars, run_bar_loads
from candela.plans.equity import (
    equity_bars,
    equity_incremental_load_at,
    read_equity_inputs,
    run_equity_backfill,
    run_universe_backfill,
)
from candela.schemas import EQUITY_BARS, FUTURES_BARS, INSTRUMENT_DUMP
from candela.sources import bar_tables
from candela.sources.records import read_csv_snapshot, write_csv_snapshot
from candela.sources.tables import read_input
from test_bar_tables import same


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_universe_load_with_later_end(spark, small, tmp_path):
    tables = [read_input(spark, small, n) for n in ("index_lists", "instrument_dump", "equity_candles")]
    out = str(tmp_path / "grown")
    run_universe_backfill(spark, *tables, out, "2024-01-01", "2024-01-02")
    grown = run_universe_backfill(spark, *tables, out, "2024-01-01", "2024-12-31")
    fresh = run_universe_backfill(spark, *tables, str(tmp_path / "fresh"), "2024-01-01", "2024-12-31")
    read = lambda run: bar_tables.read_latest(spark, EQUITY_BARS, run.table)
    assert same(read(grown), read(fresh))
    assert spark.read.parquet(fresh.reconciliation).where("not matches").count() == 0


def test_corrections_after_a_logged_request(spark, small, tmp_path):
    requests, dump, candles = read_equity_inputs(spark, small)
    cut = candles.select(F.percentile(F.unix_seconds(F.col("fetched_at").cast("timestamp")), 0.5)).first()[0]
    early = candles.where(F.unix_seconds(F.col("fetched_at").cast("timestamp")) <= cut)
    run_equity_backfill(spark, requests, dump, early, str(tmp_path))
    run = run_equity_backfill(spark, requests, dump, candles, str(tmp_path))
    assert same(bar_tables.read_latest(spark, EQUITY_BARS, run.table), equity_bars(requests, dump, candles))


def test_rest_of_a_half_delivered_load(spark, small, tmp_path):
    bars = read_input(spark, small, "future_bars")
    run_bar_loads(spark, bars.where("minute(timestamp) % 2 = 0"), FUTURES_BARS, str(tmp_path / "t"))
    run = run_bar_loads(spark, bars, FUTURES_BARS, str(tmp_path / "t"))
    assert same(bar_tables.read_latest(spark, FUTURES_BARS, run.table), latest_bars(bars, FUTURES_BARS))
    assert run_bar_loads(spark, bars, FUTURES_BARS, str(tmp_path / "t")).batches_written == 0


def test_csv_snapshot_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" ABC ", "NSE: ABC ")], "name string, id string")
    write_csv_snapshot(rows, str(tmp_path / "csv"))
    assert read_csv_snapshot(spark, rows.schema, str(tmp_path / "csv")).collect() == rows.collect()


def test_deliveries_of_equal_size_under_one_load(spark, small, tmp_path):
    """Five bars, then five others once the first file has gone: all ten are stored."""
    bars = read_input(spark, small, "future_bars").limit(1).crossJoin(spark.range(10).withColumnRenamed("id", "n"))
    bars = bars.withColumn("timestamp", F.expr("timestamp + make_dt_interval(0, 0, n)")).cache()
    for part in ("n < 5", "n >= 5"):
        run_bar_loads(spark, bars.where(part).drop("n"), FUTURES_BARS, str(tmp_path / "t"))
    assert bar_tables.read_stored(spark, FUTURES_BARS, str(tmp_path / "t")).count() == 10


CANDLES = "instrument_token bigint, date string, open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz"
REQUESTS = "request_id bigint, symbol string, exchange string, interval string, from_date date, to_date date, requested_at timestamp_ntz"


def test_one_more_candle_appends_its_own_day_only(spark, tmp_path):
    """Three made-up days of two candles each, one repeated; then a correction arrives."""
    day = lambda d: dt.date(2024, 1, d)
    dump = spark.createDataFrame([(7, 1, "AAA", "", 0.0, "", 0.0, 0.05, 1, "EQ", "NSE", "NSE", 0)], INSTRUMENT_DUMP)
    requests = spark.createDataFrame([(1, "AAA", "NSE", "minute", day(1), day(3), dt.datetime(2024, 1, 4))], REQUESTS)
    at = dt.datetime(2024, 1, 4, 0, 0, 5)
    candle = lambda d, minute, close, seen: (7, f"2024-01-0{d} 09:{minute}:00+05:30", 1.0, 9.0, 1.0, close, None, seen)
    rows = [candle(d, m, float(m), at) for d in (1, 2, 3) for m in (15, 16)]
    load = lambda rows: run_equity_backfill(spark, requests, dump, spark.createDataFrame(rows, CANDLES), str(tmp_path))
    table = load(rows + rows[:1]).table
    stored = lambda: bar_tables.read_stored(spark, EQUITY_BARS, table)
    assert stored().count() == stored().distinct().count() == 6
    assert load(rows + rows[:1]).batches_written == []
    load(rows + rows[:1] + [candle(2, 16, 5.0, at + dt.timedelta(days=1))])
    assert stored().count() == 6 + 3
    closes = {(r.timestamp.day, r.timestamp.minute): r.close for r in bar_tables.read_latest(spark, EQUITY_BARS, table).collect()}
    assert closes == {(d, m): 5.0 if (d, m) == (2, 16) else float(m) for d in (1, 2, 3) for m in (15, 16)}


def test_incremental_runs_name_the_run_that_changed_a_bar(spark, tmp_path):
    """One bar stays as first stored, one is corrected before the second run, one arrives in the third."""
    day = dt.date(2024, 1, 2)
    tables = {
        "instrument_dump": ([(7, 1, "AAA", "", 0.0, "", 0.0, 0.05, 1, "EQ", "NSE", "NSE", 0)], INSTRUMENT_DUMP),
        "load_requests": ([(1, "AAA", "NSE", "minute", day, day, dt.datetime(2024, 1, 3))], REQUESTS),
        "equity_candles": (
            [
                (7, f"2024-01-02 09:{minute}:00+05:30", 1.0, 9.0, 1.0, close, 10, dt.datetime(2024, 1, seen))
                for minute, close, seen in [(15, 2.0, 3), (16, 3.0, 3), (16, 4.0, 10), (15, 2.0, 12), (17, 5.0, 20)]
            ],
            CANDLES,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = equity_incremental_load_at(spark, str(tmp_path)).collect()
    found = {r.timestamp.minute: (r.close, r.first_run, r.changed_run) for r in got}
    assert found == {15: (2.0, 1, 1), 16: (4.0, 1, 2), 17: (5.0, 3, 3)}
