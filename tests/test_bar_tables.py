"""Stored bar tables: idempotent loads, restarts after a torn write, compaction, pruning."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from candela.plans.derivatives import latest_bars, run_bar_loads, with_month
from candela.plans.equity import (
    covered_candles_at,
    equity_bars,
    equity_bars_append_at,
    plan_equity_load,
    read_equity_inputs,
    run_equity_backfill,
)
from candela.schemas import EQUITY_BARS, FUTURES_BARS, OPTIONS_BARS
from candela.sources import bar_tables, generations
from candela.sources.tables import read_input
from compare import diff_rows


def same(a, b):
    cols = list(b.columns)
    x, y = diff_rows(a.toPandas(), b.toPandas(), cols)
    return not x and not y


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_backfill_matches_plan_and_is_idempotent(spark, small, tmp_path):
    requests, dump, candles = read_equity_inputs(spark, small)
    out = str(tmp_path / "eq")
    run = run_equity_backfill(spark, requests, dump, candles, out)
    first = bar_tables.read_latest(spark, EQUITY_BARS, run.table)
    assert same(first, equity_bars(requests, dump, candles))
    stored = bar_tables.read_stored(spark, EQUITY_BARS, run.table).count()
    again = run_equity_backfill(spark, requests, dump, candles, out)
    assert again.batches_written == []
    assert bar_tables.read_stored(spark, EQUITY_BARS, run.table).count() == stored
    recon = spark.read.parquet(run.reconciliation)
    assert recon.count() == requests.where("interval = 'minute'").join(
        spark.read.parquet(run.rejects).select("request_id"), "request_id", "left_anti"
    ).count()


def test_backfill_resumes_after_a_torn_write(spark, small, tmp_path):
    requests, dump, candles = read_equity_inputs(spark, small)
    out = str(tmp_path / "eq")
    first = run_equity_backfill(spark, requests, dump, candles, out, batch_days=1, max_batches=1)
    assert not first.finished and len(first.batches_written) == 1
    # a crash in the middle of the next batch: part of its rows reach the
    # table, but the batch is never recorded as finished
    full = equity_bars(requests, dump, candles)
    torn = plan_equity_load(requests, dump).candidate_rows(candles).drop("day").limit(40)
    bar_tables.append_rows(torn, EQUITY_BARS, f"{out}/bars")
    done = run_equity_backfill(spark, requests, dump, candles, out, batch_days=1)
    assert done.finished
    assert same(bar_tables.read_latest(spark, EQUITY_BARS, f"{out}/bars"), full)
    # compaction removes the doubled rows and leaves one row per key
    bar_tables.compact(spark, EQUITY_BARS, f"{out}/bars")
    stored = bar_tables.read_stored(spark, EQUITY_BARS, f"{out}/bars")
    assert stored.count() == stored.select(*EQUITY_BARS.key).distinct().count()
    assert same(stored.select(*EQUITY_BARS.columns), full)
    assert bar_tables.compact(spark, EQUITY_BARS, f"{out}/bars") == []


def test_a_stopped_compaction_changes_no_read(spark, small, tmp_path, monkeypatch):
    bars = read_input(spark, small, "future_bars")
    table = str(tmp_path / "fut")
    run_bar_loads(spark, bars, FUTURES_BARS, table)
    full, stored = latest_bars(bars, FUTURES_BARS), bar_tables.read_stored(spark, FUTURES_BARS, table).count()

    def stop(*args):
        raise RuntimeError("stopped before readers move on")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(generations, "follow", stop)
        bar_tables.compact(spark, FUTURES_BARS, table)
    assert same(bar_tables.read_latest(spark, FUTURES_BARS, table), full)
    assert bar_tables.read_stored(spark, FUTURES_BARS, table).count() == stored
    months = bar_tables.compact(spark, FUTURES_BARS, table)
    compacted = bar_tables.read_stored(spark, FUTURES_BARS, table)
    assert months and compacted.count() == full.count() < stored
    # the folders of the stopped run and those before it are no longer followed
    left = generations.retired(spark, table, "yyyymm").collect()
    assert {int(r.partition) for r in left} == set(months) and len(left) == 2 * len(months)
    # later bars join the replaced months
    late = bars.limit(1).withColumns({"timestamp": F.col("timestamp") + F.expr("INTERVAL 30 SECONDS"), "load_id": F.lit(10**6)})
    run_bar_loads(spark, late, FUTURES_BARS, table)
    assert bar_tables.read_latest(spark, FUTURES_BARS, table).count() == full.count() + 1


def test_futures_restart_and_repeat_load(spark, small, tmp_path):
    bars = read_input(spark, small, "future_bars")
    table = str(tmp_path / "fut")
    run = run_bar_loads(spark, bars, FUTURES_BARS, table, loads_per_batch=2, max_batches=2)
    assert not run.finished and run.batches_written == 2
    stored = bar_tables.read_stored(spark, FUTURES_BARS, table)
    first = [r[0] for r in bars.select("load_id").distinct().orderBy("load_id").limit(4).collect()]
    assert {r[0] for r in stored.select("load_id").distinct().collect()} == set(first)
    # the same rows delivered again, as a repeated write of finished loads
    bar_tables.append_rows(with_month(bars.where(F.col("load_id").isin(*first[:2]))), FUTURES_BARS, table)
    run_bar_loads(spark, bars, FUTURES_BARS, table, loads_per_batch=2)
    assert same(bar_tables.read_latest(spark, FUTURES_BARS, table), latest_bars(bars, FUTURES_BARS))
    logged = bar_tables.recorded_days(spark, FUTURES_BARS, table)
    assert logged.select("load_id").distinct().count() == bars.select("load_id").distinct().count()


@pytest.mark.parametrize("source, spec", [("option_bars", OPTIONS_BARS), ("future_bars", FUTURES_BARS)])
def test_a_batch_reads_only_its_own_rows(spark, small, tmp_path, monkeypatch, source, spec):
    bars, files = read_input(spark, small, source), []
    append = bar_tables.append_rows

    def noted(rows, *args):
        files.append({r[0] for r in rows.select(F.input_file_name()).distinct().collect()})
        assert re.search(r"PartitionFilters: \[[^]]*batch_no", rows._jdf.queryExecution().executedPlan().toString())
        append(rows, *args)

    monkeypatch.setattr(bar_tables, "append_rows", noted)
    run = run_bar_loads(spark, bars, spec, str(tmp_path / "t"), loads_per_batch=3)
    assert run.batches_written == len(files) > 2
    assert sum(map(len, files)) == len(set().union(*files))
    assert same(bar_tables.read_latest(spark, spec, run.table), latest_bars(bars, spec))


def test_writes_and_reads_hold_their_rows_once(spark, small, tmp_path, monkeypatch):
    """One sort, which can spill, in every task; no hash table of all rows beside it."""
    bars, plans = with_month(read_input(spark, small, "option_bars")), []
    writer = type(bars).write.fget

    def noted(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return writer(rows)

    with monkeypatch.context() as m:
        m.setattr(type(bars), "write", property(noted))
        bar_tables.append_rows(bars.union(bars), OPTIONS_BARS, str(tmp_path / "t"))
    stored = bar_tables.read_stored(spark, OPTIONS_BARS, str(tmp_path / "t"))
    assert stored.count() == bars.distinct().count()
    latest = bar_tables.read_latest(spark, OPTIONS_BARS, str(tmp_path / "t"))
    plans.append(latest._jdf.queryExecution().executedPlan().toString())
    for plan in plans:
        assert "HashAggregate" not in plan and len(re.findall(r"\bSort \[", plan)) == 1
        assert plan.index("Sort [") < plan.index("Exchange hashpartitioning")


def test_month_read_prunes_partitions(spark, small, tmp_path):
    requests, dump, candles = read_equity_inputs(spark, small)
    run = run_equity_backfill(spark, requests, dump, candles, str(tmp_path / "eq"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = bar_tables.read_latest(spark, EQUITY_BARS, run.table, "2024-01-03", "2024-01-04")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*yyyymm#\d+ >= 202401\).*yyyymm#\d+ <= 202401\)", plan)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    dates = {r[0] for r in df.select(F.to_date("timestamp")).distinct().collect()}
    assert dates <= {dt.date(2024, 1, 3), dt.date(2024, 1, 4)}


def test_appended_bars_are_distinct_and_lie_in_their_months(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = equity_bars_append_at(spark, root)
    versions = covered_candles_at(spark, root)
    assert stored.count() == stored.distinct().count() == versions.count()
    assert same(stored.select(*versions.columns), versions)
    folders = {(re.search(r"yyyymm=(\d+)/", f)[1]) for f in stored.inputFiles()}
    assert folders == {str(r[0]) for r in versions.select("yyyymm").distinct().collect()}
