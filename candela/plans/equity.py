"""Equity minute-bar loading: from load requests and landed candles to bars.

The loader's per-ticker loop becomes joins in one plan:

1. resolve every requested ``(symbol, exchange)`` to a token (exact name,
   then the ``-series`` fallback), rejecting what cannot load;
2. split each loading request's range into fetch chunks and expand them into
   the days they cover;
3. take the token's landed candles on those days (an equi-join on
   ``(token, day)``), stamp the requested ticker and exchange and convert the
   candle time to local wall time;
4. append the rows to the month-partitioned bars table, where the latest
   fetched version of every ``(symbol, minute)`` wins on read;
5. reconcile each request's own fetch against the stored rows.

:func:`equity_bars` is the same plan without the write: the deduplicated bars
as a lazy DataFrame, which the analytics can consume directly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.calendar import yyyymm
from candela.operators.candles import (
    candle_day_range,
    covered_candles,
    fetched_by_requests,
    request_fetch,
    with_wall_time,
)
from candela.operators.chunks import chunk_days, date_chunk_plan
from candela.operators.latest import latest_version
from candela.operators.resolution import resolve_tokens
from candela.operators.validation import load_rejects, loading_requests
from candela.schemas import EQUITY_BARS
from candela.sources import bar_tables
from candela.session import new_run_dir, work_root
from candela.sources.tables import read_input


# What each planned fetch day carries: the ticker as requested, the exchange
# it was requested on and the token it resolved to.
LOAD_KEYS = ("symbol", "exchange", "instrument_token")


@dataclass
class EquityLoadPlan:
    """The lazily planned pieces of one equity load."""

    requests: DataFrame
    resolved: DataFrame
    loading: DataFrame
    rejects: DataFrame
    chunks: DataFrame
    days: DataFrame

    def coverage(self) -> DataFrame:
        """``symbol, exchange, instrument_token, day`` covered by some request."""
        return self.days.select("symbol", "exchange", "instrument_token", "day").distinct()

    def candidate_rows(self, candles: DataFrame) -> DataFrame:
        """Every covered candle as a stored bar row, versions included."""
        rows = covered_candles(self.coverage(), candles)
        return rows.withColumn("yyyymm", yyyymm("timestamp"))

    def request_candles(self, candles: DataFrame) -> DataFrame:
        """Each loading request's own fetch, conformed to bar rows."""
        return request_fetch(
            self.loading.select("request_id", "symbol", "exchange", "instrument_token", "requested_at"),
            self.days.select("request_id", "day"),
            candles,
        )


def plan_equity_load(requests: DataFrame, dump: DataFrame) -> EquityLoadPlan:
    """Resolve, validate and chunk a set of load requests."""
    resolved = resolve_tokens(requests.select("symbol", "exchange"), dump)
    loading = loading_requests(requests, resolved)
    chunks = date_chunk_plan(loading, keep=LOAD_KEYS)
    return EquityLoadPlan(
        requests=requests,
        resolved=resolved,
        loading=loading,
        rejects=load_rejects(requests, resolved),
        chunks=chunks,
        days=chunk_days(chunks),
    )


def latest_bars(rows: DataFrame, keep_date: bool = False) -> DataFrame:
    """The winning version of every ``(symbol, timestamp)``.

    Rows are clustered by ``(symbol, date)`` so that daily aggregations over
    the result need no further shuffle.
    """
    if "date" not in rows.columns:
        rows = rows.withColumn("date", F.to_date("timestamp"))
    latest = latest_version(rows, EQUITY_BARS.key, EQUITY_BARS.version, cluster_by=("symbol", "date"))
    cols = list(EQUITY_BARS.columns) + (["date"] if keep_date else [])
    return latest.select(*cols)


def _limited(plan: EquityLoadPlan, candles: DataFrame, start, end, symbols: DataFrame | None) -> DataFrame:
    """``candles`` of the days ``start..end``; ``plan`` loses other days and symbols.

    All limits are on key columns, so they act before versions are ranked.  The
    days reach the candle scan as a range on the raw time strings.
    """
    if symbols is not None:
        plan.days = plan.days.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if start is not None and end is not None:
        candles = candles.where(candle_day_range(start, end))
        plan.days = plan.days.where(F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    return candles


def equity_bars(
    requests: DataFrame,
    dump: DataFrame,
    candles: DataFrame,
    keep_date: bool = False,
    start=None,
    end=None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """The deduplicated equity bars a full backfill of ``requests`` stores.

    Optionally only those of the days ``start..end`` and of ``symbols(symbol)``,
    in which repeats and unknown symbols do no harm.
    """
    plan = plan_equity_load(requests, dump)
    candles = _limited(plan, candles, start, end, symbols)
    rows = plan.candidate_rows(candles).withColumnRenamed("day", "date")
    return latest_bars(rows, keep_date=keep_date)


def traded_days(
    requests: DataFrame, dump: DataFrame, candles: DataFrame, start=None, end=None, symbols: DataFrame | None = None
) -> DataFrame:
    """``(symbol, date)`` for which :func:`equity_bars` has a bar.

    It takes no ranking to know that, so only two candle columns are read.
    """
    plan = plan_equity_load(requests, dump)
    landed = with_wall_time(_limited(plan, candles, start, end, symbols)).select("instrument_token", "day").distinct()
    return plan.coverage().join(landed, ["instrument_token", "day"]).select("symbol", F.col("day").alias("date")).distinct()


def read_equity_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``load_requests``, ``instrument_dump`` and ``equity_candles`` of ``root``."""
    return (
        read_input(spark, root, "load_requests"),
        read_input(spark, root, "instrument_dump"),
        read_input(spark, root, "equity_candles"),
    )


def equity_bars_at(spark: SparkSession, root: str, **limits) -> DataFrame:
    """:func:`equity_bars` over the landed tables in ``root``."""
    return equity_bars(*read_equity_inputs(spark, root), **limits)


def traded_days_at(spark: SparkSession, root: str, **limits) -> DataFrame:
    """:func:`traded_days` over the landed tables in ``root``."""
    return traded_days(*read_equity_inputs(spark, root), **limits)


@dataclass
class BackfillRun:
    """Where one backfill run wrote its outputs."""

    table: str
    rejects: str
    reconciliation: str
    batches_written: list[str]
    finished: bool


def run_equity_backfill(
    spark: SparkSession,
    requests: DataFrame,
    dump: DataFrame,
    candles: DataFrame,
    out_dir: str,
    *,
    batch_days: int | None = None,
    max_batches: int | None = None,
    own_fetch: bool = True,
) -> BackfillRun:
    """Load every valid minute request into the bars table under ``out_dir``.

    What the table has stored is logged for each ticker and day with a digest of
    the day's candles.  A run appends the covered days whose candles differ from
    the log, so new dates, late candles and corrections are taken up at the cost
    of their own days, also when earlier files have left the landing folder.

    Days are written in batches by the day of the first request that covers them
    (``batch_days`` request days per batch; ``None`` writes all at once), and each
    batch is logged when its rows are in.  A request is complete once all its days are
    logged.  A batch that stopped half-way is written again, which no read can
    tell apart from one clean write.  ``max_batches`` stops after that many
    batches, leaving the rest for a later run.

    Writes ``bars`` (partitioned by ``yyyymm``), ``rejects`` and, once every
    batch is in, ``reconciliation``.
    """
    table = f"{out_dir}/bars"
    rejects_path = f"{out_dir}/rejects"
    recon_path = f"{out_dir}/reconciliation"
    work_root(spark)
    plan = plan_equity_load(requests, dump)
    plan.rejects.write.mode("overwrite").parquet(rejects_path)

    pending = bar_tables.not_recorded(delivered_days(plan, candles), EQUITY_BARS, table).checkpoint()
    # request days, bounded by the calendar
    request_days = sorted(r[0] for r in pending.select("request_day").distinct().collect())
    groups = _group_days(request_days, batch_days)
    todo = groups[:max_batches]
    written: list[str] = []
    for group in todo:
        batch = f"{group[0]}-{group[-1]}"
        days = pending.where(F.col("request_day").between(group[0], group[-1]))
        bar_tables.append_rows(rows_of_days(days, candles), EQUITY_BARS, table)
        bar_tables.record_days(days, EQUITY_BARS, batch, table)
        written.append(batch)
    finished = len(todo) == len(groups)
    if finished:
        stored = bar_tables.read_latest(spark, EQUITY_BARS, table)
        reconcile_requests(plan, candles, stored, own_fetch).write.mode("overwrite").parquet(recon_path)
    return BackfillRun(table, rejects_path, recon_path, written, finished)


def rows_of_days(days: DataFrame, candles: DataFrame) -> DataFrame:
    """Bar rows, versions included, of each ticker and day in ``days``; it holds one at least.

    The days' range reaches the scan, so only row groups of these days are read.
    """
    span = days.agg(F.min("day"), F.max("day")).first()
    rows = covered_candles(days.select(*LOAD_KEYS, "day"), candles.where(candle_day_range(*span)))
    return rows.withColumn("yyyymm", yyyymm("timestamp"))


def delivered_days(plan: EquityLoadPlan, candles: DataFrame) -> DataFrame:
    """Each covered ticker and day with its landed candles' number and digest.

    ``request_day`` is the day of the first request that covers it, as ``yyyyMMdd``.
    """
    landed = with_wall_time(candles).where(F.col("timestamp").isNotNull())
    contents = bar_tables.day_digests(landed, ["instrument_token"], candles.columns)
    made = plan.loading.select("request_id", F.date_format("requested_at", "yyyyMMdd").cast("int").alias("request_day"))
    covered = plan.days.join(made, "request_id").groupBy(*LOAD_KEYS, "day").agg(F.min("request_day").alias("request_day"))
    return covered.join(contents, ["instrument_token", "day"])


def _group_days(days: list[int], batch_days: int | None) -> list[list[int]]:
    """Group sorted ``yyyyMMdd`` load days into batches of ``batch_days`` days."""
    if not days:
        return []
    if batch_days is None:
        return [days]
    groups: list[list[int]] = []
    for d in days:
        if groups and len(groups[-1]) < batch_days:
            groups[-1].append(d)
        else:
            groups.append([d])
    return groups


def reconcile_requests(
    plan: EquityLoadPlan, candles: DataFrame, stored: DataFrame, own_fetch: bool = True
) -> DataFrame:
    """``request_id, symbol, batch_rows, stored_rows, matches`` per loading request.

    ``batch_rows`` counts the request's own fetch after repeats are dropped
    (with ``own_fetch`` off: the minutes that its token has candles for on its
    days); ``stored_rows`` counts the stored bars of its ticker on its
    days.  Stored bars are first counted per ``(symbol, date)``, so the
    per-request sum is an equi-join on days rather than a range join.
    """
    if own_fetch:
        fetched = plan.request_candles(candles)
    else:
        fetched = (
            plan.days.select("request_id", "instrument_token", "day")
            .join(with_wall_time(candles), ["instrument_token", "day"])
            .select("request_id", "date")
            .distinct()
        )
    batch = fetched.groupBy("request_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    per_day = stored.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    req_days = plan.loading.select(
        "request_id", "symbol", F.explode(F.sequence("from_date", "to_date")).alias("day")
    )
    stored_counts = (
        req_days.join(per_day, ["symbol", "day"], "inner")
        .groupBy("request_id")
        .agg(F.sum("n").alias("stored_rows"))
    )
    out = (
        plan.loading.select("request_id", "symbol")
        .join(batch, "request_id", "left")
        .join(stored_counts, "request_id", "left")
        .select(
            "request_id",
            "symbol",
            F.coalesce("batch_rows", F.lit(0)).cast("bigint").alias("batch_rows"),
            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        )
    )
    return out.withColumn("matches", F.col("batch_rows") == F.col("stored_rows"))


# --- runs over the landed tables --------------------------------------------

# The fixed range of the month-pruned read.
MONTH_READ_START, MONTH_READ_END = "2024-01-03", "2024-02-15"


def equity_backfill_into(spark: SparkSession, root: str, out_dir: str, **kwargs) -> BackfillRun:
    """Run :func:`run_equity_backfill` over the landed tables in ``root``."""
    return run_equity_backfill(spark, *read_equity_inputs(spark, root), out_dir, **kwargs)


def equity_backfill_at(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every request into a fresh table and read it back deduplicated."""
    run = equity_backfill_into(spark, root, new_run_dir(spark, "equity-backfill"))
    return bar_tables.read_latest(spark, EQUITY_BARS, run.table)


def equity_backfill_restart_at(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Backfill a week of load days per batch, stop after ``stop_after`` batches, resume."""
    out = new_run_dir(spark, "equity-backfill-restart")
    equity_backfill_into(spark, root, out, batch_days=7, max_batches=stop_after)
    equity_backfill_into(spark, root, out, batch_days=7)
    return bar_tables.read_latest(spark, EQUITY_BARS, f"{out}/bars")


# Times at which the three incremental runs look at the landed tables; the last sees all.
INCREMENTAL_CUTS = ("2024-01-06 12:00:00", "2024-01-13 12:00:00", None)


def equity_incremental_load_at(spark: SparkSession, root: str) -> DataFrame:
    """Three runs into one table, and the runs that stored and last changed each bar."""
    requests, dump, candles = read_equity_inputs(spark, root)
    out = new_run_dir(spark, "equity-incremental")
    history = None
    values = [c for c in EQUITY_BARS.columns if c not in ("symbol", "timestamp")]
    for run, cut in enumerate(INCREMENTAL_CUTS, 1):
        before = F.lit(cut).cast("timestamp_ntz")
        seen = (requests, candles) if cut is None else (
            requests.where(F.col("requested_at") < before),
            candles.where(F.col("fetched_at") < before),
        )
        table = run_equity_backfill(spark, seen[0], dump, seen[1], out).table
        now = bar_tables.read_latest(spark, EQUITY_BARS, table).select(*EQUITY_BARS.columns)
        this = F.lit(run)
        if history is None:
            now = now.withColumns({"first_run": this, "changed_run": this})
        else:
            old = history.select(
                "symbol", "timestamp", F.struct(*values).alias("old"), "first_run", "changed_run"
            )
            same = F.struct(*values).eqNullSafe(F.col("old"))
            now = now.join(old, ["symbol", "timestamp"], "left").select(
                *EQUITY_BARS.columns,
                F.coalesce("first_run", this).alias("first_run"),
                F.when(same, F.col("changed_run")).otherwise(this).alias("changed_run"),
            )
        # The next run changes the table, so what it reads like now is kept.
        now.write.parquet(f"{out}/state-{run}")
        history = spark.read.parquet(f"{out}/state-{run}")
    return history


def bar_history(rows: DataFrame) -> DataFrame:
    """Every state that each bar in ``rows`` has had, from ``valid_from`` to ``valid_to``.

    A fetch that changes nothing starts no state, and the current state has no
    end.  The rows valid at a past time are the bars that a read at that time gave.
    """
    values = [c for c in EQUITY_BARS.columns if c not in (*EQUITY_BARS.key, "yyyymm")]
    # Of rows served at one time the best version counts; the latest time wins in any case.
    ranks = [c for c in EQUITY_BARS.version if c != "fetched_at"]
    served = latest_version(rows, (*EQUITY_BARS.key, "fetched_at"), ranks)
    by_time = Window.partitionBy(*EQUITY_BARS.key).orderBy("fetched_at")
    state = F.struct(*values)
    served = served.withColumn("state", state).withColumn("before", F.lag("state").over(by_time))
    changed = served.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    until = F.lead("fetched_at").over(by_time)
    return changed.select(*EQUITY_BARS.key, F.col("fetched_at").alias("valid_from"), until.alias("valid_to"), *values)


def equity_bar_history_at(spark: SparkSession, root: str) -> DataFrame:
    """All states of every bar that the load requests cover."""
    requests, dump, candles = read_equity_inputs(spark, root)
    return bar_history(plan_equity_load(requests, dump).candidate_rows(candles))


def equity_load_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    requests, dump, _ = read_equity_inputs(spark, root)
    return plan_equity_load(requests, dump).rejects


def request_candles_at(spark: SparkSession, root: str) -> DataFrame:
    requests, dump, candles = read_equity_inputs(spark, root)
    return plan_equity_load(requests, dump).request_candles(candles)


def equity_load_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    """Per loading request: its fetched rows against the stored rows."""
    requests, dump, candles = read_equity_inputs(spark, root)
    plan = plan_equity_load(requests, dump)
    return reconcile_requests(plan, candles, equity_bars(requests, dump, candles))


def equity_bars_month_read_at(spark: SparkSession, root: str) -> DataFrame:
    """Load into a fresh table, then read the fixed range touching its months only."""
    run = equity_backfill_into(spark, root, new_run_dir(spark, "equity-month-read"))
    return bar_tables.read_latest(spark, EQUITY_BARS, run.table, MONTH_READ_START, MONTH_READ_END)


def equity_bars_compaction_at(spark: SparkSession, root: str) -> DataFrame:
    """Load with versions stored, compact, and return every stored row."""
    run = equity_backfill_into(spark, root, new_run_dir(spark, "equity-compaction"), batch_days=7)
    bar_tables.compact(spark, EQUITY_BARS, run.table)
    return bar_tables.read_stored(spark, EQUITY_BARS, run.table).select(*EQUITY_BARS.columns)


# --- universe load ---------------------------------------------------------

UNIVERSE_LIST = "VX100"
UNIVERSE_EXCHANGE = "NSE"


def universe_requests(lists: DataFrame, start, end, list_name: str = UNIVERSE_LIST) -> DataFrame:
    """One minute-interval request per distinct list ticker, as stored.

    The request id stands for the ticker, the exchange and the date range.
    """
    made = F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (
        lists.where(F.col("list_name") == F.lit(list_name))
        .select("symbol")
        .distinct()
        .select(
            F.xxhash64("symbol", F.lit(UNIVERSE_EXCHANGE), F.lit(str(start)), F.lit(str(end))).alias("request_id"),
            "symbol",
            F.lit(UNIVERSE_EXCHANGE).alias("exchange"),
            F.lit("minute").alias("interval"),
            F.lit(start).cast("date").alias("from_date"),
            F.lit(end).cast("date").alias("to_date"),
            made.alias("requested_at"),
        )
    )


def run_universe_backfill(
    spark: SparkSession, lists: DataFrame, dump: DataFrame, candles: DataFrame, out_dir: str, start, end=None
) -> BackfillRun:
    """Load minute bars for every list member from ``start`` to ``end`` (today)."""
    end = end or dt.date.today().isoformat()
    requests = universe_requests(lists, start, end)
    return run_equity_backfill(spark, requests, dump, candles, out_dir, own_fetch=False)


def universe_backfill_at(spark: SparkSession, root: str) -> DataFrame:
    """The broad list's load from 2024-01-01 to 2024-12-31, read back."""
    run = run_universe_backfill(
        spark,
        read_input(spark, root, "index_lists"),
        read_input(spark, root, "instrument_dump"),
        read_input(spark, root, "equity_candles"),
        new_run_dir(spark, "universe-backfill"),
        "2024-01-01",
        "2024-12-31",
    )
    return bar_tables.read_latest(spark, EQUITY_BARS, run.table)


# --- single steps of the load, over the landed tables ------------------------


def covered_candles_at(spark: SparkSession, root: str) -> DataFrame:
    """Every landed candle on a day some loading request covers, as a bar row.

    Versions are kept (one row per distinct candle and fetch), stamped with
    the requested ticker and exchange.
    """
    requests, dump, candles = read_equity_inputs(spark, root)
    rows = plan_equity_load(requests, dump).candidate_rows(candles)
    return rows.select(*EQUITY_BARS.columns, "fetched_at").distinct()


def chunk_fetches(plan: EquityLoadPlan, candles: DataFrame) -> DataFrame:
    """The bag union of every chunk fetch, before repeats are dropped.

    A day shared by two neighbouring chunks is fetched by both, so its
    candles appear twice, as they would from two vendor calls.
    """
    chunk_rows = plan.chunks.select(
        "request_id", "chunk_no", F.explode(F.sequence("chunk_start", "chunk_end")).alias("day")
    )
    fetch = fetched_by_requests(
        plan.loading.select("request_id", "symbol", "exchange", "instrument_token", "requested_at"), candles
    )
    return fetch.join(chunk_rows, ["request_id", "day"]).drop("day", "date")


def chunk_fetch_union_at(spark: SparkSession, root: str) -> DataFrame:
    requests, dump, candles = read_equity_inputs(spark, root)
    return chunk_fetches(plan_equity_load(requests, dump), candles)


def token_matches_at(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Resolved ``(symbol, exchange)`` pairs of one ``match_kind``."""
    requests, dump, _ = read_equity_inputs(spark, root)
    res = resolve_tokens(requests.select("symbol", "exchange"), dump)
    return res.where(F.col("match_kind") == F.lit(kind))


def exact_token_matches_at(spark: SparkSession, root: str) -> DataFrame:
    return token_matches_at(spark, root, "exact")


def fallback_token_matches_at(spark: SparkSession, root: str) -> DataFrame:
    return token_matches_at(spark, root, "fallback")


def unresolved_symbols_at(spark: SparkSession, root: str) -> DataFrame:
    return token_matches_at(spark, root, "none")


def equity_bars_append_at(spark: SparkSession, root: str) -> DataFrame:
    """Append every covered candle to a fresh table; every stored row, read back."""
    requests, dump, candles = read_equity_inputs(spark, root)
    table = f"{new_run_dir(spark, 'equity-append')}/bars"
    bar_tables.append_rows(plan_equity_load(requests, dump).candidate_rows(candles), EQUITY_BARS, table)
    return bar_tables.read_stored(spark, EQUITY_BARS, table)
