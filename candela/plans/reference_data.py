"""Instrument master, constituent lists, load requests and landed candles.

The ``*_at(spark, root)`` forms run each step over the landed tables in
``root``; steps that write put their output in a fresh folder under the
session's working folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.text import strip_unicode_space
from candela.functions.tickers import exchange_suffix
from candela.operators.candles import candle_anomalies, candle_timestamps
from candela.operators.chunks import date_chunk_plan
from candela.operators.metadata import list_symbols, symbol_metadata
from candela.operators.resolution import equity_instruments, instrument_id, resolve_tokens
from candela.operators.validation import request_validation
from candela.session import new_run_dir
from candela.sources.records import read_csv_snapshot, write_csv_snapshot
from candela.sources.tables import read_input

UNIVERSE_LIST = "VX100"
UNIVERSE_EXCHANGE = "NSE"

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("instrument_token", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("tradingsymbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("instrument_type", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("expiry", T.DateType()),
        T.StructField("strike", T.DoubleType()),
        T.StructField("lot_size", T.LongType()),
        T.StructField("dump_pos", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def normalize_instruments(dump: DataFrame, fetched_at: dt.datetime) -> DataFrame:
    """Add the exchange-qualified ``id`` and the load time; parse ``expiry``.

    An empty, blank (any Unicode whitespace) or null expiry becomes null.
    """
    stamp = F.lit(fetched_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    expiry = F.try_to_date(F.nullif(strip_unicode_space(F.col("expiry")), F.lit("")), "yyyy-MM-dd")
    return dump.select(
        "instrument_token", "exchange", "tradingsymbol", "name", "instrument_type", "segment",
        instrument_id().alias("id"),
        expiry.alias("expiry"),
        "strike", "lot_size", "dump_pos",
        stamp.alias("fetched_at"),
    )


def instrument_snapshot_at(
    spark: SparkSession, root: str, fetched_at: dt.datetime | None = None
) -> DataFrame:
    """Overwrite a CSV snapshot of the whole instrument master and read it back."""
    when = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    snap = normalize_instruments(read_input(spark, root, "instrument_dump"), when)
    path = f"{new_run_dir(spark, 'instrument-snapshot')}/instruments"
    write_csv_snapshot(snap, path)
    return read_csv_snapshot(spark, SNAPSHOT_SCHEMA, path)


def equity_instruments_at(spark: SparkSession, root: str) -> DataFrame:
    return equity_instruments(read_input(spark, root, "instrument_dump"))


def exchange_ticker_suffix_at(spark: SparkSession, root: str) -> DataFrame:
    eq = equity_instruments(read_input(spark, root, "instrument_dump"))
    return eq.select(
        "instrument_token", "exchange", "tradingsymbol",
        F.concat(F.col("tradingsymbol"), exchange_suffix(F.col("exchange"))).alias("ticker"),
    )


def symbol_metadata_at(spark: SparkSession, root: str) -> DataFrame:
    return symbol_metadata(read_input(spark, root, "index_lists"))


def token_resolution_at(spark: SparkSession, root: str) -> DataFrame:
    requests = read_input(spark, root, "load_requests")
    return resolve_tokens(requests.select("symbol", "exchange"), read_input(spark, root, "instrument_dump"))


def universe_pairs(
    lists: DataFrame, list_name: str = UNIVERSE_LIST, exchange: str = UNIVERSE_EXCHANGE
) -> DataFrame:
    """Distinct tickers of a list, as stored, on one exchange."""
    return list_symbols(lists, list_name).withColumn("exchange", F.lit(exchange))


def universe_token_resolution_at(spark: SparkSession, root: str) -> DataFrame:
    pairs = universe_pairs(read_input(spark, root, "index_lists"))
    res = resolve_tokens(pairs, read_input(spark, root, "instrument_dump"))
    return res.select("symbol", "match_kind", "instrument_token", "tradingsymbol")


def load_request_validation_at(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and quarantined requests; the quarantined ones are also written."""
    checked = request_validation(read_input(spark, root, "load_requests"))
    path = f"{new_run_dir(spark, 'request-validation')}/quarantined"
    checked.where(F.col("status") == F.lit("quarantined")).write.mode("overwrite").parquet(path)
    return checked


def date_chunk_plan_at(spark: SparkSession, root: str) -> DataFrame:
    return date_chunk_plan(read_input(spark, root, "load_requests"))


def candle_anomaly_report_at(spark: SparkSession, root: str) -> DataFrame:
    return candle_anomalies(read_input(spark, root, "equity_candles"))


def candle_timestamps_at(spark: SparkSession, root: str) -> DataFrame:
    return candle_timestamps(read_input(spark, root, "equity_candles"))


def constituent_lists_at(spark: SparkSession, root: str) -> DataFrame:
    """Both constituent lists, every row as stored, with its file position."""
    return read_input(spark, root, "index_lists")


def instrument_master_at(spark: SparkSession, root: str) -> DataFrame:
    """The whole instrument master, read with its declared schema."""
    return read_input(spark, root, "instrument_dump")


def instrument_normalize_at(
    spark: SparkSession, root: str, fetched_at: dt.datetime | None = None
) -> DataFrame:
    """The instrument master with ``id``, parsed expiries and the load time."""
    when = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return normalize_instruments(read_input(spark, root, "instrument_dump"), when)
