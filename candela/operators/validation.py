"""Load-request checks: which requests are fetched, and why others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.text import strip_unicode_space
from candela.operators.chunks import FETCH_STEP_DAYS

LOADED_INTERVAL = "minute"


def request_validation(requests: DataFrame) -> DataFrame:
    """``request_id, status, reason``: ``accepted`` or ``quarantined``.

    The first failing check names the reason: ``interval`` (not a vendor
    interval), ``range`` (``from_date`` after ``to_date``) or ``symbol`` (empty
    after trimming).  Unknown tickers pass; token resolution decides those.
    """
    reason = (
        F.when(~F.coalesce(F.col("interval").isin(*FETCH_STEP_DAYS), F.lit(False)), F.lit("interval"))
        .when(~F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(False)), F.lit("range"))
        .when(F.coalesce(strip_unicode_space(F.col("symbol")), F.lit("")) == F.lit(""), F.lit("symbol"))
    )
    return requests.select(
        "request_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def loading_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Requests the equity backfill loads, with their resolved token.

    A request loads when its interval is ``minute``, its range is not
    reversed and its ``(symbol, exchange)`` resolved to a real token.
    """
    ok = requests.where(
        (F.col("interval") == F.lit(LOADED_INTERVAL)) & (F.col("from_date") <= F.col("to_date"))
    )
    tokens = resolved.where(F.col("instrument_token").isNotNull()).select(
        "symbol", "exchange", "instrument_token"
    )
    return ok.join(tokens, ["symbol", "exchange"], "inner")


def load_rejects(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """``request_id, symbol, exchange, reason`` for requests that load nothing.

    Reasons, first match wins: ``unsupported_interval``, ``reversed_range``,
    ``unresolved``.  A request that resolves but finds no candles is not a
    reject.
    """
    tokens = resolved.select("symbol", "exchange", "instrument_token")
    joined = requests.join(tokens, ["symbol", "exchange"], "left")
    reason = (
        F.when(
            ~F.coalesce(F.col("interval") == F.lit(LOADED_INTERVAL), F.lit(False)),
            F.lit("unsupported_interval"),
        )
        .when(~F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(False)), F.lit("reversed_range"))
        .when(F.col("instrument_token").isNull(), F.lit("unresolved"))
    )
    return joined.select("request_id", "symbol", "exchange", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
