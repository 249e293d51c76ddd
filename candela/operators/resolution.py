"""Ticker-to-token resolution against the instrument master.

A requested ticker resolves, on its exchange and among cash-equity rows only,
to the first row (lowest ``dump_pos``) whose ``tradingsymbol`` equals it.  When
no row is equal, it resolves to the first row whose ``tradingsymbol`` contains
the ticker followed by ``-`` (series listings such as ``ABC-BE``).  A token of
0 marks a placeholder row and counts as unresolved.

The substring fallback is turned into an equi-join: every cash-equity name
contributes, besides itself, each substring that ends right before one of its
``-`` characters.  A ticker ``T`` is contained as ``T-`` exactly when ``T`` is
one of those substrings, so the lookup is a hash join on
``(exchange, candidate)`` rather than a nested loop over all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT, FALLBACK = 0, 1


def instrument_id(exchange: str = "exchange", tradingsymbol: str = "tradingsymbol"):
    """Exchange-qualified instrument id ``EXCHANGE:TRADINGSYMBOL``."""
    return F.concat(F.col(exchange), F.lit(":"), F.col(tradingsymbol))


def equity_instruments(dump: DataFrame) -> DataFrame:
    """Cash-equity rows of the instrument master: the token lookup candidates."""
    return dump.where(F.col("instrument_type") == F.lit("EQ")).select(
        "instrument_token",
        "exchange",
        "tradingsymbol",
        instrument_id().alias("id"),
        "segment",
        "dump_pos",
    )


def name_candidates(equities: DataFrame) -> DataFrame:
    """``(exchange, candidate, kind, dump_pos, instrument_token, tradingsymbol)``.

    ``kind`` is :data:`EXACT` for the name itself and :data:`FALLBACK` for a
    substring that ends right before a ``-`` of the name (possibly empty).
    """
    name = F.col("tradingsymbol")
    dashes = F.filter(
        F.sequence(F.lit(1), F.length(name)), lambda i: name.substr(i, F.lit(1)) == F.lit("-")
    )
    pieces = F.flatten(
        F.transform(
            dashes,
            lambda p: F.transform(F.sequence(F.lit(1), p), lambda s: name.substr(s, p - s)),
        )
    )
    fallback = F.when(F.length(name) > 0, F.array_distinct(pieces)).otherwise(F.array())
    base = equities.select("exchange", "tradingsymbol", "instrument_token", "dump_pos")
    exact = base.select(
        "exchange",
        F.col("tradingsymbol").alias("candidate"),
        F.lit(EXACT).alias("kind"),
        "dump_pos",
        "instrument_token",
        "tradingsymbol",
    )
    partial = base.select(
        "exchange",
        F.explode(fallback).alias("candidate"),
        F.lit(FALLBACK).alias("kind"),
        "dump_pos",
        "instrument_token",
        "tradingsymbol",
    )
    return exact.unionByName(partial)


def resolve_tokens(pairs: DataFrame, dump: DataFrame) -> DataFrame:
    """Resolve distinct ``(symbol, exchange)`` pairs to instrument tokens.

    Returns ``symbol, exchange, match_kind, instrument_token, tradingsymbol``
    with ``match_kind`` one of ``exact``, ``fallback`` or ``none``.
    """
    cands = name_candidates(equity_instruments(dump))
    wanted = pairs.select("symbol", "exchange").distinct()
    matched = wanted.join(
        cands,
        (wanted["exchange"] == cands["exchange"]) & (wanted["symbol"] == cands["candidate"]),
        "left",
    ).select(
        wanted["symbol"],
        wanted["exchange"],
        F.when(
            cands["kind"].isNotNull(), F.struct("kind", "dump_pos", "instrument_token", "tradingsymbol")
        ).alias("m"),
    )
    out = matched.groupBy("symbol", "exchange").agg(F.min("m").alias("m"))
    token = F.col("m.instrument_token")
    placeholder = token == F.lit(0)
    return out.select(
        "symbol",
        "exchange",
        F.when(F.col("m").isNull() | placeholder, F.lit("none"))
        .when(F.col("m.kind") == EXACT, F.lit("exact"))
        .otherwise(F.lit("fallback"))
        .alias("match_kind"),
        F.when(~placeholder, token).alias("instrument_token"),
        F.col("m.tradingsymbol").alias("tradingsymbol"),
    )
