"""Explicit schemas for the landed inputs and the stored bar tables.

Every reader in :mod:`candela.sources` passes one of these schemas, so no job
depends on schema inference and a drifted file fails loudly at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_STRIKE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENT_DUMP = _struct(
    ("instrument_token", _L),
    ("exchange_token", _L),
    ("tradingsymbol", _S),
    ("name", _S),
    ("last_price", _D),
    ("expiry", _S),
    ("strike", _D),
    ("tick_size", _D),
    ("lot_size", _L),
    ("instrument_type", _S),
    ("segment", _S),
    ("exchange", _S),
    ("dump_pos", _L),
)

INDEX_LISTS = _struct(
    ("list_name", _S),
    ("row_pos", _L),
    ("symbol", _S),
    ("company_name", _S),
    ("industry", _S),
    ("series", _S),
    ("isin_code", _S),
)

LOAD_REQUESTS = _struct(
    ("request_id", _L),
    ("symbol", _S),
    ("exchange", _S),
    ("interval", _S),
    ("from_date", _DATE),
    ("to_date", _DATE),
    ("requested_at", _TS),
)

EQUITY_CANDLES = _struct(
    ("instrument_token", _L),
    ("date", _S),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("fetched_at", _TS),
)

FUTURE_BARS = _struct(
    ("symbol", _S),
    ("instrument_token", _L),
    ("expiry", _DATE),
    ("timestamp", _TS),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("oi", _L),
    ("load_id", _L),
    ("fetched_at", _TS),
)

OPTION_BARS = _struct(
    ("exchange", _S),
    ("symbol", _S),
    ("instrument_token", _L),
    ("expiry", _DATE),
    ("strike", _STRIKE),
    ("opt_type", _S),
    ("timestamp", _TS),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("oi", _L),
    ("load_id", _L),
    ("fetched_at", _TS),
)

HEATMAP_REQUESTS = _struct(
    ("request_id", _L),
    ("submitted_at", _TS),
    ("heatmap_type", _S),
    ("start_date", _DATE),
    ("end_date", _DATE),
    ("symbols_raw", _S),
)

INPUTS: dict[str, T.StructType] = {
    "instrument_dump": INSTRUMENT_DUMP,
    "index_lists": INDEX_LISTS,
    "load_requests": LOAD_REQUESTS,
    "equity_candles": EQUITY_CANDLES,
    "future_bars": FUTURE_BARS,
    "option_bars": OPTION_BARS,
    "heatmap_requests": HEATMAP_REQUESTS,
}


@dataclass(frozen=True)
class BarTable:
    """Layout of one stored bar table.

    ``columns`` are the columns a reader sees, ``key`` identifies a bar, and
    ``version`` orders the stored versions of one key, best first: every entry
    is compared descending with nulls lowest, so the first row wins.  The
    version columns that are not reader columns are stored as well, which lets
    any later read or compaction pick the same winner.  ``write_cluster``
    groups rows into write tasks: each task then writes few partitions.
    ``load_unit`` names what a load records as stored, day by day.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    version: tuple[str, ...]
    partition_by: tuple[str, ...]
    write_cluster: tuple[str, ...] = ()
    load_unit: tuple[str, ...] = ()
    types: dict[str, T.DataType] = field(default_factory=dict)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        extra = tuple(c for c in self.version if c not in self.columns)
        return self.columns + extra

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return tuple(self.partition_by) + tuple(c for c in self.key if c not in self.partition_by)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.types[c], True) for c in self.stored_columns])

    def load_log_schema(self) -> T.StructType:
        unit = [(c, self.types[c]) for c in self.load_unit]
        return _struct(("batch", _S), *unit, ("day", _DATE), ("rows", _L), ("digest", _L))


_BAR_TYPES: dict[str, T.DataType] = {
    "symbol": _S,
    "instrument_token": _L,
    "exchange": _S,
    "expiry": _DATE,
    "strike": _STRIKE,
    "opt_type": _S,
    "timestamp": _TS,
    "open": _D,
    "high": _D,
    "low": _D,
    "close": _D,
    "volume": _L,
    "oi": _L,
    "yyyymm": T.IntegerType(),
    "fetched_at": _TS,
    "load_id": _L,
}

EQUITY_BARS = BarTable(
    name="equity_bars",
    columns=(
        "symbol", "instrument_token", "exchange", "timestamp",
        "open", "high", "low", "close", "volume", "yyyymm",
    ),
    key=("symbol", "timestamp"),
    version=("fetched_at", "close", "volume", "open", "high", "low"),
    partition_by=("yyyymm",),
    write_cluster=("yyyymm", "symbol"),
    load_unit=("symbol", "exchange", "instrument_token"),
    types=_BAR_TYPES,
)

FUTURES_BARS = BarTable(
    name="futures_bars",
    columns=(
        "symbol", "instrument_token", "expiry", "timestamp",
        "open", "high", "low", "close", "volume", "oi", "yyyymm",
    ),
    key=("symbol", "expiry", "timestamp"),
    version=("fetched_at", "load_id", "close", "volume", "oi", "open", "high", "low"),
    partition_by=("yyyymm", "expiry"),
    write_cluster=("yyyymm", "expiry", "symbol"),
    load_unit=("load_id",),
    types=_BAR_TYPES,
)

OPTIONS_BARS = BarTable(
    name="options_bars",
    columns=(
        "exchange", "symbol", "instrument_token", "expiry", "strike", "opt_type", "timestamp",
        "open", "high", "low", "close", "volume", "oi", "yyyymm",
    ),
    key=("exchange", "symbol", "expiry", "strike", "opt_type", "timestamp"),
    version=("fetched_at", "load_id", "close", "volume", "oi", "open", "high", "low"),
    partition_by=("yyyymm",),
    write_cluster=("yyyymm", "symbol", "expiry", "strike"),
    load_unit=("load_id",),
    types=_BAR_TYPES,
)
