"""Token resolution, fetch chunks, candle times, watchlists and list metadata."""

import datetime as dt

from pyspark.sql import functions as F

from candela.functions.calendar import wall_time
from candela.operators.candles import candle_anomalies
from candela.operators.chunks import date_chunk_plan
from candela.operators.metadata import symbol_metadata
from candela.operators.resolution import resolve_tokens
from candela.operators.validation import load_rejects, request_validation
from candela.operators.watchlist import watchlist_resolve
from candela.schemas import EQUITY_CANDLES, INDEX_LISTS, INSTRUMENT_DUMP, LOAD_REQUESTS

D = dt.date


def dump(spark, rows):
    full = [
        (tok, tok, name, name, 1.0, "", 0.0, 0.05, 1, typ, exch, exch, pos)
        for tok, name, typ, exch, pos in rows
    ]
    return spark.createDataFrame(full, INSTRUMENT_DUMP)


def resolve(spark, rows, symbol, exchange="NSE"):
    pairs = spark.createDataFrame([(symbol, exchange)], "symbol string, exchange string")
    return resolve_tokens(pairs, dump(spark, rows)).collect()[0]


def test_exact_match_beats_earlier_fallback(spark):
    r = resolve(spark, [(1, "AB-BE", "EQ", "NSE", 0), (2, "AB", "EQ", "NSE", 1)], "AB")
    assert (r.match_kind, r.instrument_token, r.tradingsymbol) == ("exact", 2, "AB")


def test_fallback_takes_first_substring_match(spark):
    r = resolve(spark, [(1, "XAB-BE", "EQ", "NSE", 0), (2, "AB-BE", "EQ", "NSE", 1)], "AB")
    assert (r.match_kind, r.instrument_token, r.tradingsymbol) == ("fallback", 1, "XAB-BE")


def test_no_dash_no_match(spark):
    r = resolve(spark, [(1, "ABC", "EQ", "NSE", 0)], "AB")
    assert (r.match_kind, r.instrument_token, r.tradingsymbol) == ("none", None, None)


def test_other_exchange_and_types_are_not_candidates(spark):
    rows = [(1, "AB", "EQ", "BSE", 0), (2, "AB", "FUT", "NSE", 1), (3, "AB-BE", "EQ", "NSE", 2)]
    r = resolve(spark, rows, "AB")
    assert (r.match_kind, r.instrument_token) == ("fallback", 3)


def test_token_zero_is_unresolved_but_keeps_name(spark):
    r = resolve(spark, [(0, "TESTSYM-EQ", "EQ", "NSE", 0)], "TESTSYM")
    assert (r.match_kind, r.instrument_token, r.tradingsymbol) == ("none", None, "TESTSYM-EQ")


def test_symbol_is_literal_not_a_pattern(spark):
    r = resolve(spark, [(1, "AXB-BE", "EQ", "NSE", 0), (2, "A.B-BE", "EQ", "NSE", 1)], "A.B")
    assert r.instrument_token == 2
    r = resolve(spark, [(1, "AB -BE", "EQ", "NSE", 0)], "AB ")
    assert r.instrument_token == 1


def requests(spark, rows):
    full = [(i, s, e, iv, f, t, dt.datetime(2024, 1, 1)) for i, s, e, iv, f, t in rows]
    return spark.createDataFrame(full, LOAD_REQUESTS)


def test_chunk_plan(spark):
    req = requests(
        spark,
        [
            (1, "A", "NSE", "minute", D(2024, 1, 1), D(2024, 3, 1)),
            (2, "A", "NSE", "minute", D(2024, 1, 5), D(2024, 1, 5)),
            (3, "A", "NSE", "minute", D(2024, 1, 6), D(2024, 1, 5)),
            (4, "A", "NSE", "weekly", D(2024, 1, 1), D(2024, 1, 5)),
        ],
    )
    got = sorted((r.request_id, r.chunk_no, r.chunk_start, r.chunk_end) for r in date_chunk_plan(req).collect())
    assert got == [
        (1, 0, D(2024, 1, 1), D(2024, 1, 31)),
        (1, 1, D(2024, 1, 31), D(2024, 3, 1)),
        (1, 2, D(2024, 3, 1), D(2024, 3, 1)),
        (2, 0, D(2024, 1, 5), D(2024, 1, 5)),
    ]


def test_rejects_and_validation(spark):
    req = requests(
        spark,
        [
            (1, "A", "NSE", "5minute", D(2024, 1, 2), D(2024, 1, 1)),
            (2, "A", "NSE", "minute", D(2024, 1, 2), D(2024, 1, 1)),
            (3, "NOPE", "NSE", "minute", D(2024, 1, 1), D(2024, 1, 2)),
            (4, "A", "NSE", "minute", D(2024, 1, 1), D(2024, 1, 2)),
            (5, "  ", "NSE", "minute", D(2024, 1, 1), D(2024, 1, 2)),
            (6, "A", "NSE", "weekly", D(2024, 1, 1), D(2024, 1, 2)),
        ],
    )
    res = resolve_tokens(req.select("symbol", "exchange"), dump(spark, [(7, "A", "EQ", "NSE", 0)]))
    rej = {r.request_id: r.reason for r in load_rejects(req, res).collect()}
    assert rej == {1: "unsupported_interval", 2: "reversed_range", 3: "unresolved", 5: "unresolved", 6: "unsupported_interval"}
    val = {r.request_id: (r.status, r.reason) for r in request_validation(req).collect()}
    assert val == {
        1: ("quarantined", "range"),
        2: ("quarantined", "range"),
        3: ("accepted", None),
        4: ("accepted", None),
        5: ("quarantined", "symbol"),
        6: ("quarantined", "interval"),
    }


def test_wall_time_drops_the_offset_in_any_session_zone(spark):
    df = spark.createDataFrame(
        [
            ("2024-01-02 09:15:00+05:30",),
            ("2024-03-10 02:30:00-05:00",),
            ("2024-02-30 09:15:00+05:30",),
            ("2024-01-02T09:15:00+05:30",),
            ("2024-01-02 09:15:00+05:61",),
            ("2024-01-02 09:15:00",),
            (None,),
        ],
        "d string",
    )
    for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [r[0] for r in df.select(wall_time(F.col("d"))).collect()]
        assert got == [dt.datetime(2024, 1, 2, 9, 15), dt.datetime(2024, 3, 10, 2, 30), None, None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_candle_anomalies(spark):
    rows = [
        (1, "2024-01-02 09:15:00+05:30", 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 2)),
        (1, "bad", 1.0, 1.0, 1.0, 1.0, None, dt.datetime(2024, 1, 2)),
        (1, "2024-01-02 09:16:00+05:30", 0.0, 1.0, 0.0, 0.0, None, dt.datetime(2024, 1, 2)),
        (1, "2024-01-02 09:17:00+05:30", 1.0, 1.0, 1.0, 1.0, None, dt.datetime(2024, 1, 2)),
        (1, "2024-01-02 09:17:00+05:30", 1.0, 1.0, 1.0, 1.0, None, dt.datetime(2024, 1, 2)),
    ]
    got = sorted(r.reason for r in candle_anomalies(spark.createDataFrame(rows, EQUITY_CANDLES)).collect())
    assert got == ["bad_date", "nonpositive_price", "null_volume", "null_volume"]


def test_watchlists(spark):
    # made-up dashboard submissions
    reqs = spark.createDataFrame(
        [(1, " aaa, ,Bbb,"), (2, None), (3, " \t "), (4, ","), (5, " ccc　,aaa,AAA")],
        "request_id bigint, symbols_raw string",
    )
    universe = spark.createDataFrame([("X1",), ("X2 ",), ("X1",)], "symbol string")
    got = sorted((r.request_id, r.symbol, r.source) for r in watchlist_resolve(reqs, universe).collect())
    assert got == [
        (1, "AAA", "typed"),
        (1, "BBB", "typed"),
        (2, "X1", "default"),
        (2, "X2 ", "default"),
        (3, "X1", "default"),
        (3, "X2 ", "default"),
        (5, "AAA", "typed"),
        (5, "CCC", "typed"),
    ]


def test_symbol_metadata_last_row_wins(spark):
    rows = [
        ("VX100", 0, "ABC", "Abc Ltd", "Energy", "EQ", "I1"),
        ("VX100", 1, "ABC ", "Abc Ltd", "", "EQ", "I2"),
        ("VX100", 2, "ABC", "Abc Ltd", "Power", "EQ", "I3"),
        ("VX50", 0, "ABC", None, None, "EQ", "I4"),
    ]
    got = {(r.list_name, r.symbol): (r.company, r.sector, r.industry) for r in symbol_metadata(spark.createDataFrame(rows, INDEX_LISTS)).collect()}
    assert got == {
        ("VX100", "ABC"): ("Abc Ltd", "Other", "Power"),
        ("VX100", "ABC "): ("Abc Ltd", "Other", None),
        ("VX50", "ABC"): (None, "Other", None),
    }
