"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "n":
        x, y = a[1], b[1]
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return False


def _key(r):
    return tuple((0, "") if x is None else (1, repr(x)) for x in r)


def diff_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str], tol: float = 1e-9):
    """Rows only in ``got`` and only in ``expected``, comparing numbers with ``tol``."""
    g = sorted(rows_of(got, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    if len(g) == len(e) and all(all(_close(a, b, tol) for a, b in zip(x, y)) for x, y in zip(g, e)):
        return [], []
    gs, es = set(g), set(e)
    return sorted(gs - es, key=_key), sorted(es - gs, key=_key)
