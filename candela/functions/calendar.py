"""Calendar keys derived from bar times.

Bar times are local wall-clock times stored as ``timestamp_ntz``.  Nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor candle time: local date and clock time followed by the UTC offset
# as hours 00-23 and minutes 00-59, for example 2024-01-02 09:15:00+05:30.
CANDLE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]([01]\d|2[0-3]):[0-5]\d$"

_EPOCH = "1970-01-01 00:00:00"


def wall_time(candle_time: Column | str) -> Column:
    """The local clock time written in a candle time string, offset dropped.

    ``2024-01-02 09:15:00+05:30`` gives ``2024-01-02 09:15:00``.  Strings that
    do not match the vendor format, or name an impossible date, give null.
    """
    c = F.col(candle_time) if isinstance(candle_time, str) else candle_time
    clock = F.substring(c, 1, 19).try_cast("timestamp_ntz")
    return F.when(c.rlike(CANDLE_TIME_PATTERN), clock)


def trade_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def yyyymm(ts: Column | str) -> Column:
    """Month key ``year * 100 + month`` of a timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def date_label(d: Column | str) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-dd")


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), c)
