"""Column expressions shared by the operators; each is a native Spark expression."""

from candela.functions.calendar import date_label, epoch_minutes, trade_date, wall_time, yyyymm
from candela.functions.numeric import percent_round, ratio_percent
from candela.functions.text import is_blank, strip_unicode_space

__all__ = [
    "date_label",
    "epoch_minutes",
    "is_blank",
    "percent_round",
    "ratio_percent",
    "strip_unicode_space",
    "trade_date",
    "wall_time",
    "yyyymm",
]
