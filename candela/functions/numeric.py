"""Percentages rounded the way the stored results are rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_round(x: Column) -> Column:
    """Round a double to two decimals, ties to even, with -0 written as 0.

    ``rint`` rounds half to even on the scaled value, so 0.125 gives 0.12 and
    1.015 (stored as 1.01499...) gives 1.01.  Adding 0.0 turns -0.0 into 0.0.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded by :func:`percent_round`.

    A zero denominator gives null instead of an error or an infinity.
    """
    return percent_round(F.try_divide(numerator, denominator) * F.lit(100.0))


def hundredths(x: Column) -> Column:
    """A two-decimal value as an exact count of hundredths."""
    return F.rint(x * F.lit(100.0)).cast("bigint")


def mean_of_hundredths(x: Column) -> Column:
    """Mean of two-decimal values, summed exactly as integers.

    Summing doubles gives a result that depends on the order of the rows;
    summing integer hundredths does not, so every partitioning of the data
    yields the same mean.
    """
    return F.try_divide(F.sum(hundredths(x)), F.count(x) * F.lit(100.0))
