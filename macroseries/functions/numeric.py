"""Exact decimal arithmetic used by the trend tables.

Measures stay decimal end to end, and ``round`` on a decimal sends ties away
from zero, so a percentage is exact to its last place before it is turned
into a double for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _billion() -> Column:
    return F.lit(10 ** 9).cast("decimal(10,0)")


def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def to_billions(col: Column, places: int = 3) -> Column:
    """``round(x / 10^9, places)`` in exact decimals, as ``decimal(20, places)``."""
    return F.round(col / _billion(), places).cast(f"decimal(20,{places})")


def percent_change(change: Column, base: Column, places: int = 2) -> Column:
    """``round(change / base * 100, places)`` as a double; null when base is null or 0.

    The multiplication comes first so the division keeps all significant digits.
    """
    ratio = F.try_divide(change * _hundred(), F.when(base != 0, base))
    return F.round(ratio, places).cast("double")


def percent_share(part: Column, whole: Column, places: int = 2) -> Column:
    """``round(part / whole * 100, places)`` as a double; null when either is null or whole is 0."""
    return percent_change(part, whole, places)


def exact_percent(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)`` as a double for wide sums of the same scale, where a decimal
    division would round twice. Null when either is null or ``whole`` is 0."""
    base = F.abs(F.when(whole != 0, whole))
    scaled = F.abs(part) * F.lit(10_000).cast("decimal(5,0)")
    rest = scaled % base
    steps = (scaled - rest) / base + F.when(rest * 2 >= base, 1).otherwise(0)
    return (F.signum(part) * F.signum(whole) * steps.cast("double") / 100).cast("double")
