"""Column expressions and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

from ..sources.tables import stored

__all__ = ["LOWER", "UPPER", "WHITE", "ascii_lower", "let", "stored", "uniform", "words"]

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than space, tab and the line breaks of ASCII; none for null."""
    trimmed = F.trim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\x09-\\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def uniform(*key: Column) -> Column:
    """A reproducible number in (0, 1) drawn from the key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / float(1 << 53)
