"""Text clean-up expressions.

Two kinds of trimming are used on purpose. Stored tables are cleaned the way
the staging views always did it: only the space character is removed, so a tab
or a no-break space survives. Delivered feeds are cleaned more strictly: every
kind of Unicode white space around a value is removed before it is validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: control white space, NEL and every separator in category Z. A byte-order
# mark is none; the CSV reader takes it off the start of a line.
WHITESPACE = ("\t\n\x0b\f\r\x85 \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of every kind; null stays null."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_code(col: Column) -> Column:
    """Series code as compared across feeds: stripped of all edge white space, upper-cased."""
    return F.upper(strip_whitespace(col))


def trim_spaces(col: Column) -> Column:
    """Trim the space character only, as the staging views do."""
    return F.trim(col)


def blank_to(col: Column, default: str | None) -> Column:
    """Trim spaces; an empty result (or null) becomes ``default``."""
    trimmed = F.trim(col)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)
