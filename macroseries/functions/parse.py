"""Parsers for delivered text: numbers, periods, CSV fields and month names.

Every parser is a native column expression that returns null instead of
throwing, so a bad value never fails a task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ZERO_PATTERN = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_number(text: Column) -> Column:
    """True when the text (edge white space ignored) is a plain decimal number."""
    return F.coalesce(strip_whitespace(text).rlike(NUMBER_PATTERN), F.lit(False))


def is_overflow(text: Column, value: Column) -> Column:
    """True when the text is a number that did not fit, given the ``value`` parsed from it."""
    return value.isNull() & is_number(text)


def parse_number(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """Parse number text into ``decimal(precision, scale)``, rounding half away from zero.

    Returns ``(value, overflow)``. Missing markers and junk give a null value and no
    overflow; a number whose rounded value does not fit gives a null value and
    ``overflow`` true.
    """
    stripped = strip_whitespace(text)
    # decimal(38, scale) holds every value that could fit the target, already rounded.
    # Zero is zero whatever its exponent, which the cast does not see.
    wide = F.coalesce(stripped.try_cast(f"decimal(38,{scale})"),
                      F.when(stripped.rlike(ZERO_PATTERN), F.lit(0).cast(f"decimal(38,{scale})")))
    value = F.when(is_number(text), wide.try_cast(f"decimal({precision},{scale})"))
    overflow = is_overflow(text, value)
    return value, overflow


def parse_period(text: Column) -> Column:
    """First day of the period named by the text, or null.

    Accepted after trimming white space, in any case: ``YYYY``, ``YYYYQn`` (n 1-4),
    ``YYYY-MM`` and ``YYYYMmm`` (month 01-12), and ``YYYY-MM-DD`` (a real date).
    """
    s = F.upper(strip_whitespace(text))
    year = F.substring(s, 1, 4)
    quarter_month = F.lpad(((F.substring(s, 6, 1).try_cast("int") - 1) * 3 + 1).cast("string"), 2, "0")
    iso = (
        F.when(s.rlike(r"^[0-9]{4}$"), F.concat(s, F.lit("-01-01")))
        .when(s.rlike(r"^[0-9]{4}Q[1-4]$"), F.concat(year, F.lit("-"), quarter_month, F.lit("-01")))
        .when(s.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.concat(s, F.lit("-01")))
        .when(s.rlike(r"^[0-9]{4}M(0[1-9]|1[0-2])$"), F.concat(year, F.lit("-"), F.substring(s, 6, 2), F.lit("-01")))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s)
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


# English month names and their three-letter forms, as accepted in remittance CSV files.
MONTH_NAMES = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}


def _month_lookup() -> Column:
    pairs = []
    for name, number in MONTH_NAMES.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def parse_year_month(year_text: Column, month_text: Column) -> Column:
    """First of the month from a year field and a month given as 1-12 or an English name."""
    year = F.trim(year_text)
    month = F.lower(F.trim(month_text))
    year_num = F.when(year.rlike(INTEGER_PATTERN), year.try_cast("int"))
    month_num = F.coalesce(
        F.when(month.rlike(r"^[0-9]+$"), month.try_cast("int")),
        F.try_element_at(_month_lookup(), month),
    )
    valid = year_num.between(1, 9999) & month_num.between(1, 12)
    iso = F.concat(F.lpad(year_num.cast("string"), 4, "0"), F.lit("-"),
                   F.lpad(month_num.cast("string"), 2, "0"), F.lit("-01"))
    return F.when(valid, F.try_to_date(iso, "yyyy-MM-dd"))

# A comma and the field after it, read from the left: quoted parts may hold commas, and a quote that is never
# closed reaches to the end of the line.
_CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: a leading byte-order mark dropped, split on commas
    outside double quotes, quotes removed."""
    no_bom = F.regexp_replace(line, r"^\x{FEFF}", "")
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), no_bom), F.lit(_CSV_FIELD), F.lit(1)), lambda f: F.regexp_replace(f, '"', ""))


def parse_millions(text: Column) -> Column:
    """A total given in millions as dollars: commas and spaces removed, times 1,000,000,
    rounded half away from zero to cents; null when blank, a marker, junk, or too large."""
    cleaned = F.regexp_replace(text, "[, ]", "")
    # Rounding the input at 8 places is the same as rounding the product at 2.
    millions = F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("decimal(30,8)"))
    dollars = millions * F.lit(1000000).cast("decimal(7,0)")
    return F.when(F.abs(dollars) < F.lit(10 ** 18).cast("decimal(19,0)"), dollars.cast("decimal(20,2)"))
