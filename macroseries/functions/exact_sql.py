"""Snippets of standard SQL for exact decimal rounding, used by the reference queries.

The reference SQL beside each job states its result in portable SQL. Engines differ
in how they divide decimals (some return a double), so these snippets divide
scaled integers and round half away from zero by hand:
``round(a / b) = sign(a*b) * ((2|a| + |b|) div (2|b|))``.
"""

from __future__ import annotations


def unscaled(expr: str, scale: int) -> str:
    """The decimal ``expr`` times ``10^scale`` as a wide integer."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def round_div(num: str, den: str) -> str:
    """``num / den`` for integers, rounded half away from zero; null when ``den`` is 0 or null."""
    d = f"NULLIF(CAST(({den}) AS HUGEINT), 0)"
    n = f"CAST(({num}) AS HUGEINT)"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def as_double(int_expr: str, places: int) -> str:
    return f"(CAST({int_expr} AS DOUBLE) / {10 ** places}.0)"


def as_decimal(int_expr: str, places: int, precision: int = 20) -> str:
    """An integer of scale ``places`` as ``decimal(precision, places)``."""
    if places == 0:
        return f"CAST({int_expr} AS DECIMAL({precision},0))"
    step = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({int_expr} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{places}))"


def percent_sql(change: str, base: str, scale: int, places: int = 2) -> str:
    """``round(change / base * 100, places)`` as a double, for two decimals of the same scale."""
    num = f"{unscaled(change, scale)} * {100 * 10 ** places}"
    return as_double(round_div(num, unscaled(base, scale)), places)


def billions_sql(expr: str, scale: int, places: int = 3) -> str:
    """``round(x / 10^9, places)`` as ``decimal(20, places)``."""
    den = 10 ** (9 - places + scale)
    return as_decimal(round_div(unscaled(expr, scale), str(den)), places)


def mean_sql(sum_unscaled: str, count: str, scale: int, places: int) -> str:
    """Mean from a sum of unscaled values and a count, rounded to ``places``, as an integer of that scale."""
    if places >= scale:
        return round_div(f"({sum_unscaled}) * {10 ** (places - scale)}", count)
    return round_div(sum_unscaled, f"({count}) * {10 ** (scale - places)}")


# ---- text parsing, mirroring macroseries.functions.parse ------------------------------------

_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_sql(expr: str) -> str:
    """Remove edge white space of every kind."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def is_number_sql(expr: str) -> str:
    return f"coalesce(regexp_matches({strip_sql(expr)}, '{NUMBER_RE}'), false)"


def number_sql(expr: str, precision: int, scale: int) -> tuple[str, str]:
    """``(value, overflow)`` SQL for number text parsed into ``decimal(precision, scale)``."""
    wide = f"(CASE WHEN {is_number_sql(expr)} THEN TRY_CAST({strip_sql(expr)} AS DECIMAL(38,{scale})) END)"
    fits = f"({wide} IS NOT NULL AND abs({wide}) < {10 ** (precision - scale)})"
    value = f"(CASE WHEN {fits} THEN CAST({wide} AS DECIMAL({precision},{scale})) END)"
    overflow = f"({is_number_sql(expr)} AND NOT coalesce({fits}, false))"
    return value, overflow


def period_sql(expr: str) -> str:
    """First day of the period named by the text, or null."""
    s = f"upper({strip_sql(expr)})"
    iso = f"""(CASE
      WHEN regexp_matches({s}, '^[0-9]{{4}}$') THEN {s} || '-01-01'
      WHEN regexp_matches({s}, '^[0-9]{{4}}Q[1-4]$') THEN substr({s}, 1, 4) || '-'
           || lpad(CAST((CAST(substr({s}, 6, 1) AS INTEGER) - 1) * 3 + 1 AS VARCHAR), 2, '0') || '-01'
      WHEN regexp_matches({s}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') THEN {s} || '-01'
      WHEN regexp_matches({s}, '^[0-9]{{4}}M(0[1-9]|1[0-2])$') THEN substr({s}, 1, 4) || '-' || substr({s}, 6, 2) || '-01'
      WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {s}
    END)"""
    return f"CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE)"
