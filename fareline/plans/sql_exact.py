"""Building blocks for the DuckDB statements that state what reports return.

DuckDB turns decimal division into doubles, so the statements do exact
rounding on integers instead: a quotient ``n / d`` of exact integers, scaled by
``k``, rounded half away from zero, is
``sign(n) * sign(d) * ((2 * k * |n| + |d|) // (2 * |d|))``.
"""

from __future__ import annotations

CURRENT_TRIPS = (
    "current_trips AS (SELECT * FROM fact_trips "
    "QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1)"
)
"""CTE: the current version of each trip (latest loaded_at)."""


def rounded_units(n: str, d: str, k: int = 100) -> str:
    """round(k * n / d) half away from zero as an integer; NULL when d is 0 or NULL."""
    n_, d_ = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    return (
        f"(sign({n_}) * sign({d_}) * ((2 * {k} * abs({n_}) + abs({d_})) // (2 * abs(nullif({d_}, 0)))))"
    )


def dec2(n: str, d: str, sql_type: str = "DECIMAL(10,2)") -> str:
    """n / d rounded to 2 places, as ``sql_type``."""
    return f"CAST({rounded_units(n, d, 100)} / 100.0 AS {sql_type})"


def pct2(part: str, whole: str, sql_type: str = "DECIMAL(10,2)") -> str:
    """100 * part / whole for integers, rounded to 2 places."""
    return dec2(f"(100 * CAST({part} AS HUGEINT))", whole, sql_type)


def pct_diff2(actual: str, target: str, sql_type: str = "DECIMAL(10,2)") -> str:
    """100 * (actual - target) / target for integers, rounded to 2 places."""
    return dec2(f"(100 * (CAST({actual} AS HUGEINT) - CAST({target} AS HUGEINT)))", target, sql_type)


def cents(x: str) -> str:
    """A 2-place decimal as an integer count of hundredths."""
    return f"CAST(round({x} * 100) AS HUGEINT)"


def mean_dec2(x: str, sql_type: str = "DECIMAL(20,2)") -> str:
    """Aggregate: exact mean of a 2-place decimal column, rounded to 2 places."""
    return dec2(f"sum({cents(x)})", f"(100 * count({x}))", sql_type)


def mean_int2(x: str, sql_type: str = "DECIMAL(14,2)") -> str:
    """Aggregate: exact mean of an integer column, rounded to 2 places."""
    return dec2(f"sum({x})", f"count({x})", sql_type)


def month_name(d: str) -> str:
    """Full English month name."""
    return f"strftime({d}, '%B')"


def month_start(d: str) -> str:
    """First day of the month, as a date."""
    return f"CAST(date_trunc('month', {d}) AS DATE)"
