"""Exact decimal arithmetic for means, ratios and percentages.

Reports print values at two places, rounded half away from zero. Doubles get
some of these wrong (7.83 against 8.00 is -2.125 exactly, which a double rounds
to -2.12), so every quotient here is computed on decimals: integer operands are
cast to ``decimal(18,0)`` or ``decimal(21,0)``, which leaves 17-18 fractional
digits in Spark's quotient, then rounded once with ``round`` (HALF_UP on
decimals). A zero divisor gives NULL through ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

COUNT = "decimal(18,0)"
"""Decimal type for counts used as divisors."""

NUMERATOR = "decimal(21,0)"
"""Decimal type for integer numerators, wide enough for counts times 100."""


MEAN_SUM = "decimal(31,13)"
"""Decimal type for sums before a division. A sum of a wider type would leave the quotient six
places, and rounding those again to two can go wrong (1.2349999 would become 1.24)."""

AMOUNT = "decimal(20,2)"
"""Decimal type for amounts of money before a division, narrow for the same reason."""


def as_count(c: Column) -> Column:
    """An integer column as an exact decimal divisor."""
    return c.cast(COUNT)


def as_int_numerator(c: Column) -> Column:
    """An integer column as an exact decimal numerator."""
    return c.cast(NUMERATOR)


def round2(x: Column) -> Column:
    """Round to two places, halves away from zero (decimal HALF_UP)."""
    return F.round(x, 2)


def ratio2(num: Column, den: Column) -> Column:
    """``num / den`` rounded to two places; NULL when ``den`` is 0 or NULL."""
    return round2(F.try_divide(num, den))


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places, for integer counts."""
    return ratio2(as_int_numerator(part) * 100, as_count(whole))


def pct_dec(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places, for decimal amounts."""
    return ratio2(part.cast(AMOUNT) * 100, whole.cast(AMOUNT))


def pct_diff(actual: Column, target: Column) -> Column:
    """Signed gap ``100 * (actual - target) / target`` for integer counts."""
    return ratio2((as_int_numerator(actual) - as_int_numerator(target)) * 100, as_count(target))


def pct_diff_dec(actual: Column, target: Column) -> Column:
    """Signed gap ``100 * (actual - target) / target`` for decimal values."""
    return ratio2((actual - target) * 100, target)


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """Mean as ``sum / count`` on decimals, rounded to two places.

    ``sum_col`` is a decimal sum (fares) or an integer sum (ratings); it is
    cast to decimal when integral so the quotient keeps its fraction.
    """
    return ratio2(sum_col.cast(MEAN_SUM), as_count(count_col))


def exact_int_mean(sum_col: Column, count_col: Column) -> Column:
    """Mean of an integer column from its sum and count, rounded to two places."""
    return ratio2(as_int_numerator(sum_col), as_count(count_col))


def mean2(c: Column) -> Column:
    """Aggregate: exact mean of a decimal column over non-NULL values, two places."""
    return exact_mean(F.sum(c), F.count(c))


def int_mean2(c: Column) -> Column:
    """Aggregate: exact mean of an integer column over non-NULL values, two places."""
    return exact_int_mean(F.sum(c), F.count(c))


def coalesce_zero(x: Column) -> Column:
    """A missing count or amount is 0."""
    return F.coalesce(x, F.lit(0))


def window_share(c: Column, keys: Sequence[str] = ()) -> Column:
    """Each row's ``100 * c / total`` where the total is ``c`` summed over its ``keys`` partition (all rows when empty).

    Used on aggregated rows (a city's months or buckets, or the cities), so a
    partition holds at most one row per month or bucket.
    """
    return pct(c, F.sum(c).over(Window.partitionBy(*keys)))
