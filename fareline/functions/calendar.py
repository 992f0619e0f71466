"""Calendar expressions: months, quarters, names and UTC days.

Month names come from ``date_format(d, 'MMMM')`` (``January``), not Spark's
``monthname``, which abbreviates. UTC days of a timestamp are computed from
epoch seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def month_start(d: Column) -> Column:
    """First day of the month of date ``d``, as a date."""
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    """First day of the calendar quarter of date ``d``."""
    return F.trunc(d, "quarter")


def month_name(d: Column) -> Column:
    """Full English month name of ``d``, such as ``January``."""
    return F.date_format(d, "MMMM")


def year_month(d: Column) -> Column:
    """Label ``YYYY-MM`` of date ``d``."""
    return F.date_format(d, "yyyy-MM")


def month_number(d: Column) -> Column:
    """Month of ``d``, 1-12."""
    return F.month(d)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of timestamp ``ts``."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of timestamp ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def lag_days(ts: Column, d: Column) -> Column:
    """Whole days from date ``d`` to the UTC date of ``ts``."""
    return (utc_day_number(ts) - F.unix_date(d)).cast("int")


def utc_text(ts: Column) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC, trailing zeros of the fraction dropped."""
    local = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    base = F.date_format(local, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from month start ``earlier`` to month start ``later``."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
