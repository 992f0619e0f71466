"""Building the calendar table from a date range.

The calendar has one row per day: the date, the first day of its month, the
full English month name and the day type, ``Weekend`` on Saturday and Sunday
and ``Weekday`` otherwise. It is generated by Spark from the range bounds, so
a range taken from the ride log grows the calendar with the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.calendar import month_name, month_start
from fareline.plans import sql_exact as q


def calendar_rows(start: Column, end: Column) -> Column:
    """Array of the days from ``start`` to ``end``, both included (empty when ``end`` is before ``start``)."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """The calendar for every (``start``, ``end``) row of ``bounds``, one row per distinct day."""
    days = bounds.select(F.explode(calendar_rows(F.col("start"), F.col("end"))).alias("date")).distinct()
    weekend = F.dayofweek(F.col("date")).isin(1, 7)
    return days.select(
        "date",
        month_start(F.col("date")).alias("start_of_month"),
        month_name(F.col("date")).alias("month_name"),
        F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
    )


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The calendar from ``start`` to ``end``, both included."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_from_bounds(bounds)


def calendar_for_trips(trips: DataFrame) -> DataFrame:
    """The calendar spanning the months of the trips: from the first day of the earliest trip's month to the
    last day of the latest trip's month."""
    bounds = trips.agg(month_start(F.min("date")).alias("start"), F.last_day(F.max("date")).alias("end"))
    return calendar_from_bounds(bounds.filter(F.col("start").isNotNull()))


CALENDAR_BUILD_SQL = f"""WITH b AS (SELECT {q.month_start('min(date)')} AS s, last_day(max(date)) AS e FROM fact_trips),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE s IS NOT NULL)
SELECT date, {q.month_start('date')} AS start_of_month, {q.month_name('date')} AS month_name,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM d
"""
"""DuckDB statement of the calendar spanning the ride log's months."""
