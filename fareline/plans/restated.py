"""Monthly targets against the trips as they were known at later month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start, utc_date
from fareline.functions.exact import pct_diff
from fareline.functions.labels import above_below
from fareline.operators.joins import known_city
from fareline.plans import sql_exact as q
from fareline.plans.quality import trips_version_history


def trip_targets_as_known(raw_trips: DataFrame, trip_targets: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips of each target's month as known at every later month end of the calendar.

    A version of a trip adds one to its city and month on the day it is loaded and takes one away
    on the day the next version comes. These changes are summed per city, trip month and month of
    loading first, so a report adds up a few small rows and no trip is paired with a report date.
    """
    versions = trips_version_history(raw_trips)
    change = F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("n"))))
    changes = versions.select("city_id", month_start(F.col("date")).alias("month"), change.alias("change"))
    known_from = F.last_day(utc_date(F.col("change.at")))
    changes = changes.filter("change.at is not null").groupBy("city_id", "month", known_from.alias("known_from"))
    changes = changes.agg(F.sum("change.n").alias("trips"))

    ends = dates.select(F.last_day("start_of_month").alias("report_date")).distinct()
    last = ends.agg(F.max("report_date")).first()[0]
    rows = known_city(trip_targets.dropDuplicates(), cities).filter(F.last_day("month") <= F.lit(last).cast("date"))
    months = F.sequence(F.col("month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    rows = rows.select("*", F.explode(F.transform(months, F.last_day)).alias("report_date")).join(ends, "report_date")
    known = rows.join(changes, ["city_id", "month"], "left").groupBy("report_date", "city_id", "month", "total_target_trips")
    actual = F.coalesce(F.sum(F.when(F.col("known_from") <= F.col("report_date"), F.col("trips"))), F.lit(0))
    return known.agg(actual.alias("total_actual_trips")).select(
        "report_date",
        "city_id",
        "month",
        "total_target_trips",
        "total_actual_trips",
        above_below(F.col("total_actual_trips"), F.col("total_target_trips")).alias("performance_status"),
        pct_diff(F.col("total_actual_trips"), F.col("total_target_trips")).cast("decimal(10,2)").alias("percentage_difference"),
    )


# --- Reference statement (DuckDB) --------------------------------------------------------------

TRIP_TARGETS_AS_KNOWN_SQL = f"""WITH d AS (SELECT DISTINCT last_day(start_of_month) AS report_date FROM dim_date),
v AS (SELECT report_date, city_id, date FROM d JOIN fact_trips f ON f.loaded_at < CAST(report_date + 1 AS TIMESTAMP)
      QUALIFY row_number() OVER (PARTITION BY report_date, trip_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT report_date, city_id, {q.month_start('date')} AS month, count(*) AS trips FROM v GROUP BY ALL),
t AS (SELECT DISTINCT * FROM monthly_target_trips WHERE city_id IN (SELECT city_id FROM dim_city)),
r AS (SELECT report_date, t.city_id, t.month, total_target_trips, coalesce(trips, 0) AS total_actual_trips
      FROM t JOIN d ON last_day(t.month) <= report_date LEFT JOIN n USING (report_date, city_id, month))
SELECT *, CASE WHEN total_actual_trips > total_target_trips THEN 'Above Target' ELSE 'Below Target' END AS performance_status,
       {q.pct_diff2('total_actual_trips', 'total_target_trips')} AS percentage_difference
FROM r
"""
