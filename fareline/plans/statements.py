"""Monthly fare statements per driver, with later deliveries as adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start, utc_date
from fareline.functions.exact import coalesce_zero
from fareline.operators.joins import broadcast_if_small
from fareline.plans import sql_exact as q
from fareline.plans.drivers import trip_driver
from fareline.plans.quality import trips_version_history


def statement_of_month(dates: DataFrame) -> DataFrame:
    """For each ``month``, the ``statement`` that covers it: its own, or the next one where the calendar has a gap."""
    statements = dates.select(F.col("start_of_month").alias("statement")).distinct()
    before = F.lag("statement").over(Window.orderBy("statement"))  # one row per month of the calendar
    spans = statements.withColumn("start", F.coalesce(F.add_months(before, 1), F.col("statement")))
    return spans.select("statement", F.explode(F.sequence("start", "statement", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def driver_monthly_statements(raw_trips: DataFrame, assignments: DataFrame, dates: DataFrame) -> DataFrame:
    """Per driver and month: the month's trips and fares as known at its end, and adjustments of earlier ones.

    A statement closes when its month ends (UTC). A version of a trip adds its fare to the first
    statement that closes after both the trip's day and its delivery, and takes it away again with the
    first one that closes after the next version's delivery. So each row depends only on deliveries
    before its close, and later ones leave it as it is. No trip is paired with the closes.
    """
    versions = trips_version_history(raw_trips).join(trip_driver(assignments), "trip_id")
    own = month_start(F.col("date"))
    enters = F.greatest(own, month_start(utc_date(F.col("valid_from"))))
    versions = versions.select("driver_id", "fare_amount", own.alias("own"), enters.alias("enters"), month_start(utc_date(F.col("valid_to"))).alias("leaves"))
    known = versions.filter("leaves is null or leaves > enters")

    timely = F.col("own") == F.col("enters")
    enter = F.struct(F.col("enters").alias("month"), F.col("fare_amount").alias("amount"), timely.alias("timely"))
    leave = F.struct(F.col("leaves").alias("month"), (-F.col("fare_amount")).alias("amount"), F.lit(False).alias("timely"))
    changes = known.select("driver_id", F.explode(F.array(enter, leave)).alias("change")).select("driver_id", "change.*")
    changes = changes.filter("month is not null").groupBy("driver_id", "month").agg(
        F.count_if("timely").alias("trips"),
        F.sum(F.when(F.col("timely"), F.col("amount"))).alias("fares"),
        F.sum("amount").alias("amount"),
    )

    # What belongs to months without a statement of their own is an adjustment of the next one.
    first = dates.agg(F.min("start_of_month")).first()[0]
    months = statement_of_month(dates).withColumnRenamed("month", "covered")
    covered = changes.withColumn("covered", F.greatest("month", F.lit(first).cast("date"))).join(broadcast_if_small(months), "covered")
    on_time = F.col("month") == F.col("statement")
    rows = covered.groupBy("driver_id", F.col("statement").alias("month")).agg(
        coalesce_zero(F.sum(F.when(on_time, F.col("trips")))).alias("trips"),
        coalesce_zero(F.sum(F.when(on_time, F.col("fares")))).cast("decimal(22,2)").alias("fares"),
        coalesce_zero(F.sum("amount")).cast("decimal(22,2)").alias("amount"),
    )
    adjustments = (F.col("amount") - F.col("fares")).cast("decimal(22,2)")
    rows = rows.select("driver_id", "month", "trips", "fares", adjustments.alias("adjustments"), "amount")
    return rows.filter("trips <> 0 or adjustments <> 0")


# --- Reference statement (DuckDB) --------------------------------------------------------------

DRIVER_MONTHLY_STATEMENTS_SQL = f"""WITH m AS (
  SELECT DISTINCT start_of_month AS month, CAST(start_of_month + INTERVAL 1 MONTH AS DATE) AS closes FROM dim_date),
d AS (SELECT trip_id, driver_id FROM trip_drivers
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY assignment_no DESC) = 1),
v AS (SELECT m.month, closes, trip_id, date, fare_amount FROM m JOIN fact_trips f ON f.loaded_at < CAST(closes AS TIMESTAMP)
      QUALIFY row_number() OVER (PARTITION BY m.month, trip_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT driver_id, month, count(*) FILTER ({q.month_start('date')} = month) AS trips,
             coalesce(sum(fare_amount) FILTER ({q.month_start('date')} = month), 0) AS fares,
             coalesce(sum(fare_amount) FILTER (date < closes), 0) AS balance
      FROM v JOIN d USING (trip_id) WHERE driver_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, balance - coalesce(lag(balance) OVER (PARTITION BY driver_id ORDER BY month), 0) AS amount FROM b)
SELECT driver_id, month, trips, CAST(fares AS DECIMAL(22,2)) AS fares,
       CAST(amount - fares AS DECIMAL(22,2)) AS adjustments, CAST(amount AS DECIMAL(22,2)) AS amount
FROM s WHERE trips <> 0 OR amount <> fares
"""
"""The balance of every driver at every close, each taken afresh from the whole log."""
