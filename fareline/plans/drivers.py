"""Reports on drivers, from the ride log and the dispatcher's assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.exact import coalesce_zero, int_mean2
from fareline.functions.labels import target_status
from fareline.operators.joins import broadcast_if_small, known_city
from fareline.plans import sql_exact as q


def trip_driver(assignments: DataFrame) -> DataFrame:
    """The driver who made each trip: the one assigned last, if known."""
    last = assignments.groupBy("trip_id").agg(F.max_by("driver_id", "assignment_no").alias("driver_id"))
    return last.filter(F.col("driver_id").isNotNull())


def driver_scorecard(trips: DataFrame, assignments: DataFrame, cities: DataFrame, rating_targets: DataFrame) -> DataFrame:
    """Trips, revenue and mean ratings per driver and city, and whether passengers' ratings reach the city's target.

    Ratings outside 1-10 do not count. A fleet's shared account is one driver
    here; its trips combine before the shuffle on the driver.
    """

    def valid(rating: str):
        return F.when(F.col(rating).between(1, 10), F.col(rating))

    driven = known_city(trips, cities).join(trip_driver(assignments), "trip_id")
    scores = driven.groupBy("driver_id", "city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        coalesce_zero(F.sum("fare_amount")).cast("decimal(22,2)").alias("revenue"),
        int_mean2(valid("passenger_rating")).cast("decimal(14,2)").alias("avg_rating_received"),
        int_mean2(valid("driver_rating")).cast("decimal(14,2)").alias("avg_rating_given"),
    )
    targets = rating_targets.select("city_id", F.col("target_avg_passenger_rating").alias("target_rating"))
    return scores.join(broadcast_if_small(targets), "city_id", "left").select(
        "driver_id",
        "city_id",
        "trips",
        "revenue",
        "avg_rating_received",
        "avg_rating_given",
        "target_rating",
        target_status(F.col("avg_rating_received"), F.col("target_rating")).alias("rating_status"),
    )


# --- Reference statement (DuckDB) --------------------------------------------------------------

DRIVER_SCORECARD_SQL = f"""WITH {q.CURRENT_TRIPS},
d AS (SELECT trip_id, driver_id FROM trip_drivers
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY assignment_no DESC) = 1),
s AS (SELECT driver_id, city_id, count(*) AS trips, CAST(coalesce(sum(fare_amount), 0) AS DECIMAL(22,2)) AS revenue,
             {q.mean_int2('CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN passenger_rating END')} AS received,
             {q.mean_int2('CASE WHEN driver_rating BETWEEN 1 AND 10 THEN driver_rating END')} AS given
      FROM current_trips JOIN d USING (trip_id)
      WHERE driver_id IS NOT NULL AND city_id IN (SELECT city_id FROM dim_city) GROUP BY ALL)
SELECT driver_id, s.city_id, trips, revenue, received AS avg_rating_received, given AS avg_rating_given,
       target_avg_passenger_rating AS target_rating,
       CASE WHEN received > target_avg_passenger_rating THEN 'Exceeded'
            WHEN received = target_avg_passenger_rating THEN 'Met' ELSE 'Missed' END AS rating_status
FROM s LEFT JOIN city_target_passenger_rating t ON t.city_id = s.city_id
"""
