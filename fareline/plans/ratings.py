"""Rating reports: means per city and passenger type, extremes, distributions and a rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.exact import exact_int_mean, pct
from fareline.operators.joins import broadcast_if_small, known_city, with_city
from fareline.operators.ranking import group_extremes
from fareline.plans import sql_exact as q


def ratings_by_city_passenger_type(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean passenger and driver rating per city name and delivered passenger type (NULL is a group)."""
    pr, dr = F.col("passenger_rating"), F.col("driver_rating")
    per_city = trips.groupBy("city_id", "passenger_type").agg(
        F.sum(pr).alias("pr_sum"), F.count(pr).alias("pr_n"), F.sum(dr).alias("dr_sum"), F.count(dr).alias("dr_n")
    )
    g = with_city(per_city, cities).groupBy("city_name", "passenger_type").agg(
        *[F.sum(c).alias(c) for c in ["pr_sum", "pr_n", "dr_sum", "dr_n"]]
    )
    return g.select(
        "city_name",
        "passenger_type",
        exact_int_mean(F.col("pr_sum"), F.col("pr_n")).cast("decimal(14,2)").alias("avg_passenger_rating"),
        exact_int_mean(F.col("dr_sum"), F.col("dr_n")).cast("decimal(14,2)").alias("avg_driver_rating"),
    ).orderBy("avg_passenger_rating", "avg_driver_rating")


def rating_extreme_cities(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Best and worst city name per passenger type and kind of rating; a single-city group appears twice."""
    means = ratings_by_city_passenger_type(trips, cities)
    long = means.select(
        "city_name",
        "passenger_type",
        F.explode(
            F.array(
                F.struct(F.lit("passenger").alias("rating_kind"), F.col("avg_passenger_rating").alias("avg_rating")),
                F.struct(F.lit("driver").alias("rating_kind"), F.col("avg_driver_rating").alias("avg_rating")),
            )
        ).alias("r"),
    ).select("city_name", "passenger_type", "r.rating_kind", "r.avg_rating").filter(F.col("avg_rating").isNotNull())
    tagged = group_extremes(long, ["passenger_type", "rating_kind"], "avg_rating", "extreme", "Highest", "Lowest")
    return tagged.select("passenger_type", "rating_kind", "extreme", "city_name", "avg_rating")


def rating_distribution(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips per city, kind of rating and rating value (NULL and out-of-range values included), with shares."""
    kinds = F.explode(
        F.array(
            F.struct(F.lit("passenger").alias("rating_kind"), F.col("passenger_rating").alias("rating")),
            F.struct(F.lit("driver").alias("rating_kind"), F.col("driver_rating").alias("rating")),
        )
    )
    long = known_city(trips, cities).select("city_id", kinds.alias("r")).select("city_id", "r.rating_kind", "r.rating")
    g = long.groupBy("city_id", "rating_kind", "rating").agg(F.count(F.lit(1)).alias("trips"))
    city_trips = F.sum("trips").over(Window.partitionBy("city_id", "rating_kind"))
    return g.select("city_id", "rating_kind", "rating", "trips", pct(F.col("trips"), city_trips).cast("decimal(10,2)").alias("share_pct"))


def is_test_trip(trip_id) -> F.Column:
    """Held-out trips: those whose trip_id ends in ``7``."""
    return trip_id.endswith("7")


def passenger_rating_model(trips: DataFrame, dates: DataFrame, cities: DataFrame, min_support: int = 30) -> DataFrame:
    """Predict the passenger rating of held-out trips with a conditional-median model.

    The model is a table of median training ratings per (city, driver
    rating, day type), falling back to (city, driver rating) and then to the
    city when a cell has fewer than ``min_support`` trips. Medians minimise
    absolute error, which is the measure the predictions are judged by. Training
    is one aggregation over three grouping sets; scoring is a join to the model table, whose
    size is bounded by cities times rating values times day types.
    """
    pr = F.col("passenger_rating")
    labelled = (
        known_city(trips, cities)
        .filter(pr.between(1, 10))
        .join(broadcast_if_small(dates.select("date", "day_type")), "date", "left")
        .select("trip_id", "city_id", "driver_rating", "day_type", pr.alias("rating"))
    )
    train = labelled.filter(~is_test_trip(F.col("trip_id")))
    test = labelled.filter(is_test_trip(F.col("trip_id")))

    cells = train.groupingSets(
        [["city_id", "driver_rating", "day_type"], ["city_id", "driver_rating"], ["city_id"]],
        "city_id",
        "driver_rating",
        "day_type",
    ).agg(
        F.percentile_approx("rating", 0.5, 10000).alias("_m"),
        F.count(F.lit(1)).alias("_n"),
        F.grouping_id().alias("_gid"),
    )
    fine = cells.filter((F.col("_gid") == 0) & (F.col("_n") >= min_support)).select(
        "city_id", "driver_rating", "day_type", F.col("_m").alias("_m3")
    )
    mid = cells.filter((F.col("_gid") == 1) & (F.col("_n") >= min_support)).select(
        "city_id", "driver_rating", F.col("_m").alias("_m2")
    )
    city = cells.filter(F.col("_gid") == 3).select("city_id", F.col("_m").alias("_m1"))
    scored = (
        test.join(broadcast_if_small(fine), ["city_id", "driver_rating", "day_type"], "left")
        .join(broadcast_if_small(mid), ["city_id", "driver_rating"], "left")
        .join(broadcast_if_small(city), "city_id", "left")
    )
    pred = F.coalesce(F.col("_m3"), F.col("_m2"), F.col("_m1"), F.lit(7)).cast("double")
    return scored.select(
        "trip_id",
        "city_id",
        F.col("rating").cast("int").alias("actual_rating"),
        F.least(F.greatest(pred, F.lit(1.0)), F.lit(10.0)).alias("predicted_rating"),
    )


def city_mean_baseline_mae(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean absolute error on the held-out trips of predicting each city's mean training rating."""
    pr = F.col("passenger_rating")
    labelled = known_city(trips, cities).filter(pr.between(1, 10)).select("trip_id", "city_id", pr.alias("rating"))
    means = labelled.filter(~is_test_trip(F.col("trip_id"))).groupBy("city_id").agg(F.avg("rating").alias("_mean"))
    test = labelled.filter(is_test_trip(F.col("trip_id"))).join(means, "city_id")
    return test.agg(F.avg(F.abs(F.col("rating") - F.col("_mean"))).alias("mae"))


# --- Reference statements (DuckDB) -------------------------------------------------------------

RATINGS_BY_CITY_PASSENGER_TYPE_SQL = f"""WITH {q.CURRENT_TRIPS}
SELECT c.city_name, t.passenger_type, {q.mean_int2('t.passenger_rating')} AS avg_passenger_rating,
       {q.mean_int2('t.driver_rating')} AS avg_driver_rating
FROM current_trips t JOIN dim_city c ON t.city_id = c.city_id GROUP BY c.city_name, t.passenger_type
ORDER BY avg_passenger_rating NULLS FIRST, avg_driver_rating NULLS FIRST
"""

RATING_EXTREME_CITIES_SQL = f"""WITH {q.CURRENT_TRIPS},
m AS (SELECT c.city_name, t.passenger_type, {q.mean_int2('t.passenger_rating')} AS p, {q.mean_int2('t.driver_rating')} AS d
      FROM current_trips t JOIN dim_city c ON t.city_id = c.city_id GROUP BY c.city_name, t.passenger_type),
l AS (SELECT city_name, passenger_type, 'passenger' AS rating_kind, p AS avg_rating FROM m WHERE p IS NOT NULL
      UNION ALL SELECT city_name, passenger_type, 'driver', d FROM m WHERE d IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY passenger_type, rating_kind ORDER BY avg_rating DESC) AS hi,
             rank() OVER (PARTITION BY passenger_type, rating_kind ORDER BY avg_rating ASC) AS lo FROM l)
SELECT passenger_type, rating_kind, 'Highest' AS extreme, city_name, avg_rating FROM r WHERE hi = 1
UNION ALL SELECT passenger_type, rating_kind, 'Lowest', city_name, avg_rating FROM r WHERE lo = 1
"""

RATING_DISTRIBUTION_SQL = f"""WITH {q.CURRENT_TRIPS},
k AS (SELECT * FROM current_trips WHERE city_id IN (SELECT city_id FROM dim_city)),
l AS (SELECT city_id, 'passenger' AS rating_kind, passenger_rating AS rating FROM k
      UNION ALL SELECT city_id, 'driver', driver_rating FROM k),
g AS (SELECT city_id, rating_kind, rating, count(*) AS trips FROM l GROUP BY 1, 2, 3)
SELECT city_id, rating_kind, rating, CAST(trips AS BIGINT) AS trips,
       {q.pct2('trips', 'sum(trips) OVER (PARTITION BY city_id, rating_kind)')} AS share_pct FROM g
"""
