"""Fare distributions: exact and approximate percentiles, and fare-per-km outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start
from fareline.operators.joins import broadcast_if_small, known_city
from fareline.operators.quantiles import nearest_rank_percentiles
from fareline.plans import sql_exact as q
from fareline.plans.fares import fare_per_km

FARE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def _fares(trips: DataFrame, cities: DataFrame) -> DataFrame:
    return known_city(trips, cities).filter(F.col("fare_amount").isNotNull())


def fare_quantiles_by_city(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Exact nearest-rank fare quartiles, median, 90th and 99th percentiles, minimum and maximum per city."""
    fares = _fares(trips, cities).select("city_id", "fare_amount")
    pcts = nearest_rank_percentiles(fares, ["city_id"], "fare_amount", FARE_PERCENTILES)
    extremes = fares.groupBy("city_id").agg(F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare"))
    return pcts.join(extremes, "city_id").select(
        "city_id",
        "n",
        "min_fare",
        *[F.col(p).cast("decimal(12,2)").alias(p) for p in FARE_PERCENTILES],
        "max_fare",
    )


def fare_quantiles_approx(trips: DataFrame, cities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fare median, 90th and 99th percentiles per city and month.

    ``percentile_approx`` merges fixed-size sketches across partitions; its
    rank error is at most ``n / accuracy``, well inside one percent of ``n``.
    """
    fares = _fares(trips, cities).withColumn("month", month_start(F.col("date")))
    g = fares.groupBy("city_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return g.select(
        "city_id",
        "month",
        "n",
        F.col("_p")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_p")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_p")[2].cast("decimal(12,2)").alias("p99"),
    )


def fare_outliers(trips: DataFrame, cities: DataFrame, m: float = 3.0) -> DataFrame:
    """Trips whose fare per km lies more than ``m`` interquartile ranges outside their city's quartiles."""
    rows = (
        _fares(trips, cities)
        .filter(F.col("distance_travelled_km") > 0)
        .withColumn("fare_per_km", fare_per_km().cast("decimal(24,6)"))
    )
    quartiles = nearest_rank_percentiles(rows.select("city_id", "fare_per_km"), ["city_id"], "fare_per_km", {"q1": 0.25, "q3": 0.75})
    mult = F.lit(m).cast("decimal(10,4)")
    bounds = quartiles.select(
        "city_id",
        F.col("q1").cast("decimal(24,6)").alias("q1"),
        F.col("q3").cast("decimal(24,6)").alias("q3"),
    )
    joined = rows.join(broadcast_if_small(bounds), "city_id")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("fare_per_km") < F.col("q1") - mult * iqr
    high = F.col("fare_per_km") > F.col("q3") + mult * iqr
    return joined.filter(low | high).select(
        "trip_id",
        "city_id",
        "fare_amount",
        "distance_travelled_km",
        "fare_per_km",
        "q1",
        "q3",
        F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("direction"),
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

FARE_QUANTILES_BY_CITY_SQL = f"""WITH {q.CURRENT_TRIPS},
f AS (SELECT city_id, fare_amount FROM current_trips WHERE fare_amount IS NOT NULL AND city_id IN (SELECT city_id FROM dim_city)),
r AS (SELECT city_id, fare_amount, row_number() OVER (PARTITION BY city_id ORDER BY fare_amount) AS rn,
             count(*) OVER (PARTITION BY city_id) AS n FROM f)
SELECT city_id, CAST(any_value(n) AS BIGINT) AS n, min(fare_amount) AS min_fare,
       min(fare_amount) FILTER (WHERE rn >= ceil(0.25 * n)) AS p25,
       min(fare_amount) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(fare_amount) FILTER (WHERE rn >= ceil(0.75 * n)) AS p75,
       min(fare_amount) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(fare_amount) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
       max(fare_amount) AS max_fare
FROM r GROUP BY city_id
"""

_PER_KM = q.rounded_units(q.cents("fare_amount"), q.cents("distance_travelled_km"), 1000000)

FARE_OUTLIERS_SQL = f"""WITH {q.CURRENT_TRIPS},
f AS (SELECT trip_id, city_id, fare_amount, distance_travelled_km, {_PER_KM} AS u FROM current_trips
      WHERE fare_amount IS NOT NULL AND distance_travelled_km > 0 AND city_id IN (SELECT city_id FROM dim_city)),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY u) AS rn, count(*) OVER (PARTITION BY city_id) AS n FROM f),
b AS (SELECT city_id, min(u) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1, min(u) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
      FROM r GROUP BY city_id)
SELECT f.trip_id, f.city_id, f.fare_amount, f.distance_travelled_km,
       CAST(f.u / 1000000.0 AS DECIMAL(24,6)) AS fare_per_km, CAST(b.q1 / 1000000.0 AS DECIMAL(24,6)) AS q1,
       CAST(b.q3 / 1000000.0 AS DECIMAL(24,6)) AS q3,
       CASE WHEN f.u < b.q1 - 3 * (b.q3 - b.q1) THEN 'low' ELSE 'high' END AS direction
FROM f JOIN b ON f.city_id = b.city_id
WHERE f.u < b.q1 - 3 * (b.q3 - b.q1) OR f.u > b.q3 + 3 * (b.q3 - b.q1)
"""
