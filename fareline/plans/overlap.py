"""Riders that cities and months have in common, from one stored summary per city and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start
from fareline.operators.joins import known_city

SKETCH_SIZE_LOG2 = 16
"""Log2 of the riders a summary keeps: up to 65,536 it is exact, beyond that its error is about 0.4%."""


def rider_summaries(trips: DataFrame, cities: DataFrame, size_log2: int = SKETCH_SIZE_LOG2) -> DataFrame:
    """A theta sketch of the distinct riders of every city and month, at most 0.5 MB each."""
    known = known_city(trips, cities).filter(F.col("passenger_id").isNotNull())
    # Riders are told apart first, so that a shared account is one row in the sketch's input.
    riders = known.select("city_id", month_start(F.col("date")).alias("month"), "passenger_id").distinct()
    return riders.groupBy("city_id", "month").agg(F.theta_sketch_agg("passenger_id", size_log2).alias("riders"))


def rider_overlap(summaries: DataFrame) -> DataFrame:
    """Shared and own riders of every two city-months, from their summaries alone.

    Each city-month lists those after it in order of city and month; the lists hold keys only.
    """
    later = Window.orderBy("city_id", "month").rowsBetween(1, Window.unboundedFollowing)
    keys = summaries.select("city_id", "month", F.collect_list(F.struct("city_id", "month")).over(later).alias("others"))
    pairs = keys.select(
        F.col("city_id").alias("first_city_id"), F.col("month").alias("first_month"), F.explode("others").alias("other")
    ).select("first_city_id", "first_month", F.col("other.city_id").alias("second_city_id"), F.col("other.month").alias("second_month"))
    for side in ("first", "second"):
        named = {"city_id": f"{side}_city_id", "month": f"{side}_month", "riders": f"_{side}"}
        pairs = pairs.join(summaries.withColumnsRenamed(named), [f"{side}_city_id", f"{side}_month"])
    first, second = F.col("_first"), F.col("_second")
    return pairs.select(
        "first_city_id",
        "first_month",
        "second_city_id",
        "second_month",
        F.theta_sketch_estimate(F.theta_intersection(first, second)).alias("shared_riders"),
        F.theta_sketch_estimate(F.theta_difference(first, second)).alias("first_only"),
        F.theta_sketch_estimate(F.theta_difference(second, first)).alias("second_only"),
    )
