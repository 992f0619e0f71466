"""The year-end review per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start
from fareline.functions.exact import coalesce_zero, pct, pct_dec
from fareline.operators.joins import in_calendar, join_dimension, known_city
from fareline.plans import sql_exact as q


def city_annual_review(
    trips: DataFrame,
    cities: DataFrame,
    dates: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    new_targets: DataFrame,
) -> DataFrame:
    """Per city and calendar year: best revenue month, busiest and quietest month, repeat rate, targets exceeded.

    The trips are aggregated by city and month first; all else runs on those rows. Ties go to
    the earliest month. Monthly tables count for the calendar's months only.
    """
    months = dates.select(F.col("start_of_month").alias("month")).distinct()
    keys = ["city_id", "month"]

    def in_months(df: DataFrame) -> DataFrame:
        return join_dimension(df, months, "month", "left_semi")

    counted = in_calendar(known_city(trips, cities), dates)
    monthly = counted.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), coalesce_zero(F.sum("fare_amount")).cast("decimal(22,2)").alias("revenue")
    )
    early = -F.unix_date("month")
    year = F.year("month").alias("year")
    best = monthly.groupBy("city_id", year).agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.max("revenue").alias("_top"),
        F.max_by("month", F.struct("revenue", early)).alias("top_revenue_month"),
        F.max_by("month", F.struct("trips", early)).alias("peak_month"),
        F.min_by("month", F.struct("trips", "month")).alias("low_month"),
    )
    rates = in_months(summary).groupBy("city_id", year).agg(
        pct(F.sum("repeat_passengers"), F.sum("total_passengers")).cast("decimal(10,2)").alias("repeat_passenger_rate")
    )
    aimed = in_months(trip_targets).join(monthly.select(*keys, "trips"), keys, "left").groupBy("city_id", year).agg(
        F.count(F.lit(1)).alias("trip_targets"),
        F.count_if(F.col("total_target_trips") < coalesce_zero(F.col("trips"))).alias("trip_targets_exceeded"),
    )
    won = in_months(new_targets).join(summary.select(*keys, "new_passengers"), keys).groupBy("city_id", year).agg(
        F.count(F.lit(1)).alias("new_passenger_targets"),
        F.count_if(F.col("target_new_passengers") < F.col("new_passengers")).alias("new_passenger_targets_exceeded"),
    )
    counts = ["trip_targets", "trip_targets_exceeded", "new_passenger_targets", "new_passenger_targets_exceeded"]
    reviewed = best.join(cities.select("city_id", "city_name"), "city_id")
    for part in (rates, aimed, won):
        reviewed = reviewed.join(part, ["city_id", "year"], "left")
    return reviewed.select(
        "city_id",
        "year",
        "city_name",
        "trips",
        "revenue",
        "top_revenue_month",
        pct_dec(F.col("_top"), F.col("revenue")).cast("decimal(10,2)").alias("top_revenue_share"),
        "peak_month",
        "low_month",
        "repeat_passenger_rate",
        *[coalesce_zero(F.col(c)).cast("long").alias(c) for c in counts],
    )


# --- Reference statement (DuckDB) --------------------------------------------------------------

CITY_ANNUAL_REVIEW_SQL = f"""WITH {q.CURRENT_TRIPS},
cal AS (SELECT DISTINCT start_of_month AS month FROM dim_date),
m AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS n, coalesce(sum(fare_amount), 0) AS r
      FROM current_trips WHERE city_id IN (SELECT city_id FROM dim_city) AND date IN (SELECT date FROM dim_date) GROUP BY 1, 2),
y AS (SELECT DISTINCT city_id, year(month) AS year, sum(n) OVER w AS trips, sum(r) OVER w AS revenue, max(r) OVER w AS top,
             first_value(month) OVER (w ORDER BY r DESC, month) AS top_month,
             first_value(month) OVER (w ORDER BY n DESC, month) AS peak,
             first_value(month) OVER (w ORDER BY n, month) AS low
      FROM m WINDOW w AS (PARTITION BY city_id, year(month))),
s AS (SELECT city_id, year(month) AS year, {q.pct2('sum(repeat_passengers)', 'sum(total_passengers)')} AS rate
      FROM fact_passenger_summary WHERE month IN (FROM cal) GROUP BY 1, 2),
t AS (SELECT t.city_id, year(t.month) AS year, count(*) AS n, count_if(total_target_trips < coalesce(m.n, 0)) AS won
      FROM monthly_target_trips t LEFT JOIN m ON m.city_id = t.city_id AND m.month = t.month
      WHERE t.month IN (FROM cal) GROUP BY 1, 2),
p AS (SELECT t.city_id, year(t.month) AS year, count(*) AS n, count_if(target_new_passengers < new_passengers) AS won
      FROM monthly_target_new_passengers t JOIN fact_passenger_summary f ON f.city_id = t.city_id AND f.month = t.month
      WHERE t.month IN (FROM cal) GROUP BY 1, 2)
SELECT y.city_id, CAST(y.year AS INTEGER) AS year, city_name, CAST(trips AS BIGINT) AS trips,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, top_month AS top_revenue_month,
       {q.pct2(q.cents('top'), q.cents('revenue'))} AS top_revenue_share, peak AS peak_month, low AS low_month,
       rate AS repeat_passenger_rate, CAST(coalesce(t.n, 0) AS BIGINT) AS trip_targets,
       CAST(coalesce(t.won, 0) AS BIGINT) AS trip_targets_exceeded, CAST(coalesce(p.n, 0) AS BIGINT) AS new_passenger_targets,
       CAST(coalesce(p.won, 0) AS BIGINT) AS new_passenger_targets_exceeded
FROM y JOIN dim_city c ON c.city_id = y.city_id
LEFT JOIN s ON s.city_id = y.city_id AND s.year = y.year
LEFT JOIN t ON t.city_id = y.city_id AND t.year = y.year
LEFT JOIN p ON p.city_id = y.city_id AND p.year = y.year
"""
