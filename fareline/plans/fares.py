"""Fare reports: per-city fares, fare against distance, revenue months, bands, fits.

Every report aggregates the trips to a small grain (city, or city and day)
before it joins the city or calendar table, so the only wide shuffle is the
one that picks the current version of each trip; the aggregates that follow
shuffle one row per city (or city-day) per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start
from fareline.functions.exact import exact_int_mean, exact_mean, pct, pct_dec, pct_diff_dec, ratio2
from fareline.operators.joins import broadcast_if_small, known_city, with_city
from fareline.operators.ranking import top_bottom_k
from fareline.plans import sql_exact as q



def fare():
    return F.col("fare_amount")


def dist():
    return F.col("distance_travelled_km")


def p_rating():
    return F.col("passenger_rating")


def d_rating():
    return F.col("driver_rating")


def fare_per_km():
    """Per-trip fare per km, rounded to 6 places; NULL without a fare or distance."""
    return F.round(F.try_divide(fare(), dist()), 6)


def _city_fare_metrics(trips: DataFrame) -> DataFrame:
    """Per delivered city_id: all trips, and count, fare-per-km and fare sums of positive-distance trips."""
    kept = dist() > 0
    per_km = F.when(kept, fare_per_km()).cast("decimal(28,6)")
    kept_fare = F.when(kept, fare())
    return trips.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("all_trips"),
        F.count_if(kept).alias("total_trips"),
        F.sum(per_km).alias("per_km_sum"),
        F.count(per_km).alias("per_km_n"),
        F.sum(kept_fare).alias("fare_sum"),
        F.count(kept_fare).alias("fare_n"),
    )


def city_fare_per_km_trend(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known city and month: the mean fare per km of positive-distance trips beside the previous month's.

    The means use the same exact per-trip rates as ``city_fare_summary``. The
    previous value is that of the previous calendar month, NULL when the city
    had no such month; the change is in percent of it. Trips are aggregated to
    one row per city and month before the window, so a window partition holds
    one row per month.
    """
    kept = dist() > 0
    per_km = F.when(kept, fare_per_km()).cast("decimal(28,6)")
    m = known_city(trips, cities).filter(kept).groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(per_km).alias("_sum"), F.count(per_km).alias("_n")
    )
    m = m.select("city_id", "month", "trips", exact_mean(F.col("_sum"), F.col("_n")).cast("decimal(20,2)").alias("avg_fare_per_km"))
    w = Window.partitionBy("city_id").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    with_prev = m.withColumn("prev_avg_fare_per_km", F.when(adjacent, F.lag("avg_fare_per_km").over(w)))
    return with_prev.select(
        "city_id",
        "month",
        F.col("trips").cast("bigint").alias("trips"),
        "avg_fare_per_km",
        "prev_avg_fare_per_km",
        pct_diff_dec(F.col("avg_fare_per_km"), F.col("prev_avg_fare_per_km")).cast("decimal(20,2)").alias("fare_per_km_change_pct"),
    )


def _fare_summary_columns(share) -> list:
    return [
        "city_name",
        "total_trips",
        exact_mean(F.col("per_km_sum"), F.col("per_km_n")).cast("decimal(20,2)").alias("avg_fare_per_km"),
        exact_mean(F.col("fare_sum"), F.col("fare_n")).cast("decimal(20,2)").alias("avg_fare_per_trip"),
        share.cast("decimal(10,2)").alias("trip_percentage_contribution"),
    ]


def city_fare_summary(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city, over trips with positive distance: count, mean fare per km, mean fare, share.

    ``trips`` are current trip versions. The share is of the positive-distance
    trips of all known cities; cities sharing a name stay apart.
    """
    metrics = with_city(_city_fare_metrics(trips).filter(F.col("total_trips") > 0), cities)
    total = F.sum("total_trips").over(Window.partitionBy())
    return metrics.select(*_fare_summary_columns(pct(F.col("total_trips"), total))).orderBy(
        F.col("total_trips").desc()
    )


def city_fare_summary_all_trips(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """As ``city_fare_summary``, but each share is of every trip, whatever its distance or city."""
    metrics = _city_fare_metrics(trips).withColumn("_all", F.sum("all_trips").over(Window.partitionBy()))
    known = with_city(metrics.filter(F.col("total_trips") > 0), cities)
    return known.select(*_fare_summary_columns(pct(F.col("total_trips"), F.col("_all")))).orderBy(
        F.col("total_trips").desc()
    )


def _fare_vs_distance_metrics(trips: DataFrame, cities: DataFrame) -> DataFrame:
    per_city = trips.groupBy("city_id").agg(
        F.sum(fare()).alias("fare_sum"),
        F.count(F.lit(1)).alias("trips"),
        F.sum(dist()).alias("dist_sum"),
        F.count(dist()).alias("dist_n"),
    )
    return with_city(per_city, cities).select(
        "city_id",
        "city_name",
        exact_mean(F.col("fare_sum"), F.col("trips")).cast("decimal(20,2)").alias("avg_fare"),
        exact_mean(F.col("dist_sum"), F.col("dist_n")).cast("decimal(20,2)").alias("avg_distance"),
    )


def city_fare_vs_distance(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: fare total over trip count (a NULL fare counts in the divisor) beside mean distance."""
    m = _fare_vs_distance_metrics(trips, cities)
    return m.select(
        F.col("city_name").alias("City_Name"),
        F.col("avg_fare").alias("Average_fare_per_trip"),
        F.col("avg_distance").alias("Average_Distance"),
    ).orderBy(F.col("Average_fare_per_trip").desc())


def fare_extreme_cities(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """The cities with the highest and the lowest fare per trip, ties kept; one city at both ends is Highest.

    A city without any fare is left out.
    """
    m = _fare_vs_distance_metrics(trips, cities).filter(F.col("avg_fare").isNotNull())
    labelled = top_bottom_k(m, "avg_fare", 1, "extreme", "Highest", "Lowest")
    return labelled.select(
        "city_name",
        F.col("avg_fare").alias("avg_fare_per_trip"),
        F.col("avg_distance").alias("avg_distance_km"),
        "extreme",
    )


def daily_city_facts(trips: DataFrame) -> DataFrame:
    """Mergeable sums and counts per delivered city_id and date.

    Means over any coarser grain (month, day type, year) are ratios of these
    sums, so reports can aggregate the trips once and join the calendar to a
    table of cities times days.
    """
    pos = dist() > 0
    p_ok = p_rating().between(1, 10)
    d_ok = d_rating().between(1, 10)
    return trips.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(fare()).alias("fare_sum"),
        F.count(fare()).alias("fare_n"),
        F.sum(F.when(pos, dist())).alias("dist_sum"),
        F.count_if(pos).alias("dist_n"),
        F.sum(F.when(p_ok, p_rating())).alias("p_rating_sum"),
        F.count_if(p_ok).alias("p_rating_n"),
        F.sum(F.when(d_ok, d_rating())).alias("d_rating_sum"),
        F.count_if(d_ok).alias("d_rating_n"),
    )


def _resum(cols: Sequence[str]) -> list:
    return [F.sum(c).alias(c) for c in cols]


def highest_revenue_month(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's month name with the highest fare revenue, and its share of the city's revenue.

    Months are grouped by name, so the same month of two years merges; trips
    outside the calendar or with unknown city codes drop; ties are kept.
    """
    daily = trips.groupBy("city_id", "date").agg(F.sum(fare()).alias("revenue"))
    dated = daily.join(broadcast_if_small(dates.select("date", "month_name")), "date")
    monthly = with_city(dated, cities).groupBy("city_id", "city_name", "month_name").agg(
        F.sum("revenue").alias("revenue")
    )
    by_city = Window.partitionBy("city_id")
    ranked = monthly.withColumn("_city_revenue", F.sum("revenue").over(by_city)).withColumn(
        "_rank", F.rank().over(by_city.orderBy(F.col("revenue").desc()))
    )
    return (
        ranked.filter(F.col("_rank") == 1)
        .select(
            "city_id",
            "city_name",
            "month_name",
            F.col("revenue").cast("decimal(22,2)").alias("highest_month_revenue"),
            pct_dec(F.col("revenue"), F.col("_city_revenue")).cast("decimal(10,2)").alias("percentage_contribution"),
        )
        .orderBy("city_id")
    )


def day_type_fare_comparison(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and day type: trips, mean fare, mean positive distance and mean valid passenger rating."""
    daily = daily_city_facts(trips)
    dated = daily.join(broadcast_if_small(dates.select("date", "day_type")), "date")
    cols = ["trips", "fare_sum", "fare_n", "dist_sum", "dist_n", "p_rating_sum", "p_rating_n"]
    g = known_city(dated, cities).groupBy("city_id", "day_type").agg(*_resum(cols))
    return g.select(
        "city_id",
        "day_type",
        "trips",
        exact_mean(F.col("fare_sum"), F.col("fare_n")).cast("decimal(20,2)").alias("avg_fare"),
        exact_mean(F.col("dist_sum"), F.col("dist_n")).cast("decimal(20,2)").alias("avg_distance_km"),
        exact_int_mean(F.col("p_rating_sum"), F.col("p_rating_n")).cast("decimal(14,2)").alias("avg_passenger_rating"),
    )


DEFAULT_BAND_EDGES = (0, 5, 10, 20, 50)


def _edge_text(e) -> str:
    return str(int(e)) if float(e).is_integer() else str(e)


def distance_band(dist, edges: Sequence[float] = DEFAULT_BAND_EDGES):
    """Band label of a distance: ``lo-hi`` bands between edges, ``<last>+`` above, ``invalid`` at or below the first edge or NULL."""
    edges = list(edges)
    expr = F.when(dist.isNull() | (dist <= F.lit(edges[0])), F.lit("invalid"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(dist < F.lit(hi), F.lit(f"{_edge_text(lo)}-{_edge_text(hi)}"))
    return expr.otherwise(F.lit(f"{_edge_text(edges[-1])}+"))


def distance_band_summary(trips: DataFrame, cities: DataFrame, edges: Sequence[float] = DEFAULT_BAND_EDGES) -> DataFrame:
    """Trips, mean fare and mean valid passenger rating per city and distance band."""
    p_ok = p_rating().between(1, 10)
    banded = known_city(trips, cities).withColumn("band", distance_band(dist(), edges))
    g = banded.groupBy("city_id", "band").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(fare()).alias("fare_sum"),
        F.count(fare()).alias("fare_n"),
        F.sum(F.when(p_ok, p_rating())).alias("r_sum"),
        F.count_if(p_ok).alias("r_n"),
    )
    return g.select(
        "city_id",
        "band",
        "trips",
        exact_mean(F.col("fare_sum"), F.col("fare_n")).cast("decimal(20,2)").alias("avg_fare"),
        exact_int_mean(F.col("r_sum"), F.col("r_n")).cast("decimal(14,2)").alias("avg_passenger_rating"),
    )


def fare_rate_fit(trips: DataFrame, cities: DataFrame, max_fare: float = 25000) -> DataFrame:
    """Least-squares fit per city of ``fare = base_fare + fare_per_km * distance``.

    Uses Spark's regression aggregates, which merge partial moments across
    partitions, so a city of any size is one partial aggregate per partition.
    """
    x = dist().cast("double")
    y = fare().cast("double")
    kept = known_city(trips, cities).filter((dist() > 0) & (fare() > 0) & (fare() < F.lit(max_fare)))
    g = kept.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("base_fare"),
        F.regr_slope(y, x).alias("fare_per_km"),
        F.regr_r2(y, x).alias("r2"),
        F.min(dist()).alias("_lo"),
        F.max(dist()).alias("_hi"),
    )
    return g.filter(F.col("_lo") < F.col("_hi")).select("city_id", "n", "base_fare", "fare_per_km", "r2")


# --- Reference statements (DuckDB) -------------------------------------------------------------

_PER_KM_UNITS = q.rounded_units(q.cents("fare_amount"), q.cents("distance_travelled_km"), 1000000)

CITY_FARE_SUMMARY_SQL = f"""
WITH {q.CURRENT_TRIPS},
kept AS (
  SELECT city_id, fare_amount, CASE WHEN fare_amount IS NOT NULL THEN {_PER_KM_UNITS} END AS per_km_u
  FROM current_trips WHERE distance_travelled_km > 0),
g AS (
  SELECT k.city_id, c.city_name, count(*) AS total_trips,
         sum(per_km_u) AS pk_sum, count(per_km_u) AS pk_n,
         sum({q.cents('fare_amount')}) AS fare_c, count(fare_amount) AS fare_n
  FROM kept k JOIN dim_city c ON k.city_id = c.city_id GROUP BY k.city_id, c.city_name)
SELECT city_name, CAST(total_trips AS BIGINT) AS total_trips,
       {q.dec2('pk_sum', '(1000000 * pk_n)', 'DECIMAL(20,2)')} AS avg_fare_per_km,
       {q.dec2('fare_c', '(100 * fare_n)', 'DECIMAL(20,2)')} AS avg_fare_per_trip,
       {q.pct2('total_trips', '(sum(total_trips) OVER ())')} AS trip_percentage_contribution
FROM g ORDER BY total_trips DESC
"""

CITY_FARE_SUMMARY_ALL_TRIPS_SQL = f"""
WITH {q.CURRENT_TRIPS},
kept AS (
  SELECT city_id, fare_amount, CASE WHEN fare_amount IS NOT NULL THEN {_PER_KM_UNITS} END AS per_km_u
  FROM current_trips WHERE distance_travelled_km > 0),
g AS (
  SELECT k.city_id, c.city_name, count(*) AS total_trips,
         sum(per_km_u) AS pk_sum, count(per_km_u) AS pk_n,
         sum({q.cents('fare_amount')}) AS fare_c, count(fare_amount) AS fare_n
  FROM kept k JOIN dim_city c ON k.city_id = c.city_id GROUP BY k.city_id, c.city_name)
SELECT city_name, CAST(total_trips AS BIGINT) AS total_trips,
       {q.dec2('pk_sum', '(1000000 * pk_n)', 'DECIMAL(20,2)')} AS avg_fare_per_km,
       {q.dec2('fare_c', '(100 * fare_n)', 'DECIMAL(20,2)')} AS avg_fare_per_trip,
       {q.pct2('total_trips', '(SELECT count(DISTINCT trip_id) FROM fact_trips)')} AS trip_percentage_contribution
FROM g ORDER BY total_trips DESC
"""

_FARE_VS_DISTANCE = f"""
WITH {q.CURRENT_TRIPS},
m AS (
  SELECT t.city_id, c.city_name,
         {q.dec2(f"sum({q.cents('fare_amount')})", '(100 * count(*))', 'DECIMAL(20,2)')} AS avg_fare,
         {q.mean_dec2('distance_travelled_km')} AS avg_distance
  FROM current_trips t JOIN dim_city c ON t.city_id = c.city_id GROUP BY t.city_id, c.city_name)
"""

CITY_FARE_VS_DISTANCE_SQL = (
    _FARE_VS_DISTANCE
    + """SELECT city_name AS City_Name, avg_fare AS Average_fare_per_trip, avg_distance AS Average_Distance
FROM m ORDER BY Average_fare_per_trip DESC
"""
)

FARE_EXTREME_CITIES_SQL = (
    _FARE_VS_DISTANCE
    + """, r AS (SELECT *, rank() OVER (ORDER BY avg_fare DESC) AS hi, rank() OVER (ORDER BY avg_fare ASC) AS lo
  FROM m WHERE avg_fare IS NOT NULL)
SELECT city_name, avg_fare AS avg_fare_per_trip, avg_distance AS avg_distance_km,
       CASE WHEN hi = 1 THEN 'Highest' ELSE 'Lowest' END AS extreme
FROM r WHERE hi = 1 OR lo = 1
"""
)

HIGHEST_REVENUE_MONTH_SQL = f"""
WITH {q.CURRENT_TRIPS},
m AS (
  SELECT t.city_id, c.city_name, d.month_name, sum(t.fare_amount) AS revenue
  FROM current_trips t JOIN dim_date d ON t.date = d.date JOIN dim_city c ON t.city_id = c.city_id
  GROUP BY t.city_id, c.city_name, d.month_name),
r AS (SELECT *, sum(revenue) OVER (PARTITION BY city_id) AS city_revenue,
             rank() OVER (PARTITION BY city_id ORDER BY revenue DESC) AS rk FROM m)
SELECT city_id, city_name, month_name, CAST(revenue AS DECIMAL(22,2)) AS highest_month_revenue,
       {q.dec2(q.cents('revenue') + ' * 100', q.cents('city_revenue'))} AS percentage_contribution
FROM r WHERE rk = 1 ORDER BY city_id
"""

DAY_TYPE_FARE_COMPARISON_SQL = f"""
WITH {q.CURRENT_TRIPS}
SELECT t.city_id, d.day_type, CAST(count(*) AS BIGINT) AS trips,
       {q.mean_dec2('t.fare_amount')} AS avg_fare,
       {q.mean_dec2('CASE WHEN t.distance_travelled_km > 0 THEN t.distance_travelled_km END')} AS avg_distance_km,
       {q.mean_int2('CASE WHEN t.passenger_rating BETWEEN 1 AND 10 THEN t.passenger_rating END')} AS avg_passenger_rating
FROM current_trips t JOIN dim_date d ON t.date = d.date JOIN dim_city c ON t.city_id = c.city_id
GROUP BY t.city_id, d.day_type
"""

DISTANCE_BAND_SUMMARY_SQL = f"""
WITH {q.CURRENT_TRIPS},
b AS (
  SELECT t.*, CASE WHEN distance_travelled_km IS NULL OR distance_travelled_km <= 0 THEN 'invalid'
                   WHEN distance_travelled_km < 5 THEN '0-5' WHEN distance_travelled_km < 10 THEN '5-10'
                   WHEN distance_travelled_km < 20 THEN '10-20' WHEN distance_travelled_km < 50 THEN '20-50'
                   ELSE '50+' END AS band
  FROM current_trips t WHERE t.city_id IN (SELECT city_id FROM dim_city))
SELECT city_id, band, CAST(count(*) AS BIGINT) AS trips, {q.mean_dec2('fare_amount')} AS avg_fare,
       {q.mean_int2('CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN passenger_rating END')} AS avg_passenger_rating
FROM b GROUP BY city_id, band
"""

FARE_RATE_FIT_SQL = f"""
WITH {q.CURRENT_TRIPS},
k AS (SELECT * FROM current_trips WHERE city_id IN (SELECT city_id FROM dim_city)
      AND distance_travelled_km > 0 AND fare_amount > 0 AND fare_amount < 25000)
SELECT city_id, CAST(count(*) AS BIGINT) AS n,
       regr_intercept(CAST(fare_amount AS DOUBLE), CAST(distance_travelled_km AS DOUBLE)) AS base_fare,
       regr_slope(CAST(fare_amount AS DOUBLE), CAST(distance_travelled_km AS DOUBLE)) AS fare_per_km,
       regr_r2(CAST(fare_amount AS DOUBLE), CAST(distance_travelled_km AS DOUBLE)) AS r2
FROM k GROUP BY city_id HAVING min(distance_travelled_km) < max(distance_travelled_km)
"""

CITY_FARE_PER_KM_TREND_SQL = f"""
WITH {q.CURRENT_TRIPS},
kept AS (
  SELECT city_id, {q.month_start('date')} AS month, CASE WHEN fare_amount IS NOT NULL THEN {_PER_KM_UNITS} END AS per_km_u
  FROM current_trips WHERE distance_travelled_km > 0 AND city_id IN (SELECT city_id FROM dim_city)),
m AS (
  SELECT city_id, month, CAST(count(*) AS BIGINT) AS trips,
         {q.dec2('sum(per_km_u)', '(1000000 * count(per_km_u))', 'DECIMAL(20,2)')} AS avg_fare_per_km
  FROM kept GROUP BY city_id, month)
SELECT m.city_id, m.month, m.trips, m.avg_fare_per_km, p.avg_fare_per_km AS prev_avg_fare_per_km,
       {q.dec2(f"(100 * ({q.cents('m.avg_fare_per_km')} - {q.cents('p.avg_fare_per_km')}))", q.cents('p.avg_fare_per_km'), 'DECIMAL(20,2)')} AS fare_per_km_change_pct
FROM m LEFT JOIN m p ON p.city_id = m.city_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""
