"""Demand reports: trip counts per city, month, day type and day.

Trips are first counted per city and day (or city and month): partial
aggregation turns each input split into at most one row per city-day before
the shuffle, so a city holding a third of all trips is no hotter than any
other. Calendar grids and rolling windows then run on those small tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_name, month_start
from fareline.functions.exact import coalesce_zero, pct_diff, pct_diff_dec, ratio2
from fareline.operators.joins import broadcast_if_small, known_city, with_city
from fareline.operators.ranking import group_extremes, top_bottom_k
from fareline.plans import sql_exact as q


def trips_per_city(trips: DataFrame) -> DataFrame:
    """Trip count per delivered city_id."""
    return trips.groupBy("city_id").agg(F.count(F.lit(1)).alias("trips"))


def top_bottom_cities_by_trips(trips: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Top and bottom k city names by trip count; names shared by two cities merge."""
    by_name = with_city(trips_per_city(trips), cities).groupBy("city_name").agg(F.sum("trips").alias("total_trips"))
    labelled = top_bottom_k(by_name, "total_trips", k, "rank_performance", f"Top {k}", f"Bottom {k}")
    return labelled.select("city_name", "total_trips", "rank_performance").orderBy(F.col("total_trips").desc())


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trip count per delivered city_id and month (first day)."""
    return trips.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("trips"))


def peak_low_demand_months(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city name's busiest (``Peak``) and quietest (``Low``) year-month; a month that is both appears twice."""
    by_name = (
        with_city(monthly_trips(trips), cities)
        .groupBy("city_name", "month")
        .agg(F.sum("trips").alias("Total_Trips"))
    )
    tagged = group_extremes(by_name, ["city_name"], "Total_Trips", "Demand_Type", "Peak", "Low")
    return tagged.select(
        F.col("city_name").alias("City_Name"),
        month_name(F.col("month")).alias("month_name"),
        "Total_Trips",
        "Demand_Type",
    ).orderBy("City_Name", F.col("Demand_Type").desc(), F.col("Total_Trips").desc())


def _day_type_trips(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    daily = trips.groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("trips"))
    dated = daily.join(broadcast_if_small(dates.select("date", "day_type")), "date")
    return with_city(dated, cities).groupBy("city_name").agg(
        F.sum(F.when(F.col("day_type") == "Weekday", F.col("trips")).otherwise(0)).alias("total_weekday_trips"),
        F.sum(F.when(F.col("day_type") == "Weekend", F.col("trips")).otherwise(0)).alias("total_weekend_trips"),
    )


def weekday_weekend_demand(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Weekday and weekend trip counts per city name, over trips dated in the calendar."""
    return _day_type_trips(trips, dates, cities).orderBy("city_name")


def day_type_preference(trips: DataFrame, dates: DataFrame, cities: DataFrame, threshold: float = 1.2) -> DataFrame:
    """Trips per weekend day against trips per weekday, labelled ``Weekend``, ``Weekday`` or ``Balanced``."""
    weekday_days = dates.select(F.count_if(F.col("day_type") == "Weekday")).scalar()
    weekend_days = dates.select(F.count_if(F.col("day_type") == "Weekend")).scalar()
    wd, we = F.col("total_weekday_trips"), F.col("total_weekend_trips")
    rates = _day_type_trips(trips, dates, cities).select(
        "city_name",
        ratio2(wd.cast("decimal(21,0)"), weekday_days.cast("decimal(18,0)")).alias("trips_per_weekday"),
        ratio2(we.cast("decimal(21,0)"), weekend_days.cast("decimal(18,0)")).alias("trips_per_weekend_day"),
        ratio2((we * weekday_days).cast("decimal(21,0)"), (weekend_days * wd).cast("decimal(21,0)")).alias(
            "weekend_ratio"
        ),
        we.alias("_we"),
    )
    t = Decimal(str(threshold))
    ratio = F.col("weekend_ratio")
    preference = (
        F.when(ratio.isNull(), F.when(F.col("_we") > 0, F.lit("Weekend")).otherwise(F.lit("Balanced")))
        .when(ratio >= F.lit(t), F.lit("Weekend"))
        .when(ratio * F.lit(t) <= 1, F.lit("Weekday"))
        .otherwise(F.lit("Balanced"))
    )
    return rates.select(
        "city_name",
        F.col("trips_per_weekday").cast("decimal(20,2)"),
        F.col("trips_per_weekend_day").cast("decimal(20,2)"),
        ratio.cast("decimal(20,2)").alias("weekend_ratio"),
        preference.alias("preference"),
    )


def daily_city_grid(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips and revenue per known city with trips and per calendar day, 0 on days without trips.

    Each city with trips is expanded over the days from the calendar's first to
    its last, of which those in the calendar are kept; the daily counts are
    joined onto them.
    """
    current = known_city(trips, cities)
    daily = current.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("fare_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    first, last = (dates.select(end("date")).scalar() for end in (F.min, F.max))
    days = daily.select("city_id").distinct().select("city_id", F.explode(F.sequence(first, last)).alias("date"))
    grid = days.join(dates.select("date"), "date", "left_semi")
    return grid.join(daily, ["city_id", "date"], "left").select(
        "city_id",
        "date",
        coalesce_zero(F.col("trips")).cast("bigint").alias("trips"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )


def daily_trips_rolling(trips: DataFrame, dates: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily trips and revenue per city with sums over that day and the six calendar days before it."""
    grid = daily_city_grid(trips, dates, cities)
    w = Window.partitionBy("city_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return grid.select(
        "city_id",
        "date",
        "trips",
        "revenue",
        F.sum("trips").over(w).cast("bigint").alias("trips_7d"),
        F.sum("revenue").over(w).cast("decimal(22,2)").alias("revenue_7d"),
    )


def daily_volume_anomalies(trips: DataFrame, dates: DataFrame, cities: DataFrame, z_max: float = 3.0) -> DataFrame:
    """City-days whose trip count lies more than ``z_max`` standard deviations from the previous 28 days' mean.

    Only days whose 28 preceding calendar days are all in the calendar are scored.
    """
    grid = daily_city_grid(trips, dates, cities)
    w = Window.partitionBy("city_id").orderBy(F.unix_date("date")).rangeBetween(-28, -1)
    x = F.col("trips").cast("double")
    scored = grid.select(
        "city_id",
        "date",
        "trips",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(x).over(w).alias("mean_28d"),
        F.stddev_pop(x).over(w).alias("std_28d"),
    ).filter(F.col("_n") == 28)
    z = F.when(F.col("std_28d") != 0, (F.col("trips") - F.col("mean_28d")) / F.col("std_28d"))
    return (
        scored.withColumn("z", z)
        .filter(F.abs(F.col("z")) > F.lit(z_max))
        .select("city_id", "date", "trips", "mean_28d", "std_28d", "z")
    )


def monthly_trips_revenue(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips and revenue (non-NULL fares) per known city_id and month."""
    return (
        known_city(trips, cities)
        .groupBy("city_id", month_start(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("decimal(22,2)").alias("revenue"))
    )


def month_over_month_growth(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly trips and revenue per city beside the previous calendar month, with percentage changes."""
    m = monthly_trips_revenue(trips, cities)
    w = Window.partitionBy("city_id").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    with_prev = m.select(
        "*",
        F.when(adjacent, F.lag("trips").over(w)).alias("prev_trips"),
        F.when(adjacent, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    return with_prev.select(
        "city_id",
        "month",
        "trips",
        "revenue",
        "prev_trips",
        F.col("prev_revenue").cast("decimal(22,2)"),
        pct_diff(F.col("trips"), F.col("prev_trips")).cast("decimal(20,2)").alias("trips_change_pct"),
        pct_diff_dec(F.col("revenue"), F.col("prev_revenue")).cast("decimal(20,2)").alias("revenue_change_pct"),
    )


def monthly_demand_forecast(trips: DataFrame, dates: DataFrame, cities: DataFrame, lookback: int = 3) -> DataFrame:
    """Forecast each city's trips in the calendar's last month from the months before it.

    The model scales each city's mean trips per calendar day over the last
    ``lookback`` months before the held-out month by the held-out month's day
    count. A city without trips in those months is forecast from its older ones,
    and one without any from the mean of all cities' months. Nothing from the held-out month is used except its length.
    """
    calendar_months = dates.groupBy(F.col("start_of_month").alias("month")).agg(F.count(F.lit(1)).alias("days"))
    held_out = dates.select(F.max("start_of_month")).scalar()
    dated = known_city(trips, cities).join(broadcast_if_small(dates.select("date", "start_of_month")), "date")
    monthly = dated.groupBy("city_id", F.col("start_of_month").alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    monthly = monthly.join(broadcast_if_small(calendar_months), "month")
    actual = monthly.filter(F.col("month") == held_out).select("city_id", "month", F.col("trips").alias("actual_trips"), "days")
    history = monthly.filter(F.col("month") < held_out)
    recent = F.col("month") >= F.add_months(held_out, -lookback)
    rate = history.groupBy("city_id").agg(
        F.coalesce(
            F.try_divide(F.sum(F.when(recent, F.col("trips"))), F.sum(F.when(recent, F.col("days")))),
            F.sum("trips") / F.sum("days"),
        ).alias("_per_day")
    )
    overall = history.select(F.try_divide(F.sum("trips"), F.sum("days"))).scalar()
    scored = actual.join(rate, "city_id", "left").withColumn(
        "predicted_trips", F.coalesce(F.col("_per_day"), overall) * F.col("days")
    )
    return scored.select(
        "city_id",
        "month",
        F.col("actual_trips").cast("bigint"),
        F.col("predicted_trips").cast("double"),
        (F.abs(F.col("predicted_trips") - F.col("actual_trips")) * 100 / F.col("actual_trips")).alias("abs_pct_error"),
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

_KNOWN = f"WITH {q.CURRENT_TRIPS}, known AS (SELECT t.*, c.city_name FROM current_trips t JOIN dim_city c ON t.city_id = c.city_id)"

TOP_BOTTOM_CITIES_BY_TRIPS_SQL = f"""{_KNOWN},
g AS (SELECT city_name, CAST(count(*) AS BIGINT) AS total_trips FROM known GROUP BY city_name),
r AS (SELECT *, rank() OVER (ORDER BY total_trips DESC) AS hi, rank() OVER (ORDER BY total_trips ASC) AS lo FROM g)
SELECT city_name, total_trips, CASE WHEN hi <= 3 THEN 'Top 3' ELSE 'Bottom 3' END AS rank_performance
FROM r WHERE hi <= 3 OR lo <= 3 ORDER BY total_trips DESC
"""

PEAK_LOW_DEMAND_MONTHS_SQL = f"""{_KNOWN},
g AS (SELECT city_name, {q.month_start('date')} AS month, CAST(count(*) AS BIGINT) AS total_trips FROM known GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city_name ORDER BY total_trips DESC) AS hi,
                rank() OVER (PARTITION BY city_name ORDER BY total_trips ASC) AS lo FROM g)
SELECT city_name AS City_Name, {q.month_name('month')} AS month_name, total_trips AS Total_Trips, 'Peak' AS Demand_Type FROM r WHERE hi = 1
UNION ALL
SELECT city_name, {q.month_name('month')}, total_trips, 'Low' FROM r WHERE lo = 1
ORDER BY City_Name, Demand_Type DESC, Total_Trips DESC
"""

WEEKDAY_WEEKEND_DEMAND_SQL = f"""{_KNOWN}
SELECT k.city_name,
       CAST(count(*) FILTER (WHERE d.day_type = 'Weekday') AS BIGINT) AS total_weekday_trips,
       CAST(count(*) FILTER (WHERE d.day_type = 'Weekend') AS BIGINT) AS total_weekend_trips
FROM known k JOIN dim_date d ON k.date = d.date GROUP BY k.city_name ORDER BY k.city_name
"""

DAY_TYPE_PREFERENCE_SQL = f"""{_KNOWN},
g AS (SELECT k.city_name, count(*) FILTER (WHERE d.day_type = 'Weekday') AS wd,
             count(*) FILTER (WHERE d.day_type = 'Weekend') AS we
      FROM known k JOIN dim_date d ON k.date = d.date GROUP BY k.city_name),
days AS (SELECT count(*) FILTER (WHERE day_type = 'Weekday') AS wdd, count(*) FILTER (WHERE day_type = 'Weekend') AS wed FROM dim_date),
r AS (SELECT g.city_name, {q.dec2('wd', 'wdd', 'DECIMAL(20,2)')} AS trips_per_weekday,
             {q.dec2('we', 'wed', 'DECIMAL(20,2)')} AS trips_per_weekend_day,
             {q.dec2('(we * wdd)', '(wed * wd)', 'DECIMAL(20,2)')} AS weekend_ratio, we
      FROM g, days)
SELECT city_name, trips_per_weekday, trips_per_weekend_day, weekend_ratio,
       CASE WHEN weekend_ratio IS NULL THEN CASE WHEN we > 0 THEN 'Weekend' ELSE 'Balanced' END
            WHEN weekend_ratio >= 1.2 THEN 'Weekend' WHEN weekend_ratio * 1.2 <= 1 THEN 'Weekday'
            ELSE 'Balanced' END AS preference
FROM r
"""

_GRID = f"""{_KNOWN},
daily AS (SELECT city_id, date, count(*) AS trips, coalesce(sum(fare_amount), 0) AS revenue FROM known GROUP BY 1, 2),
grid AS (SELECT a.city_id, d.date FROM (SELECT DISTINCT city_id FROM known) a CROSS JOIN dim_date d),
g AS (SELECT grid.city_id, grid.date, CAST(coalesce(daily.trips, 0) AS BIGINT) AS trips,
             CAST(coalesce(daily.revenue, 0) AS DECIMAL(22,2)) AS revenue
      FROM grid LEFT JOIN daily ON grid.city_id = daily.city_id AND grid.date = daily.date)
"""

DAILY_TRIPS_ROLLING_SQL = (
    _GRID
    + """SELECT city_id, date, trips, revenue,
       CAST(sum(trips) OVER w AS BIGINT) AS trips_7d, CAST(sum(revenue) OVER w AS DECIMAL(22,2)) AS revenue_7d
FROM g WINDOW w AS (PARTITION BY city_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
)

DAILY_VOLUME_ANOMALIES_SQL = (
    _GRID
    + """, s AS (SELECT city_id, date, trips, count(*) OVER w AS n, avg(trips) OVER w AS mean_28d,
                 stddev_pop(trips) OVER w AS std_28d FROM g
          WINDOW w AS (PARTITION BY city_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
z AS (SELECT city_id, date, trips, mean_28d, std_28d,
             CASE WHEN std_28d <> 0 THEN (trips - mean_28d) / std_28d END AS z FROM s WHERE n = 28)
SELECT * FROM z WHERE abs(z) > 3
"""
)

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_KNOWN},
m AS (SELECT city_id, {q.month_start('date')} AS month, CAST(count(*) AS BIGINT) AS trips,
             CAST(sum(fare_amount) AS DECIMAL(22,2)) AS revenue FROM known GROUP BY 1, 2)
SELECT m.city_id, m.month, m.trips, m.revenue, p.trips AS prev_trips, p.revenue AS prev_revenue,
       {q.pct_diff2('m.trips', 'p.trips', 'DECIMAL(20,2)')} AS trips_change_pct,
       {q.dec2(f"(100 * ({q.cents('m.revenue')} - {q.cents('p.revenue')}))", q.cents('p.revenue'), 'DECIMAL(20,2)')} AS revenue_change_pct
FROM m LEFT JOIN m p ON p.city_id = m.city_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""
