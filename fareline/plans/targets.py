"""Target reports: trips, new passengers and ratings against monthly and city targets.

Targets are small tables (one row per city and month), so every report here
aggregates trips to city-month first and joins aggregates to targets; the join
inputs are bounded by cities times months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_name, month_start, quarter_start, year_month
from fareline.functions.exact import coalesce_zero, exact_int_mean, pct, pct_diff, pct_diff_dec
from fareline.functions.labels import above_below, city_focus, target_status
from fareline.operators.joins import join_left_fill, known_city, with_city
from fareline.plans import sql_exact as q
from fareline.plans.riders import PASSENGER_SUMMARY_BUILD_SQL


def monthly_actuals(trips: DataFrame) -> DataFrame:
    """Trips, and the sum and count of non-NULL passenger ratings, per delivered city_id and month."""
    r = F.col("passenger_rating")
    return trips.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("actual_trips"),
        F.sum(r).alias("rating_sum"),
        F.count(r).alias("rating_n"),
    )


def _trip_target_rows(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    targets = with_city(trip_targets, cities)
    actuals = monthly_actuals(trips).select("city_id", "month", "actual_trips")
    joined = join_left_fill(targets, actuals, ["city_id", "month"], {"actual_trips": 0})
    return joined.select(
        "city_id",
        "city_name",
        "month",
        "total_target_trips",
        F.col("actual_trips").alias("total_actual_trips"),
        above_below(F.col("actual_trips"), F.col("total_target_trips")).alias("performance_status"),
        pct_diff(F.col("actual_trips"), F.col("total_target_trips")).cast("decimal(10,2)").alias("percentage_difference"),
    )


_PERFORMANCE = ["total_target_trips", "total_actual_trips", "performance_status", "percentage_difference"]


def monthly_trip_target_performance(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """For each monthly trip target of a known city: actual trips, above/below status and percentage gap."""
    rows = _trip_target_rows(trips, trip_targets, cities)
    return rows.orderBy("city_name", "month").select(
        "city_name", month_name(F.col("month")).alias("month_name"), *_PERFORMANCE
    )


def monthly_trip_target_performance_by_year_month(
    trips: DataFrame, trip_targets: DataFrame, cities: DataFrame
) -> DataFrame:
    """``monthly_trip_target_performance`` with city ids and ``YYYY-MM`` months."""
    rows = _trip_target_rows(trips, trip_targets, cities).select(
        "city_id", "city_name", year_month(F.col("month")).alias("year_month"), *_PERFORMANCE
    )
    return rows.orderBy("city_name", "city_id", "year_month")


def quarterly_target_performance(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and calendar quarter: trips in the target months against the sum of those months' targets."""
    targets = known_city(trip_targets, cities)
    actuals = monthly_actuals(trips).select("city_id", "month", "actual_trips")
    monthly = join_left_fill(targets, actuals, ["city_id", "month"], {"actual_trips": 0})
    g = monthly.groupBy("city_id", quarter_start(F.col("month")).alias("quarter")).agg(
        F.count(F.lit(1)).cast("int").alias("target_months"),
        F.sum("total_target_trips").alias("target_trips"),
        F.sum("actual_trips").alias("actual_trips"),
    )
    return g.select(
        "city_id",
        "quarter",
        "target_months",
        "target_trips",
        "actual_trips",
        above_below(F.col("actual_trips"), F.col("target_trips")).alias("status"),
        pct_diff(F.col("actual_trips"), F.col("target_trips")).cast("decimal(10,2)").alias("pct_diff"),
    )


def _achievement_rows(summary: DataFrame, cities: DataFrame, trip_targets: DataFrame, new_targets: DataFrame, rating_targets: DataFrame) -> DataFrame:
    return (
        with_city(summary, cities)
        .join(trip_targets, ["city_id", "month"])
        .join(new_targets, ["city_id", "month"])
        .join(rating_targets, "city_id")
    )


def _achievement_columns(trips_actual, rating, focus, default) -> list:
    target_rating = F.col("target_avg_passenger_rating")
    return [
        "city_name",
        city_focus(F.col("city_name"), focus, default).alias("city_focus"),
        "month",
        target_status(trips_actual, F.col("total_target_trips")).alias("total_trips_status"),
        target_status(F.col("new_passengers"), F.col("target_new_passengers")).alias("new_passengers_status"),
        target_status(rating, target_rating).alias("avg_rating_status"),
        pct_diff(trips_actual, F.col("total_target_trips")).cast("decimal(10,2)").alias("total_trips_pct_diff"),
        pct_diff(F.col("new_passengers"), F.col("target_new_passengers")).cast("decimal(10,2)").alias("new_passengers_pct_diff"),
        pct_diff_dec(rating, target_rating).cast("decimal(10,2)").alias("avg_rating_pct_diff"),
    ]


def _ordered_achievement(rows: DataFrame) -> DataFrame:
    return rows.orderBy("city_focus", "city_name", "month").select(
        "city_name",
        "city_focus",
        month_name(F.col("month")).alias("month_name"),
        "total_trips_status",
        "new_passengers_status",
        "avg_rating_status",
        "total_trips_pct_diff",
        "new_passengers_pct_diff",
        "avg_rating_pct_diff",
    )


def monthly_target_achievement(
    summary: DataFrame,
    trips: DataFrame,
    cities: DataFrame,
    trip_targets: DataFrame,
    new_targets: DataFrame,
    rating_targets: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = "Mixed",
) -> DataFrame:
    """Per city-month, status and gap against three targets, as the original report computes them.

    Total passengers stand in for trips, and the rating is the city's mean
    over all months; ``monthly_target_achievement_corrected`` uses each month's
    own trips and rating.
    """
    per_city = trips.groupBy("city_id").agg(
        exact_int_mean(F.sum("passenger_rating"), F.count("passenger_rating")).alias("_rating")
    )
    rows = _achievement_rows(summary, cities, trip_targets, new_targets, rating_targets).join(per_city, "city_id")
    return _ordered_achievement(
        rows.select(*_achievement_columns(F.col("total_passengers"), F.col("_rating"), focus, default))
    )


def monthly_target_achievement_rows(
    summary: DataFrame,
    trips: DataFrame,
    cities: DataFrame,
    trip_targets: DataFrame,
    new_targets: DataFrame,
    rating_targets: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = "Mixed",
) -> DataFrame:
    """Unordered rows of ``monthly_target_achievement_corrected``, with the month as a date."""
    actual = monthly_actuals(trips)
    rows = _achievement_rows(summary, cities, trip_targets, new_targets, rating_targets).join(
        actual, ["city_id", "month"], "left"
    )
    trips_actual = coalesce_zero(F.col("actual_trips"))
    rating = exact_int_mean(F.col("rating_sum"), F.col("rating_n"))
    return rows.select(*_achievement_columns(trips_actual, rating, focus, default))


def monthly_target_achievement_corrected(
    summary: DataFrame,
    trips: DataFrame,
    cities: DataFrame,
    trip_targets: DataFrame,
    new_targets: DataFrame,
    rating_targets: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = "Mixed",
) -> DataFrame:
    """Per city-month, status and gap against three targets, using that month's trips and mean rating."""
    return _ordered_achievement(
        monthly_target_achievement_rows(summary, trips, cities, trip_targets, new_targets, rating_targets, focus, default)
    )


def target_achievement_by_focus(achievement: DataFrame) -> DataFrame:
    """Per focus group and metric: city-months exceeded, met and missed, and the share not missed."""
    metrics = F.explode(
        F.array(
            F.struct(F.lit("total_trips").alias("metric"), F.col("total_trips_status").alias("status")),
            F.struct(F.lit("new_passengers").alias("metric"), F.col("new_passengers_status").alias("status")),
            F.struct(F.lit("avg_rating").alias("metric"), F.col("avg_rating_status").alias("status")),
        )
    )
    long = achievement.select("city_focus", metrics.alias("m")).select("city_focus", "m.metric", "m.status")
    g = long.groupBy("city_focus", "metric").agg(
        F.count_if(F.col("status") == "Exceeded").alias("exceeded"),
        F.count_if(F.col("status") == "Met").alias("met"),
        F.count_if(F.col("status") == "Missed").alias("missed"),
    )
    return g.select(
        "city_focus",
        "metric",
        "exceeded",
        "met",
        "missed",
        pct(F.col("exceeded") + F.col("met"), F.col("exceeded") + F.col("met") + F.col("missed"))
        .cast("decimal(10,2)")
        .alias("achieved_pct"),
    )


def target_coverage_gaps(
    trips: DataFrame, trip_targets: DataFrame, new_targets: DataFrame, cities: DataFrame
) -> DataFrame:
    """City-months with trips but no target, or with a target but no trips."""
    actual = monthly_actuals(known_city(trips, cities)).select("city_id", "month", F.col("actual_trips").alias("trips"))
    t1 = trip_targets.select("city_id", "month", F.lit(True).alias("_t1"))
    t2 = new_targets.select("city_id", "month", F.lit(True).alias("_t2"))
    keys = ["city_id", "month"]
    full = actual.join(t1, keys, "full_outer").join(t2, keys, "full_outer")
    has_trips = F.col("trips").isNotNull()
    flags = full.select(
        "city_id",
        "month",
        coalesce_zero(F.col("trips")).cast("bigint").alias("trips"),
        (has_trips & F.col("_t1").isNull()).alias("no_trip_target"),
        (has_trips & F.col("_t2").isNull()).alias("no_new_passenger_target"),
        (~has_trips & (F.col("_t1").isNotNull() | F.col("_t2").isNotNull())).alias("target_without_trips"),
    )
    return flags.filter(F.col("no_trip_target") | F.col("no_new_passenger_target") | F.col("target_without_trips"))


def trip_target_periods(trip_targets: DataFrame) -> DataFrame:
    """Runs of consecutive months with the same trip target, per city."""
    w = Window.partitionBy("city_id").orderBy("month")
    starts = trip_targets.select(
        "city_id",
        "month",
        "total_target_trips",
        F.when(
            (F.lag("month").over(w) == F.add_months(F.col("month"), -1))
            & (F.lag("total_target_trips").over(w) == F.col("total_target_trips")),
            0,
        )
        .otherwise(1)
        .alias("_start"),
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("city_id", "_run", "total_target_trips").agg(
        F.min("month").alias("valid_from"),
        F.max("month").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).select("city_id", "valid_from", "valid_to", "months", "total_target_trips")


def new_passenger_target_performance_rebuilt(rebuilt: DataFrame, new_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """For each monthly new-passenger target of a known city: the new riders rebuilt from the log against it.

    ``rebuilt`` is the passenger summary computed from the current trips
    (``riders.passenger_summary_build``), so the comparison does not depend on
    the delivered summary. Copies of a target row collapse to one; a target
    month without riders counts 0. The status is ``Above Target`` only when
    the rebuilt count is strictly above the target, and the percentage gap is
    NULL for a zero target. Both inputs are city-month aggregates.
    """
    targets = known_city(new_targets, cities).groupBy("city_id", "month").agg(
        F.max("target_new_passengers").alias("target_new_passengers")
    )
    actual = rebuilt.select("city_id", "month", F.col("new_passengers").alias("rebuilt_new_passengers"))
    rows = with_city(join_left_fill(targets, actual, ["city_id", "month"], {"rebuilt_new_passengers": 0}), cities)
    return rows.select(
        "city_id",
        "city_name",
        "month",
        "target_new_passengers",
        F.col("rebuilt_new_passengers").cast("bigint").alias("rebuilt_new_passengers"),
        above_below(F.col("rebuilt_new_passengers"), F.col("target_new_passengers")).alias("performance_status"),
        pct_diff(F.col("rebuilt_new_passengers"), F.col("target_new_passengers")).cast("decimal(10,2)").alias("percentage_difference"),
    )


def city_rating_target_gap(trips: DataFrame, cities: DataFrame, rating_targets: DataFrame) -> DataFrame:
    """Per city: the mean valid passenger rating (1 to 10) over the whole period against its target.

    One row per city of the city table. ``avg_passenger_rating`` is the exact
    mean rounded to two places (NULL without rated trips), and ``rating_gap``
    is that rounded mean minus the target, in rating points (NULL without a
    target). The trips are reduced to one row per city before any join, so the
    joins see a handful of rows whatever the size of the log.
    """
    pr = F.col("passenger_rating")
    per_city = trips.groupBy("city_id").agg(
        F.sum(F.when(pr.between(1, 10), pr)).alias("_sum"), F.count_if(pr.between(1, 10)).alias("rated_trips")
    )
    named = cities.select("city_id", "city_name")
    rows = join_left_fill(named, per_city, "city_id", {"rated_trips": 0}).join(
        rating_targets.select("city_id", "target_avg_passenger_rating"), "city_id", "left"
    )
    mean = exact_int_mean(F.col("_sum"), F.col("rated_trips")).cast("decimal(14,2)")
    gap = (mean - F.col("target_avg_passenger_rating")).cast("decimal(14,2)")
    return rows.select(
        "city_id",
        "city_name",
        F.col("rated_trips").cast("bigint").alias("rated_trips"),
        mean.alias("avg_passenger_rating"),
        F.col("target_avg_passenger_rating"),
        gap.alias("rating_gap"),
        F.when(gap.isNull(), F.lit(None)).when(gap >= 0, F.lit("Met")).otherwise(F.lit("Missed")).alias("target_status"),
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

_ACTUAL = f"""WITH {q.CURRENT_TRIPS},
a AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS n FROM current_trips GROUP BY 1, 2),
p AS (SELECT t.city_id, c.city_name, t.month, t.total_target_trips, CAST(coalesce(a.n, 0) AS BIGINT) AS total_actual_trips
      FROM monthly_target_trips t JOIN dim_city c ON t.city_id = c.city_id
      LEFT JOIN a ON a.city_id = t.city_id AND a.month = t.month)
"""

_PERF_COLS = f"""total_target_trips, total_actual_trips,
       CASE WHEN total_actual_trips > total_target_trips THEN 'Above Target' ELSE 'Below Target' END AS performance_status,
       {q.pct_diff2('total_actual_trips', 'total_target_trips')} AS percentage_difference"""

MONTHLY_TRIP_TARGET_PERFORMANCE_SQL = (
    _ACTUAL + f"SELECT city_name, {q.month_name('month')} AS month_name, {_PERF_COLS} FROM p ORDER BY city_name, month\n"
)

MONTHLY_TRIP_TARGET_PERFORMANCE_BY_YEAR_MONTH_SQL = (
    _ACTUAL
    + f"SELECT city_id, city_name, strftime(month, '%Y-%m') AS year_month, {_PERF_COLS} FROM p ORDER BY city_name, city_id, year_month\n"
)

QUARTERLY_TARGET_PERFORMANCE_SQL = (
    _ACTUAL
    + f"""SELECT city_id, CAST(date_trunc('quarter', month) AS DATE) AS quarter, CAST(count(*) AS INTEGER) AS target_months,
       CAST(sum(total_target_trips) AS BIGINT) AS target_trips, CAST(sum(total_actual_trips) AS BIGINT) AS actual_trips,
       CASE WHEN sum(total_actual_trips) > sum(total_target_trips) THEN 'Above Target' ELSE 'Below Target' END AS status,
       {q.pct_diff2('sum(total_actual_trips)', 'sum(total_target_trips)')} AS pct_diff
FROM p GROUP BY 1, 2
"""
)

_ACH_FOCUS = (
    "CASE WHEN c.city_name IN ('Ravelpur', 'Pelavur', 'Ombara', 'Tirumel') THEN 'Tourism-Focused' "
    "WHEN c.city_name IN ('Kestrabad', 'Nargaon', 'Haldevi', 'Dharmel') THEN 'Business-Focused' ELSE 'Mixed' END"
)


def _status(a: str, t: str) -> str:
    return f"CASE WHEN {a} > {t} THEN 'Exceeded' WHEN {a} = {t} THEN 'Met' ELSE 'Missed' END"


def _ach_select(trips_actual: str, rating: str) -> str:
    rating_gap = q.dec2(f"(100 * ({q.cents(rating)} - {q.cents('r.target_avg_passenger_rating')}))", q.cents("r.target_avg_passenger_rating"))
    return f"""SELECT c.city_name, {_ACH_FOCUS} AS city_focus, s.month,
       {_status(trips_actual, 't.total_target_trips')} AS total_trips_status,
       {_status('s.new_passengers', 'n.target_new_passengers')} AS new_passengers_status,
       {_status(rating, 'r.target_avg_passenger_rating')} AS avg_rating_status,
       {q.pct_diff2(trips_actual, 't.total_target_trips')} AS total_trips_pct_diff,
       {q.pct_diff2('s.new_passengers', 'n.target_new_passengers')} AS new_passengers_pct_diff,
       {rating_gap} AS avg_rating_pct_diff
FROM fact_passenger_summary s JOIN dim_city c ON s.city_id = c.city_id
JOIN monthly_target_trips t ON t.city_id = s.city_id AND t.month = s.month
JOIN monthly_target_new_passengers n ON n.city_id = s.city_id AND n.month = s.month
JOIN city_target_passenger_rating r ON r.city_id = s.city_id"""


_ACH_OUT = """SELECT city_name, city_focus, strftime(month, '%B') AS month_name, total_trips_status, new_passengers_status,
       avg_rating_status, total_trips_pct_diff, new_passengers_pct_diff, avg_rating_pct_diff
FROM x ORDER BY city_focus, city_name, month
"""

MONTHLY_TARGET_ACHIEVEMENT_SQL = f"""WITH {q.CURRENT_TRIPS},
ft AS (SELECT city_id, {q.dec2('sum(passenger_rating)', 'count(passenger_rating)', 'DECIMAL(10,2)')} AS rating FROM current_trips GROUP BY city_id),
x AS ({_ach_select('s.total_passengers', 'ft.rating')} JOIN ft ON ft.city_id = s.city_id)
{_ACH_OUT}"""

_ACH_CORRECTED = f"""WITH {q.CURRENT_TRIPS},
a AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS n,
             {q.dec2('sum(passenger_rating)', 'count(passenger_rating)', 'DECIMAL(10,2)')} AS rating
      FROM current_trips GROUP BY 1, 2),
x AS ({_ach_select('coalesce(a.n, 0)', 'a.rating')} LEFT JOIN a ON a.city_id = s.city_id AND a.month = s.month)
"""

MONTHLY_TARGET_ACHIEVEMENT_CORRECTED_SQL = _ACH_CORRECTED + _ACH_OUT

TARGET_ACHIEVEMENT_BY_FOCUS_SQL = (
    _ACH_CORRECTED
    + f""", l AS (SELECT city_focus, 'total_trips' AS metric, total_trips_status AS status FROM x
      UNION ALL SELECT city_focus, 'new_passengers', new_passengers_status FROM x
      UNION ALL SELECT city_focus, 'avg_rating', avg_rating_status FROM x),
g AS (SELECT city_focus, metric, count(*) FILTER (WHERE status = 'Exceeded') AS exceeded,
             count(*) FILTER (WHERE status = 'Met') AS met, count(*) FILTER (WHERE status = 'Missed') AS missed
      FROM l GROUP BY 1, 2)
SELECT city_focus, metric, CAST(exceeded AS BIGINT) AS exceeded, CAST(met AS BIGINT) AS met, CAST(missed AS BIGINT) AS missed,
       {q.pct2('(exceeded + met)', '(exceeded + met + missed)')} AS achieved_pct FROM g
"""
)

TARGET_COVERAGE_GAPS_SQL = f"""WITH {q.CURRENT_TRIPS},
a AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS n FROM current_trips
      WHERE city_id IN (SELECT city_id FROM dim_city) GROUP BY 1, 2),
k AS (SELECT city_id, month FROM a UNION SELECT city_id, month FROM monthly_target_trips
      UNION SELECT city_id, month FROM monthly_target_new_passengers),
f AS (SELECT k.city_id, k.month, a.n,
             EXISTS (SELECT 1 FROM monthly_target_trips t WHERE t.city_id = k.city_id AND t.month = k.month) AS t1,
             EXISTS (SELECT 1 FROM monthly_target_new_passengers t WHERE t.city_id = k.city_id AND t.month = k.month) AS t2
      FROM k LEFT JOIN a ON a.city_id = k.city_id AND a.month = k.month),
o AS (SELECT city_id, month, CAST(coalesce(n, 0) AS BIGINT) AS trips, (n IS NOT NULL AND NOT t1) AS no_trip_target,
             (n IS NOT NULL AND NOT t2) AS no_new_passenger_target, (n IS NULL AND (t1 OR t2)) AS target_without_trips FROM f)
SELECT * FROM o WHERE no_trip_target OR no_new_passenger_target OR target_without_trips
"""

TRIP_TARGET_PERIODS_SQL = """
WITH s AS (SELECT *, CASE WHEN lag(month) OVER w = CAST(month - INTERVAL 1 MONTH AS DATE)
                           AND lag(total_target_trips) OVER w = total_target_trips THEN 0 ELSE 1 END AS st
           FROM monthly_target_trips WINDOW w AS (PARTITION BY city_id ORDER BY month)),
r AS (SELECT *, sum(st) OVER (PARTITION BY city_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT city_id, min(month) AS valid_from, max(month) AS valid_to, CAST(count(*) AS INTEGER) AS months, total_target_trips
FROM r GROUP BY city_id, run, total_target_trips
"""

CITY_RATING_TARGET_GAP_SQL = f"""WITH {q.CURRENT_TRIPS},
r AS (SELECT city_id, sum(CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN passenger_rating END) AS s,
             count(CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN 1 END) AS n
      FROM current_trips GROUP BY city_id),
m AS (SELECT c.city_id, c.city_name, CAST(coalesce(r.n, 0) AS BIGINT) AS rated_trips,
             {q.dec2('r.s', 'nullif(r.n, 0)', 'DECIMAL(14,2)')} AS avg_passenger_rating, t.target_avg_passenger_rating
      FROM dim_city c LEFT JOIN r ON r.city_id = c.city_id
      LEFT JOIN city_target_passenger_rating t ON t.city_id = c.city_id)
SELECT city_id, city_name, rated_trips, avg_passenger_rating, target_avg_passenger_rating,
       CAST(avg_passenger_rating - target_avg_passenger_rating AS DECIMAL(14,2)) AS rating_gap,
       CASE WHEN avg_passenger_rating - target_avg_passenger_rating IS NULL THEN NULL
            WHEN avg_passenger_rating - target_avg_passenger_rating >= 0 THEN 'Met' ELSE 'Missed' END AS target_status
FROM m
"""

NEW_PASSENGER_TARGET_PERFORMANCE_REBUILT_SQL = f"""WITH b AS ({PASSENGER_SUMMARY_BUILD_SQL}),
t AS (SELECT city_id, month, max(target_new_passengers) AS target_new_passengers
      FROM monthly_target_new_passengers WHERE city_id IN (SELECT city_id FROM dim_city) GROUP BY 1, 2),
j AS (SELECT t.city_id, c.city_name, t.month, t.target_new_passengers,
             CAST(coalesce(b.new_passengers, 0) AS BIGINT) AS rebuilt_new_passengers
      FROM t JOIN dim_city c ON c.city_id = t.city_id
      LEFT JOIN b ON b.city_id = t.city_id AND b.month = t.month)
SELECT city_id, city_name, month, target_new_passengers, rebuilt_new_passengers,
       CASE WHEN rebuilt_new_passengers > target_new_passengers THEN 'Above Target' ELSE 'Below Target' END AS performance_status,
       {q.pct_diff2('rebuilt_new_passengers', 'target_new_passengers')} AS percentage_difference
FROM j
"""
