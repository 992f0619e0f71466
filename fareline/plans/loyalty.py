"""Repeat-passenger reports on the monthly passenger summary and the repeat-trip distribution.

Both inputs are monthly aggregates: at most one row per city, month (and
trip bucket). The per-city windows here therefore hold a few dozen rows each,
whatever the size of the ride log behind them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_name, year_month
from fareline.functions.exact import as_count, pct, ratio2, window_share
from fareline.functions.labels import bucket_number, city_focus
from fareline.operators.joins import broadcast_if_small, with_city
from fareline.operators.ranking import top_bottom_k
from fareline.plans import sql_exact as q
from fareline.plans.riders import PASSENGER_SUMMARY_BUILD_SQL

REPEAT_FOCUS_DEFAULT = "Business plus Tourism"
BUCKETS = list(range(2, 11))


def top_bottom_cities_by_new_passengers(summary: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Top and bottom k cities by new passengers summed over all summary months."""
    per_city = summary.groupBy("city_id").agg(F.sum("new_passengers").alias("total_new_passengers"))
    named = with_city(per_city, cities)
    labelled = top_bottom_k(named, "total_new_passengers", k, "category", f"Top {k}", f"Bottom {k}")
    return labelled.select("city_id", "city_name", "total_new_passengers", "category").orderBy(
        F.col("category").desc(), F.col("total_new_passengers").desc()
    )


def _repeat_rates(summary: DataFrame, cities: DataFrame) -> DataFrame:
    by_city = Window.partitionBy("city_id")
    return with_city(summary, cities).select(
        "city_id",
        "city_name",
        "month",
        "total_passengers",
        "repeat_passengers",
        pct(F.col("repeat_passengers"), F.col("total_passengers"))
        .cast("decimal(10,2)")
        .alias("monthly_repeat_passenger_rate"),
        pct(F.sum("repeat_passengers").over(by_city), F.sum("total_passengers").over(by_city))
        .cast("decimal(10,2)")
        .alias("city_repeat_passenger_rate"),
    )


_RATE_COLUMNS = [
    "total_passengers",
    "repeat_passengers",
    "monthly_repeat_passenger_rate",
    "city_repeat_passenger_rate",
]


def repeat_passenger_rate(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Repeat rate per city and month beside the city's overall rate (a ratio of sums), in calendar order."""
    r = _repeat_rates(summary, cities)
    return r.orderBy("city_name", "month").select(
        "city_name", month_name(F.col("month")).alias("month_name"), *_RATE_COLUMNS
    )


def repeat_passenger_rate_by_month_name(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """The rows of ``repeat_passenger_rate`` ordered by city name, then month name as text."""
    r = _repeat_rates(summary, cities).select(
        "city_name", month_name(F.col("month")).alias("month_name"), *_RATE_COLUMNS
    )
    return r.orderBy("city_name", "month_name")


def repeat_passenger_rate_by_year_month(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """The rows of ``repeat_passenger_rate`` with city ids kept apart and months shown as ``YYYY-MM``."""
    r = _repeat_rates(summary, cities).select(
        "city_id", "city_name", year_month(F.col("month")).alias("year_month"), *_RATE_COLUMNS
    )
    return r.orderBy("city_name", "city_id", "year_month")


def repeat_rate_extremes(summary: DataFrame, cities: DataFrame, dates: DataFrame, k: int = 2) -> DataFrame:
    """Top and bottom k cities by repeat rate, stacked on the months with the highest and lowest rate.

    Ranks use the rates rounded to two places; ties are kept and a row at both
    ends is labelled top.
    """
    city_rates = (
        with_city(summary, cities)
        .groupBy("city_id", "city_name")
        .agg(pct(F.sum("repeat_passengers"), F.sum("total_passengers")).cast("decimal(10,2)").alias("rate"))
    )
    city_rows = top_bottom_k(city_rates, "rate", k, "category", f"Top {k} Cities", f"Bottom {k} Cities").select(
        F.lit("City Analysis").alias("analysis_type"),
        "category",
        F.col("city_name").alias("name"),
        F.col("rate").alias("rpr_percentage"),
    )
    months = dates.select(F.col("start_of_month").alias("month")).distinct()
    month_rates = (
        summary.join(broadcast_if_small(months), "month", "left_semi")
        .groupBy("month")
        .agg(pct(F.sum("repeat_passengers"), F.sum("total_passengers")).cast("decimal(10,2)").alias("rate"))
    )
    month_rows = top_bottom_k(
        month_rates, "rate", 1, "category", "Month with Highest RPR%", "Month with Lowest RPR%"
    ).select(
        F.lit("Month Analysis").alias("analysis_type"),
        "category",
        month_name(F.col("month")).alias("name"),
        F.col("rate").alias("rpr_percentage"),
    )
    return city_rows.unionByName(month_rows)


def _focused(distribution: DataFrame, cities: DataFrame, focus, default: str) -> DataFrame:
    return with_city(distribution, cities).withColumn("city_focus", city_focus(F.col("city_name"), focus, default))


def repeat_frequency_contribution(
    distribution: DataFrame,
    cities: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = REPEAT_FOCUS_DEFAULT,
) -> DataFrame:
    """Per city name and trip bucket: the mean of the rounded monthly shares of the city's whole-period total.

    This reproduces the original report's arithmetic, which averages monthly
    shares instead of summing them; see ``repeat_frequency_contribution_corrected``.
    """
    rows = _focused(distribution, cities, focus, default).withColumn(
        "_share", window_share(F.col("repeat_passenger_count"), ["city_id"])
    )
    g = rows.groupBy("city_name", "city_focus", "trip_count").agg(
        ratio2(F.sum("_share"), as_count(F.count("_share"))).cast("decimal(14,2)").alias("repeat_passenger_contribution")
    )
    return g.orderBy("city_name", "city_focus", F.col("repeat_passenger_contribution").desc())


def repeat_frequency_contribution_corrected(
    distribution: DataFrame,
    cities: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = REPEAT_FOCUS_DEFAULT,
) -> DataFrame:
    """Per city name and trip bucket: the bucket's share of the name's repeat passengers over the whole period."""
    g = (
        _focused(distribution, cities, focus, default)
        .groupBy("city_name", "city_focus", "trip_count")
        .agg(F.sum("repeat_passenger_count").alias("_n"))
    )
    share = window_share(F.col("_n"), ["city_name"])
    return g.select(
        "city_name", "city_focus", "trip_count", share.cast("decimal(10,2)").alias("repeat_passenger_contribution")
    ).orderBy("city_name", "city_focus", F.col("repeat_passenger_contribution").desc())


def _pivot_buckets(shares: DataFrame) -> DataFrame:
    cols = [
        F.max(F.when(F.col("_bucket") == b, F.col("_share")).otherwise(0)).cast("decimal(10,2)").alias(f"{b}-Trips")
        for b in BUCKETS
    ]
    return shares.groupBy("city_name").agg(*cols).orderBy("city_name")


def repeat_frequency_pivot(distribution: DataFrame, cities: DataFrame) -> DataFrame:
    """One column per trip bucket 2-10: the largest single month's share of the city's whole-period repeat passengers.

    This keeps the original report's arithmetic, in which each column is a
    maximum over months; ``repeat_frequency_pivot_corrected`` sums months first.
    """
    b = bucket_number(F.col("trip_count"))
    kept = distribution.withColumn("_bucket", b).filter(b.between(2, 10))
    rows = kept.withColumn(
        "_share", window_share(F.col("repeat_passenger_count"), ["city_id"])
    )
    return _pivot_buckets(with_city(rows, cities))


def repeat_frequency_pivot_corrected(distribution: DataFrame, cities: DataFrame) -> DataFrame:
    """One column per trip bucket 2-10: the bucket's share of the city's repeat passengers over all months."""
    b = bucket_number(F.col("trip_count"))
    kept = with_city(distribution.withColumn("_bucket", b).filter(b.between(2, 10)), cities)
    g = kept.groupBy("city_name", "_bucket").agg(F.sum("repeat_passenger_count").alias("_n"))
    shares = g.withColumn("_share", window_share(F.col("_n"), ["city_name"]))
    return _pivot_buckets(shares)


def high_frequency_city_contribution(distribution: DataFrame, cities: DataFrame, min_trips: int = 5) -> DataFrame:
    """Each city name's share and rank among repeat passengers with at least ``min_trips`` trips in a month."""
    kept = distribution.filter(bucket_number(F.col("trip_count")) >= min_trips)
    g = with_city(kept, cities).groupBy("city_name").agg(
        F.sum("repeat_passenger_count").alias("high_frequency_passengers")
    )
    return g.select(
        "city_name",
        "high_frequency_passengers",
        window_share(F.col("high_frequency_passengers"))
        .cast("decimal(10,2)")
        .alias("share_pct"),
        F.rank().over(Window.orderBy(F.col("high_frequency_passengers").desc())).cast("int").alias("city_rank"),
    )


def repeat_frequency_by_focus(
    distribution: DataFrame,
    cities: DataFrame,
    focus: Mapping[str, Sequence[str]] | None = None,
    default: str = REPEAT_FOCUS_DEFAULT,
) -> DataFrame:
    """Trip-bucket shares of repeat passengers pooled over the cities of each focus group."""
    g = (
        _focused(distribution, cities, focus, default)
        .groupBy("city_focus", "trip_count")
        .agg(F.sum("repeat_passenger_count").alias("repeat_passengers"))
    )
    share = window_share(F.col("repeat_passengers"), ["city_focus"])
    return g.select("city_focus", "trip_count", "repeat_passengers", share.cast("decimal(10,2)").alias("share_pct"))


def city_focus_labels(
    cities: DataFrame, focus: Mapping[str, Sequence[str]] | None = None, default: str = "Mixed"
) -> DataFrame:
    """Every city with its focus group by name lists; the first list holding a name wins."""
    return cities.select("city_id", "city_name", city_focus(F.col("city_name"), focus, default).alias("city_focus"))


def repeat_passenger_rate_rebuilt(source: DataFrame, rebuilt: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and month: the repeat-passenger rate of the delivered summary beside the one rebuilt from the log.

    ``source`` is the delivered monthly passenger summary (copies of a city-month
    collapse to one row); ``rebuilt`` is the same summary computed from the
    current trips. A full outer join keeps city-months present on one side only,
    with the other side NULL. ``rate_gap_points`` is the rebuilt rate minus the
    delivered one. Both inputs are city-month aggregates, so the join is small.
    """
    src = source.groupBy("city_id", "month").agg(
        F.max("total_passengers").alias("source_total_passengers"),
        F.max("repeat_passengers").alias("source_repeat_passengers"),
    )
    reb = rebuilt.select(
        "city_id",
        "month",
        F.col("total_passengers").alias("rebuilt_total_passengers"),
        F.col("repeat_passengers").alias("rebuilt_repeat_passengers"),
    )
    both = with_city(src.join(reb, ["city_id", "month"], "full_outer"), cities)
    src_rate = pct(F.col("source_repeat_passengers"), F.col("source_total_passengers")).cast("decimal(10,2)")
    reb_rate = pct(F.col("rebuilt_repeat_passengers"), F.col("rebuilt_total_passengers")).cast("decimal(10,2)")
    return both.select(
        "city_id",
        "city_name",
        "month",
        "source_total_passengers",
        "source_repeat_passengers",
        src_rate.alias("source_repeat_rate"),
        "rebuilt_total_passengers",
        "rebuilt_repeat_passengers",
        reb_rate.alias("rebuilt_repeat_rate"),
        (reb_rate - src_rate).cast("decimal(10,2)").alias("rate_gap_points"),
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

_S = "WITH s AS (SELECT p.*, c.city_name FROM fact_passenger_summary p JOIN dim_city c ON p.city_id = c.city_id)"

TOP_BOTTOM_CITIES_BY_NEW_PASSENGERS_SQL = f"""{_S},
g AS (SELECT city_id, city_name, CAST(sum(new_passengers) AS BIGINT) AS total_new_passengers FROM s GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (ORDER BY total_new_passengers DESC) AS hi, rank() OVER (ORDER BY total_new_passengers) AS lo FROM g)
SELECT city_id, city_name, total_new_passengers, CASE WHEN hi <= 3 THEN 'Top 3' ELSE 'Bottom 3' END AS category
FROM r WHERE hi <= 3 OR lo <= 3 ORDER BY category DESC, total_new_passengers DESC
"""

_RATES = f"""{_S},
r AS (SELECT city_id, city_name, month, total_passengers, repeat_passengers,
             {q.pct2('repeat_passengers', 'total_passengers')} AS monthly_repeat_passenger_rate,
             {q.pct2('sum(repeat_passengers) OVER (PARTITION BY city_id)', 'sum(total_passengers) OVER (PARTITION BY city_id)')} AS city_repeat_passenger_rate
      FROM s)
"""

REPEAT_PASSENGER_RATE_SQL = (
    _RATES
    + f"""SELECT city_name, {q.month_name('month')} AS month_name, total_passengers, repeat_passengers,
       monthly_repeat_passenger_rate, city_repeat_passenger_rate FROM r ORDER BY city_name, month
"""
)

REPEAT_PASSENGER_RATE_BY_MONTH_NAME_SQL = (
    _RATES
    + f"""SELECT city_name, {q.month_name('month')} AS month_name, total_passengers, repeat_passengers,
       monthly_repeat_passenger_rate, city_repeat_passenger_rate FROM r ORDER BY city_name, month_name
"""
)

REPEAT_PASSENGER_RATE_BY_YEAR_MONTH_SQL = (
    _RATES
    + """SELECT city_id, city_name, strftime(month, '%Y-%m') AS year_month, total_passengers, repeat_passengers,
       monthly_repeat_passenger_rate, city_repeat_passenger_rate FROM r ORDER BY city_name, city_id, year_month
"""
)

REPEAT_RATE_EXTREMES_SQL = f"""{_S},
c AS (SELECT city_id, city_name, {q.pct2('sum(repeat_passengers)', 'sum(total_passengers)')} AS rate FROM s GROUP BY 1, 2),
cr AS (SELECT *, rank() OVER (ORDER BY rate DESC) AS hi, rank() OVER (ORDER BY rate ASC) AS lo FROM c),
m AS (SELECT month, {q.pct2('sum(repeat_passengers)', 'sum(total_passengers)')} AS rate FROM fact_passenger_summary
      WHERE month IN (SELECT start_of_month FROM dim_date) GROUP BY month),
mr AS (SELECT *, rank() OVER (ORDER BY rate DESC) AS hi, rank() OVER (ORDER BY rate ASC) AS lo FROM m)
SELECT 'City Analysis' AS analysis_type, CASE WHEN hi <= 2 THEN 'Top 2 Cities' ELSE 'Bottom 2 Cities' END AS category,
       city_name AS name, rate AS rpr_percentage FROM cr WHERE hi <= 2 OR lo <= 2
UNION ALL
SELECT 'Month Analysis', CASE WHEN hi = 1 THEN 'Month with Highest RPR%' ELSE 'Month with Lowest RPR%' END,
       {q.month_name('month')}, rate FROM mr WHERE hi = 1 OR lo = 1
"""

_FOCUS_SQL = (
    "CASE WHEN city_name IN ('Ravelpur', 'Pelavur', 'Ombara', 'Tirumel') THEN 'Tourism-Focused' "
    "WHEN city_name IN ('Kestrabad', 'Nargaon', 'Haldevi', 'Dharmel') THEN 'Business-Focused' ELSE '{default}' END"
)

_D = "WITH d AS (SELECT r.*, c.city_name FROM dim_repeat_trip_distribution r JOIN dim_city c ON r.city_id = c.city_id)"

REPEAT_FREQUENCY_CONTRIBUTION_SQL = f"""{_D},
sh AS (SELECT *, {_FOCUS_SQL.format(default='Business plus Tourism')} AS city_focus,
              {q.pct2('repeat_passenger_count', 'sum(repeat_passenger_count) OVER (PARTITION BY city_id)')} AS share FROM d)
SELECT city_name, city_focus, trip_count,
       {q.dec2(f"sum({q.cents('share')})", '(100 * count(share))', 'DECIMAL(14,2)')} AS repeat_passenger_contribution
FROM sh GROUP BY city_name, city_focus, trip_count
ORDER BY city_name, city_focus, repeat_passenger_contribution DESC
"""

REPEAT_FREQUENCY_CONTRIBUTION_CORRECTED_SQL = f"""{_D},
g AS (SELECT city_name, {_FOCUS_SQL.format(default='Business plus Tourism')} AS city_focus, trip_count,
             sum(repeat_passenger_count) AS n FROM d GROUP BY 1, 2, 3)
SELECT city_name, city_focus, trip_count,
       {q.pct2('n', 'sum(n) OVER (PARTITION BY city_name)')} AS repeat_passenger_contribution
FROM g ORDER BY city_name, city_focus, repeat_passenger_contribution DESC
"""

HIGH_FREQUENCY_CITY_CONTRIBUTION_SQL = f"""{_D},
g AS (SELECT city_name, CAST(sum(repeat_passenger_count) AS BIGINT) AS n FROM d
      WHERE TRY_CAST(split_part(trip_count, '-', 1) AS BIGINT) >= 5 GROUP BY city_name)
SELECT city_name, n AS high_frequency_passengers, {q.pct2('n', 'sum(n) OVER ()')} AS share_pct,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS city_rank FROM g
"""

REPEAT_FREQUENCY_BY_FOCUS_SQL = f"""{_D},
g AS (SELECT {_FOCUS_SQL.format(default='Business plus Tourism')} AS city_focus, trip_count,
             CAST(sum(repeat_passenger_count) AS BIGINT) AS repeat_passengers FROM d GROUP BY 1, 2)
SELECT city_focus, trip_count, repeat_passengers,
       {q.pct2('repeat_passengers', 'sum(repeat_passengers) OVER (PARTITION BY city_focus)')} AS share_pct FROM g
"""

CITY_FOCUS_LABELS_SQL = f"SELECT city_id, city_name, {_FOCUS_SQL.format(default='Mixed')} AS city_focus FROM dim_city"

_PIVOT_COLUMNS = ",\n       ".join(
    f"CAST(max(CASE WHEN trip_count = '{b}-Trips' THEN share ELSE 0 END) AS DECIMAL(10,2)) AS \"{b}-Trips\"" for b in BUCKETS
)

REPEAT_FREQUENCY_PIVOT_SQL = f"""
WITH k AS (SELECT * FROM dim_repeat_trip_distribution WHERE TRY_CAST(split_part(trip_count, '-', 1) AS BIGINT) BETWEEN 2 AND 10),
sh AS (SELECT k.*, {q.pct2('repeat_passenger_count', 'sum(repeat_passenger_count) OVER (PARTITION BY city_id)')} AS share FROM k)
SELECT c.city_name, {_PIVOT_COLUMNS}
FROM sh JOIN dim_city c ON sh.city_id = c.city_id GROUP BY c.city_name ORDER BY c.city_name
"""

REPEAT_FREQUENCY_PIVOT_CORRECTED_SQL = f"""
WITH k AS (SELECT r.*, c.city_name FROM dim_repeat_trip_distribution r JOIN dim_city c ON r.city_id = c.city_id
           WHERE TRY_CAST(split_part(trip_count, '-', 1) AS BIGINT) BETWEEN 2 AND 10),
g AS (SELECT city_name, trip_count, sum(repeat_passenger_count) AS n FROM k GROUP BY 1, 2),
sh AS (SELECT *, {q.pct2('n', 'sum(n) OVER (PARTITION BY city_name)')} AS share FROM g)
SELECT city_name, {_PIVOT_COLUMNS}
FROM sh GROUP BY city_name ORDER BY city_name
"""

REPEAT_PASSENGER_RATE_REBUILT_SQL = f"""WITH b AS ({PASSENGER_SUMMARY_BUILD_SQL}),
src AS (SELECT city_id, month, max(total_passengers) AS st, max(repeat_passengers) AS sr
        FROM fact_passenger_summary GROUP BY city_id, month),
j AS (SELECT coalesce(src.city_id, b.city_id) AS city_id, coalesce(src.month, b.month) AS month,
             src.st, src.sr, b.total_passengers AS bt, b.repeat_passengers AS br
      FROM src FULL OUTER JOIN b ON src.city_id = b.city_id AND src.month = b.month),
r AS (SELECT j.*, c.city_name, {q.pct2('sr', 'st')} AS source_repeat_rate, {q.pct2('br', 'bt')} AS rebuilt_repeat_rate
      FROM j JOIN dim_city c ON c.city_id = j.city_id)
SELECT city_id, city_name, month, st AS source_total_passengers, sr AS source_repeat_passengers, source_repeat_rate,
       bt AS rebuilt_total_passengers, br AS rebuilt_repeat_passengers, rebuilt_repeat_rate,
       CAST(rebuilt_repeat_rate - source_repeat_rate AS DECIMAL(10,2)) AS rate_gap_points
FROM r
"""
