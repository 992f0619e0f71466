"""Data-quality jobs on the raw ride log and the source aggregates.

Validation annotates each current trip with the list of rules it breaks, in
one pass: the city and calendar checks are semi-joins against the two
dimension tables, the others are row predicates. Clean trips and quarantined
rows are two projections of that one annotated table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import lag_days, month_start, utc_text
from fareline.functions.exact import pct
from fareline.functions.labels import normalized_passenger_type
from fareline.operators.current import collapse_copies, split_repeated
from fareline.operators.joins import broadcast_if_small
from fareline.plans import sql_exact as q
from fareline.schemas import FACT_TRIPS, TRIP_COLUMNS

RULES = ["unknown_city", "outside_calendar", "negative_distance", "negative_fare", "rating_out_of_range"]


def _flag_keys(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Left-join a distinct key list and mark rows whose key is in it."""
    marks = keys.select(on).distinct().withColumn(flag, F.lit(True))
    return df.join(broadcast_if_small(marks), on, "left")


def annotate_trip_rules(trips: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``reasons``: the validation rules each trip breaks (empty when clean)."""
    flagged = _flag_keys(_flag_keys(trips, cities, "city_id", "_city_ok"), dates, "date", "_date_ok")
    pr, dr = F.col("passenger_rating"), F.col("driver_rating")
    checks = [
        (F.col("_city_ok").isNull(), "unknown_city"),
        (F.col("_date_ok").isNull(), "outside_calendar"),
        (F.col("distance_travelled_km") < 0, "negative_distance"),
        (F.col("fare_amount") < 0, "negative_fare"),
        ((pr.isNotNull() & ~pr.between(1, 10)) | (dr.isNotNull() & ~dr.between(1, 10)), "rating_out_of_range"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_city_ok", "_date_ok")


def clean_trips(annotated: DataFrame) -> DataFrame:
    """Trips that break no rule, with ``passenger_type`` trimmed, lower-cased and ``repeat`` read as ``repeated``."""
    cols = [
        normalized_passenger_type(F.col(c)).alias(c) if c == "passenger_type" else F.col(c) for c in TRIP_COLUMNS
    ]
    return annotated.filter(F.size("reasons") == 0).select(*cols)


def quarantine_rows(annotated: DataFrame) -> DataFrame:
    """One row per trip and broken rule."""
    return annotated.select("trip_id", F.explode("reasons").alias("reason"), "loaded_at", "city_id", "date")


def trips_validated(trips: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Current trips that pass validation, normalised."""
    return clean_trips(annotate_trip_rules(trips, cities, dates))


def trips_quarantine(trips: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Current trips that fail validation, once per failed rule."""
    return quarantine_rows(annotate_trip_rules(trips, cities, dates))


def _bare_code(code):
    """A city code without blanks, tabs and line breaks at its ends, a-z read as A-Z."""
    return F.translate(F.btrim(code, F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)


def repaired_trips(annotated: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips whose only fault is a city code that differs from one known code in case or surrounding blanks.

    They come as clean trips under the known code, with the delivered one in ``delivered_city_id``.
    A code that fits several cities is not repaired.
    """
    codes = cities.groupBy(_bare_code(F.col("city_id")).alias("_bare")).agg(
        F.min("city_id").alias("_known"), F.count_distinct("city_id").alias("_cities")
    )
    codes = codes.filter(F.col("_cities") == 1).select("_bare", "_known")
    faulty = annotated.filter((F.size("reasons") == 1) & (F.col("reasons")[0] == "unknown_city"))
    found = faulty.withColumn("_bare", _bare_code(F.col("city_id"))).join(broadcast_if_small(codes), "_bare")
    values = {"city_id": F.col("_known"), "passenger_type": normalized_passenger_type(F.col("passenger_type"))}
    columns = [values.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS]
    return found.select(columns[0], F.col("city_id").alias("delivered_city_id"), *columns[1:])


def write_repaired(spark, trips: DataFrame, cities: DataFrame, dates: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean trips with the repaired ones among them, and the quarantine without them.

    Returns the repaired trips, which have a table of their own. All three replace earlier output.
    The annotated table is persisted for the three writes.
    """
    annotated = annotate_trip_rules(trips, cities, dates).persist()
    try:
        path = f"{out_dir}/trips_repaired"
        repaired_trips(annotated, cities).write.mode("overwrite").parquet(path)
        repaired = spark.read.parquet(path)
        clean = clean_trips(annotated).unionByName(repaired.drop("delivered_city_id"))
        clean.write.mode("overwrite").parquet(f"{out_dir}/trips_clean")
        left = quarantine_rows(annotated).join(repaired.select("trip_id"), "trip_id", "left_anti")
        left.write.mode("overwrite").parquet(f"{out_dir}/trips_quarantine")
    finally:
        annotated.unpersist()
    return repaired


def trips_version_history(raw_trips: DataFrame) -> DataFrame:
    """Every version of each trip with the time span in which it was the current one.

    Only trips delivered more than once are compared with their other versions. Copies collapse
    before the window, so its partitions hold a trip's distinct versions only.
    """
    alone, others = split_repeated(raw_trips, ["trip_id"])
    versions = collapse_copies(others, ["trip_id", "loaded_at"])
    w = Window.partitionBy("trip_id").orderBy("loaded_at")
    rest = [c for c in TRIP_COLUMNS if c not in ("trip_id", "loaded_at")]

    def spans(rows: DataFrame, version: Column, valid_to: Column) -> DataFrame:
        return rows.select(
            "trip_id",
            version.alias("version"),
            F.col("loaded_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *rest,
        )

    single = spans(alone, F.lit(1), F.lit(None).cast("timestamp"))
    return single.unionByName(spans(versions, F.row_number().over(w), F.lead("loaded_at").over(w)))


def write_validated(spark, trips: DataFrame, cities: DataFrame, dates: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean trips and the quarantine under ``out_dir``, replacing earlier output.

    The annotated table is persisted for the two writes so that the current
    versions are computed once. Returns the two folder paths.
    """
    annotated = annotate_trip_rules(trips, cities, dates).persist()
    try:
        clean_path, quarantine_path = f"{out_dir}/trips_clean", f"{out_dir}/trips_quarantine"
        clean_trips(annotated).write.mode("overwrite").parquet(clean_path)
        quarantine_rows(annotated).write.mode("overwrite").parquet(quarantine_path)
    finally:
        annotated.unpersist()
    return clean_path, quarantine_path


def read_clean(spark, path: str) -> DataFrame:
    """Read a clean trips table written by ``write_validated``."""
    return spark.read.schema(FACT_TRIPS).parquet(path)


def trips_duplicate_report(raw_trips: DataFrame) -> DataFrame:
    """Every trip delivered more than once: rows, versions, first and last delivery, and whether the fare changed."""
    g = raw_trips.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("fare_amount", "loaded_at").alias("_first_fare"),
        F.max_by("fare_amount", "loaded_at").alias("_last_fare"),
    )
    return g.filter(F.col("rows") > 1).select(
        "trip_id",
        "rows",
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        (~F.col("_first_fare").eqNullSafe(F.col("_last_fare"))).alias("fare_changed"),
    )


def trips_late_arrivals(raw_trips: DataFrame, lag_threshold_days: int = 3) -> DataFrame:
    """Per delivered city code and trip month: rows, rows delivered more than ``lag_threshold_days`` late, largest lag."""
    lag = lag_days(F.col("loaded_at"), F.col("date"))
    g = raw_trips.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > lag_threshold_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return g.withColumn("late_pct", pct(F.col("late_rows"), F.col("rows")).cast("decimal(18,2)"))


BUCKET_LABEL = r"\A([2-9]|10)-Trips\z"


def passenger_aggregates_check(summary: DataFrame, distribution: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows of the two source passenger aggregates that break a rule, once per rule."""
    not_start = F.dayofmonth(F.col("month")) != 1
    s = _flag_keys(summary, cities, "city_id", "_city_ok")
    s_checks = [
        (F.col("_city_ok").isNull(), "unknown_city"),
        (not_start, "not_month_start"),
        (F.col("total_passengers") != F.col("new_passengers") + F.col("repeat_passengers"), "total_mismatch"),
        (
            (F.col("total_passengers") < 0) | (F.col("new_passengers") < 0) | (F.col("repeat_passengers") < 0),
            "negative_count",
        ),
    ]
    s_rows = s.select(
        F.lit("summary").alias("source"),
        "city_id",
        "month",
        F.lit(None).cast("string").alias("trip_count"),
        F.explode(F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in s_checks]), lambda x: x.isNotNull())).alias("rule"),
    )
    month_totals = distribution.groupBy("city_id", "month").agg(F.sum("repeat_passenger_count").alias("_dist_total"))
    reported = summary.select("city_id", "month", F.col("repeat_passengers").alias("_reported"))
    d = _flag_keys(distribution, cities, "city_id", "_city_ok").join(month_totals, ["city_id", "month"]).join(
        reported, ["city_id", "month"], "left"
    )
    d_checks = [
        (F.col("_city_ok").isNull(), "unknown_city"),
        (not_start, "not_month_start"),
        (~F.coalesce(F.col("trip_count").rlike(BUCKET_LABEL), F.lit(False)), "bad_bucket"),
        (F.col("repeat_passenger_count") < 0, "negative_count"),
        (F.col("_dist_total") > F.col("_reported"), "exceeds_summary"),
        (F.col("_reported").isNull(), "no_summary"),
    ]
    d_rows = d.select(
        F.lit("distribution").alias("source"),
        "city_id",
        "month",
        "trip_count",
        F.explode(F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in d_checks]), lambda x: x.isNotNull())).alias("rule"),
    )
    return s_rows.unionByName(d_rows)


def _as_text(name: str, dtype) -> F.Column:
    c = F.col(name)
    type_name = dtype.typeName()
    if type_name == "timestamp":
        return utc_text(c)
    return c.cast("string")


def _column_profile(raw_trips: DataFrame, name: str, dtype) -> DataFrame:
    """One row profiling column ``name``: its distinct values are grouped first, then summarised."""
    c = F.col(name)
    values = raw_trips.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    summary = values.agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(c.isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count(c).alias("distinct_values"),
        F.min(c).alias("_lo"),
        F.max(c).alias("_hi"),
    )
    return summary.select(
        F.lit(name).alias("column_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        _as_text("_lo", dtype).alias("min_value"),
        _as_text("_hi", dtype).alias("max_value"),
    )


def table_profile(raw_trips: DataFrame) -> DataFrame:
    """Per column of the ride log as delivered: rows, nulls, distinct non-null values, minimum and maximum as text.

    Each column is profiled by its own branch: the scan reads only that
    column, a grouped aggregation (combined map-side) reduces it to its
    distinct values with their counts, and one small aggregate summarises
    them. The branches are independent stages, so the columns are profiled
    in parallel, and no branch holds more than one column's distinct values.
    """
    parts = [_column_profile(raw_trips, f.name, f.dataType) for f in raw_trips.schema.fields]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- Reference statements (DuckDB) -------------------------------------------------------------

_ANNOTATED = f"""WITH {q.CURRENT_TRIPS},
a AS (SELECT t.*, list_filter([
        CASE WHEN t.city_id NOT IN (SELECT city_id FROM dim_city) THEN 'unknown_city' END,
        CASE WHEN t.date NOT IN (SELECT date FROM dim_date) THEN 'outside_calendar' END,
        CASE WHEN t.distance_travelled_km < 0 THEN 'negative_distance' END,
        CASE WHEN t.fare_amount < 0 THEN 'negative_fare' END,
        CASE WHEN (t.passenger_rating IS NOT NULL AND t.passenger_rating NOT BETWEEN 1 AND 10)
               OR (t.driver_rating IS NOT NULL AND t.driver_rating NOT BETWEEN 1 AND 10) THEN 'rating_out_of_range' END
      ], lambda x: x IS NOT NULL) AS reasons FROM current_trips t)
"""

TRIPS_LOAD_VALIDATED_SQL = (
    _ANNOTATED
    + """SELECT trip_id, date, city_id, passenger_id,
       CASE WHEN lower(trim(passenger_type)) = 'repeat' THEN 'repeated' ELSE lower(trim(passenger_type)) END AS passenger_type,
       distance_travelled_km, fare_amount, passenger_rating, driver_rating, loaded_at
FROM a WHERE len(reasons) = 0
"""
)

TRIPS_QUARANTINE_SQL = (
    _ANNOTATED + "SELECT trip_id, unnest(reasons) AS reason, loaded_at, city_id, date FROM a WHERE len(reasons) > 0\n"
)

TRIPS_DUPLICATE_REPORT_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (arg_min_null(fare_amount, loaded_at) IS DISTINCT FROM arg_max_null(fare_amount, loaded_at)) AS fare_changed
FROM fact_trips GROUP BY trip_id HAVING count(*) > 1
"""

TRIPS_LATE_ARRIVALS_SQL = f"""
WITH l AS (SELECT city_id, {q.month_start('date')} AS month,
                  CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS lag FROM fact_trips)
SELECT city_id, month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag > 3) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       {q.pct2('count(*) FILTER (WHERE lag > 3)', 'count(*)', 'DECIMAL(18,2)')} AS late_pct
FROM l GROUP BY city_id, month
"""

PASSENGER_AGGREGATES_CHECK_SQL = """
WITH s AS (SELECT 'summary' AS source, city_id, month, CAST(NULL AS VARCHAR) AS trip_count, unnest(list_filter([
              CASE WHEN city_id NOT IN (SELECT city_id FROM dim_city) THEN 'unknown_city' END,
              CASE WHEN day(month) <> 1 THEN 'not_month_start' END,
              CASE WHEN total_passengers <> new_passengers + repeat_passengers THEN 'total_mismatch' END,
              CASE WHEN total_passengers < 0 OR new_passengers < 0 OR repeat_passengers < 0 THEN 'negative_count' END
           ], lambda x: x IS NOT NULL)) AS rule FROM fact_passenger_summary),
t AS (SELECT city_id, month, sum(repeat_passenger_count) AS total FROM dim_repeat_trip_distribution GROUP BY 1, 2),
d AS (SELECT 'distribution' AS source, r.city_id, r.month, r.trip_count, unnest(list_filter([
              CASE WHEN r.city_id NOT IN (SELECT city_id FROM dim_city) THEN 'unknown_city' END,
              CASE WHEN day(r.month) <> 1 THEN 'not_month_start' END,
              CASE WHEN NOT coalesce(regexp_full_match(r.trip_count, '([2-9]|10)-Trips'), false) THEN 'bad_bucket' END,
              CASE WHEN r.repeat_passenger_count < 0 THEN 'negative_count' END,
              CASE WHEN t.total > p.repeat_passengers THEN 'exceeds_summary' END,
              CASE WHEN p.city_id IS NULL THEN 'no_summary' END
           ], lambda x: x IS NOT NULL)) AS rule
      FROM dim_repeat_trip_distribution r JOIN t ON t.city_id = r.city_id AND t.month = r.month
      LEFT JOIN fact_passenger_summary p ON p.city_id = r.city_id AND p.month = r.month)
SELECT * FROM s UNION ALL SELECT * FROM d
"""


def _profile_text_sql(column: str, type_name: str, agg: str) -> str:
    value = f"{agg}({column})"
    if type_name == "timestamp":
        text = f"strftime(timezone('UTC', {value}), '%Y-%m-%d %H:%M:%S.%f')"
        return f"regexp_replace(regexp_replace({text}, '0+$', ''), '[.]$', '')"
    if type_name == "date":
        return f"strftime({value}, '%Y-%m-%d')"
    return f"CAST({value} AS VARCHAR)"


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_values, "
    f"{_profile_text_sql(f.name, f.dataType.typeName(), 'min')} AS min_value, "
    f"{_profile_text_sql(f.name, f.dataType.typeName(), 'max')} AS max_value FROM fact_trips"
    for f in FACT_TRIPS.fields
)
"""One SELECT per column of the ride log, in the declared column order."""

TRIPS_QUARANTINE_REPAIR_SQL = f"""WITH {q.CURRENT_TRIPS},
k AS (SELECT upper(trim(city_id, ' ' || chr(9) || chr(10) || chr(13))) AS bare, min(city_id) AS known
      FROM dim_city GROUP BY 1 HAVING count(*) = 1)
SELECT trip_id, city_id AS delivered_city_id, date, known AS city_id, passenger_id,
       CASE WHEN lower(trim(passenger_type)) = 'repeat' THEN 'repeated' ELSE lower(trim(passenger_type)) END AS passenger_type,
       distance_travelled_km, fare_amount, passenger_rating, driver_rating, loaded_at
FROM current_trips JOIN k ON upper(trim(city_id, ' ' || chr(9) || chr(10) || chr(13))) = bare
WHERE city_id NOT IN (SELECT city_id FROM dim_city) AND date IN (SELECT date FROM dim_date)
  AND coalesce(distance_travelled_km, 0) >= 0 AND coalesce(fare_amount, 0) >= 0
  AND coalesce(passenger_rating, 1) BETWEEN 1 AND 10 AND coalesce(driver_rating, 1) BETWEEN 1 AND 10
"""

TRIPS_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM fact_trips QUALIFY row_number() OVER (PARTITION BY trip_id, loaded_at) = 1)
SELECT trip_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current,
       date, city_id, passenger_id, passenger_type, distance_travelled_km, fare_amount, passenger_rating, driver_rating
FROM v WINDOW w AS (PARTITION BY trip_id ORDER BY loaded_at)
"""
