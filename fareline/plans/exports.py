"""Jobs that write tables: partitioned trips, the monthly KPI table, restatements and the rider table.

Writes replace what they own: a folder is overwritten as a whole, and a
partitioned table is written with dynamic partition overwrite, so only the
partitions present in the new data are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.calendar import month_start
from fareline.functions.exact import exact_int_mean, exact_mean
from fareline.operators.current import current_and_at
from fareline.operators.joins import broadcast_if_small, known_city
from fareline.plans import sql_exact as q
from fareline.plans.quality import TRIPS_LOAD_VALIDATED_SQL
from fareline.schemas import FACT_TRIPS

EXPORT_SCHEMA = T.StructType(
    [f for f in FACT_TRIPS.fields if f.name != "city_id"]
    + [T.StructField("city_id", T.StringType()), T.StructField("month", T.DateType())]
)

EXPORT_COLUMNS = [
    "trip_id",
    "date",
    "month",
    "city_id",
    "passenger_id",
    "passenger_type",
    "distance_travelled_km",
    "fare_amount",
    "passenger_rating",
    "driver_rating",
    "loaded_at",
]


def write_partitioned_trips(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write clean trips as Parquet partitioned by city_id and month, replacing only the written partitions.

    The written row count is checked against the rows that were meant to be
    written; the folder is read back and returned.
    """
    rows = clean.withColumn("month", month_start(F.col("date"))).persist()
    try:
        months = rows.groupBy("city_id", "month").agg(F.count(F.lit(1)).alias("_n")).collect()
        expected = sum(r["_n"] for r in months)
        (
            rows.hint("rebalance", F.col("city_id"), F.col("month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("city_id", "month")
            .parquet(path)
        )
    finally:
        rows.unpersist()
    parts = spark.createDataFrame([(r["city_id"], r["month"]) for r in months], "city_id string, month date")
    written = (
        spark.read.schema(EXPORT_SCHEMA)
        .parquet(path)
        .join(F.broadcast(parts), ["city_id", "month"], "left_semi")
        .select(*EXPORT_COLUMNS)
    )
    check = written.count()
    if check != expected:
        raise RuntimeError(f"partitioned export wrote {check} rows, expected {expected}")
    return written


def monthly_city_kpis(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known city and month: trips, revenue, mean fare, mean positive distance, mean valid ratings, riders."""
    d = F.col("distance_travelled_km")
    pr, dr = F.col("passenger_rating"), F.col("driver_rating")
    g = (
        known_city(trips, cities)
        .groupBy("city_id", month_start(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("revenue"),
            F.count("fare_amount").alias("_fare_n"),
            F.sum(F.when(d > 0, d)).alias("_d_sum"),
            F.count_if(d > 0).alias("_d_n"),
            F.sum(F.when(pr.between(1, 10), pr)).alias("_pr_sum"),
            F.count_if(pr.between(1, 10)).alias("_pr_n"),
            F.sum(F.when(dr.between(1, 10), dr)).alias("_dr_sum"),
            F.count_if(dr.between(1, 10)).alias("_dr_n"),
            F.count_distinct("passenger_id").alias("passengers"),
        )
    )
    return g.select(
        "city_id",
        "month",
        "trips",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        exact_mean(F.col("revenue"), F.col("_fare_n")).cast("decimal(20,2)").alias("avg_fare"),
        exact_mean(F.col("_d_sum"), F.col("_d_n")).cast("decimal(20,2)").alias("avg_distance_km"),
        exact_int_mean(F.col("_pr_sum"), F.col("_pr_n")).cast("decimal(14,2)").alias("avg_passenger_rating"),
        exact_int_mean(F.col("_dr_sum"), F.col("_dr_n")).cast("decimal(14,2)").alias("avg_driver_rating"),
        "passengers",
    )


KPI_COLUMNS = [
    "city_id",
    "month",
    "trips",
    "revenue",
    "avg_fare",
    "avg_distance_km",
    "avg_passenger_rating",
    "avg_driver_rating",
    "passengers",
]


def write_monthly_table(df: DataFrame, path: str) -> None:
    """Write a monthly table partitioned by month, replacing only the months present in ``df``."""
    (
        df.repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI table written by ``write_monthly_table``; rows without trips mark emptied months."""
    schema = T.StructType(
        [
            T.StructField("city_id", T.StringType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DecimalType(22, 2)),
            T.StructField("avg_fare", T.DecimalType(20, 2)),
            T.StructField("avg_distance_km", T.DecimalType(20, 2)),
            T.StructField("avg_passenger_rating", T.DecimalType(14, 2)),
            T.StructField("avg_driver_rating", T.DecimalType(14, 2)),
            T.StructField("passengers", T.LongType()),
            T.StructField("month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(path).select(*KPI_COLUMNS).filter(F.col("trips") > 0)


def _monthly_trips_revenue(current: DataFrame) -> DataFrame:
    return current.groupBy("city_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")
    )


def late_restatement(raw_trips: DataFrame, cities: DataFrame, cutoff) -> DataFrame:
    """City-months whose trips or revenue changed between the state at ``cutoff`` and the state now.

    ``cutoff`` is a time-zone aware ``datetime``; the snapshot keeps rows
    loaded at or before it and takes the current version of each trip among them.
    """
    now, at_cut = (_monthly_trips_revenue(known_city(trips, cities)) for trips in current_and_at(raw_trips, cutoff))
    j = at_cut.alias("a").join(now.alias("b"), ["city_id", "month"], "full_outer")
    zero = F.lit(0).cast("decimal(22,2)")
    out = j.select(
        "city_id",
        "month",
        F.coalesce(F.col("a.trips"), F.lit(0)).cast("bigint").alias("trips_at_cutoff"),
        F.coalesce(F.col("b.trips"), F.lit(0)).cast("bigint").alias("trips_now"),
        F.coalesce(F.col("a.revenue"), zero).cast("decimal(22,2)").alias("revenue_at_cutoff"),
        F.coalesce(F.col("b.revenue"), zero).cast("decimal(22,2)").alias("revenue_now"),
    )
    return out.filter(
        (F.col("trips_at_cutoff") != F.col("trips_now")) | (F.col("revenue_at_cutoff") != F.col("revenue_now"))
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

MONTHLY_CITY_KPIS_SQL = f"""WITH {q.CURRENT_TRIPS},
k AS (SELECT * FROM current_trips WHERE city_id IN (SELECT city_id FROM dim_city))
SELECT city_id, {q.month_start('date')} AS month, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(22,2)) AS revenue,
       {q.mean_dec2('fare_amount', 'DECIMAL(20,2)')} AS avg_fare,
       {q.mean_dec2('CASE WHEN distance_travelled_km > 0 THEN distance_travelled_km END', 'DECIMAL(20,2)')} AS avg_distance_km,
       {q.mean_int2('CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN passenger_rating END')} AS avg_passenger_rating,
       {q.mean_int2('CASE WHEN driver_rating BETWEEN 1 AND 10 THEN driver_rating END')} AS avg_driver_rating,
       CAST(count(DISTINCT passenger_id) AS BIGINT) AS passengers
FROM k GROUP BY 1, 2
"""

MONTHLY_KPIS_LATE_RESTATEMENT_SQL = f"""WITH
cut AS (SELECT * FROM fact_trips WHERE loaded_at <= TIMESTAMPTZ '2024-05-31 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1),
now AS (SELECT * FROM fact_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1),
a AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS trips, sum(fare_amount) AS revenue
      FROM cut WHERE city_id IN (SELECT city_id FROM dim_city) GROUP BY 1, 2),
b AS (SELECT city_id, {q.month_start('date')} AS month, count(*) AS trips, sum(fare_amount) AS revenue
      FROM now WHERE city_id IN (SELECT city_id FROM dim_city) GROUP BY 1, 2),
j AS (SELECT coalesce(a.city_id, b.city_id) AS city_id, coalesce(a.month, b.month) AS month,
             CAST(coalesce(a.trips, 0) AS BIGINT) AS trips_at_cutoff, CAST(coalesce(b.trips, 0) AS BIGINT) AS trips_now,
             CAST(coalesce(a.revenue, 0) AS DECIMAL(22,2)) AS revenue_at_cutoff,
             CAST(coalesce(b.revenue, 0) AS DECIMAL(22,2)) AS revenue_now
      FROM a FULL OUTER JOIN b ON a.city_id = b.city_id AND a.month = b.month)
SELECT * FROM j WHERE trips_at_cutoff <> trips_now OR revenue_at_cutoff <> revenue_now
"""
"""The restatement at the cutoff 2024-05-31 00:00:00 UTC."""

TRIPS_PARTITIONED_EXPORT_SQL = f"""WITH v AS ({TRIPS_LOAD_VALIDATED_SQL})
SELECT trip_id, date, {q.month_start('date')} AS month, city_id, passenger_id, passenger_type,
       distance_travelled_km, fare_amount, passenger_rating, driver_rating, loaded_at FROM v
"""
