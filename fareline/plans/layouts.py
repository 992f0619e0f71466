"""The clean trips stored so that look-ups and joins read or move little of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.joins import broadcast_if_small
from fareline.plans.quality import TRIPS_LOAD_VALIDATED_SQL
from fareline.schemas import FACT_TRIPS, TRIP_COLUMNS

ROWS_PER_FILE = 1_000_000
BUCKETS = 64


def write_clustered(spark: SparkSession, clean: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write clean trips to ``path`` by spans of days and, within a span, by rider; read them back.

    There are about as many spans as files in a span, so a week lies in one or two spans and a rider
    in one or two files of each. Parquet's statistics per file let Spark skip the others. The trips
    should be a stored table, as they are read more than once. ``stored_file`` names a row's file.
    """
    per_day = clean.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    total = per_day.agg(F.sum("_n")).first()[0] or 0
    # Ranges come out uneven, as Spark finds them from a sample, so they are made for fewer rows.
    files = max(1, math.ceil(1.25 * total / rows_per_file))
    spans = max(1, round(math.sqrt(files)))
    before = F.sum("_n").over(Window.orderBy("date")) - F.col("_n")
    span_of_day = per_day.select("date", F.floor(before * spans / max(total, 1)).cast("int").alias("_span"))
    placed = clean.join(broadcast_if_small(span_of_day), "date")
    order = ["_span", "passenger_id", F.xxhash64("trip_id")]
    placed = placed.repartitionByRange(files, *order).sortWithinPartitions("_span", "passenger_id", "date")
    stored = placed.select(*TRIP_COLUMNS).write.option("maxRecordsPerFile", rows_per_file)
    stored.mode("overwrite").parquet(path)
    return spark.read.schema(FACT_TRIPS).parquet(path).select("*", F.col("_metadata.file_name").alias("stored_file"))


def write_bucketed(clean: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Save clean trips as ``table``, dealt to ``buckets`` by trip id and sorted in each.

    Choose as many buckets as a join of the table should have tasks. Saving again replaces it.
    """
    arranged = clean.repartition(buckets, "trip_id").write.bucketBy(buckets, "trip_id").sortBy("trip_id")
    arranged.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    return clean.sparkSession.table(table)


def with_drivers(stored: DataFrame, assignments: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The stored trips with the driver assigned last and the number of assignments.

    Only the assignments move: repeated ones collapse, and the rest is sent to the stored trips'
    ``buckets``. With any other number of partitions, Spark might move the trips instead.
    """
    distinct = assignments.groupBy("trip_id", "assignment_no").agg(F.max("driver_id").alias("driver_id"))
    last = distinct.repartition(buckets, "trip_id").groupBy("trip_id").agg(
        F.max(F.struct("assignment_no", "driver_id"))["driver_id"].alias("driver_id"),
        F.count("assignment_no").cast("int").alias("assignments"),
    )
    joined = stored.join(last.hint("merge"), "trip_id", "left")
    return joined.select(*TRIP_COLUMNS, "driver_id", F.coalesce("assignments", F.lit(0)).alias("assignments"))


# --- Reference statement (DuckDB) --------------------------------------------------------------

TRIPS_BUCKETED_TABLE_SQL = f"""WITH v AS ({TRIPS_LOAD_VALIDATED_SQL.strip().rstrip(';')}),
a AS (SELECT trip_id, arg_max(coalesce(driver_id, -1), assignment_no) AS driver_id, count(DISTINCT assignment_no) AS assignments
      FROM trip_drivers GROUP BY trip_id)
SELECT v.*, nullif(a.driver_id, -1) AS driver_id, CAST(coalesce(assignments, 0) AS INT) AS assignments
FROM v LEFT JOIN a USING (trip_id)
"""
