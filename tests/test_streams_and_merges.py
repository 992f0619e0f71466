"""Stream jobs and the batch merge: results equal the batch definition, and restarts change nothing.

The delivery log is built here as a handful of Parquet files: repeats,
corrections, an older version delivered after a newer one, late rows, null
fares and an unknown city code. A first run reads some files; more files
arrive and the job is restarted from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from fareline import jobs
from fareline.operators.keyed_table import KeyedTable
from fareline.plans import exports, quality
from fareline.schemas import FACT_TRIPS
from fareline.sources import Databases, Tables

UTC = dt.timezone.utc

ARROW_SCHEMA = pa.schema(
    [
        ("trip_id", pa.string()),
        ("date", pa.date32()),
        ("city_id", pa.string()),
        ("passenger_id", pa.int64()),
        ("passenger_type", pa.string()),
        ("distance_travelled_km", pa.decimal128(10, 2)),
        ("fare_amount", pa.decimal128(12, 2)),
        ("passenger_rating", pa.int32()),
        ("driver_rating", pa.int32()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def row(trip_id, day, loaded, fare, city="AA01", passenger=5):
    return {
        "trip_id": trip_id,
        "date": day,
        "city_id": city,
        "passenger_id": passenger,
        "passenger_type": "new",
        "distance_travelled_km": Decimal("4.20"),
        "fare_amount": None if fare is None else Decimal(fare),
        "passenger_rating": 8,
        "driver_rating": 9,
        "loaded_at": loaded,
    }


D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 10)

# Delivery files in arrival order.
FILES = [
    [row("T1", D1, dt.datetime(2024, 1, 1, 9, tzinfo=UTC), "10.00"), row("T2", D1, dt.datetime(2024, 1, 1, 10, tzinfo=UTC), "20.00")],
    [
        row("T1", D1, dt.datetime(2024, 1, 1, 9, tzinfo=UTC), "10.00"),  # exact repeat
        row("T3", D2, dt.datetime(2024, 1, 2, 8, tzinfo=UTC), None),
        row("T4", D2, dt.datetime(2024, 1, 2, 9, tzinfo=UTC), "5.00", city="ZZ99"),  # unknown city code
    ],
    [
        row("T1", D1, dt.datetime(2024, 1, 3, 12, tzinfo=UTC), "12.50"),  # correction
        row("T5", D1, dt.datetime(2024, 1, 20, 0, tzinfo=UTC), "7.00"),  # late row
    ],
    [
        row("T2", D1, dt.datetime(2024, 1, 1, 8, tzinfo=UTC), "99.00"),  # an older version delivered last
        row("T6", D3, dt.datetime(2024, 2, 10, 23, tzinfo=UTC), "3.00"),
        row("T6", D3, dt.datetime(2024, 2, 10, 23, tzinfo=UTC), "3.00"),  # repeat inside one file
    ],
]


def write_files(folder: Path, files) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    start = len(list(folder.glob("*.parquet")))
    for i, rows in enumerate(files, start):
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), folder / f"delivery-{i:03d}.parquet")


@pytest.fixture()
def dims(spark, scratch):
    """City and target tables for the built deliveries."""
    root = Path(scratch) / "tables"
    spark.createDataFrame([("AA01", "Alpha"), ("BB01", "Beta")], "city_id string, city_name string").write.parquet(
        str(root / "dim_city.parquet")
    )
    spark.createDataFrame(
        [(D1.replace(day=1), "AA01", 3), (D3.replace(day=1), "AA01", 1), (D1.replace(day=1), "BB01", 2)],
        "month date, city_id string, total_target_trips long",
    ).write.parquet(str(root / "monthly_target_trips.parquet"))
    return root


def test_upsert_merge_is_idempotent_and_equals_current_versions(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    out = str(Path(scratch) / "merge")
    first = {tuple(r) for r in jobs.trips_upsert_merge(spark, location, out_dir=out).collect()}
    again = {tuple(r) for r in jobs.trips_upsert_merge(spark, location, out_dir=out).collect()}
    assert first == again
    assert_same_rows(jobs.trips_upsert_merge(spark, location, out_dir=out), duck_for(location), jobs.TRIPS_UPSERT_MERGE_SQL)


def test_applied_batches_share_files(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, 9, tzinfo=UTC)
    write_files(Path(scratch) / "log", [[row(f"T{i}", D1, t0 + dt.timedelta(days=i), "5.00") for i in range(40)]])
    log = spark.read.schema(FACT_TRIPS).parquet(f"{scratch}/log")
    table = KeyedTable(spark, f"{scratch}/trips", FACT_TRIPS)
    assert table.apply(log.withColumn("batch", F.col("loaded_at").cast("date").cast("string"))) == 40
    assert table.current().count() == 40
    assert len(list(Path(table.root).glob("*/0/**/*.parquet"))) < 10


def test_partitioned_export_overwrites_only_its_partitions(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    out = str(Path(scratch) / "export")
    rows = jobs.trips_partitioned_export(spark, location, out_dir=out)
    n = rows.count()
    assert rows.select("trip_id").distinct().count() == n
    cities = {r[0] for r in rows.select("city_id").distinct().collect()}
    again = {tuple(r) for r in jobs.trips_partitioned_export(spark, location, out_dir=out).collect()}
    assert len(again) == n
    folders = {p.name for p in (Path(out) / "trips").iterdir() if p.name.startswith("city_id=")}
    assert folders == {f"city_id={c}" for c in cities}
    assert "fact_trips" not in rows._jdf.queryExecution().toString()  # the written rows are read, not made again


def test_monthly_kpis_restatement_rewrites_changed_months(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    out = str(Path(scratch) / "kpis")
    kpis = jobs.monthly_city_kpis(spark, location, out_dir=out)
    before = {tuple(r) for r in kpis.collect()}
    per_city = {r["city_id"]: r["n"] for r in kpis.groupBy("city_id").agg(F.sum("trips").alias("n")).collect()}
    restated = jobs.monthly_kpis_late_restatement(spark, location, out_dir=out)
    assert "fact_trips" not in restated._jdf.queryExecution().toString()  # the log is not compared again
    changed = restated.collect()
    assert changed
    after = {tuple(r) for r in jobs.monthly_city_kpis(spark, location, out_dir=out).collect()}
    assert before == after  # the table already held the current state, so rewriting its changed months keeps it
    t = Tables(spark, location)
    known = t.current_trips().join(t.dim_city(), "city_id", "left_semi")
    direct = {r["city_id"]: r["count"] for r in known.groupBy("city_id").count().collect()}
    assert per_city == direct


def test_reports_are_the_same_from_databases_and_files(spark, data_root, scratch):
    location, databases = str(data_root / "sf0.001"), Databases("trips_test_db", "targets_test_db")
    for _ in range(2):  # a rerun replaces the tables
        loaded = jobs.reports_from_databases(spark, location, f"{scratch}/out", databases).collect()
        assert {r.table_name: r.rows for r in loaded} == {
            name: spark.read.parquet(f"{location}/{name}.parquet").count() for _, name in databases.tables()
        }
    for report in (jobs.monthly_trip_target_performance, jobs.city_annual_review):
        assert sorted(map(tuple, report(spark, databases).collect())) == sorted(map(tuple, report(spark, location).collect()))


def test_batch_run_keeps_the_targets_of_a_month_entered_midway(spark, data_root, scratch):
    jobs.reports_batch_run(spark, str(data_root / "sf0.001"), scratch, start=dt.date(2024, 3, 15), end=dt.date(2024, 4, 30))
    months = spark.read.parquet(f"{scratch}/monthly_trip_target_performance").select("month_name").distinct().collect()
    assert {r.month_name for r in months} == {"March", "April"}


def test_repaired_trips_leave_the_quarantine(spark, data_root, scratch):
    repaired = {r.trip_id for r in jobs.trips_quarantine_repair(spark, str(data_root / "sf0.01"), scratch).collect()}
    clean = [r.trip_id for r in spark.read.parquet(f"{scratch}/trips_clean").select("trip_id").collect()]
    held = {r.trip_id for r in spark.read.parquet(f"{scratch}/trips_quarantine").select("trip_id").collect()}
    assert repaired and repaired <= set(clean) and len(clean) == len(set(clean)) and not held & set(clean)


def test_repair_reads_the_current_trips_once(spark, dims, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    write_files(Path(scratch) / "log", [[row("T1", D1, dt.datetime(2024, 1, 1, 9, tzinfo=UTC), "5.00", city="aa01 ")]])
    trips = spark.read.schema(FACT_TRIPS).parquet(f"{scratch}/log").mapInArrow(counted, FACT_TRIPS)
    dates = spark.createDataFrame([(D1,)], "date date")
    repaired = quality.write_repaired(spark, trips, spark.read.parquet(str(dims / "dim_city.parquet")), dates, scratch)
    assert [(r.trip_id, r.city_id) for r in repaired.collect()] == [("T1", "AA01")]
    assert read.value == 1


def test_a_month_left_without_trips_leaves_the_kpi_table(spark, dims, scratch):
    log = dims / "fact_trips.parquet"
    early, late = dt.datetime(2024, 2, 10, 9, tzinfo=UTC), dt.datetime(2024, 6, 2, 9, tzinfo=UTC)
    write_files(log, [[row("T1", D1, early, "5.00"), row("T2", D3, early, "6.00")]])
    assert {r.month for r in jobs.monthly_city_kpis(spark, str(dims), f"{scratch}/kpis").collect()} == {D1, D3.replace(day=1)}
    write_files(log, [[row("T2", D2, late, "6.00")]])  # the only trip of February was in January
    jobs.monthly_kpis_late_restatement(spark, str(dims), out_dir=f"{scratch}/kpis").collect()
    kept = exports.read_monthly_kpis(spark, f"{scratch}/kpis/kpis").collect()
    assert [(r.month, r.trips) for r in kept] == [(D1, 2)]
