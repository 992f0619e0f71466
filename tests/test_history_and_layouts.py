"""Restated targets, rider overlap, return times, demand shifts and stored layouts on data with known answers."""

import datetime as dt
import random

import numpy as np
import pytest

from fareline import jobs
from fareline.plans import layouts, overlap, restated, returns, shifts, statements
from fareline.plans.quality import read_clean
from fareline.schemas import FACT_TRIPS
from fareline.sources import build_calendar

CITIES = [("A1", "Aton"), ("B1", "Beton")]


def day(text):
    return dt.date.fromisoformat(text)


def trip(trip_id, date, city="A1", rider=1, loaded=None, fare=10):
    loaded = loaded or f"{date} 12:00:00"
    return (trip_id, day(date), city, rider, "new", 5, fare, 8, 9, dt.datetime.fromisoformat(loaded).replace(tzinfo=dt.timezone.utc))


def frame(spark, trips):
    rows = spark.createDataFrame([dict(zip(FACT_TRIPS.names, t)) for t in trips], ", ".join(
        f"{f.name} {'int' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in FACT_TRIPS
    ))
    return rows.select(*[rows[f.name].cast(f.dataType) for f in FACT_TRIPS])


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame(CITIES, "city_id string, city_name string")


def test_later_deliveries_change_later_reports_only(spark, cities):
    trips = [
        trip("t1", "2024-01-10"),
        trip("t2", "2024-01-20", loaded="2024-02-01 00:00:00"),  # one moment after January's report
        trip("t3", "2024-01-21", loaded="2024-01-31 23:59:59"),
        trip("t3", "2024-02-02", loaded="2024-03-05 00:00:00"),  # moved to February
        trip("t1", "2024-01-10", city="B1", loaded="2024-02-10 00:00:00"),
    ]
    targets = spark.createDataFrame([("A1", day("2024-01-01"), 1), ("A1", day("2024-02-01"), 0)], "city_id string, month date, total_target_trips long")
    calendar = build_calendar(spark, day("2024-01-01"), day("2024-03-31"))
    found = restated.trip_targets_as_known(frame(spark, trips), targets, cities, calendar).collect()
    actual = {(r.report_date.month, r.month.month): (r.total_actual_trips, r.performance_status) for r in found}
    above, below = "Above Target", "Below Target"
    assert actual == {(1, 1): (2, above), (2, 1): (2, above), (3, 1): (1, below), (2, 2): (0, below), (3, 2): (1, above)}


def test_corrections_are_adjustments_of_later_statements(spark):
    trips = [
        trip("t1", "2024-01-10", fare=10),
        trip("t1", "2024-01-10", fare=14, loaded="2024-02-01 00:00:00"),  # one moment after January's close
        trip("t2", "2024-01-31", fare=5, loaded="2024-03-02 00:00:00"),
        trip("t3", "2023-12-31", fare=7),  # before the first statement
        trip("t4", "2024-02-03", fare=None),
    ]
    drivers = [(t, n, d) for t, n, d in (("t1", 1, 8), ("t1", 2, 9), ("t2", 1, 9), ("t3", 1, 9), ("t4", 1, 7), ("t9", 1, 9))]
    drivers = spark.createDataFrame(drivers, "trip_id string, assignment_no int, driver_id long")
    calendar = build_calendar(spark, day("2024-01-01"), day("2024-03-31"))
    found = statements.driver_monthly_statements(frame(spark, trips), drivers, calendar).collect()
    rows = {(r.driver_id, r.month.month): tuple(map(int, r[2:])) for r in found}
    assert rows == {(9, 1): (1, 10, 7, 17), (9, 2): (0, 0, 4, 4), (9, 3): (0, 0, 5, 5), (7, 2): (1, 0, 0, 0)}

    gap = statements.driver_monthly_statements(frame(spark, trips), drivers, calendar.filter("month(date) <> 2")).collect()
    rows = {(r.driver_id, r.month.month): tuple(map(int, r[2:])) for r in gap}
    assert rows == {(9, 1): (1, 10, 7, 17), (9, 3): (0, 0, 9, 9)}


def test_overlap_of_large_groups_is_within_two_percent(spark, cities):
    sizes = {("A1", 1): range(0, 300_000), ("B1", 1): range(200_000, 450_000), ("B1", 2): range(449_990, 450_010)}
    trips = None
    for (city, month), riders in sizes.items():
        rows = spark.range(riders.start, riders.stop).selectExpr("id AS passenger_id", f"'{city}' AS city_id", f"DATE'2024-0{month}-05' AS date")
        trips = rows if trips is None else trips.union(rows)
    found = overlap.rider_overlap(overlap.rider_summaries(trips, cities)).collect()
    assert len(found) == 3
    for r in found:
        first, second = (set(sizes[c, m.month]) for c, m in ((r.first_city_id, r.first_month), (r.second_city_id, r.second_month)))
        exact = len(first & second), len(first - second), len(second - first)
        assert max(abs(e - x) for e, x in zip((r.shared_riders, r.first_only, r.second_only), exact)) <= 0.02 * len(first | second)


def test_return_times_by_hand(spark, cities):
    rides = {1: [1, 2, 4], 2: [1], 3: [3], 4: [4]}  # months ridden; the calendar ends in April
    trips = [trip(f"{r}-{m}-{i}", f"2024-0{m}-1{i}", rider=r) for r, months in rides.items() for m in months for i in range(2)]
    calendar = build_calendar(spark, day("2024-01-01"), day("2024-04-30"))
    found = returns.rider_return_time(frame(spark, trips), cities, calendar).orderBy("months_since").collect()
    # Absences: 1 (back), 2 (back), 3 (open), 1 (open); two more started in April.
    assert [(r.months_since, r.at_risk, r.returned) for r in found] == [(1, 4, 1), (2, 2, 1), (3, 1, 0)]
    assert [r.not_returned_share for r in found] == pytest.approx([0.75, 0.375, 0.375])


def stretch_cost(counts, kinds, starts, penalty):
    cost = penalty * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        for kind in set(kinds[a:b]):
            part = counts[a:b][kinds[a:b] == kind]
            cost += ((part - part.mean()) ** 2).sum()
    return cost


def test_split_costs_no_more_than_any_other():
    draw = np.random.default_rng(1)
    kinds = np.array(["Weekday", "Weekend", "Weekday"] * 5)[:14]
    for penalty in (0.5, 20.0, 200.0):
        counts = draw.integers(0, 20, 14).astype(float)
        every = [[0]]
        for starts in every:
            every += [[*starts, s] for s in range(starts[-1] + 3, 12)]
        best = min(stretch_cost(counts, kinds, s, penalty) for s in every)
        assert stretch_cost(counts, kinds, shifts.best_stretches(counts, kinds, 3, penalty), penalty) == pytest.approx(best)


def test_finds_a_planted_shift_and_none_in_steady_demand(spark, cities):
    draw = random.Random(2)
    calendar = build_calendar(spark, day("2024-01-01"), day("2024-04-30"))
    rows = []
    for i in range(121):
        date = day("2024-01-01") + dt.timedelta(i)
        weekend = 15 if date.weekday() > 4 else 0
        rows += [("A1", date)] * (40 + weekend + 20 * (i >= 70) + draw.randrange(-4, 5))
        rows += [("B1", date)] * (40 + weekend + draw.randrange(-4, 5))
    trips = spark.createDataFrame(rows, "city_id string, date date")
    (found,) = shifts.city_demand_shifts(trips, cities, calendar).collect()
    assert found.city_id == "A1" and abs((found.shift_date - day("2024-01-01")).days - 70) <= 3
    assert found.trips_per_day_after - found.trips_per_day_before == pytest.approx(20, abs=3)
    assert shifts.city_demand_shifts(trips.limit(0), cities, calendar).collect() == []


def test_clustered_files_hold_few_of_a_week_or_a_rider(spark, data_root, scratch):
    location = str(data_root / "sf0.01")
    clean = jobs.trips_load_validated(spark, location, scratch)
    for _ in range(2):  # writing again replaces the table
        stored = layouts.write_clustered(spark, clean, f"{scratch}/clustered", rows_per_file=50)
    rows = stored.select("trip_id", "date", "passenger_id", "stored_file").toPandas()
    assert sorted(rows["trip_id"]) == sorted(r.trip_id for r in clean.select("trip_id").collect())
    files = rows["stored_file"].nunique()
    assert files >= 1_000 and rows.groupby("stored_file").size().max() <= 50
    days = rows.groupby("date")["stored_file"].agg(set).sort_index()
    weeks = [len(set.union(*days.iloc[i : i + 7])) for i in range(len(days) - 6)]
    riders = rows.groupby("passenger_id")["stored_file"].agg(["size", "nunique"])
    riders = riders[riders["size"] < 0.01 * len(rows)]
    assert max(weeks) < files / 10 and riders["nunique"].max() < files / 10


def test_joining_drivers_does_not_move_the_stored_trips(spark, data_root, scratch):
    joined = jobs.trips_bucketed_table(spark, str(data_root / "sf0.001"), scratch, table="trips_by_id_test", buckets=16)
    joined = jobs.trips_bucketed_table(spark, str(data_root / "sf0.001"), scratch, table="trips_by_id_test", buckets=16)
    assert joined.count() == read_clean(spark, f"{scratch}/trips_clean").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    stored, assignments = plan.split("SortMergeJoin")[1].split("HashAggregate", 1) if "HashAggregate" in plan else (plan, "")
    assert "trips_by_id_test" in stored and "Exchange" not in stored.split("trips_by_id_test")[0]


def test_stored_trips_stay_in_few_buckets_when_joined(spark, data_root, scratch):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        joined = jobs.trips_bucketed_table(spark, str(data_root / "sf0.001"), scratch, table="trips_in_few_buckets", buckets=4)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stored = plan.split("SortMergeJoin")[1].split("trips_in_few_buckets")[0]
    assert "FileScan" in stored and "Exchange" not in stored
