"""Laws the reports obey on real tables, and the shape of their physical plans."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline import jobs
from fareline.plans import demand, fares, loyalty, riders
from fareline.sources import Tables

READ_ONLY_REPORTS = [
    "calendar_build",
    "city_fare_summary",
    "city_fare_summary_all_trips",
    "city_fare_vs_distance",
    "city_focus_labels",
    "daily_trips_rolling",
    "daily_volume_anomalies",
    "day_type_fare_comparison",
    "day_type_preference",
    "distance_band_summary",
    "distinct_passengers_approx",
    "fare_extreme_cities",
    "fare_outliers",
    "fare_quantiles_approx",
    "fare_quantiles_by_city",
    "fare_rate_fit",
    "high_frequency_city_contribution",
    "highest_revenue_month",
    "month_over_month_growth",
    "monthly_demand_forecast",
    "monthly_target_achievement",
    "monthly_target_achievement_corrected",
    "monthly_trip_target_performance",
    "monthly_trip_target_performance_by_year_month",
    "passenger_aggregates_check",
    "passenger_cohort_retention",
    "passenger_frequency_distribution",
    "passenger_rating_model",
    "passenger_summary_build",
    "passenger_summary_reconciliation",
    "passenger_type_derived",
    "passenger_type_label_audit",
    "peak_low_demand_months",
    "quarterly_target_performance",
    "rating_distribution",
    "rating_extreme_cities",
    "ratings_by_city_passenger_type",
    "repeat_distribution_build",
    "repeat_frequency_by_focus",
    "repeat_frequency_contribution",
    "repeat_frequency_contribution_corrected",
    "repeat_frequency_pivot",
    "repeat_frequency_pivot_corrected",
    "repeat_passenger_rate",
    "repeat_passenger_rate_by_month_name",
    "repeat_passenger_rate_by_year_month",
    "repeat_rate_extremes",
    "table_profile",
    "target_achievement_by_focus",
    "target_coverage_gaps",
    "top_bottom_cities_by_new_passengers",
    "top_bottom_cities_by_trips",
    "top_passengers_by_city",
    "trip_target_periods",
    "trips_duplicate_report",
    "trips_late_arrivals",
    "trips_quarantine",
    "weekday_weekend_demand",
    "city_rating_target_gap",
    "repeat_passenger_rate_rebuilt",
    "new_passenger_target_performance_rebuilt",
    "city_fare_per_km_trend",
    "passenger_type_mix",
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def small(data_root):
    location = data_root / "sf0.001"
    if not location.exists():
        pytest.skip("no test data")
    return str(location)


@pytest.fixture(scope="module")
def medium(data_root):
    location = data_root / "sf0.01"
    if not location.exists():
        pytest.skip("no test data")
    return str(location)


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def subtree(lines, i):
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    out = []
    for line in lines[i + 1 :]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        out.append(line)
    return out


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_plan_has_no_python_no_pairs_and_no_global_window_over_trips(spark, small, name):
    plan = final_plan(getattr(jobs, name)(spark, small))
    assert not any(op in plan for op in PYTHON_OPERATORS), name
    assert not any(op in plan for op in PAIR_OPERATORS), name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = subtree(lines, i)
            # A window or sort over all rows is fine only over aggregated rows.
            assert any("Aggregate" in x for x in below), (name, line)


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_windows_run_over_aggregated_rows_not_raw_trips(spark, small, name):
    """A window partitions its input by key in one task per key, so it must never see raw trips:
    a hot trip, rider or city would land in one task. Below every window, an aggregation comes
    before any scan of the ride log."""
    lines = final_plan(getattr(jobs, name)(spark, small)).splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line and "WindowGroupLimit" not in line:
            continue
        for below in subtree(lines, i):
            if "Aggregate" in below:
                break
            assert not ("Scan parquet" in below and "fact_trips" in below), (name, line.strip()[:120])


def test_fare_shares_total_one_hundred(spark, medium):
    shares = [r["trip_percentage_contribution"] for r in jobs.city_fare_summary(spark, medium).collect()]
    assert abs(sum(shares) - Decimal(100)) <= Decimal("0.01") * len(shares)
    for row in jobs.repeat_frequency_pivot_corrected(spark, medium).collect():
        buckets = [v for k, v in row.asDict().items() if k.endswith("-Trips")]
        assert abs(sum(buckets) - Decimal(100)) <= Decimal("0.01") * len(buckets)


def test_rebuilt_summary_adds_up(spark, medium):
    rows = jobs.passenger_summary_build(spark, medium).collect()
    assert rows
    assert all(r["new_passengers"] + r["repeat_passengers"] == r["total_passengers"] for r in rows)


def test_weekday_and_weekend_trips_add_up_to_calendar_trips(spark, medium):
    t = Tables(spark, medium)
    known = t.current_trips().join(t.dim_city(), "city_id").join(t.dim_date().select("date"), "date", "left_semi")
    per_name = {r["city_name"]: r["count"] for r in known.groupBy("city_name").count().collect()}
    got = {r["city_name"]: r["total_weekday_trips"] + r["total_weekend_trips"] for r in jobs.weekday_weekend_demand(spark, medium).collect()}
    assert got == per_name


def test_monthly_kpi_trips_sum_to_city_trips(spark, medium):
    t = Tables(spark, medium)
    from fareline.plans import exports

    kpis = exports.monthly_city_kpis(t.current_trips(), t.dim_city())
    per_city = {r["city_id"]: r["n"] for r in kpis.groupBy("city_id").agg(F.sum("trips").alias("n")).collect()}
    known = t.current_trips().join(t.dim_city(), "city_id", "left_semi")
    assert per_city == {r["city_id"]: r["count"] for r in known.groupBy("city_id").count().collect()}


def test_repartitioning_the_input_changes_nothing(spark, medium):
    t = Tables(spark, medium)
    trips, cities, dates = t.current_trips(), t.dim_city(), t.dim_date()
    shuffled = t.fact_trips().repartition(37, "passenger_id")
    from fareline.operators.current import current_versions

    again = current_versions(shuffled)
    for build in (
        lambda x: fares.city_fare_summary(x, cities),
        lambda x: demand.daily_trips_rolling(x, dates, cities),
        lambda x: riders.passenger_summary_build(x, cities),
        lambda x: riders.top_passengers_by_city(x, cities),
        lambda x: loyalty.repeat_passenger_rate(t.passenger_summary(), cities),
    ):
        assert sorted(map(tuple, build(trips).collect())) == sorted(map(tuple, build(again).collect()))


def test_trips_of_a_shared_account_are_split_over_tasks(spark):
    """Half of all trips belong to one rider, yet no task joins them alone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    trips = spark.range(0, 400_000, 1, 8).selectExpr(
        "cast(id as string) as trip_id",
        "'AA01' as city_id",
        "if(id % 2 = 0, 0, id) as passenger_id",
        "date_add(date'2024-01-01', cast(id % 90 as int)) as date",
        "'new' as passenger_type",
    )
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = riders.passenger_type_derived(trips)
        plan = final_plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
