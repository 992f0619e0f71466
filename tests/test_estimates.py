"""Reports whose values are estimates or fitted models, checked against exact or brute-force results."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fareline import jobs
from fareline.plans import ratings
from fareline.sources import Tables


def locations(root):
    return [str(p) for p in (root / "sf0.001", root / "odd", root / "sf0.01") if p.exists()]


@pytest.fixture(scope="module")
def data_sets(data_root):
    found = locations(data_root)
    if not found:
        pytest.skip("no test data")
    return found


def known_current_trips(spark, location):
    t = Tables(spark, location)
    return t.current_trips().join(t.dim_city().select("city_id"), "city_id", "left_semi")


def test_approximate_fare_quantiles_are_within_one_percent_in_rank(spark, data_sets):
    for location in data_sets:
        fares = defaultdict(list)
        rows = (
            known_current_trips(spark, location)
            .filter(F.col("fare_amount").isNotNull())
            .select("city_id", F.trunc("date", "month").alias("month"), "fare_amount")
            .collect()
        )
        for r in rows:
            fares[(r["city_id"], r["month"])].append(r["fare_amount"])
        got = jobs.fare_quantiles_approx(spark, location).collect()
        assert {(r["city_id"], r["month"]) for r in got} == set(fares)
        for r in got:
            values = sorted(fares[(r["city_id"], r["month"])])
            n = len(values)
            assert r["n"] == n
            for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
                v = r[name]
                assert v in values
                # ranks (1-based) that the value occupies in the sorted group, in exact fractions
                lo = values.index(v) + 1
                hi = n - values[::-1].index(v)
                target = Fraction(str(q)) * n
                slack = Fraction(n, 100)
                exact = values[max(1, math.ceil(target)) - 1]
                assert v == exact or lo - slack <= target <= hi + slack, (location, r["city_id"], r["month"], name)


def test_approximate_distinct_riders_are_within_five_percent(spark, data_sets):
    for location in data_sets:
        rides = known_current_trips(spark, location).filter(F.col("passenger_id").isNotNull())
        rides = rides.withColumn("month", F.trunc("date", "month"))
        exact = {
            (r["city_id"], r["month"]): (r["p"], r["t"])
            for r in rides.groupBy("city_id", "month").agg(F.count_distinct("passenger_id").alias("p"), F.count("*").alias("t")).collect()
        }
        exact.update(
            {
                (r["city_id"], None): (r["p"], r["t"])
                for r in rides.groupBy("city_id").agg(F.count_distinct("passenger_id").alias("p"), F.count("*").alias("t")).collect()
            }
        )
        got = {(r["city_id"], r["month"]): (r["passengers"], r["trips"]) for r in jobs.distinct_passengers_approx(spark, location).collect()}
        assert set(got) == set(exact)
        for key, (p, t) in exact.items():
            assert got[key][1] == t
            assert abs(got[key][0] - p) <= 0.05 * p, (location, key)


def test_demand_forecast_uses_only_earlier_months_and_is_accurate(spark, data_root):
    location = str(data_root / "sf0.01")
    t = Tables(spark, location)
    got = jobs.monthly_demand_forecast(spark, location).collect()
    held_out = t.dim_date().agg(F.max("start_of_month")).first()[0]
    known = known_current_trips(spark, location).join(t.dim_date().select("date"), "date", "left_semi")
    actual = {r["city_id"]: r["n"] for r in known.filter(F.trunc("date", "month") == held_out).groupBy("city_id").agg(F.count("*").alias("n")).collect()}
    assert {r["city_id"] for r in got} == set(actual)
    errors = []
    for r in got:
        assert r["month"] == held_out
        assert r["actual_trips"] == actual[r["city_id"]]
        assert r["predicted_trips"] > 0
        expected_error = 100 * abs(r["predicted_trips"] - r["actual_trips"]) / r["actual_trips"]
        assert math.isclose(r["abs_pct_error"], expected_error, rel_tol=1e-9)
        errors.append(r["abs_pct_error"])
    assert sum(errors) / len(errors) <= 20


def test_forecast_ignores_the_held_out_month(spark, data_root, scratch):
    """Changing the held-out month's trips changes actual_trips but never predicted_trips."""
    location = str(data_root / "sf0.001")
    t = Tables(spark, location)
    held_out = t.dim_date().agg(F.max("start_of_month")).first()[0]
    trips, dates, cities = t.current_trips(), t.dim_date(), t.dim_city()
    from fareline.plans import demand

    base = {r["city_id"]: r["predicted_trips"] for r in demand.monthly_demand_forecast(trips, dates, cities).collect()}
    doubled = trips.unionByName(trips.filter(F.trunc("date", "month") == held_out).withColumn("trip_id", F.concat(F.col("trip_id"), F.lit("x"))))
    again = {r["city_id"]: r["predicted_trips"] for r in demand.monthly_demand_forecast(doubled, dates, cities).collect()}
    assert base == again


def test_rating_model_beats_city_means_on_held_out_trips(spark, data_root):
    location = str(data_root / "sf0.01")
    t = Tables(spark, location)
    scored = jobs.passenger_rating_model(spark, location)
    test_trips = known_current_trips(spark, location).filter(F.col("passenger_rating").between(1, 10)).filter(F.col("trip_id").endswith("7"))
    assert scored.count() == test_trips.count()
    assert scored.filter(~F.col("trip_id").endswith("7")).count() == 0
    assert scored.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 10)).count() == 0
    mae = scored.agg(F.avg(F.abs(F.col("actual_rating") - F.col("predicted_rating")))).first()[0]
    baseline = ratings.city_mean_baseline_mae(t.current_trips(), t.dim_city()).first()["mae"]
    assert mae <= 1.02 * baseline, (mae, baseline)


def test_rider_segments_cover_every_rider_once(spark, data_sets):
    location = data_sets[0]
    seg = jobs.passenger_segments(spark, location)
    assert "fact_trips" not in seg._jdf.queryExecution().toString()  # the ride log is read once, before the refinement
    riders = Tables(spark, location).current_trips().filter(F.col("passenger_id").isNotNull()).select("passenger_id").distinct()
    assert seg.count() == riders.count()
    assert seg.select("passenger_id").distinct().count() == seg.count()
    segments = {r["segment"] for r in seg.select("segment").distinct().collect()}
    assert segments <= {0, 1, 2, 3} and len(segments) >= 2
    # The most frequent riders are not spread over every segment.
    heavy = seg.orderBy(F.col("trips").desc()).limit(5).select("segment").distinct().count()
    assert heavy < 4


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1"])
def test_return_forecast_beats_the_overall_rate(spark, data_root, data_set):
    rows = jobs.passenger_return_forecast(spark, str(data_root / data_set))
    miss = F.pow(F.col("return_probability") - F.col("returned").cast("int"), 2)
    got = rows.agg(F.avg(F.col("returned").cast("int")).alias("s"), F.avg(miss).alias("miss"), F.count("*").alias("n")).first()
    assert got.n == rows.select("passenger_id", "city_id").distinct().count()
    assert got.miss <= 0.95 * got.s * (1 - got.s)
