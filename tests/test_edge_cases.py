"""Edge cases of the reports on small tables built here (made-up cities, trips and targets)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline.functions import exact
from fareline.plans import demand, fares, loyalty, riders, targets
from fareline.schemas import TABLES

UTC = dt.timezone.utc
JAN = dt.date(2024, 1, 1)


def trips_df(spark, rows):
    """Trips from (trip_id, city_id, date, fare, km[, passenger_rating]) with the other columns filled in."""
    full = []
    for i, row in enumerate(rows):
        tid, city, day, fare, km = row[:5]
        rating = row[5] if len(row) > 5 else 8
        full.append(
            (
                tid,
                day,
                city,
                1000 + i,
                "new",
                None if km is None else Decimal(str(km)),
                None if fare is None else Decimal(str(fare)),
                rating,
                8,
                dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC),
            )
        )
    return spark.createDataFrame(full, TABLES["fact_trips"])


def cities_df(spark, pairs):
    return spark.createDataFrame(pairs, TABLES["dim_city"])


def dates_df(spark, days):
    rows = [(d, d.replace(day=1), d.strftime("%B"), "Weekend" if d.weekday() >= 5 else "Weekday") for d in days]
    return spark.createDataFrame(rows, TABLES["dim_date"])


def one_city(spark):
    return cities_df(spark, [("AA01", "Alpha")])


def test_fare_summary_filters_distance_and_shares(spark):
    trips = trips_df(spark, [("T1", "AA01", JAN, 100, 10), ("T2", "AA01", JAN, 100, 20), ("T3", "AA01", JAN, 40, 0)])
    br1 = fares.city_fare_summary(trips, one_city(spark)).collect()[0]
    assert (br1["total_trips"], br1["avg_fare_per_km"], br1["avg_fare_per_trip"], br1["trip_percentage_contribution"]) == (
        2,
        Decimal("7.50"),
        Decimal("100.00"),
        Decimal("100.00"),
    )
    assert fares.city_fare_summary_all_trips(trips, one_city(spark)).collect()[0]["trip_percentage_contribution"] == Decimal("66.67")
    pq2 = fares.city_fare_vs_distance(trips, one_city(spark)).collect()[0]
    assert (pq2["Average_fare_per_trip"], pq2["Average_Distance"]) == (Decimal("80.00"), Decimal("10.00"))


def test_null_fare_counts_only_in_the_per_trip_denominator(spark):
    trips = trips_df(spark, [("T1", "AA01", JAN, 100, 5), ("T2", "AA01", JAN, None, 5)])
    assert fares.city_fare_summary(trips, one_city(spark)).collect()[0]["avg_fare_per_trip"] == Decimal("100.00")
    assert fares.city_fare_vs_distance(trips, one_city(spark)).collect()[0]["Average_fare_per_trip"] == Decimal("50.00")


def target_rows(spark, rows):
    return spark.createDataFrame(rows, TABLES["monthly_target_trips"])


def test_trip_target_equal_zero_and_missing_trips(spark):
    cities = cities_df(spark, [("AA01", "Alpha"), ("BB01", "Beta"), ("CC01", "Gamma")])
    feb = dt.date(2024, 2, 1)
    trips = trips_df(spark, [("T1", "AA01", JAN, 10, 1), ("T2", "AA01", JAN, 10, 1), ("T3", "CC01", JAN, 10, 1)])
    goals = target_rows(spark, [(JAN, "AA01", 2), (JAN, "BB01", 10), (feb, "BB01", 5), (JAN, "CC01", 0)])
    rows = targets.monthly_trip_target_performance(trips, goals, cities).collect()
    by = {(r["city_name"], r["month_name"]): r for r in rows}
    assert by[("Alpha", "January")]["performance_status"] == "Below Target"  # equal is not above
    assert by[("Beta", "January")]["total_actual_trips"] == 0
    assert by[("Beta", "January")]["percentage_difference"] == Decimal("-100.00")
    assert by[("Gamma", "January")]["performance_status"] == "Above Target"
    assert by[("Gamma", "January")]["percentage_difference"] is None
    beta = [r["month_name"] for r in rows if r["city_name"] == "Beta"]
    assert beta == ["January", "February"]


def test_three_way_status_says_met_when_equal(spark):
    from fareline.functions.labels import target_status
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(5, 5), (6, 5), (4, 5), (None, 5)], "a long, t long")
    assert [r[0] for r in df.select(target_status(F.col("a"), F.col("t"))).collect()] == ["Met", "Exceeded", "Missed", "Missed"]


def distribution_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["dim_repeat_trip_distribution"])


def test_bucket_reports_as_written_and_corrected(spark):
    feb = dt.date(2024, 2, 1)
    dist = distribution_df(spark, [(JAN, "AA01", "2-Trips", 30), (feb, "AA01", "2-Trips", 10), (JAN, "AA01", "3-Trips", 20), (feb, "AA01", "3-Trips", 40)])
    cities = one_city(spark)
    pivot = loyalty.repeat_frequency_pivot(dist, cities).collect()[0]
    assert (pivot["2-Trips"], pivot["3-Trips"], pivot["4-Trips"], pivot["10-Trips"]) == (Decimal("30.00"), Decimal("40.00"), Decimal("0.00"), Decimal("0.00"))
    corrected = loyalty.repeat_frequency_pivot_corrected(dist, cities).collect()[0]
    assert (corrected["2-Trips"], corrected["3-Trips"]) == (Decimal("40.00"), Decimal("60.00"))
    pq6 = {r["trip_count"]: r["repeat_passenger_contribution"] for r in loyalty.repeat_frequency_contribution(dist, cities).collect()}
    assert pq6 == {"2-Trips": Decimal("20.00"), "3-Trips": Decimal("30.00")}
    c2 = {r["trip_count"]: r["repeat_passenger_contribution"] for r in loyalty.repeat_frequency_contribution_corrected(dist, cities).collect()}
    assert c2 == {"2-Trips": Decimal("40.00"), "3-Trips": Decimal("60.00")}


def test_odd_bucket_labels(spark):
    dist = distribution_df(spark, [(JAN, "AA01", "1-Trips", 5), (JAN, "AA01", "11-Trips", 5), (JAN, "AA01", "junk", 5), (JAN, "AA01", "2-Trips", 5)])
    cities = one_city(spark)
    pivot = loyalty.repeat_frequency_pivot(dist, cities).collect()[0]
    assert pivot["2-Trips"] == Decimal("100.00")
    kept = {r["trip_count"] for r in loyalty.repeat_frequency_contribution(dist, cities).collect()}
    assert kept == {"1-Trips", "11-Trips", "junk", "2-Trips"}


def summary_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["fact_passenger_summary"])


def test_top_and_bottom_keep_ties(spark):
    totals = [9, 8, 7, 7, 3, 2, 1]
    cities = cities_df(spark, [(f"C{i}", f"City{i}") for i in range(len(totals))])
    summary = summary_df(spark, [(JAN, f"C{i}", n, n, 0) for i, n in enumerate(totals)])
    rows = loyalty.top_bottom_cities_by_new_passengers(summary, cities).collect()
    cats = sorted(r["category"] for r in rows)
    assert cats.count("Top 3") == 4 and cats.count("Bottom 3") == 3
    four = summary_df(spark, [(JAN, f"C{i}", n, n, 0) for i, n in enumerate([4, 3, 2, 1])])
    cats = [r["category"] for r in loyalty.top_bottom_cities_by_new_passengers(four, cities).collect()]
    assert sorted(cats) == ["Bottom 3", "Top 3", "Top 3", "Top 3"]


def test_single_month_city_is_peak_and_low(spark):
    trips = trips_df(spark, [("T1", "AA01", JAN, 10, 1), ("T2", "AA01", JAN, 10, 1)])
    rows = demand.peak_low_demand_months(trips, one_city(spark)).collect()
    assert sorted(r["Demand_Type"] for r in rows) == ["Low", "Peak"]


def test_best_month_merges_years_by_name(spark):
    days = [dt.date(2023, 1, 10), dt.date(2024, 1, 10), dt.date(2024, 2, 10)]
    trips = trips_df(spark, [("T1", "AA01", days[0], 60, 1), ("T2", "AA01", days[1], 60, 1), ("T3", "AA01", days[2], 100, 1)])
    row = fares.highest_revenue_month(trips, dates_df(spark, days), one_city(spark)).collect()[0]
    assert (row["month_name"], row["highest_month_revenue"], row["percentage_contribution"]) == ("January", Decimal("120.00"), Decimal("54.55"))


def test_shared_name_merges_in_day_type_counts_but_not_fare_summary(spark):
    cities = cities_df(spark, [("RV01", "Ravel"), ("RV02", "Ravel")])
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 8)]
    trips = trips_df(spark, [("T1", "RV01", days[0], 10, 1), ("T2", "RV02", days[1], 10, 1)])
    pq5 = demand.weekday_weekend_demand(trips, dates_df(spark, days), cities).collect()
    assert [(r["city_name"], r["total_weekday_trips"], r["total_weekend_trips"]) for r in pq5] == [("Ravel", 1, 1)]
    assert len(fares.city_fare_summary(trips, cities).collect()) == 2


def test_dates_outside_the_calendar(spark):
    inside, outside = dt.date(2024, 1, 8), dt.date(2024, 7, 3)
    trips = trips_df(spark, [("T1", "AA01", inside, 10, 1), ("T2", "AA01", outside, 50, 1)])
    dates, cities = dates_df(spark, [inside]), one_city(spark)
    assert fares.highest_revenue_month(trips, dates, cities).collect()[0]["highest_month_revenue"] == Decimal("10.00")
    assert demand.weekday_weekend_demand(trips, dates, cities).collect()[0]["total_weekday_trips"] == 1
    months = {r["month_name"] for r in demand.peak_low_demand_months(trips, cities).collect()}
    assert "July" in months


@pytest.mark.parametrize(("ratings", "target", "gap"), [([7] * 17 + [8] * 83, "8.00", "-2.13")])
def test_rating_gap_rounds_exactly(spark, ratings, target, gap):
    cities = one_city(spark)
    rows = [(f"T{i}", "AA01", JAN, 10, 1, r) for i, r in enumerate(ratings)]
    trips = trips_df(spark, rows)
    summary = summary_df(spark, [(JAN, "AA01", 100, 90, 10)])
    goals = target_rows(spark, [(JAN, "AA01", 100)])
    new_goals = spark.createDataFrame([(JAN, "AA01", 90)], TABLES["monthly_target_new_passengers"])
    rating_goal = spark.createDataFrame([("AA01", Decimal(target))], TABLES["city_target_passenger_rating"])
    row = targets.monthly_target_achievement(summary, trips, cities, goals, new_goals, rating_goal).collect()[0]
    assert row["avg_rating_pct_diff"] == Decimal(gap)  # a mean of 7.83 against 8.00 is -2.125 exactly
    assert (row["total_trips_status"], row["new_passengers_status"]) == ("Met", "Met")


def test_rating_target_gap_counts_only_valid_ratings_and_keeps_cities_without_data(spark):
    cities = cities_df(spark, [("AA01", "Alpha"), ("BB01", "Beta"), ("CC01", "Gamma")])
    trips = trips_df(
        spark,
        [
            ("t1", "AA01", JAN, 10, 2, 8),
            ("t2", "AA01", JAN, 10, 2, 7),
            ("t3", "AA01", JAN, 10, 2, 0),  # out of range: not a rating
            ("t4", "AA01", JAN, 10, 2, None),
            ("t5", "BB01", JAN, 10, 2, 11),  # out of range: Beta has no valid rating
            ("t6", "ZZ99", JAN, 10, 2, 9),  # unknown city
        ],
    )
    rating_targets = spark.createDataFrame(
        [("AA01", Decimal("7.50")), ("BB01", Decimal("7.00"))], TABLES["city_target_passenger_rating"]
    )
    got = {r["city_id"]: r for r in targets.city_rating_target_gap(trips, cities, rating_targets).collect()}
    assert set(got) == {"AA01", "BB01", "CC01"}
    assert got["AA01"]["rated_trips"] == 2
    assert got["AA01"]["avg_passenger_rating"] == Decimal("7.50")
    assert got["AA01"]["rating_gap"] == Decimal("0.00") and got["AA01"]["target_status"] == "Met"
    assert got["BB01"]["rated_trips"] == 0 and got["BB01"]["avg_passenger_rating"] is None
    assert got["BB01"]["rating_gap"] is None and got["BB01"]["target_status"] is None
    assert got["CC01"]["target_avg_passenger_rating"] is None and got["CC01"]["rating_gap"] is None


def test_rebuilt_repeat_rate_keeps_one_sided_months_and_collapses_copies(spark):
    cities = cities_df(spark, [("AA01", "Alpha")])
    feb = dt.date(2024, 2, 1)
    source = spark.createDataFrame(
        [(JAN, "AA01", 10, 10, 0), (JAN, "AA01", 10, 10, 0), (feb, "AA01", 4, 1, 3)], TABLES["fact_passenger_summary"]
    )
    rebuilt = spark.createDataFrame([(feb, "AA01", 5, 1, 4), (dt.date(2024, 3, 1), "AA01", 2, 0, 2)], TABLES["fact_passenger_summary"])
    got = {r["month"]: r for r in loyalty.repeat_passenger_rate_rebuilt(source, rebuilt, cities).collect()}
    assert set(got) == {JAN, feb, dt.date(2024, 3, 1)}
    assert got[JAN]["source_repeat_rate"] == Decimal("0.00") and got[JAN]["rebuilt_total_passengers"] is None
    assert got[feb]["source_repeat_rate"] == Decimal("75.00") and got[feb]["rebuilt_repeat_rate"] == Decimal("80.00")
    assert got[feb]["rate_gap_points"] == Decimal("5.00")
    assert got[dt.date(2024, 3, 1)]["source_total_passengers"] is None and got[dt.date(2024, 3, 1)]["rebuilt_repeat_rate"] == Decimal("100.00")


def test_rebuilt_new_passengers_against_targets_with_copies_zero_and_missing_months(spark):
    cities = cities_df(spark, [("AA01", "Alpha")])
    feb, mar = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    new_targets = spark.createDataFrame(
        [(JAN, "AA01", 4), (JAN, "AA01", 4), (feb, "AA01", 0), (mar, "AA01", 5), (JAN, "ZZ99", 1)],
        TABLES["monthly_target_new_passengers"],
    )
    rebuilt = spark.createDataFrame([(JAN, "AA01", 6, 5, 1), (feb, "AA01", 3, 2, 1)], TABLES["fact_passenger_summary"])
    got = {r["month"]: r for r in targets.new_passenger_target_performance_rebuilt(rebuilt, new_targets, cities).collect()}
    assert set(got) == {JAN, feb, mar}
    assert (got[JAN]["rebuilt_new_passengers"], got[JAN]["performance_status"], got[JAN]["percentage_difference"]) == (
        5,
        "Above Target",
        Decimal("25.00"),
    )
    assert got[feb]["performance_status"] == "Above Target" and got[feb]["percentage_difference"] is None
    assert (got[mar]["rebuilt_new_passengers"], got[mar]["performance_status"], got[mar]["percentage_difference"]) == (
        0,
        "Below Target",
        Decimal("-100.00"),
    )


def test_fare_per_km_trend_skips_gaps_and_bad_distances(spark):
    feb = dt.date(2024, 2, 10)
    trips = trips_df(
        spark,
        [
            ("t1", "AA01", JAN, 20, 2),
            ("t2", "AA01", JAN, 30, 0),  # zero distance: not counted
            ("t3", "AA01", feb, 30, 2),
            ("t4", "AA01", feb, None, 2),  # no fare: counted as a trip, no rate
            ("t5", "AA01", dt.date(2024, 4, 1), 11, 1),
            ("t6", "ZZ99", JAN, 10, 1),  # unknown city
        ],
    )
    got = {r["month"]: r for r in fares.city_fare_per_km_trend(trips, one_city(spark)).collect()}
    assert set(got) == {JAN, feb.replace(day=1), dt.date(2024, 4, 1)}
    assert (got[JAN]["trips"], got[JAN]["avg_fare_per_km"], got[JAN]["prev_avg_fare_per_km"]) == (1, Decimal("10.00"), None)
    assert got[feb.replace(day=1)]["trips"] == 2 and got[feb.replace(day=1)]["avg_fare_per_km"] == Decimal("15.00")
    assert got[feb.replace(day=1)]["fare_per_km_change_pct"] == Decimal("50.00")
    assert got[dt.date(2024, 4, 1)]["prev_avg_fare_per_km"] is None  # March had no trips


def test_passenger_type_mix_counts_delivered_and_derived_labels(spark):
    feb = dt.date(2024, 2, 1)
    rows = [
        ("t1", JAN, "AA01", 7, "new"),
        ("t2", JAN, "AA01", 7, " Repeat"),  # variant spelling of repeated
        ("t3", feb, "AA01", 7, "repeated"),
        ("t4", feb, "AA01", 8, None),  # missing label
        ("t5", feb, "AA01", None, "new"),  # no rider: not counted
        ("t6", JAN, "ZZ99", 9, "new"),  # unknown city
    ]
    full = [
        (tid, day, city, rider, label, Decimal("2.00"), Decimal("10.00"), 8, 8, dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC))
        for tid, day, city, rider, label in rows
    ]
    trips = spark.createDataFrame(full, TABLES["fact_trips"])
    got = {r["month"]: r for r in riders.passenger_type_mix(trips, one_city(spark)).collect()}
    assert set(got) == {JAN, feb}
    jan, fb = got[JAN], got[feb]
    assert (jan["trips"], jan["delivered_new"], jan["delivered_repeated"], jan["derived_new"], jan["derived_repeated"]) == (2, 1, 1, 2, 0)
    assert (fb["trips"], fb["delivered_new"], fb["delivered_repeated"], fb["derived_new"], fb["derived_repeated"]) == (2, 0, 1, 1, 1)
    assert jan["delivered_new_pct"] == Decimal("50.00") and fb["derived_new_pct"] == Decimal("50.00")


def test_means_and_shares_round_once_from_wide_sums(spark):
    row = spark.sql("select cast(1.2349999 as decimal(38,7)) s, cast(123449999 as decimal(38,2)) p, cast(1000000000 as decimal(38,2)) w")
    found = row.select(exact.exact_mean(F.col("s"), F.lit(1)), exact.pct_dec(F.col("p"), F.col("w"))).first()
    assert [str(x) for x in found] == ["1.23", "12.34"]


def test_pivots_place_buckets_by_their_number(spark):
    distribution = spark.createDataFrame([("C1", "2024-01-01", "2-Trips", 1), ("C1", "2024-01-01", "3-trips", 3)], "city_id string, month string, trip_count string, repeat_passenger_count long")
    cities = spark.createDataFrame([("C1", "One")], "city_id string, city_name string")
    for report in (loyalty.repeat_frequency_pivot, loyalty.repeat_frequency_pivot_corrected):
        row = report(distribution, cities).first()
        assert (str(row["2-Trips"]), str(row["3-Trips"])) == ("25.00", "75.00")


def test_every_city_of_the_held_out_month_is_forecast(spark):
    dates = spark.sql("select d as date, cast(trunc(d, 'month') as date) as start_of_month from (select explode(sequence(date'2024-01-01', date'2024-06-30')) d)")
    trips = spark.sql("select * from values ('A', date'2024-01-05'), ('A', date'2024-06-05'), ('B', date'2024-06-06') t(city_id, date)")
    cities = spark.createDataFrame([("A", "a"), ("B", "b")], "city_id string, city_name string")
    found = {r.city_id: r.predicted_trips for r in demand.monthly_demand_forecast(trips, dates, cities).collect()}
    assert set(found) == {"A", "B"} and all(found.values())
