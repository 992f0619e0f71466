"""The reports reproduce published figures of a six-month study of ten cities.

The study printed its monthly trip counts and targets, its monthly passenger
summary, and figures derived from them. The inputs are rebuilt here from those
printed tables: each city-month's trip count is expanded into that many trips
(425,903 in all) with a positive distance. The new-passenger targets, rating
targets and mean ratings were not printed; they are the values that reproduce
the printed rating gaps. Ratings are a mix of two adjacent whole values
chosen to give each city its mean.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline.plans import demand, fares, loyalty, targets
from fareline.schemas import TABLES
from fareline.sources import build_calendar

MONTHS = [dt.date(2024, m, 1) for m in range(1, 7)]

# Trips per month (January to June) and the trip target for Q1 / Q2.
TRIPS = {
    "Chandigarh": ([6810, 7387, 6569, 5566, 6620, 6029], (7000, 6000)),
    "Coimbatore": ([3651, 3404, 3680, 3661, 3550, 3158], (3500, 3500)),
    "Indore": ([6737, 7210, 7019, 7415, 7787, 6288], (7000, 7500)),
    "Jaipur": ([14976, 15872, 13317, 11406, 11475, 9842], (13000, 9500)),
    "Kochi": ([7344, 7688, 9495, 9762, 10014, 6399], (7500, 9000)),
    "Lucknow": ([10858, 12060, 11224, 10212, 9705, 10240], (13000, 11000)),
    "Mysore": ([2485, 2668, 2633, 2603, 3007, 2842], (2000, 2500)),
    "Surat": ([8358, 9069, 9267, 9831, 9774, 8544], (9000, 10000)),
    "Vadodara": ([4775, 5228, 5598, 5941, 5799, 4685], (6000, 6500)),
    "Visakhapatnam": ([4468, 4793, 4877, 4938, 4812, 4478], (4500, 5000)),
}

# Total and repeat passengers per month.
PASSENGERS = {
    "Chandigarh": ([4640, 4957, 4100, 3285, 3699, 3297], [720, 853, 872, 789, 969, 867]),
    "Coimbatore": ([2214, 1993, 1965, 1722, 1543, 1628], [392, 346, 427, 480, 504, 402]),
    "Indore": ([3876, 3981, 3833, 3646, 3591, 3152], [1033, 1103, 1091, 1295, 1563, 1131]),
    "Jaipur": ([11845, 12450, 9257, 7856, 7174, 6956], [1422, 1661, 1840, 1736, 1842, 1181]),
    "Kochi": ([5660, 5372, 6213, 6515, 6222, 4060], [795, 1005, 1348, 1576, 1853, 1049]),
    "Lucknow": ([4896, 5188, 4781, 3807, 3487, 3698], [1431, 1659, 1622, 1496, 1662, 1727]),
    "Mysore": ([2129, 2290, 2194, 2072, 2270, 2203], [172, 183, 208, 236, 349, 329]),
    "Surat": ([3616, 3567, 3440, 3394, 3217, 3030], [1184, 1313, 1494, 1551, 1606, 1490]),
    "Vadodara": ([2633, 2756, 2522, 2499, 2256, 1807], [544, 610, 759, 862, 868, 703]),
    "Visakhapatnam": ([3163, 3170, 3093, 2837, 2890, 2702], [650, 790, 923, 992, 951, 802]),
}

# New-passenger target Q1 / Q2, mean passenger rating, rating target.
SCORECARD = {
    "Chandigarh": ((4000, 3000), "7.98", "8.00"),
    "Coimbatore": ((1500, 1000), "7.88", "8.25"),
    "Indore": ((2700, 2000), "7.83", "8.00"),
    "Jaipur": ((12000, 6000), "8.58", "8.25"),
    "Kochi": ((5000, 4000), "8.52", "8.50"),
    "Lucknow": ((3200, 2000), "6.49", "7.25"),
    "Mysore": ((2000, 2000), "8.70", "8.50"),
    "Surat": ((2000, 1500), "6.42", "7.00"),
    "Vadodara": ((1800, 1500), "6.61", "7.50"),
    "Visakhapatnam": ((2500, 2000), "8.43", "8.50"),
}

FOCUS = {
    "Tourism-Focused": ["Jaipur", "Kochi", "Mysore", "Visakhapatnam"],
    "Business-Focused": ["Indore", "Lucknow", "Surat", "Vadodara"],
}

CITY_ID = {name: f"X{i:02d}" for i, name in enumerate(sorted(TRIPS))}


@pytest.fixture(scope="module")
def study(spark):
    cities = spark.createDataFrame([(cid, name) for name, cid in CITY_ID.items()], TABLES["dim_city"])
    dates = build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    counts = []
    for name, (monthly, _) in TRIPS.items():
        total = sum(monthly)
        mean = Decimal(SCORECARD[name][1])
        low = math.floor(mean)
        high_count = round((mean - low) * total)  # this many trips rate low + 1, the rest low
        offset = 0
        for month, n in zip(MONTHS, monthly):
            counts.append((CITY_ID[name], month, n, offset, low, high_count))
            offset += n
    plan = spark.createDataFrame(counts, "city_id string, month date, n int, offset int, low int, high_count int")
    i = F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")
    trips = plan.select("*", i).select(
        F.concat_ws("-", "city_id", F.date_format("month", "yyyyMM"), F.col("i").cast("string")).alias("trip_id"),
        F.date_add("month", (F.col("i") - 1) % 28).alias("date"),
        "city_id",
        (F.col("offset") + F.col("i")).cast("bigint").alias("passenger_id"),
        F.lit("new").alias("passenger_type"),
        F.lit(Decimal("5.00")).cast("decimal(10,2)").alias("distance_travelled_km"),
        F.lit(Decimal("100.00")).cast("decimal(12,2)").alias("fare_amount"),
        (F.col("low") + F.when(F.col("offset") + F.col("i") <= F.col("high_count"), 1).otherwise(0)).cast("int").alias("passenger_rating"),
        F.lit(8).alias("driver_rating"),
        F.to_timestamp(F.date_add("month", (F.col("i") - 1) % 28)).alias("loaded_at"),
    )
    summary_rows, trip_goals, new_goals = [], [], []
    for name, (total, repeat) in PASSENGERS.items():
        for q, month in enumerate(MONTHS):
            summary_rows.append((month, CITY_ID[name], total[q], total[q] - repeat[q], repeat[q]))
            trip_goals.append((month, CITY_ID[name], TRIPS[name][1][q // 3]))
            new_goals.append((month, CITY_ID[name], SCORECARD[name][0][q // 3]))
    return {
        "cities": cities,
        "dates": dates,
        "trips": trips.cache(),
        "summary": spark.createDataFrame(summary_rows, TABLES["fact_passenger_summary"]),
        "trip_targets": spark.createDataFrame(trip_goals, TABLES["monthly_target_trips"]),
        "new_targets": spark.createDataFrame(new_goals, TABLES["monthly_target_new_passengers"]),
        "rating_targets": spark.createDataFrame(
            [(CITY_ID[n], Decimal(v[2])) for n, v in SCORECARD.items()], TABLES["city_target_passenger_rating"]
        ),
    }


def test_trip_counts_and_shares(study):
    assert study["trips"].count() == 425903
    rows = {r["city_name"]: (r["total_trips"], r["trip_percentage_contribution"]) for r in fares.city_fare_summary(study["trips"], study["cities"]).collect()}
    assert rows["Jaipur"] == (76888, Decimal("18.05"))
    assert rows["Lucknow"] == (64299, Decimal("15.10"))
    assert rows["Mysore"] == (16238, Decimal("3.81"))


def test_trips_against_target(study):
    rows = targets.monthly_trip_target_performance(study["trips"], study["trip_targets"], study["cities"]).collect()
    assert len(rows) == 60
    assert sum(r["performance_status"] == "Above Target" for r in rows) == 30
    by = {(r["city_name"], r["month_name"]): r["percentage_difference"] for r in rows}
    assert by[("Jaipur", "January")] == Decimal("15.20")
    assert by[("Kochi", "June")] == Decimal("-28.90")


def test_new_passenger_ranking(study):
    rows = {(r["category"], r["city_name"]): r["total_new_passengers"] for r in loyalty.top_bottom_cities_by_new_passengers(study["summary"], study["cities"]).collect()}
    assert rows == {
        ("Top 3", "Jaipur"): 45856,
        ("Top 3", "Kochi"): 26416,
        ("Top 3", "Chandigarh"): 18908,
        ("Bottom 3", "Surat"): 11626,
        ("Bottom 3", "Vadodara"): 10127,
        ("Bottom 3", "Coimbatore"): 8514,
    }


def test_repeat_passenger_rates(study):
    rows = loyalty.repeat_passenger_rate(study["summary"], study["cities"]).collect()
    assert len(rows) == 60
    by = {(r["city_name"], r["month_name"]): r for r in rows}
    assert by[("Mysore", "February")]["monthly_repeat_passenger_rate"] == Decimal("7.99")
    assert by[("Surat", "May")]["monthly_repeat_passenger_rate"] == Decimal("49.92")
    city = {r["city_name"]: r["city_repeat_passenger_rate"] for r in rows}
    assert (city["Chandigarh"], city["Lucknow"], city["Mysore"], city["Surat"]) == (
        Decimal("21.14"),
        Decimal("37.12"),
        Decimal("11.23"),
        Decimal("42.63"),
    )


def test_trip_ranking_and_peak_months(study):
    ranked = {r["city_name"]: r["rank_performance"] for r in demand.top_bottom_cities_by_trips(study["trips"], study["cities"]).collect()}
    assert ranked == {
        "Jaipur": "Top 3",
        "Lucknow": "Top 3",
        "Surat": "Top 3",
        "Visakhapatnam": "Bottom 3",
        "Coimbatore": "Bottom 3",
        "Mysore": "Bottom 3",
    }
    peaks = demand.peak_low_demand_months(study["trips"], study["cities"]).collect()
    assert len(peaks) == 20
    jaipur = {r["Demand_Type"]: (r["month_name"], r["Total_Trips"]) for r in peaks if r["City_Name"] == "Jaipur"}
    assert jaipur == {"Peak": ("February", 15872), "Low": ("June", 9842)}


def test_repeat_rate_extremes(study):
    rows = {(r["analysis_type"], r["category"], r["name"]): r["rpr_percentage"] for r in loyalty.repeat_rate_extremes(study["summary"], study["cities"], study["dates"]).collect()}
    assert rows == {
        ("City Analysis", "Top 2 Cities", "Surat"): Decimal("42.63"),
        ("City Analysis", "Top 2 Cities", "Lucknow"): Decimal("37.12"),
        ("City Analysis", "Bottom 2 Cities", "Jaipur"): Decimal("17.43"),
        ("City Analysis", "Bottom 2 Cities", "Mysore"): Decimal("11.23"),
        ("Month Analysis", "Month with Highest RPR%", "May"): Decimal("33.47"),
        ("Month Analysis", "Month with Lowest RPR%", "January"): Decimal("18.68"),
    }


def test_scorecard_as_written_and_corrected(study):
    args = (study["summary"], study["trips"], study["cities"], study["trip_targets"], study["new_targets"], study["rating_targets"])
    written = targets.monthly_target_achievement(*args, focus=FOCUS).collect()
    assert len(written) == 60
    statuses = [r["total_trips_status"] for r in written]
    assert (statuses.count("Exceeded"), statuses.count("Missed"), statuses.count("Met")) == (3, 57, 0)
    gaps = {r["city_name"]: r["avg_rating_pct_diff"] for r in written}
    assert (gaps["Indore"], gaps["Lucknow"], gaps["Jaipur"], gaps["Chandigarh"]) == (
        Decimal("-2.13"),
        Decimal("-10.48"),
        Decimal("4.00"),
        Decimal("-0.25"),
    )
    corrected = targets.monthly_target_achievement_corrected(*args, focus=FOCUS).collect()
    assert sum(r["total_trips_status"] == "Exceeded" for r in corrected) == 30
    br2 = {(r["city_name"], r["month_name"]): r["percentage_difference"] for r in targets.monthly_trip_target_performance(study["trips"], study["trip_targets"], study["cities"]).collect()}
    assert {(r["city_name"], r["month_name"]): r["total_trips_pct_diff"] for r in corrected} == br2
