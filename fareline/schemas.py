"""Declared schemas of the ride-operations tables.

Every table is read with one of these schemas; nothing is inferred. The raw ride
log keeps its delivery timestamp ``loaded_at`` so that the current version of a
trip can be chosen, and its ``passenger_id`` so that rider history can be
rebuilt.
"""

from __future__ import annotations

from pyspark.sql import types as T

FACT_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("passenger_type", T.StringType()),
        T.StructField("distance_travelled_km", T.DecimalType(10, 2)),
        T.StructField("fare_amount", T.DecimalType(12, 2)),
        T.StructField("passenger_rating", T.IntegerType()),
        T.StructField("driver_rating", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TRIP_DRIVERS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("assignment_no", T.IntegerType()),
        T.StructField("driver_id", T.LongType()),
    ]
)

DIM_CITY = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("start_of_month", T.DateType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_type", T.StringType()),
    ]
)

FACT_PASSENGER_SUMMARY = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("new_passengers", T.LongType()),
        T.StructField("repeat_passengers", T.LongType()),
    ]
)

DIM_REPEAT_TRIP_DISTRIBUTION = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("trip_count", T.StringType()),
        T.StructField("repeat_passenger_count", T.LongType()),
    ]
)

MONTHLY_TARGET_TRIPS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("total_target_trips", T.LongType()),
    ]
)

MONTHLY_TARGET_NEW_PASSENGERS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("target_new_passengers", T.LongType()),
    ]
)

CITY_TARGET_PASSENGER_RATING = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("target_avg_passenger_rating", T.DecimalType(4, 2)),
    ]
)

# Table name -> schema, for every table the library reads.
TABLES: dict[str, T.StructType] = {
    "fact_trips": FACT_TRIPS,
    "trip_drivers": TRIP_DRIVERS,
    "dim_city": DIM_CITY,
    "dim_date": DIM_DATE,
    "fact_passenger_summary": FACT_PASSENGER_SUMMARY,
    "dim_repeat_trip_distribution": DIM_REPEAT_TRIP_DISTRIBUTION,
    "monthly_target_trips": MONTHLY_TARGET_TRIPS,
    "monthly_target_new_passengers": MONTHLY_TARGET_NEW_PASSENGERS,
    "city_target_passenger_rating": CITY_TARGET_PASSENGER_RATING,
}

TRIP_COLUMNS = [f.name for f in FACT_TRIPS.fields]
