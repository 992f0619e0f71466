"""Reading the ride-operations tables.

A table lives either as ``<location>/<name>.parquet`` (a file or a folder of
Parquet files) or as a catalog table ``<database>.<name>``. Both readers apply
the declared schema, so column pruning and filter pushdown reach the Parquet
scan and no file is sampled to guess types.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from fareline import schemas
from fareline.operators.current import current_versions


@dataclass(frozen=True)
class Databases:
    """The source's two catalog databases; every report takes one of these in place of a folder."""

    trips: str = "trips_db"
    targets: str = "targets_db"

    TARGET_TABLES: ClassVar = ("city_target_passenger_rating", "monthly_target_new_passengers", "monthly_target_trips")
    TRIP_TABLES: ClassVar = ("dim_city", "dim_date", "fact_passenger_summary", "dim_repeat_trip_distribution", "fact_trips")

    def tables(self) -> list[tuple[str, str]]:
        """Database and name of every table."""
        return [(self.trips, n) for n in self.TRIP_TABLES] + [(self.targets, n) for n in self.TARGET_TABLES]


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str | Databases, name: str) -> DataFrame:
    """Read one table from a folder or the two databases with its declared schema."""
    if isinstance(location, Databases):
        database = location.targets if name in location.TARGET_TABLES else location.trips
        return scan_catalog_table(spark, database, name)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def scan_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read ``database.name`` from the session catalog, projected to the declared columns."""
    schema = schemas.TABLES[name]
    df = spark.table(f"{database}.{name}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_databases(spark: SparkSession, location: str, databases: Databases, folder: str) -> None:
    """Load the delivered tables, every row as it is, into the two databases, replacing their tables.

    The tables' files lie under ``folder``.
    """
    for database, name in databases.tables():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        rows = scan_table(spark, location, name)
        rows.write.mode("overwrite").option("path", f"{folder}/{database}/{name}").saveAsTable(f"{database}.{name}")


@dataclass
class Tables:
    """The tables of one data set, read lazily from a folder or the two databases.

    ``current_trips`` is the ride log reduced to the current version of each
    trip (its row with the latest ``loaded_at``); almost every report starts
    from it.
    """

    spark: SparkSession
    location: str | Databases
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.location, name)
        return self._cache[name]

    def fact_trips(self) -> DataFrame:
        return self.table("fact_trips")

    def current_trips(self) -> DataFrame:
        return current_versions(self.fact_trips())

    def trip_drivers(self) -> DataFrame:
        return self.table("trip_drivers")

    def dim_city(self) -> DataFrame:
        return self.table("dim_city")

    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    def passenger_summary(self) -> DataFrame:
        return self.table("fact_passenger_summary")

    def repeat_distribution(self) -> DataFrame:
        return self.table("dim_repeat_trip_distribution")

    def trip_targets(self) -> DataFrame:
        return self.table("monthly_target_trips")

    def new_passenger_targets(self) -> DataFrame:
        return self.table("monthly_target_new_passengers")

    def rating_targets(self) -> DataFrame:
        return self.table("city_target_passenger_rating")
