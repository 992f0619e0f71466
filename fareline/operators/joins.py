"""Joins to the dimensions and between small aggregates.

Dimension tables (cities, calendar, targets) are broadcast only after their
estimated size is checked against a limit; above it the join is left to Spark,
which plans a sort-merge join and may still switch to a broadcast at run time
under adaptive execution when the real size turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of ``df`` in bytes, or None when it is unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    # py4j returns Scala's BigInt as a Python int; older gateways hand back the JVM object.
    return size if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``limit_bytes``."""
    size = estimated_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def join_dimension(fact: DataFrame, dim: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join a fact to a dimension, broadcasting the dimension if it is small."""
    return fact.join(broadcast_if_small(dim), keys, how)


def with_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner-join to the city table on the exact ``city_id``; unknown codes drop."""
    return join_dimension(df, cities.select("city_id", "city_name"), "city_id")


def known_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep rows whose ``city_id`` is exactly a city key, without adding columns."""
    return join_dimension(df, cities.select("city_id"), "city_id", "left_semi")


def in_calendar(df: DataFrame, dates: DataFrame, columns=("date",)) -> DataFrame:
    """Inner-join to the calendar on ``date``, keeping ``columns`` of it."""
    cols = list(dict.fromkeys(["date", *columns]))
    return join_dimension(df, dates.select(*cols), "date")


def join_left_fill(preserved: DataFrame, other: DataFrame, keys, fill: dict) -> DataFrame:
    """Left outer join that keeps every preserved row and fills missing measures."""
    joined = preserved.join(other, keys, "left")
    return joined.fillna(fill) if fill else joined
