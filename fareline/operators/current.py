"""Current version of each delivered trip.

The ride log holds re-deliveries (exact copies) and corrections (the same
trip_id with a later ``loaded_at``). The current version of a trip is its row
with the latest ``loaded_at``; rows that tie on ``trip_id`` and ``loaded_at``
are copies, so any one of them may be kept.

Most keys are delivered once, and such a row is current as it stands. So the
rows are first told apart by a count per hashed key, the only step in which
every row sends something over the network, and that is two numbers:

* The hashes seen more than once are marked in a bitmap of fixed size, which
  every task gets. A row whose bit is clear has the only delivery of its key
  and passes on without moving.
* The other rows, with a few that merely share a bit, are merged exactly.

A group of copies may hold a large share of the log, so no step may send all
rows of one key to one task. The exact merge is two hash aggregations, each of
which combines rows on the map side before its shuffle, and one join:

1. Copies collapse in a grouped aggregation on the key, the order column and
   the other columns whose aggregation buffer is not fixed-width (strings).
   Copies are equal in every column, so the extra grouping columns change
   nothing. The remaining columns are carried with ``first``, which keeps the
   aggregation hash-based and lets Catalyst prune the columns no report reads.
   Each map task sends a hot group of copies on as one row.
2. Each key's latest ``order`` is a ``max`` grouped on the key alone. It is
   two narrow columns, also combined on the map side.
3. An inner join on (key, order) = (key, latest) keeps the current rows; the
   latest side has one row per key, so no row is repeated. After step 1 each
   (key, order) pair is unique, so this join has no skewed key even when one
   trip has many versions. A left-semi join would give the same rows, but
   Catalyst pushes a semi join whose condition uses only grouping columns
   below the aggregation, where the collapse would lose its map-side step.

Ordering windows (``row_number`` or a windowed ``max`` over the key) would
send every row of a key, copies included, to one task and sort them there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LATEST = "_latest_version"

BITMAP_BITS = 26
"""Bits of a hash that place it in the bitmap: 8 MB of marks, in at most 1,048,576 words of 64."""

_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def _fixed_width(dtype: T.DataType) -> bool:
    """True when a ``first`` buffer of this type fits Spark's hash aggregation (a mutable fixed-width slot)."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED_WIDTH)


def collapse_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``keys``, where rows equal on ``keys`` are copies.

    A hash aggregation with a map-side partial step; columns keep their order.
    """
    keys = list(keys)
    group = keys + [f.name for f in rows.schema.fields if f.name not in keys and not _fixed_width(f.dataType)]
    carried = [c for c in rows.columns if c not in group]
    return rows.groupBy(*group).agg(*[F.first(c).alias(c) for c in carried]).select(*rows.columns)


def split_repeated(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those surely alone with their ``keys`` and all others.

    Every row whose key comes more than once is among the others.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - BITMAP_BITS)
    seen = rows.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    places = seen.select(F.shiftrightunsigned("_hash", 64 - BITMAP_BITS).alias("_place"))
    marks = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_marks")
    )
    marked = rows.join(F.broadcast(marks), F.shiftright(place, 6) == F.col("_word"), "left")
    repeated = F.coalesce(F.getbit("_marks", place.bitwiseAND(F.lit(63))), F.lit(0)) == 1
    return marked.filter(~repeated).select(*rows.columns), marked.filter(repeated).select(*rows.columns)


def _merged(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key, the row with the greatest ``order``, found by comparing all rows."""
    versions = collapse_copies(rows, [*keys, order])
    renamed = {k: f"{_LATEST}_{i}" for i, k in enumerate(keys)}
    latest = rows.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(F.max(order).alias(_LATEST))
    on = [versions[k].eqNullSafe(latest[renamed[k]]) for k in keys] + [versions[order].eqNullSafe(latest[_LATEST])]
    return versions.join(latest, on, "inner").select(*rows.columns)


def current_versions(trips: DataFrame, key: str | Sequence[str] = "trip_id", order: str = "loaded_at") -> DataFrame:
    """Keep, per ``key`` (a column or a list of columns), the row with the greatest ``order`` value.

    Rows that tie on the key and ``order`` are taken to be copies; one is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    alone, others = split_repeated(trips, keys)
    return alone.unionByName(_merged(others, keys, order))


def snapshot_at(trips: DataFrame, cutoff, order: str = "loaded_at") -> DataFrame:
    """Current versions as they stood at ``cutoff``: only rows loaded at or before it."""
    return current_versions(trips.filter(F.col(order) <= F.lit(cutoff).cast("timestamp")))


def current_and_at(trips: DataFrame, cutoff, key: str = "trip_id", order: str = "loaded_at") -> tuple[DataFrame, DataFrame]:
    """Current versions now, and those at ``cutoff``; repeated keys are looked for once for both."""
    early = F.col(order) <= F.lit(cutoff).cast("timestamp")
    alone, others = split_repeated(trips, [key])
    now = alone.unionByName(_merged(others, [key], order))
    return now, alone.filter(early).unionByName(_merged(others.filter(early), [key], order))
