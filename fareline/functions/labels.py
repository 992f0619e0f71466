"""Label expressions: target status, city focus, passenger type and trip buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default city focus lists: tourism-focused and business-focused city names of
# the operator's network. Matching is exact.
DEFAULT_FOCUS: dict[str, list[str]] = {
    "Tourism-Focused": ["Ravelpur", "Pelavur", "Ombara", "Tirumel"],
    "Business-Focused": ["Kestrabad", "Nargaon", "Haldevi", "Dharmel"],
}

ABOVE_TARGET = "Above Target"
BELOW_TARGET = "Below Target"
EXCEEDED, MET, MISSED = "Exceeded", "Met", "Missed"


def above_below(actual: Column, target: Column) -> Column:
    """``Above Target`` only when ``actual > target`` strictly, else ``Below Target``."""
    return F.when(actual > target, F.lit(ABOVE_TARGET)).otherwise(F.lit(BELOW_TARGET))


def target_status(actual: Column, target: Column) -> Column:
    """``Exceeded`` if above, ``Met`` if equal, else ``Missed`` (NULL gives ``Missed``)."""
    return (
        F.when(actual > target, F.lit(EXCEEDED))
        .when(actual == target, F.lit(MET))
        .otherwise(F.lit(MISSED))
    )


def city_focus(name: Column, focus: Mapping[str, Sequence[str]] | None = None, default: str = "Mixed") -> Column:
    """Segment a city by name lists; the first list that holds the name wins."""
    focus = DEFAULT_FOCUS if focus is None else focus
    expr = None
    for label, names in focus.items():
        cond = name.isin(list(names))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalized_passenger_type(c: Column) -> Column:
    """Delivered label trimmed and lower-cased, with ``repeat`` read as ``repeated``."""
    t = F.lower(F.trim(c))
    return F.when(t == "repeat", F.lit("repeated")).otherwise(t)


def label_prefix(label: Column) -> Column:
    """Text before the first ``-`` of a label such as ``3-Trips``."""
    return F.substring_index(label, "-", 1)


def bucket_number(label: Column) -> Column:
    """Trip bucket of a label such as ``3-Trips`` as a number; NULL when unparseable."""
    return label_prefix(label).try_cast("long")


def trips_label(n: Column) -> Column:
    """Bucket label ``<n>-Trips``."""
    return F.concat(n.cast("string"), F.lit("-Trips"))
