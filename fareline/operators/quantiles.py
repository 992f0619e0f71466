"""Exact nearest-rank percentiles per group without sorting a group in one task.

The nearest-rank q-th percentile of n values is the smallest value v with at
least ``ceil(q * n)`` values ``<= v``. Sorting a whole group in one task
fails when a group holds a large share of the data, so the rank is located
in two histogram passes, both ordinary aggregations with map-side combining:

1. Count values per group and unit-wide bin (``floor(value)``). Running sums
   over a group's bins (one row per distinct bin) find the bin that holds the
   target rank, and the rank within that bin.
2. Count values per distinct exact value inside the chosen bins only; a
   running sum there finds the value at the rank.

Pass 1 holds one row per distinct integer part of the values in a group;
pass 2 one row per distinct value inside a unit-wide bin (at most 10^scale).
Neither grows with the number of rows. The table of chosen bins has one row
per group and percentile, and is broadcast when its estimated size is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import broadcast_if_small


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """One row per group of ``keys``: ``n`` and one column per named percentile of ``value``.

    ``df`` holds only rows with a non-NULL ``value``. Percentiles are fractions
    such as ``{"p50": 0.5}``; the rank ``ceil(q * n)`` is computed in exact
    decimal arithmetic.
    """
    keys = list(keys)
    v = F.col(value)
    binned = df.select(*keys, v.alias("_v"), F.floor(v).alias("_bin"))

    hist1 = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys)
    cum = hist1.select(
        *keys,
        "_bin",
        "_c",
        F.sum("_c").over(by_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(by_group).alias("n"),
    )
    targets = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("q_name"),
                    F.greatest(F.lit(1), F.ceil(F.lit(Decimal(str(q))) * F.col("n").cast("decimal(20,0)"))).alias("r"),
                )
                for name, q in percentiles.items()
            ]
        )
    )
    with_targets = cum.select("*", targets.alias("t")).select(*keys, "_bin", "_c", "_cum", "n", "t.q_name", "t.r")
    chosen = with_targets.filter((F.col("_cum") - F.col("_c") < F.col("r")) & (F.col("r") <= F.col("_cum"))).select(
        *keys, "_bin", "q_name", "n", (F.col("r") - (F.col("_cum") - F.col("_c"))).alias("_r_in_bin")
    )

    chosen_bins = chosen.select(*keys, "_bin").distinct()
    in_bins = binned.join(broadcast_if_small(chosen_bins), [*keys, "_bin"], "left_semi")
    hist2 = in_bins.groupBy(*keys, "_bin", "_v").agg(F.count(F.lit(1)).alias("_c2"))
    cum2 = hist2.withColumn(
        "_cum2",
        F.sum("_c2").over(Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)),
    )
    located = cum2.join(chosen, [*keys, "_bin"]).filter(
        (F.col("_cum2") - F.col("_c2") < F.col("_r_in_bin")) & (F.col("_r_in_bin") <= F.col("_cum2"))
    )
    return located.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("q_name") == name, F.col("_v"))).alias(name) for name in percentiles],
    )
