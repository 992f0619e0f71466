"""Ranking operators: both ends of a list, extremes per group, top k per group.

All ranks are ``rank()``: ties share a rank and leave gaps after them, so a
label can cover more than k rows. The global rankings run on aggregated rows
(one per city), never on raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_bottom_k(
    df: DataFrame, metric: str, k: int, label_col: str, top_label: str, bottom_label: str
) -> DataFrame:
    """Label rows in the top k or bottom k by ``metric``; a row at both ends is top; others drop."""
    desc_rank = F.rank().over(Window.orderBy(F.col(metric).desc()))
    asc_rank = F.rank().over(Window.orderBy(F.col(metric).asc()))
    label = F.when(desc_rank <= k, F.lit(top_label)).when(asc_rank <= k, F.lit(bottom_label))
    return df.withColumn(label_col, label).filter(F.col(label_col).isNotNull())


def group_extremes(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    label_col: str,
    high_label: str | None,
    low_label: str | None,
) -> DataFrame:
    """Keep each group's highest and lowest rows by ``metric``, ties included.

    A row that is both highest and lowest appears once per label.
    """
    labels = []
    if high_label is not None:
        hi = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(metric).desc()))
        labels.append(F.when(hi == 1, F.lit(high_label)))
    if low_label is not None:
        lo = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(metric).asc()))
        labels.append(F.when(lo == 1, F.lit(low_label)))
    tagged = df.withColumn("_labels", F.filter(F.array(*labels), lambda x: x.isNotNull()))
    return tagged.withColumn(label_col, F.explode("_labels")).drop("_labels")


def rank_within(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """``rank()`` over ``partitionBy(keys).orderBy(order)``."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(*order))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` within each group, ties kept.

    The filter on ``rank`` lets Spark insert a partial group limit before the
    shuffle, so a group with many rows sends only its local top k (and ties)
    from each partition.
    """
    return df.withColumn(rank_col, rank_within(keys, order)).filter(F.col(rank_col) <= k)
