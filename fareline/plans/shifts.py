"""Days on which a city's daily demand moved to a lasting new level.

The search function is pickled by value, so Python workers need not have the package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import broadcast_if_small, known_city

MIN_DAYS = 14
PENALTY = 4.0


def best_stretches(trips: np.ndarray, day_types: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """First day of each stretch in the split of the days that costs least.

    The cost of a stretch is the sum of squared differences from the mean of its days of the same
    type; each stretch after the first costs ``penalty`` more. Of equal costs the one with the
    fewest stretches counts. ``best[end]`` is the least cost of the days before ``end``.
    """
    n = len(trips)
    kinds = np.unique(day_types)[:, None] == day_types
    zero = np.zeros((len(kinds), 1))
    days, total, squares = (np.hstack([zero, np.cumsum(kinds * v, axis=1)]) for v in (1.0, trips, trips**2))
    best, pieces, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    for end in range(min_days, n + 1):
        starts = np.r_[0, np.arange(min_days, end - min_days + 1)]
        count, sums = days[:, [end]] - days[:, starts], total[:, [end]] - total[:, starts]
        spread = squares[:, [end]] - squares[:, starts] - sums**2 / np.maximum(count, 1)
        cost = best[starts] + penalty + spread.sum(axis=0)
        least = np.flatnonzero(cost <= cost.min() + 1e-9 * max(1.0, abs(cost.min())))
        chosen = starts[least[np.argmin(pieces[starts[least]])]]
        best[end], cut[end], pieces[end] = cost.min(), chosen, pieces[chosen] + 1
    found = []
    while n:
        n = int(cut[n])
        found.append(n)
    return found[::-1]


def city_demand_shifts(
    trips: DataFrame, cities: DataFrame, dates: DataFrame, min_days: int = MIN_DAYS, penalty: float = PENALTY
) -> DataFrame:
    """Where each city's days, split at the lowest cost, change from one level of trips to another.

    Trips are counted per city and day first, so a city's search works on one number per calendar
    day. A shift costs ``penalty`` times the city's mean daily trips times the logarithm of the
    number of days, so steady demand has none.
    """
    daily = known_city(trips, cities).groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("trips"))
    calendar = dates.select("date", "day_type").dropDuplicates(["date"])
    daily = daily.join(broadcast_if_small(calendar.select("date")), "date", "left_semi")
    served = daily.select("city_id").distinct().withColumn("_all", F.lit(1))
    grid = served.join(calendar.withColumn("_all", F.lit(1)), "_all").drop("_all")
    series = grid.join(daily, ["city_id", "date"], "left").fillna(0, ["trips"])

    def split(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("date", ignore_index=True)
        counts, n = city["trips"].to_numpy(dtype=float), len(city)
        starts = [0]
        if n >= 2 * min_days:
            starts = best_stretches(counts, city["day_type"].to_numpy(), min_days, penalty * counts.mean() * np.log(n))
        means = [float(part.mean()) for part in np.split(counts, starts[1:])]
        return pd.DataFrame(
            {
                "city_id": city["city_id"].iloc[0],
                "shift_date": city["date"].iloc[starts[1:]].to_numpy(),
                "trips_per_day_before": means[:-1],
                "trips_per_day_after": means[1:],
            }
        )

    schema = "city_id string, shift_date date, trips_per_day_before double, trips_per_day_after double"
    return series.groupBy("city_id").applyInPandas(split, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
