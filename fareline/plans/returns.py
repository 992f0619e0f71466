"""Which riders come back, and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_number, month_start, months_between_starts
from fareline.operators.joins import broadcast_if_small, in_calendar, known_city
from fareline.plans import sql_exact as q

PRIOR_RIDERS = 20
"""Weight of the overall return rate in each group's estimate, in riders."""


def passenger_return_forecast(trips: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Chance that each rider of the last month but one in the calendar rides in that city again in the last.

    Riders fall into groups by their trips of the month (10 and more are one group) and by how
    many of the three months before they rode in. A group's chance is its return rate in all
    earlier months, drawn towards the overall rate where it has few riders. No trip of the last
    month enters the estimate. Without earlier months every chance is a half.
    """
    last = dates.agg(F.max("start_of_month")).first()[0]
    known = known_city(trips, cities).filter(F.col("passenger_id").isNotNull())
    held_out = F.lit(last).cast("date")
    rides = known.groupBy("passenger_id", "city_id", month_start(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    rides = rides.filter(F.col("month") <= held_out).withColumn("_n", F.year("month") * 12 + month_number(F.col("month")))
    rider = Window.partitionBy("passenger_id", "city_id").orderBy("_n")
    seen = rides.select(
        "passenger_id",
        "city_id",
        "month",
        F.least("trips", F.lit(10)).alias("_trips"),
        F.count(F.lit(1)).over(rider.rangeBetween(-3, -1)).alias("_before"),
        F.coalesce(F.lead("_n").over(rider) == F.col("_n") + 1, F.lit(False)).alias("returned"),
    )
    past = F.col("month") < F.add_months(held_out, -1)
    groups = seen.groupBy("_trips", "_before").agg(
        F.count_if(past).alias("_riders"), F.count_if(past & F.col("returned")).alias("_back")
    )
    everyone = Window.partitionBy()
    overall = F.coalesce(F.try_divide(F.sum("_back").over(everyone), F.sum("_riders").over(everyone)), F.lit(0.5))
    chance = (F.col("_back") + PRIOR_RIDERS * overall) / (F.col("_riders") + PRIOR_RIDERS)
    scored = seen.filter(F.col("month") == F.add_months(held_out, -1))
    groups = groups.select("_trips", "_before", chance.alias("return_probability"))
    return scored.join(broadcast_if_small(groups), ["_trips", "_before"]).select(
        "passenger_id", "city_id", "returned", "return_probability"
    )


def rider_return_time(trips: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of absences not yet ended by months since the last ride, per city (Kaplan-Meier).

    Each month with rides starts an absence, which ends with the rider's next month in that city.
    One that is still open counts as at risk up to the calendar's last month, and not as a return.
    """
    last = F.lit(dates.agg(F.max("start_of_month")).first()[0]).cast("date")
    known = in_calendar(known_city(trips, cities).filter(F.col("passenger_id").isNotNull()), dates)
    months = known.select("city_id", "passenger_id", month_start(F.col("date")).alias("month")).distinct()
    following = F.lead("month").over(Window.partitionBy("city_id", "passenger_id").orderBy("month"))
    absences = months.select("city_id", "month", following.alias("back"))
    gap = months_between_starts(F.coalesce("back", last), F.col("month"))
    gaps = absences.groupBy("city_id", gap.alias("gap")).agg(F.count(F.lit(1)).alias("absences"), F.count("back").alias("returned"))

    city = Window.partitionBy("city_id")
    longest = gaps.select("city_id", F.max("gap").over(city).alias("longest")).distinct().filter("longest > 0")
    rows = longest.select("city_id", F.explode(F.sequence(F.lit(1), "longest")).alias("months_since"))
    counts = gaps.withColumnRenamed("gap", "months_since")
    rows = rows.join(counts, ["city_id", "months_since"], "left").fillna(0, ["absences", "returned"])
    at_risk = F.sum("absences").over(city.orderBy(F.desc("months_since")))
    rows = rows.select("city_id", "months_since", at_risk.alias("at_risk"), "returned")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(city.orderBy("months_since"))
    return rows.select("*", stayed.alias("not_returned_share"))


# --- Reference statement (DuckDB) --------------------------------------------------------------

RIDER_RETURN_TIME_SQL = f"""WITH {q.CURRENT_TRIPS},
m AS (SELECT DISTINCT city_id, passenger_id, {q.month_start('date')} AS month FROM current_trips
      WHERE passenger_id IS NOT NULL AND city_id IN (SELECT city_id FROM dim_city) AND date IN (SELECT date FROM dim_date)),
a AS (SELECT city_id, month, lead(month) OVER (PARTITION BY city_id, passenger_id ORDER BY month) AS back FROM m),
g AS (SELECT city_id, back, date_diff('month', month, coalesce(back, (SELECT max(start_of_month) FROM dim_date))) AS gap FROM a),
s AS (SELECT city_id, CAST(unnest(range(1, max(gap) + 1)) AS INT) AS months_since FROM g GROUP BY city_id),
r AS (SELECT s.city_id, months_since, count(*) AS at_risk, count(*) FILTER (back IS NOT NULL AND gap = months_since) AS returned
      FROM s JOIN g ON g.city_id = s.city_id AND gap >= months_since GROUP BY ALL)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY city_id ORDER BY months_since) AS not_returned_share FROM r
"""
