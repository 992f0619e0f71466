"""Rider-history reports: derived passenger types, rebuilt aggregates, cohorts and rider tables.

Rider history is keyed by city and passenger_id, and one shared kiosk account
can hold a tenth of a city's trips. The plans therefore never window raw trips
by rider: they aggregate to one row per rider and month first (partial
aggregation collapses the hot account inside each input split), and keep per
rider only the set of months ridden, which is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import month_start, months_between_starts
from fareline.functions.exact import exact_int_mean, pct
from fareline.functions.labels import normalized_passenger_type, trips_label
from fareline.operators.joins import known_city
from fareline.operators.ranking import top_k_per_group
from fareline.plans import sql_exact as q


def rider_trips(trips: DataFrame) -> DataFrame:
    """Trips with a passenger_id, with their month."""
    return trips.filter(F.col("passenger_id").isNotNull()).withColumn("month", month_start(F.col("date")))


def rider_months(trips: DataFrame) -> DataFrame:
    """Per city_id and passenger_id: the sorted months ridden and the first of them."""
    g = rider_trips(trips).groupBy("city_id", "passenger_id").agg(F.array_sort(F.collect_set("month")).alias("months"))
    return g.withColumn("first_month", F.col("months")[0])


def passenger_type_derived(trips: DataFrame) -> DataFrame:
    """Each trip with a rider labelled ``new`` in the rider's first month in its city, ``repeated`` after.

    The first months are a per-rider aggregate joined back to the trips. The join key is one
    struct, not the aggregate's own columns, so both sides are shuffled for the join; only
    then does adaptive execution split a shared account's trips over several tasks.
    """
    rides = rider_trips(trips).withColumn("_rider", F.struct("city_id", "passenger_id"))
    first = rides.groupBy("city_id", "passenger_id").agg(F.min("month").alias("first_month"))
    first = first.select(F.struct("city_id", "passenger_id").alias("_rider"), "first_month")
    labelled = rides.join(first, "_rider")
    return labelled.select(
        "trip_id",
        "city_id",
        "passenger_id",
        "month",
        "first_month",
        F.when(F.col("month") == F.col("first_month"), F.lit("new")).otherwise(F.lit("repeated")).alias(
            "passenger_type_derived"
        ),
        "passenger_type",
    )


def passenger_type_derived_report(trips: DataFrame) -> DataFrame:
    """``passenger_type_derived`` without the delivered label."""
    return passenger_type_derived(trips).drop("passenger_type")


def passenger_summary_build(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Total, new and repeat riders per city and month, rebuilt from the ride log."""
    months = rider_months(known_city(trips, cities)).select(
        "city_id", "first_month", F.explode("months").alias("month")
    )
    g = months.groupBy("month", "city_id").agg(
        F.count(F.lit(1)).alias("total_passengers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_passengers"),
    )
    return g.select(
        "month",
        "city_id",
        "total_passengers",
        "new_passengers",
        (F.col("total_passengers") - F.col("new_passengers")).alias("repeat_passengers"),
    )


def rider_month_trips(trips: DataFrame) -> DataFrame:
    """Per city_id, passenger_id and month: trips that month, with the rider's first month in the city."""
    per_month = rider_trips(trips).groupBy("city_id", "passenger_id", "month").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("month").over(Window.partitionBy("city_id", "passenger_id"))
    return per_month.withColumn("first_month", first)


def repeat_distribution_build(trips: DataFrame, cities: DataFrame, max_trips: int = 10) -> DataFrame:
    """Repeat riders per city and month by trips taken that month, ``1-Trips`` to ``<max_trips>-Trips``."""
    rm = rider_month_trips(known_city(trips, cities))
    repeat = rm.filter((F.col("month") > F.col("first_month")) & (F.col("n") <= max_trips))
    g = repeat.groupBy("month", "city_id", "n").agg(F.count(F.lit(1)).alias("repeat_passenger_count"))
    return g.select("month", "city_id", trips_label(F.col("n")).alias("trip_count"), "repeat_passenger_count")


def passenger_frequency_distribution(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Riders per city and month by how many trips they took that month, with no upper cap."""
    per_month = (
        rider_trips(known_city(trips, cities))
        .groupBy("city_id", "month", "passenger_id")
        .agg(F.count(F.lit(1)).alias("trips_in_month"))
    )
    return per_month.groupBy("city_id", "month", "trips_in_month").agg(F.count(F.lit(1)).alias("passengers"))


def passenger_cohort_retention(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and first-month cohort: riders active in each later month, and their share of the cohort."""
    months = rider_months(known_city(trips, cities)).select(
        "city_id", F.col("first_month").alias("cohort_month"), F.explode("months").alias("month")
    )
    active = months.groupBy(
        "city_id", "cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("city_id", "cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "city_id",
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        pct(F.col("active"), F.col("cohort_size")).cast("decimal(10,2)").alias("retention_pct"),
    )


def passenger_type_mix(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known city and month: rider trips by delivered label and by the label derived from rider history.

    Only trips with a rider count. The derived label is the same for all of a
    rider's trips in a month (``new`` in the rider's first month in the city),
    so trips are counted per rider and month first, which partial aggregation
    combines inside each input split, and the first month is a window over
    those rider-month rows. No trip is joined back to its rider.
    """
    label = normalized_passenger_type(F.col("passenger_type"))
    per_month = rider_trips(known_city(trips, cities)).groupBy("city_id", "passenger_id", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(label == "new").alias("_new"),
        F.count_if(label == "repeated").alias("_repeated"),
    )
    first = F.min("month").over(Window.partitionBy("city_id", "passenger_id"))
    g = per_month.withColumn("_first", first).groupBy("city_id", "month").agg(
        F.sum("_n").alias("trips"),
        F.sum("_new").alias("delivered_new"),
        F.sum("_repeated").alias("delivered_repeated"),
        F.sum(F.when(F.col("month") == F.col("_first"), F.col("_n")).otherwise(0)).alias("derived_new"),
    )
    return g.select(
        "city_id",
        "month",
        F.col("trips").cast("bigint").alias("trips"),
        F.col("delivered_new").cast("bigint").alias("delivered_new"),
        F.col("delivered_repeated").cast("bigint").alias("delivered_repeated"),
        F.col("derived_new").cast("bigint").alias("derived_new"),
        (F.col("trips") - F.col("derived_new")).cast("bigint").alias("derived_repeated"),
        pct(F.col("delivered_new"), F.col("trips")).cast("decimal(10,2)").alias("delivered_new_pct"),
        pct(F.col("derived_new"), F.col("trips")).cast("decimal(10,2)").alias("derived_new_pct"),
    )


def passenger_type_label_audit(trips: DataFrame) -> DataFrame:
    """Per city and month: how often the delivered new/repeated label agrees with the derived one.

    The derived label is the same for all of a rider's trips in a month, so the
    delivered labels are counted per rider and month first (which collapses
    the shared account's rows map-side), and each rider-month is then compared
    with the rider's first month. No trip is joined back to its rider.
    """
    label = normalized_passenger_type(F.col("passenger_type"))
    per_month = rider_trips(trips).groupBy("city_id", "passenger_id", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(label == "new").alias("_new"),
        F.count_if(label == "repeated").alias("_repeated"),
        F.count_if(label.isNull()).alias("_missing"),
    )
    first = F.min("month").over(Window.partitionBy("city_id", "passenger_id"))
    rated = per_month.withColumn("_agree", F.when(F.col("month") == first, F.col("_new")).otherwise(F.col("_repeated")))
    g = rated.groupBy("city_id", "month").agg(
        F.sum("_n").alias("trips"),
        F.sum("_agree").alias("agree"),
        F.sum(F.col("_n") - F.col("_agree") - F.col("_missing")).alias("disagree"),
        F.sum("_missing").alias("label_missing"),
    )
    return g.select(
        "city_id",
        "month",
        *[F.col(c).cast("bigint").alias(c) for c in ("trips", "agree", "disagree", "label_missing")],
        pct(F.col("agree"), F.col("trips")).cast("decimal(10,2)").alias("agree_pct"),
    )


def passenger_dimension(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per rider: first and last trip, trips, spend, cities, home city and mean rating given."""
    r = F.col("driver_rating")
    ok = r.between(1, 10)
    per_city = (
        known_city(trips, cities)
        .filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id", "city_id")
        .agg(
            F.min("date").alias("first_trip_date"),
            F.max("date").alias("last_trip_date"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("spend"),
            F.sum(F.when(ok, r)).alias("r_sum"),
            F.count_if(ok).alias("r_n"),
        )
    )
    g = per_city.groupBy("passenger_id").agg(
        F.min("first_trip_date").alias("first_trip_date"),
        F.max("last_trip_date").alias("last_trip_date"),
        F.sum("trips").alias("trips"),
        F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.count(F.lit(1)).cast("int").alias("cities"),
        F.min_by("city_id", F.struct(-F.col("trips"), F.col("city_id"))).alias("home_city_id"),
        F.sum("r_sum").alias("r_sum"),
        F.sum("r_n").alias("r_n"),
    )
    return g.select(
        "passenger_id",
        "first_trip_date",
        "last_trip_date",
        "trips",
        "spend",
        "cities",
        "home_city_id",
        exact_int_mean(F.col("r_sum"), F.col("r_n")).cast("decimal(14,2)").alias("avg_rating_given"),
    )


def top_passengers_by_city(trips: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The k riders with the most trips in each city (ties kept), with spend and share of the city's trips.

    One aggregation with two grouping sets gives each rider's totals and each
    city's total. Ranking the city's total row first and its riders after it
    lets the top-k filter run as Spark's per-task group limit, so each input
    split sends only its local top rows per city. The city total is then read
    from the few rows that remain.
    """
    rides = known_city(trips, cities).filter(F.col("passenger_id").isNotNull())
    g = rides.groupingSets([["city_id", "passenger_id"], ["city_id"]], "city_id", "passenger_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").cast("decimal(22,2)").alias("spend"),
        F.grouping_id().alias("_gid"),
    )
    ranked = top_k_per_group(g, ["city_id"], [F.col("_gid").desc(), F.col("trips").desc()], k + 1, "_rank")
    city_trips = F.max(F.when(F.col("_gid") == 1, F.col("trips"))).over(Window.partitionBy("city_id"))
    riders = ranked.withColumn("_city_trips", city_trips).filter(F.col("_gid") == 0)
    return riders.select(
        "city_id",
        "passenger_id",
        "trips",
        "spend",
        (F.col("_rank") - 1).cast("int").alias("rank"),
        pct(F.col("trips"), F.col("_city_trips")).cast("decimal(10,2)").alias("trip_share_pct"),
    )


def distinct_passengers_approx(trips: DataFrame, cities: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct riders per city and month, and per city over the whole table (month NULL).

    One pass over the grouping sets (city, month) and (city) with Apache
    DataSketches HLL sketches (``hll_sketch_agg``), which merge across
    partitions. A sketch keeps exact hash coupons while a group is small and
    switches to HLL registers only for large groups, so small groups are
    counted without sketch error. At ``lg_config_k = 14`` the relative standard
    error of large groups is about 0.8%, so the 5% bound lies about six
    standard errors out. A sketch is a few kilobytes per group and does not
    grow with the rows.
    """
    rides = rider_trips(known_city(trips, cities))
    g = rides.rollup("city_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", lg_config_k)).alias("passengers"),
        F.count(F.lit(1)).alias("trips"),
        F.grouping_id().alias("_gid"),
    )
    return g.filter(F.col("_gid") < 3).select("city_id", "month", F.col("passengers").cast("bigint"), "trips")


def rider_features(trips: DataFrame) -> DataFrame:
    """Per rider: trips, spend, mean positive distance and mean valid ratings given and received."""
    d = F.col("distance_travelled_km")
    pr, dr = F.col("passenger_rating"), F.col("driver_rating")
    return (
        trips.filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("fare_amount"), F.lit(0)).cast("double").alias("spend"),
            F.avg(F.when(d > 0, d)).cast("double").alias("avg_distance_km"),
            F.avg(F.when(dr.between(1, 10), dr)).alias("avg_rating_given"),
            F.avg(F.when(pr.between(1, 10), pr)).alias("avg_rating_received"),
        )
    )


def passenger_segments(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster riders into ``k`` segments by k-means on their standardised ``rider_features``.

    Features are log trips, log spend, mean distance and mean ratings; missing
    means are imputed with the column mean. Spark ML runs the refinement
    iterations as distributed aggregations over the rider table, which should
    be a stored one.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    feats = features.select(
        "passenger_id",
        "trips",
        "spend",
        "avg_distance_km",
        "avg_rating_given",
        "avg_rating_received",
        F.log1p("trips").alias("_log_trips"),
        F.log1p("spend").alias("_log_spend"),
    )
    inputs = ["_log_trips", "_log_spend", "avg_distance_km", "avg_rating_given", "avg_rating_received"]
    imputed = [f"_imp{i}" for i in range(len(inputs))]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=imputed),
            VectorAssembler(inputCols=imputed, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "passenger_id",
        F.col("segment").cast("int").alias("segment"),
        "trips",
        "spend",
        "avg_distance_km",
        "avg_rating_given",
        "avg_rating_received",
    )


def reconcile_passenger_summary(reported: DataFrame, derived: DataFrame) -> DataFrame:
    """Full outer match of the source summary and a rebuilt one per city and month, with differences."""
    r = reported.select(
        "city_id", "month", F.col("total_passengers").alias("reported_total"), F.col("new_passengers").alias("reported_new"),
        F.col("repeat_passengers").alias("_rr"), F.lit(True).alias("_r"),
    )
    d = derived.select(
        "city_id", "month", F.col("total_passengers").alias("derived_total"), F.col("new_passengers").alias("derived_new"),
        F.col("repeat_passengers").alias("_dr"), F.lit(True).alias("_d"),
    )
    j = r.join(d, ["city_id", "month"], "full_outer")
    both = F.col("_r").isNotNull() & F.col("_d").isNotNull()
    same = (
        (F.col("reported_total") == F.col("derived_total"))
        & (F.col("reported_new") == F.col("derived_new"))
        & (F.col("_rr") == F.col("_dr"))
    )
    status = (
        F.when(both & same, F.lit("match"))
        .when(both, F.lit("differs"))
        .when(F.col("_r").isNull(), F.lit("missing_in_source"))
        .otherwise(F.lit("missing_in_log"))
    )
    return j.select(
        "city_id",
        "month",
        "reported_total",
        "derived_total",
        "reported_new",
        "derived_new",
        (F.col("derived_total") - F.col("reported_total")).alias("diff_total"),
        (F.col("derived_new") - F.col("reported_new")).alias("diff_new"),
        status.alias("status"),
    )


# --- Reference statements (DuckDB) -------------------------------------------------------------

_RIDES = f"""WITH {q.CURRENT_TRIPS},
rides AS (SELECT *, {q.month_start('date')} AS month FROM current_trips WHERE passenger_id IS NOT NULL),
krides AS (SELECT * FROM rides WHERE city_id IN (SELECT city_id FROM dim_city)),
"""

PASSENGER_TYPE_DERIVED_SQL = (
    _RIDES
    + """d AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month FROM rides)
SELECT trip_id, city_id, passenger_id, month, first_month,
       CASE WHEN month = first_month THEN 'new' ELSE 'repeated' END AS passenger_type_derived FROM d
"""
)

PASSENGER_SUMMARY_BUILD_SQL = (
    _RIDES
    + """pm AS (SELECT DISTINCT city_id, passenger_id, month FROM krides),
f AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month FROM pm)
SELECT month, city_id, CAST(count(*) AS BIGINT) AS total_passengers,
       CAST(count(*) FILTER (WHERE month = first_month) AS BIGINT) AS new_passengers,
       CAST(count(*) FILTER (WHERE month <> first_month) AS BIGINT) AS repeat_passengers
FROM f GROUP BY month, city_id
"""
)

REPEAT_DISTRIBUTION_BUILD_SQL = (
    _RIDES
    + """pm AS (SELECT city_id, passenger_id, month, count(*) AS n FROM krides GROUP BY 1, 2, 3),
f AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month FROM pm)
SELECT month, city_id, CAST(n AS VARCHAR) || '-Trips' AS trip_count, CAST(count(*) AS BIGINT) AS repeat_passenger_count
FROM f WHERE month > first_month AND n <= 10 GROUP BY month, city_id, n
"""
)

PASSENGER_FREQUENCY_DISTRIBUTION_SQL = (
    _RIDES
    + """pm AS (SELECT city_id, month, passenger_id, count(*) AS trips_in_month FROM krides GROUP BY 1, 2, 3)
SELECT city_id, month, CAST(trips_in_month AS BIGINT) AS trips_in_month, CAST(count(*) AS BIGINT) AS passengers
FROM pm GROUP BY 1, 2, 3
"""
)

PASSENGER_COHORT_RETENTION_SQL = (
    _RIDES
    + f"""pm AS (SELECT DISTINCT city_id, passenger_id, month FROM krides),
f AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS cohort_month FROM pm),
a AS (SELECT city_id, cohort_month,
             CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
             count(*) AS active FROM f GROUP BY 1, 2, 3),
s AS (SELECT *, max(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY city_id, cohort_month) AS cohort_size FROM a)
SELECT city_id, cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(active AS BIGINT) AS active,
       {q.pct2('active', 'cohort_size')} AS retention_pct FROM s
"""
)

PASSENGER_TYPE_LABEL_AUDIT_SQL = (
    _RIDES
    + f"""d AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month,
             CASE WHEN lower(trim(passenger_type)) = 'repeat' THEN 'repeated' ELSE lower(trim(passenger_type)) END AS label
      FROM rides),
e AS (SELECT *, CASE WHEN month = first_month THEN 'new' ELSE 'repeated' END AS derived FROM d),
g AS (SELECT city_id, month, count(*) AS trips, count(*) FILTER (WHERE label = derived) AS agree,
             count(*) FILTER (WHERE label <> derived) AS disagree, count(*) FILTER (WHERE label IS NULL) AS label_missing
      FROM e GROUP BY 1, 2)
SELECT city_id, month, CAST(trips AS BIGINT) AS trips, CAST(agree AS BIGINT) AS agree, CAST(disagree AS BIGINT) AS disagree,
       CAST(label_missing AS BIGINT) AS label_missing, {q.pct2('agree', 'trips')} AS agree_pct FROM g
"""
)

PASSENGER_DIMENSION_BUILD_SQL = (
    _RIDES
    + f"""pc AS (SELECT passenger_id, city_id, count(*) AS n FROM krides GROUP BY 1, 2),
home AS (SELECT passenger_id, city_id AS home_city_id FROM pc
         QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY n DESC, city_id ASC) = 1)
SELECT k.passenger_id, min(date) AS first_trip_date, max(date) AS last_trip_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(22,2)) AS spend, CAST(count(DISTINCT city_id) AS INTEGER) AS cities,
       any_value(h.home_city_id) AS home_city_id,
       {q.mean_int2('CASE WHEN driver_rating BETWEEN 1 AND 10 THEN driver_rating END')} AS avg_rating_given
FROM krides k JOIN home h ON h.passenger_id = k.passenger_id GROUP BY k.passenger_id
"""
)

TOP_PASSENGERS_BY_CITY_SQL = (
    _RIDES
    + f"""pc AS (SELECT city_id, passenger_id, count(*) AS trips, CAST(sum(fare_amount) AS DECIMAL(22,2)) AS spend
       FROM krides GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city_id ORDER BY trips DESC) AS rk,
             sum(trips) OVER (PARTITION BY city_id) AS city_trips FROM pc)
SELECT city_id, passenger_id, CAST(trips AS BIGINT) AS trips, spend, CAST(rk AS INTEGER) AS rank,
       {q.pct2('trips', 'city_trips')} AS trip_share_pct FROM r WHERE rk <= 10
"""
)

PASSENGER_SUMMARY_RECONCILIATION_SQL = f"""WITH rebuilt AS ({PASSENGER_SUMMARY_BUILD_SQL})
SELECT coalesce(r.city_id, d.city_id) AS city_id, coalesce(r.month, d.month) AS month,
       r.total_passengers AS reported_total, d.total_passengers AS derived_total,
       r.new_passengers AS reported_new, d.new_passengers AS derived_new,
       d.total_passengers - r.total_passengers AS diff_total, d.new_passengers - r.new_passengers AS diff_new,
       CASE WHEN r.city_id IS NOT NULL AND d.city_id IS NOT NULL
                 AND r.total_passengers = d.total_passengers AND r.new_passengers = d.new_passengers
                 AND r.repeat_passengers = d.repeat_passengers THEN 'match'
            WHEN r.city_id IS NOT NULL AND d.city_id IS NOT NULL THEN 'differs'
            WHEN r.city_id IS NULL THEN 'missing_in_source' ELSE 'missing_in_log' END AS status
FROM fact_passenger_summary r FULL OUTER JOIN rebuilt d ON r.city_id = d.city_id AND r.month = d.month
"""

PASSENGER_TYPE_MIX_SQL = (
    _RIDES
    + f"""d AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month,
             CASE WHEN lower(trim(passenger_type)) = 'repeat' THEN 'repeated' ELSE lower(trim(passenger_type)) END AS label
      FROM krides),
g AS (SELECT city_id, month, count(*) AS trips, count(*) FILTER (WHERE label = 'new') AS dn,
             count(*) FILTER (WHERE label = 'repeated') AS dr, count(*) FILTER (WHERE month = first_month) AS xn
      FROM d GROUP BY 1, 2)
SELECT city_id, month, CAST(trips AS BIGINT) AS trips, CAST(dn AS BIGINT) AS delivered_new, CAST(dr AS BIGINT) AS delivered_repeated,
       CAST(xn AS BIGINT) AS derived_new, CAST(trips - xn AS BIGINT) AS derived_repeated,
       {q.pct2('dn', 'trips')} AS delivered_new_pct, {q.pct2('xn', 'trips')} AS derived_new_pct FROM g
"""
)
