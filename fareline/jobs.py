"""Runnable jobs: every report and pipeline as a function of a session and a table folder.

Each job reads the tables under ``location`` (``<location>/<table>.parquet``)
with their declared schemas and returns a DataFrame. The reports also take the
two catalog databases (``Databases``) as ``location``. Jobs that write tables
put them under ``out_dir``, by default a stable folder for that job and input
inside the session's shared checkpoint folder, so a re-run replaces its own
earlier output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.keyed_table import KeyedTable
from fareline.plans import (
    annual,
    demand,
    distributions,
    drivers,
    exports,
    fares,
    layouts,
    loyalty,
    overlap,
    quality,
    ratings,
    restated,
    returns,
    riders,
    shifts,
    statements,
    targets,
)
from fareline.schemas import FACT_TRIPS
from fareline.session import job_dir
from fareline.sources import Databases, Tables, calendar_for_trips, load_databases, table_path
from fareline.functions.calendar import month_start, utc_date
from fareline.plans import sql_exact as q
from fareline.streaming import trips as stream_jobs


def _out(spark: SparkSession, job: str, location: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else job_dir(spark, job, location)


# --- Fares -----------------------------------------------------------------------------------


def city_fare_summary(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.city_fare_summary(t.current_trips(), t.dim_city())


def city_fare_summary_all_trips(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.city_fare_summary_all_trips(t.current_trips(), t.dim_city())


def city_fare_vs_distance(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.city_fare_vs_distance(t.current_trips(), t.dim_city())


def fare_extreme_cities(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.fare_extreme_cities(t.current_trips(), t.dim_city())


def city_fare_per_km_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly mean fare per km per city beside the previous calendar month's."""
    t = Tables(spark, location)
    return fares.city_fare_per_km_trend(t.current_trips(), t.dim_city())


def highest_revenue_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.highest_revenue_month(t.current_trips(), t.dim_date(), t.dim_city())


def day_type_fare_comparison(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.day_type_fare_comparison(t.current_trips(), t.dim_date(), t.dim_city())


def distance_band_summary(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.distance_band_summary(t.current_trips(), t.dim_city())


def fare_rate_fit(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return fares.fare_rate_fit(t.current_trips(), t.dim_city())


def fare_quantiles_by_city(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return distributions.fare_quantiles_by_city(t.current_trips(), t.dim_city())


def fare_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return distributions.fare_quantiles_approx(t.current_trips(), t.dim_city())


def fare_outliers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return distributions.fare_outliers(t.current_trips(), t.dim_city())


# --- Demand ----------------------------------------------------------------------------------


def top_bottom_cities_by_trips(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.top_bottom_cities_by_trips(t.current_trips(), t.dim_city())


def peak_low_demand_months(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.peak_low_demand_months(t.current_trips(), t.dim_city())


def weekday_weekend_demand(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.weekday_weekend_demand(t.current_trips(), t.dim_date(), t.dim_city())


def day_type_preference(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.day_type_preference(t.current_trips(), t.dim_date(), t.dim_city())


def daily_trips_rolling(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.daily_trips_rolling(t.current_trips(), t.dim_date(), t.dim_city())


def daily_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.daily_volume_anomalies(t.current_trips(), t.dim_date(), t.dim_city())


def month_over_month_growth(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.month_over_month_growth(t.current_trips(), t.dim_city())


def monthly_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return demand.monthly_demand_forecast(t.current_trips(), t.dim_date(), t.dim_city())


# --- Ratings ---------------------------------------------------------------------------------


def ratings_by_city_passenger_type(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ratings.ratings_by_city_passenger_type(t.current_trips(), t.dim_city())


def rating_extreme_cities(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ratings.rating_extreme_cities(t.current_trips(), t.dim_city())


def rating_distribution(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ratings.rating_distribution(t.current_trips(), t.dim_city())


def passenger_rating_model(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ratings.passenger_rating_model(t.current_trips(), t.dim_date(), t.dim_city())


# --- Passenger summary and repeat distribution -----------------------------------------------


def top_bottom_cities_by_new_passengers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.top_bottom_cities_by_new_passengers(t.passenger_summary(), t.dim_city())


def repeat_passenger_rate(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_passenger_rate(t.passenger_summary(), t.dim_city())


def repeat_passenger_rate_by_month_name(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_passenger_rate_by_month_name(t.passenger_summary(), t.dim_city())


def repeat_passenger_rate_by_year_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_passenger_rate_by_year_month(t.passenger_summary(), t.dim_city())


def repeat_rate_extremes(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_rate_extremes(t.passenger_summary(), t.dim_city(), t.dim_date())


def repeat_frequency_contribution(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_frequency_contribution(t.repeat_distribution(), t.dim_city())


def repeat_frequency_contribution_corrected(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_frequency_contribution_corrected(t.repeat_distribution(), t.dim_city())


def repeat_frequency_pivot(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_frequency_pivot(t.repeat_distribution(), t.dim_city())


def repeat_frequency_pivot_corrected(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_frequency_pivot_corrected(t.repeat_distribution(), t.dim_city())


def high_frequency_city_contribution(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.high_frequency_city_contribution(t.repeat_distribution(), t.dim_city())


def repeat_frequency_by_focus(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.repeat_frequency_by_focus(t.repeat_distribution(), t.dim_city())


def city_focus_labels(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loyalty.city_focus_labels(t.dim_city())


def passenger_aggregates_check(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return quality.passenger_aggregates_check(t.passenger_summary(), t.repeat_distribution(), t.dim_city())


# --- Targets ---------------------------------------------------------------------------------


def monthly_trip_target_performance(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return targets.monthly_trip_target_performance(t.current_trips(), t.trip_targets(), t.dim_city())


def monthly_trip_target_performance_by_year_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return targets.monthly_trip_target_performance_by_year_month(t.current_trips(), t.trip_targets(), t.dim_city())


def quarterly_target_performance(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return targets.quarterly_target_performance(t.current_trips(), t.trip_targets(), t.dim_city())


def _achievement_inputs(t: Tables):
    return (
        t.passenger_summary(),
        t.current_trips(),
        t.dim_city(),
        t.trip_targets(),
        t.new_passenger_targets(),
        t.rating_targets(),
    )


def monthly_target_achievement(spark: SparkSession, location: str) -> DataFrame:
    return targets.monthly_target_achievement(*_achievement_inputs(Tables(spark, location)))


def monthly_target_achievement_corrected(spark: SparkSession, location: str) -> DataFrame:
    return targets.monthly_target_achievement_corrected(*_achievement_inputs(Tables(spark, location)))


def target_achievement_by_focus(spark: SparkSession, location: str) -> DataFrame:
    rows = targets.monthly_target_achievement_rows(*_achievement_inputs(Tables(spark, location)))
    return targets.target_achievement_by_focus(rows)


def new_passenger_target_performance_rebuilt(spark: SparkSession, location: str) -> DataFrame:
    """New riders rebuilt from the ride log against each monthly new-passenger target."""
    t = Tables(spark, location)
    rebuilt = riders.passenger_summary_build(t.current_trips(), t.dim_city())
    return targets.new_passenger_target_performance_rebuilt(rebuilt, t.new_passenger_targets(), t.dim_city())


def city_rating_target_gap(spark: SparkSession, location: str) -> DataFrame:
    """Mean valid passenger rating per city over the whole period against the city's rating target."""
    t = Tables(spark, location)
    return targets.city_rating_target_gap(t.current_trips(), t.dim_city(), t.rating_targets())


def target_coverage_gaps(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return targets.target_coverage_gaps(t.current_trips(), t.trip_targets(), t.new_passenger_targets(), t.dim_city())


def city_annual_review(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return annual.city_annual_review(
        t.current_trips(), t.dim_city(), t.dim_date(), t.passenger_summary(), t.trip_targets(), t.new_passenger_targets()
    )


def trip_target_periods(spark: SparkSession, location: str) -> DataFrame:
    return targets.trip_target_periods(Tables(spark, location).trip_targets())


def calendar_build(spark: SparkSession, location: str) -> DataFrame:
    """The calendar rebuilt from the ride log: every day of the months that hold trips."""
    return calendar_for_trips(Tables(spark, location).fact_trips())


# --- Rider history ---------------------------------------------------------------------------


def passenger_type_derived(spark: SparkSession, location: str) -> DataFrame:
    return riders.passenger_type_derived_report(Tables(spark, location).current_trips())


def passenger_summary_build(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.passenger_summary_build(t.current_trips(), t.dim_city())


def repeat_distribution_build(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.repeat_distribution_build(t.current_trips(), t.dim_city())


def repeat_passenger_rate_rebuilt(spark: SparkSession, location: str) -> DataFrame:
    """Delivered against rebuilt repeat-passenger rate per city and month."""
    t = Tables(spark, location)
    rebuilt = riders.passenger_summary_build(t.current_trips(), t.dim_city())
    return loyalty.repeat_passenger_rate_rebuilt(t.passenger_summary(), rebuilt, t.dim_city())


def passenger_type_mix(spark: SparkSession, location: str) -> DataFrame:
    """Rider trips per city and month by delivered and by derived new/repeated label."""
    t = Tables(spark, location)
    return riders.passenger_type_mix(t.current_trips(), t.dim_city())


def passenger_summary_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    rebuilt = riders.passenger_summary_build(t.current_trips(), t.dim_city())
    return riders.reconcile_passenger_summary(t.passenger_summary(), rebuilt)


def passenger_type_label_audit(spark: SparkSession, location: str) -> DataFrame:
    return riders.passenger_type_label_audit(Tables(spark, location).current_trips())


def passenger_frequency_distribution(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.passenger_frequency_distribution(t.current_trips(), t.dim_city())


def passenger_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.passenger_cohort_retention(t.current_trips(), t.dim_city())


def top_passengers_by_city(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.top_passengers_by_city(t.current_trips(), t.dim_city())


def distinct_passengers_approx(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return riders.distinct_passengers_approx(t.current_trips(), t.dim_city())


def passenger_dimension_build(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Build the rider table and write it to ``<out_dir>/riders``, replacing the previous one."""
    t = Tables(spark, location)
    path = f"{_out(spark, 'passenger_dimension_build', location, out_dir)}/riders"
    riders.passenger_dimension(t.current_trips(), t.dim_city()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def passenger_return_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return returns.passenger_return_forecast(t.current_trips(), t.dim_city(), t.dim_date())


def rider_return_time(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return returns.rider_return_time(t.current_trips(), t.dim_city(), t.dim_date())


def rider_overlap_between_cities(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Store one rider summary per city and month in ``<out_dir>/riders_by_city_month`` and compare them."""
    t = Tables(spark, location)
    path = f"{_out(spark, 'rider_overlap_between_cities', location, out_dir)}/riders_by_city_month"
    overlap.rider_summaries(t.current_trips(), t.dim_city()).write.mode("overwrite").parquet(path)
    return overlap.rider_overlap(spark.read.parquet(path))


def city_demand_shifts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return shifts.city_demand_shifts(t.current_trips(), t.dim_city(), t.dim_date())


def trip_targets_as_known(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return restated.trip_targets_as_known(t.fact_trips(), t.trip_targets(), t.dim_city(), t.dim_date())


def driver_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return drivers.driver_scorecard(t.current_trips(), t.trip_drivers(), t.dim_city(), t.rating_targets())


def driver_monthly_statements(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the drivers' statements to ``<out_dir>/statements``, one folder per month, and return them."""
    t = Tables(spark, location)
    path = f"{_out(spark, 'driver_monthly_statements', location, out_dir)}/statements"
    rows = statements.driver_monthly_statements(t.fact_trips(), t.trip_drivers(), t.dim_date())
    exports.write_monthly_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def passenger_segments(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the riders' features to ``<out_dir>/features`` once, as the refinement reads them again and again."""
    path = f"{_out(spark, 'passenger_segments', location, out_dir)}/features"
    riders.rider_features(Tables(spark, location).current_trips()).write.mode("overwrite").parquet(path)
    return riders.passenger_segments(spark.read.parquet(path))


# --- Quality ---------------------------------------------------------------------------------


def trips_load_validated(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Validate the current trips, write the clean table and the quarantine, and return the clean table."""
    t = Tables(spark, location)
    out = _out(spark, "trips_load_validated", location, out_dir)
    clean_path, _ = quality.write_validated(spark, t.current_trips(), t.dim_city(), t.dim_date(), out)
    return quality.read_clean(spark, clean_path)


def trips_clustered_layout(
    spark: SparkSession, location: str, out_dir: str | None = None, rows_per_file: int = layouts.ROWS_PER_FILE
) -> DataFrame:
    """Store the clean trips by days and rider in ``<out_dir>/trips_clustered`` and read them back."""
    out = _out(spark, "trips_clustered_layout", location, out_dir)
    clean = trips_load_validated(spark, location, out)
    return layouts.write_clustered(spark, clean, f"{out}/trips_clustered", rows_per_file)


def trips_bucketed_table(
    spark: SparkSession, location: str, out_dir: str | None = None, table: str = "trips_by_id", buckets: int = layouts.BUCKETS
) -> DataFrame:
    """Save the clean trips as a ``table`` bucketed by trip id and join the drivers to it."""
    out = _out(spark, "trips_bucketed_table", location, out_dir)
    clean = trips_load_validated(spark, location, out)
    stored = layouts.write_bucketed(clean, table, f"{out}/{table}", buckets)
    return layouts.with_drivers(stored, Tables(spark, location).trip_drivers(), buckets)


def trips_quarantine(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trips and, beside them, the quarantine; return the quarantine."""
    t = Tables(spark, location)
    out = _out(spark, "trips_quarantine", location, out_dir)
    _, path = quality.write_validated(spark, t.current_trips(), t.dim_city(), t.dim_date(), out)
    return spark.read.parquet(path)


def trips_quarantine_repair(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Move trips with a misspelt city code from the quarantine to the clean table; return the moved trips."""
    t = Tables(spark, location)
    out = _out(spark, "trips_quarantine_repair", location, out_dir)
    return quality.write_repaired(spark, t.current_trips(), t.dim_city(), t.dim_date(), out)


def trips_version_history(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each trip with its time span to ``<out_dir>/history`` and return it."""
    path = f"{_out(spark, 'trips_version_history', location, out_dir)}/history"
    quality.trips_version_history(Tables(spark, location).fact_trips()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trips_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.trips_duplicate_report(Tables(spark, location).fact_trips())


def trips_late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    return quality.trips_late_arrivals(Tables(spark, location).fact_trips())


def table_profile(spark: SparkSession, location: str) -> DataFrame:
    return quality.table_profile(Tables(spark, location).fact_trips())


# --- Writing pipelines -----------------------------------------------------------------------


TRIPS_UPSERT_MERGE_SQL = f"WITH {q.CURRENT_TRIPS} SELECT * FROM current_trips\n"
"""DuckDB statement of the merged table: each trip's row with the latest loaded_at."""


def _merge_trips(spark: SparkSession, location: str, out: str) -> KeyedTable:
    table = KeyedTable(spark, f"{out}/trips", FACT_TRIPS)
    batches = Tables(spark, location).fact_trips()
    table.apply(batches.withColumn("batch", F.date_format(utc_date(F.col("loaded_at")), "yyyy-MM-dd")))
    return table


def trips_upsert_merge(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ride log into a keyed trips table, one batch per UTC delivery day; returns the merged table."""
    table = _merge_trips(spark, location, _out(spark, "trips_upsert_merge", location, out_dir))
    table.compact()
    return table.current()


def trips_keyed_compaction(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the merged trips table as one current row per trip; returns the stored rows as they lie."""
    table = _merge_trips(spark, location, _out(spark, "trips_keyed_compaction", location, out_dir))
    table.compact()
    return table.rewritten()


def trips_partitioned_export(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trips partitioned by city and month and return the written rows."""
    t = Tables(spark, location)
    out = _out(spark, "trips_partitioned_export", location, out_dir)
    clean = quality.trips_validated(t.current_trips(), t.dim_city(), t.dim_date())
    return exports.write_partitioned_trips(spark, clean, f"{out}/trips")


def monthly_city_kpis(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Build the monthly city KPI table, write it partitioned by month and return it."""
    t = Tables(spark, location)
    path = f"{_out(spark, 'monthly_city_kpis', location, out_dir)}/kpis"
    exports.write_monthly_table(exports.monthly_city_kpis(t.current_trips(), t.dim_city()), path)
    return exports.read_monthly_kpis(spark, path)


RESTATEMENT_CUTOFF = dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc)


def monthly_kpis_late_restatement(
    spark: SparkSession, location: str, cutoff: dt.datetime = RESTATEMENT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """City-months changed by deliveries after ``cutoff``; the monthly KPI table is rewritten for those months only.

    The changed city-months are stored in ``<out_dir>/restated``, as they are also needed to choose the months.
    """
    t = Tables(spark, location)
    restated_path = f"{_out(spark, 'monthly_kpis_late_restatement', location, out_dir)}/restated"
    exports.late_restatement(t.fact_trips(), t.dim_city(), cutoff).write.mode("overwrite").parquet(restated_path)
    changed = spark.read.parquet(restated_path)
    path = f"{_out(spark, 'monthly_city_kpis', location, out_dir)}/kpis"
    months = changed.select("month").distinct()
    trips = t.current_trips().join(F.broadcast(months), month_start(F.col("date")) == months["month"], "left_semi")
    kpis = exports.monthly_city_kpis(trips, t.dim_city())
    # A month whose last trips moved elsewhere gets a row without trips, which replaces its old ones.
    fresh = months.join(kpis, "month", "left").fillna(0, ["trips"]).select(*kpis.columns)
    exports.write_monthly_table(fresh, path)
    return changed


# --- Streaming -------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str, location: str, out_dir: str | None) -> tuple[str, str]:
    base = _out(spark, job, location, out_dir)
    return f"{base}/sink", f"{base}/checkpoint"


def trips_stream_ingest(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ride log into a keyed current-trips sink, resuming from the checkpoint; returns the sink."""
    sink, checkpoint = _stream_dirs(spark, "trips_stream_ingest", location, out_dir)
    stream = stream_jobs.trip_stream(spark, table_path(location, "fact_trips"))
    return stream_jobs.ingest_trips(stream, sink, checkpoint).current()


def _daily_deltas(spark: SparkSession, job: str, location: str, out_dir: str | None) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, job, location, out_dir)
    stream = stream_jobs.trip_stream(spark, table_path(location, "fact_trips"))
    stream_jobs.daily_count_deltas(stream, sink, checkpoint)
    return stream_jobs.read_daily_counts(spark, sink)


def trips_stream_daily_counts(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Per-city daily trips and revenue kept current from the delivery stream, corrections applied."""
    t = Tables(spark, location)
    daily = _daily_deltas(spark, "trips_stream_daily_counts", location, out_dir)
    return daily.join(t.dim_city().select("city_id"), "city_id", "left_semi")


def trips_stream_late_alerts(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for deliveries more than three days after their trip day, from the delivery stream."""
    sink, checkpoint = _stream_dirs(spark, "trips_stream_late_alerts", location, out_dir)
    stream = stream_jobs.trip_stream(spark, table_path(location, "fact_trips"))
    stream_jobs.late_alerts(stream, sink, checkpoint)
    return stream_jobs.read_alerts(spark, sink)


def trips_stream_target_progress(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Month-to-date trips against each monthly trip target, from the delivery stream."""
    t = Tables(spark, location)
    daily = _daily_deltas(spark, "trips_stream_target_progress", location, out_dir)
    return stream_jobs.target_progress(daily, t.trip_targets())


def trips_stream_city_month_revenue(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Month-to-date trips and revenue per city, kept current from the delivery stream."""
    t = Tables(spark, location)
    daily = _daily_deltas(spark, "trips_stream_city_month_revenue", location, out_dir)
    return stream_jobs.month_to_date_revenue(daily.join(t.dim_city().select("city_id"), "city_id", "left_semi"))


# --- Batch run -------------------------------------------------------------------------------


def reports_batch_run(
    spark: SparkSession,
    location: str,
    out_dir: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Run the reports for trips dated in [start, end] and write each result to its own folder.

    Monthly tables count with every month that the period touches.

    The current trips are computed once and written as a table, which cuts the
    lineage; every report then reads that table. Returns one row per report:
    its name, folder and row count.
    """
    t = Tables(spark, location)
    out = _out(spark, "reports_batch_run", location, out_dir)
    current = t.current_trips()
    first_month = None if start is None else start.replace(day=1)
    summary, distribution = t.passenger_summary(), t.repeat_distribution()
    trip_targets, new_targets = t.trip_targets(), t.new_passenger_targets()
    if start is not None:
        current = current.filter(F.col("date") >= F.lit(start))
        summary, distribution = summary.filter(F.col("month") >= F.lit(first_month)), distribution.filter(F.col("month") >= F.lit(first_month))
        trip_targets, new_targets = trip_targets.filter(F.col("month") >= F.lit(first_month)), new_targets.filter(F.col("month") >= F.lit(first_month))
    if end is not None:
        current = current.filter(F.col("date") <= F.lit(end))
        summary, distribution = summary.filter(F.col("month") <= F.lit(end)), distribution.filter(F.col("month") <= F.lit(end))
        trip_targets, new_targets = trip_targets.filter(F.col("month") <= F.lit(end)), new_targets.filter(F.col("month") <= F.lit(end))
    staged = f"{out}/_current_trips"
    current.write.mode("overwrite").parquet(staged)
    trips = spark.read.schema(FACT_TRIPS).parquet(staged)
    cities, dates, rating_targets = t.dim_city(), t.dim_date(), t.rating_targets()
    reports = {
        "city_fare_summary": fares.city_fare_summary(trips, cities),
        "city_fare_summary_all_trips": fares.city_fare_summary_all_trips(trips, cities),
        "city_fare_vs_distance": fares.city_fare_vs_distance(trips, cities),
        "highest_revenue_month": fares.highest_revenue_month(trips, dates, cities),
        "monthly_trip_target_performance": targets.monthly_trip_target_performance(trips, trip_targets, cities),
        "top_bottom_cities_by_new_passengers": loyalty.top_bottom_cities_by_new_passengers(summary, cities),
        "repeat_passenger_rate": loyalty.repeat_passenger_rate(summary, cities),
        "top_bottom_cities_by_trips": demand.top_bottom_cities_by_trips(trips, cities),
        "ratings_by_city_passenger_type": ratings.ratings_by_city_passenger_type(trips, cities),
        "peak_low_demand_months": demand.peak_low_demand_months(trips, cities),
        "weekday_weekend_demand": demand.weekday_weekend_demand(trips, dates, cities),
        "repeat_frequency_contribution_corrected": loyalty.repeat_frequency_contribution_corrected(distribution, cities),
        "monthly_target_achievement_corrected": targets.monthly_target_achievement_corrected(
            summary, trips, cities, trip_targets, new_targets, rating_targets
        ),
        "repeat_rate_extremes": loyalty.repeat_rate_extremes(summary, cities, dates),
    }
    written = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, path string, rows long")


def reports_from_databases(
    spark: SparkSession, location: str, out_dir: str | None = None, databases: Databases = Databases()
) -> DataFrame:
    """Load the delivered tables into the two databases and run the reports from there.

    Returns the number of rows of each loaded table. A rerun replaces the tables and the results.
    """
    out = _out(spark, "reports_from_databases", location, out_dir)
    load_databases(spark, location, databases, f"{out}/tables")
    reports_batch_run(spark, databases, out_dir=f"{out}/reports")
    counts = [(d, n, spark.table(f"{d}.{n}").count()) for d, n in databases.tables()]
    return spark.createDataFrame(counts, "database_name string, table_name string, rows long")
