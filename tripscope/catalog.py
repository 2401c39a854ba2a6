"""Every named analysis as a function of ``(spark, folder)``.

``folder`` holds the tables as ``<folder>/<table>.parquet``: ``trips`` (older layout),
``trips_newfmt`` (newer layout), ``trip_messages`` (trips with their time of receipt) and
``zones`` (the zone lookup). Each function reads what
it needs, builds the plan with the DataFrame operators of this package and returns a lazy
DataFrame. Jobs that write files take an ``output_dir``; without one they write to a fresh
folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.measures import with_trip_measures
from tripscope.operators import cleaning
from tripscope.plans import (
    approx,
    availability,
    charges,
    demand,
    double_charges,
    durations,
    forecast,
    jobs,
    messages,
    periods,
    quality,
    zone_patterns,
    zones,
)
from tripscope.plans.ingest import load_by_month
from tripscope.plans import profiles
from tripscope.plans.reports import distance_fare_correlation_pairwise as _pairwise
from tripscope.schema import NEWER_TRIP_SCHEMA, TRIP_SCHEMA
from tripscope.sources import checks
from tripscope.sources.readers import (
    MESSAGES,
    TRIPS,
    TRIPS_NEWER,
    read_all_trips,
    read_table,
    read_trips,
    read_zones,
    table_path,
)
from tripscope.sources.sinks import is_folder, materialize, shared_work_dir
from tripscope.streaming import jobs as stream_jobs

DEFAULT_WINDOW = (datetime(2022, 3, 1), datetime(2022, 4, 1))


def _out(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir or shared_work_dir(spark, purpose)


# Single reports, each one grouped aggregate over the older-layout trips. Each is written to
# its folder under ``output_dir`` as one CSV part with a header, and returned as written.


def _written_report(spark: SparkSession, folder: str, name: str, output_dir: str | None) -> DataFrame:
    return jobs.write_report(read_trips(spark, folder), name, _out(spark, output_dir, name.replace("_", "-")))


def trip_profile_by_hour(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean duration (minutes) and distance per pickup hour, over every trip."""
    return _written_report(spark, folder, "trip_profile_by_hour", output_dir)


def trip_profile_by_weekday(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean duration (minutes) and distance per pickup weekday (1 is Sunday)."""
    return _written_report(spark, folder, "trip_profile_by_weekday", output_dir)


def trip_profile_by_month(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean duration (minutes) and distance per pickup month, years pooled."""
    return _written_report(spark, folder, "trip_profile_by_month", output_dir)


def top_pickup_zones(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The ten pickup zones with the most trips; ties broken by zone."""
    return _written_report(spark, folder, "top_pickup_zones", output_dir)


def top_dropoff_zones(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The ten drop-off zones with the most trips; ties broken by zone."""
    return _written_report(spark, folder, "top_dropoff_zones", output_dir)


def tip_by_pickup_zone(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip tip percentage of the fare per pickup zone."""
    return _written_report(spark, folder, "tip_by_pickup_zone", output_dir)


def tip_by_hour(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip tip percentage of the fare per pickup hour."""
    return _written_report(spark, folder, "tip_by_hour", output_dir)


def tip_by_weekday(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip tip percentage of the fare per pickup weekday."""
    return _written_report(spark, folder, "tip_by_weekday", output_dir)


def tip_by_month(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip tip percentage of the fare per pickup month."""
    return _written_report(spark, folder, "tip_by_month", output_dir)


def tip_by_payment_type(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip tip percentage of the fare per payment type code."""
    return _written_report(spark, folder, "tip_by_payment_type", output_dir)


def fare_by_route(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean fare per directed (pickup zone, drop-off zone) route."""
    return _written_report(spark, folder, "fare_by_route", output_dir)


def fare_by_passenger_count(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean fare per recorded party size (per trip, not per head)."""
    return _written_report(spark, folder, "fare_by_passenger_count", output_dir)


def distance_fare_correlation(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Pearson correlation of distance and fare, a NULL read as 0."""
    return _written_report(spark, folder, "distance_fare_correlation", output_dir)


def distance_fare_correlation_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of distance and fare over complete pairs."""
    return _pairwise(read_trips(spark, folder))


def speed_by_route(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip speed (mph) per directed route."""
    return _written_report(spark, folder, "speed_by_route", output_dir)


def speed_by_hour(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip speed (mph) per pickup hour."""
    return _written_report(spark, folder, "speed_by_hour", output_dir)


def speed_by_weekday(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip speed (mph) per pickup weekday."""
    return _written_report(spark, folder, "speed_by_weekday", output_dir)


def speed_by_week(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Mean per-trip speed (mph) per ISO week of pickup."""
    return _written_report(spark, folder, "speed_by_week", output_dir)


# Wider profiles.


def speed_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-trip speed and trips per (weekday, hour) of pickup."""
    return profiles.speed_by_weekday_hour(read_trips(spark, folder))


def tip_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage and trips per directed route."""
    return profiles.tip_by_route(read_trips(spark, folder))


def pickup_zone_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration, distance, fare, tip percentage and speed per pickup zone."""
    return profiles.pickup_zone_profile(read_trips(spark, folder))


def route_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean distance, fare and speed per directed route."""
    return profiles.route_profile(read_trips(spark, folder))


def pickups_by_zone_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups, distinct pickup days and pickups per day per (zone, hour)."""
    return quality.pickups_by_zone_hour(read_trips(spark, folder))


def monthly_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and revenue per pickup (year, month), both layouts."""
    return quality.monthly_volume(read_all_trips(spark, folder))


# Per-trip rows and cleaning.


def trip_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its duration, speed, tip percentage and calendar keys."""
    return with_trip_measures(read_trips(spark, folder))


def complete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with no NULL and no NaN in any column."""
    return cleaning.complete_rows(read_trips(spark, folder))


def paid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Complete trips with a positive fare and at least one passenger."""
    return cleaning.paid_trips(read_trips(spark, folder))


def quarantine_trips(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Tag every trip with its quarantine reason; write kept and quarantined rows apart."""
    return profiles.write_quarantine(read_trips(spark, folder), _out(spark, output_dir, "quarantine"))


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct trip row once."""
    return cleaning.dedup_rows(read_trips(spark, folder))


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows delivered more than once, with their number of copies."""
    return cleaning.repeated_row_groups(read_trips(spark, folder))


def trip_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows and share per data-quality check, for both layouts."""
    return quality.quality_profile(
        {TRIPS: read_trips(spark, folder), TRIPS_NEWER: read_table(spark, table_path(folder, TRIPS_NEWER))}
    )


# Reading and validating inputs.


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip layouts in the common schema."""
    return read_all_trips(spark, folder)


def check_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Found type and usability of each required column, for both layouts."""
    return checks.check_trip_columns(
        spark,
        {
            TRIPS: read_trips(spark, folder),
            TRIPS_NEWER: read_table(spark, table_path(folder, TRIPS_NEWER)),
        },
    )


def ingest_trips_by_month(spark: SparkSession, folder: str, table_dir=None) -> DataFrame:
    """Load both layouts into a table partitioned by pickup (year, month); rows per partition."""
    return load_by_month(
        spark,
        [table_path(folder, TRIPS), table_path(folder, TRIPS_NEWER)],
        _out(spark, table_dir, "trips-by-month"),
    )


# Zone lookups.


def top_pickup_zones_named(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones with borough and zone names."""
    return zones.top_pickup_zones_named(read_trips(spark, folder), read_zones(spark, folder))


def trips_by_borough_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare per (pickup borough, drop-off borough)."""
    return zones.trips_by_borough_pair(read_trips(spark, folder), read_zones(spark, folder))


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per side and zone code without a usable borough."""
    return zones.unmatched_zone_trips(read_trips(spark, folder), read_zones(spark, folder))


def tip_by_borough_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage and trips per (pickup borough, drop-off borough)."""
    return zones.tip_by_borough_pair(read_trips(spark, folder), read_zones(spark, folder))


def pickups_by_borough_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per (pickup borough, hour)."""
    return zones.pickups_by_borough_hour(read_trips(spark, folder), read_zones(spark, folder))


def speed_by_route_named(spark: SparkSession, folder: str) -> DataFrame:
    """Median and mean speed (mph) per directed route, with both zone names."""
    return zones.speed_by_route_named(read_trips(spark, folder), read_zones(spark, folder))


def airport_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare, tip percentage and duration per hour, airport pickups against others."""
    return zones.airport_trip_profile(read_trips(spark, folder), read_zones(spark, folder))


# Balances, audits and forecasts.


def fare_per_mile_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Median fare per mile per directed route."""
    return profiles.fare_per_mile_by_route(read_trips(spark, folder))


def zone_balance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups against drop-offs per zone and hour of day."""
    return profiles.zone_balance_by_hour(read_trips(spark, folder))


def charge_audit(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Totals against the sum of their parts, for both layouts; faulty trips are written apart."""
    return charges.audit_charges(read_all_trips(spark, folder), _out(spark, output_dir, "faulty-charges"))


def zone_demand_forecast(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Next week's hourly pickups per zone with the rule's past error; also written."""
    return forecast.write_forecast(read_all_trips(spark, folder), _out(spark, output_dir, "forecast"))


def trip_duration_model(spark: SparkSession, folder: str, model_dir=None, cutoff=durations.CUTOFF) -> DataFrame:
    """Durations of later trips, predicted by a saved model of the trips before ``cutoff``."""
    return durations.held_out_predictions(read_trips(spark, folder), _out(spark, model_dir, "durations"), cutoff)


# Free taxis, busy zones and suspicious charges.


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from each drop-off to the next pickup in its zone, up to 30."""
    return availability.next_pickup_wait(read_trips(spark, folder))


def zone_busy_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of pickups per zone, each ended by ten minutes without one."""
    return availability.zone_busy_spells(read_trips(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route, and how many pairs of them began within ten minutes."""
    return availability.shared_ride_potential(read_trips(spark, folder))


def occupied_taxis_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Average and peak number of taxis with riders per calendar hour."""
    return availability.occupied_taxis_by_hour(read_trips(spark, folder))


def suspected_double_charges(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """Groups of nearly equal trips and the amount at stake; their trips are written."""
    return double_charges.suspected_double_charges(read_trips(spark, folder), _out(spark, output_dir, "double-charges"))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Share of time a taxi spends in each zone in the long run."""
    return zone_patterns.zone_flow_rank(read_trips(spark, folder))


def zone_clusters(spark: SparkSession, folder: str, clusters=zone_patterns.CLUSTERS) -> DataFrame:
    """Pickup zones grouped by the weekly rhythm of their demand."""
    return zone_patterns.zone_clusters(read_trips(spark, folder), clusters)


# Periods compared.


def routes_in_any_period(spark: SparkSession, folder: str, summary_dir=None) -> DataFrame:
    """Trips, mean fare and distinct routes of any span of months, from stored summaries."""
    summary_dir = _out(spark, summary_dir, "months")
    periods.write_month_summaries(read_all_trips(spark, folder), summary_dir)
    return periods.routes_in_any_period(periods.read_month_summaries(spark, summary_dir))


def fare_shift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far the distribution of fares moved since the month before, from 0 to 1."""
    return periods.fare_shift_by_month(read_all_trips(spark, folder))


def demand_change_points(
    spark: SparkSession, folder: str, first_day=periods.FIRST_DAY, end_day=periods.END_DAY
) -> DataFrame:
    """Periods of steady daily pickups per zone."""
    return periods.demand_change_points(read_all_trips(spark, folder), first_day, end_day)


def message_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of messages received over 10 minutes, 2 hours and a day late, per provider."""
    return messages.message_delay_profile(read_table(spark, table_path(folder, MESSAGES)))


# Approximate statistics.


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten busiest pickup zones, in bounded memory."""
    return approx.top_pickup_zones(read_trips(spark, folder))


def approx_duration_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile duration per pickup hour."""
    return approx.duration_quantiles_by_hour(read_trips(spark, folder))


def approx_fare_quantiles_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated fare quartiles and 95th percentile per payment type."""
    return approx.fare_quantiles_by_payment_type(read_trips(spark, folder))


def approx_speed_median_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median per-trip speed per directed route."""
    return approx.speed_median_by_route(read_trips(spark, folder))


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drop-off zones per pickup zone, and routes overall."""
    return approx.distinct_routes(read_trips(spark, folder))


# Report jobs, in long form.


def _report_job(spark: SparkSession, folder: str, job, output_dir) -> DataFrame:
    long_form, _ = jobs.run_report_job(read_trips(spark, folder), job, _out(spark, output_dir, job))
    return long_form


def trip_analysis(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The trip-profile job: five reports written as CSV; returns them in long form."""
    return _report_job(spark, folder, "trip_analysis", output_dir)


def tip_analysis(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The tip job: five reports written as CSV; returns them in long form."""
    return _report_job(spark, folder, "tip_analysis", output_dir)


def fare_analysis(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The fare job: three reports written as CSV; returns them in long form."""
    return _report_job(spark, folder, "fare_analysis", output_dir)


def traffic_analysis(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The traffic job: four reports written as CSV; returns them in long form."""
    return _report_job(spark, folder, "traffic_analysis", output_dir)


def all_reports_one_pass(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """All seventeen reports from one reading of the trips, written and in long form."""
    return jobs.run_all_reports(read_trips(spark, folder), _out(spark, output_dir, "reports"))[0]


def all_reports_all_layouts(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """All seventeen reports over both layouts combined."""
    return jobs.run_all_reports(read_all_trips(spark, folder), _out(spark, output_dir, "reports"))[0]


def trip_analysis_for_window(spark: SparkSession, folder: str, start=None, end=None, output_dir=None) -> DataFrame:
    """The trip-profile job over pickups in [start, end), by default March 2022."""
    start = start or DEFAULT_WINDOW[0]
    end = end or DEFAULT_WINDOW[1]
    return jobs.run_trip_analysis_for_window(
        read_trips(spark, folder), start, end, _out(spark, output_dir, "window")
    )


def run_named_job(spark: SparkSession, folder: str, args=None) -> DataFrame:
    """Run one job from key=value arguments; by default the trip job over ``folder``."""
    if args is None:
        args = [
            "job=trip_analysis",
            f"input={table_path(folder, TRIPS)}",
            f"output={shared_work_dir(spark, 'named-job')}",
            "format=parquet",
        ]
    return jobs.run_named_job(spark, args)


def run_all_jobs(spark: SparkSession, folder: str, args=None) -> DataFrame:
    """Run all five jobs from key=value arguments; by default over ``folder``'s trips."""
    if args is None:
        args = [f"input={table_path(folder, TRIPS)}", f"output={shared_work_dir(spark, 'all-jobs')}"]
    return jobs.run_all_jobs(spark, args)


# Demand model.


def demand_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips counted per cell of the seven demand features."""
    return demand.demand_cells(read_trips(spark, folder))


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Demand cells with their features packed into one numeric array."""
    return demand.with_feature_array(demand.demand_cells(read_trips(spark, folder)))


def demand_split(spark: SparkSession, folder: str, seed=None) -> DataFrame:
    """Demand cells tagged 'train' (about 80%) or 'test' by a seeded hash."""
    cells = materialize(demand.demand_cells(read_trips(spark, folder)), "demand-cells")
    return demand.split_cells(cells, seed=demand.filling_seed(cells, seed))


def demand_fit(spark: SparkSession, folder: str, seed=None) -> DataFrame:
    """Ridge coefficients (term, coefficient) fitted on a random 80% of cells."""
    return demand.fitted_once(read_trips(spark, folder), demand.DemandRun.coefficients, seed=seed)


def demand_predictions(spark: SparkSession, folder: str, seed=None) -> DataFrame:
    """Held-out cells scored by the fitted regression."""
    return demand.run(read_trips(spark, folder), seed=seed).predictions()


def demand_metrics(spark: SparkSession, folder: str, seed=None) -> DataFrame:
    """Held-out rmse, r2, mae and mse of the regression."""
    return demand.fitted_once(read_trips(spark, folder), demand.DemandRun.metrics, seed=seed)


def demand_fit_repeatable(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge coefficients on the MD5-defined split, identical across reruns."""
    return demand.fitted_once(read_trips(spark, folder), demand.DemandRun.coefficients, repeatable=True)


def demand_metrics_repeatable(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the repeatable fit."""
    return demand.fitted_once(read_trips(spark, folder), demand.DemandRun.metrics, repeatable=True)


def demand_prediction(spark: SparkSession, folder: str, output_dir=None) -> DataFrame:
    """The demand job: fit, write metrics and model; returns the metrics."""
    trips = read_trips(spark, folder)
    return jobs.run_demand_job(trips, _out(spark, output_dir, "demand"))[0]


def score_with_saved_model(spark: SparkSession, folder: str, model_dir=None) -> DataFrame:
    """Every demand cell scored by a saved model; without one, the demand job saves it first.

    The model is always loaded back from its folder. When this call runs the demand job, it
    scores the cells the job stored rather than counting them from the trips again.
    """
    from pyspark.ml.regression import LinearRegressionModel

    trips = read_trips(spark, folder)
    if model_dir is None:
        out = shared_work_dir(spark, "demand")
        fitted = demand.run(trips)
        jobs.write_demand_outputs(fitted, out)
        model_dir = f"{out}/{jobs.MODEL_OUTPUT}"
        cells = fitted.cells.drop("split")
    else:
        cells = demand.demand_cells(trips)
    return demand.predict(LinearRegressionModel.load(model_dir), cells)



# Streams over the trip files of ``folder``; ``work_dir`` holds output and checkpoint.


def _arriving(spark: SparkSession, folder: str, table: str = TRIPS) -> tuple[str, str | None]:
    """Where a table's files arrive, and the name to look for if it is a single file.

    Spark streams folders only, so the file of a one-file table is picked from its parent.
    """
    path = table_path(folder, table)
    return (path, None) if is_folder(spark, path) else (folder, f"{table}.parquet")


def stream_trip_profile_by_hour(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed hourly duration and distance profile; current report."""
    return stream_jobs.trip_profile_by_hour(spark, *_arriving(spark, folder), work_dir)


def stream_top_pickup_zones(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed ten busiest pickup zones; current top ten."""
    return stream_jobs.top_pickup_zones(spark, *_arriving(spark, folder), work_dir)


def stream_tip_by_payment_type(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed mean tip percentage per payment type; current report."""
    return stream_jobs.tip_by_payment_type(spark, *_arriving(spark, folder), work_dir)


def stream_fare_by_route(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed mean fare per route, changed routes per batch; current report."""
    return stream_jobs.fare_by_route(spark, *_arriving(spark, folder), work_dir)


def stream_pickups_by_borough(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed trips and mean duration per pickup borough and hour; current report."""
    return stream_jobs.pickups_by_borough_hour(spark, read_zones(spark, folder), *_arriving(spark, folder), work_dir)


def stream_message_corrections(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed pickups per hour: a first count two hours later, then corrections at midnight."""
    return stream_jobs.message_corrections(spark, *_arriving(spark, folder, MESSAGES), work_dir)


def stream_hourly_pickup_windows(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed pickups and mean fare per hour window, late rows counted."""
    return stream_jobs.hourly_pickup_windows(spark, *_arriving(spark, folder), work_dir)


def stream_watermarked_windows(
    spark: SparkSession, folder: str, work_dir=None, lateness="2 hours", latest_pickup=quality.SPAN_END
) -> DataFrame:
    """Streamed hour windows closed after a lateness bound; later rows dropped.

    Pickups from ``latest_pickup`` on are stray clock values and go to a folder of their own.
    """
    return stream_jobs.watermarked_windows(
        spark, *_arriving(spark, folder), work_dir, lateness, latest_pickup
    )


def stream_demand_cells(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed demand cell counts with row-by-row cleaning."""
    return stream_jobs.demand_cells(spark, *_arriving(spark, folder), work_dir)


def stream_dedup_trips(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed trips passed on once per distinct row."""
    return stream_jobs.dedup_trips(spark, *_arriving(spark, folder), work_dir)


def stream_ingest_trips(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Streamed load into the month-partitioned trip table; rows per partition."""
    return stream_jobs.ingest_trips(spark, *_arriving(spark, folder), work_dir)


def stream_ingest_all_layouts(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Stream both trip layouts of ``folder`` into the month-partitioned trip table."""
    return stream_jobs.ingest_layouts(
        spark,
        [
            (*_arriving(spark, folder), TRIP_SCHEMA),
            (*_arriving(spark, folder, TRIPS_NEWER), NEWER_TRIP_SCHEMA),
        ],
        work_dir,
    )
