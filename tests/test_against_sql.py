"""Every deterministic analysis against a DuckDB statement of what it computes."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir, duck
from tripscope import catalog
from tripscope.operators import cleaning
from tripscope.plans import (
    availability,
    charges,
    demand,
    forecast,
    ingest,
    jobs,
    messages,
    periods,
    profiles,
    quality,
    reports,
    zones,
)
from tripscope.sources import checks, readers
from tripscope.streaming import publications, streams

CASES = {
    **{name: (getattr(catalog, name), sql) for name, sql in reports.REPORT_SQL.items()},
    "distance_fare_correlation_pairwise": (
        catalog.distance_fare_correlation_pairwise,
        reports.DISTANCE_FARE_CORRELATION_PAIRWISE_SQL,
    ),
    "speed_by_weekday_hour": (catalog.speed_by_weekday_hour, profiles.SPEED_BY_WEEKDAY_HOUR_SQL),
    "tip_by_route": (catalog.tip_by_route, profiles.TIP_BY_ROUTE_SQL),
    "pickup_zone_profile": (catalog.pickup_zone_profile, profiles.PICKUP_ZONE_PROFILE_SQL),
    "route_profile": (catalog.route_profile, profiles.ROUTE_PROFILE_SQL),
    "trip_measures": (catalog.trip_measures, profiles.TRIP_MEASURES_ROWS_SQL),
    "pickups_by_zone_hour": (catalog.pickups_by_zone_hour, quality.PICKUPS_BY_ZONE_HOUR_SQL),
    "monthly_trip_volume": (catalog.monthly_trip_volume, quality.MONTHLY_TRIP_VOLUME_SQL),
    "trip_quality_profile": (catalog.trip_quality_profile, quality.TRIP_QUALITY_PROFILE_SQL),
    "complete_trips": (catalog.complete_trips, cleaning.COMPLETE_TRIPS_SQL),
    "paid_trips": (catalog.paid_trips, cleaning.PAID_TRIPS_SQL),
    "quarantine_trips": (catalog.quarantine_trips, cleaning.QUARANTINE_TRIPS_SQL),
    "dedup_trips": (catalog.dedup_trips, cleaning.DEDUP_TRIPS_SQL),
    "duplicate_trip_groups": (catalog.duplicate_trip_groups, cleaning.DUPLICATE_TRIP_GROUPS_SQL),
    "read_trip_files": (catalog.read_trip_files, readers.READ_TRIP_FILES_SQL),
    "check_trip_columns": (catalog.check_trip_columns, checks.CHECK_TRIP_COLUMNS_SQL),
    "ingest_trips_by_month": (catalog.ingest_trips_by_month, ingest.INGEST_TRIPS_BY_MONTH_SQL),
    "top_pickup_zones_named": (catalog.top_pickup_zones_named, zones.TOP_PICKUP_ZONES_NAMED_SQL),
    "trips_by_borough_pair": (catalog.trips_by_borough_pair, zones.TRIPS_BY_BOROUGH_PAIR_SQL),
    "unmatched_zone_trips": (catalog.unmatched_zone_trips, zones.UNMATCHED_ZONE_TRIPS_SQL),
    "tip_by_borough_pair": (catalog.tip_by_borough_pair, zones.TIP_BY_BOROUGH_PAIR_SQL),
    "pickups_by_borough_hour": (catalog.pickups_by_borough_hour, zones.PICKUPS_BY_BOROUGH_HOUR_SQL),
    "speed_by_route_named": (catalog.speed_by_route_named, zones.SPEED_BY_ROUTE_NAMED_SQL),
    "airport_trip_profile": (catalog.airport_trip_profile, zones.AIRPORT_TRIP_PROFILE_SQL),
    "fare_per_mile_by_route": (catalog.fare_per_mile_by_route, profiles.FARE_PER_MILE_BY_ROUTE_SQL),
    "zone_balance_by_hour": (catalog.zone_balance_by_hour, profiles.ZONE_BALANCE_BY_HOUR_SQL),
    "charge_audit": (catalog.charge_audit, charges.CHARGE_AUDIT_SQL),
    "zone_demand_forecast": (catalog.zone_demand_forecast, forecast.ZONE_DEMAND_FORECAST_SQL),
    "next_pickup_wait": (catalog.next_pickup_wait, availability.NEXT_PICKUP_WAIT_SQL),
    "zone_busy_spells": (catalog.zone_busy_spells, availability.ZONE_BUSY_SPELLS_SQL),
    "shared_ride_potential": (catalog.shared_ride_potential, availability.SHARED_RIDE_POTENTIAL_SQL),
    "occupied_taxis_by_hour": (catalog.occupied_taxis_by_hour, availability.OCCUPIED_TAXIS_BY_HOUR_SQL),
    "fare_shift_by_month": (catalog.fare_shift_by_month, periods.FARE_SHIFT_BY_MONTH_SQL),
    "message_delay_profile": (catalog.message_delay_profile, messages.MESSAGE_DELAY_PROFILE_SQL),
    "stream_message_corrections": (catalog.stream_message_corrections, publications.STREAM_MESSAGE_CORRECTIONS_SQL),
    "stream_pickups_by_borough": (catalog.stream_pickups_by_borough, zones.PICKUPS_BY_BOROUGH_HOUR_SQL),
    "trip_analysis": (catalog.trip_analysis, jobs.TRIP_ANALYSIS_SQL),
    "tip_analysis": (catalog.tip_analysis, jobs.TIP_ANALYSIS_SQL),
    "fare_analysis": (catalog.fare_analysis, jobs.FARE_ANALYSIS_SQL),
    "traffic_analysis": (catalog.traffic_analysis, jobs.TRAFFIC_ANALYSIS_SQL),
    "all_reports_one_pass": (catalog.all_reports_one_pass, jobs.ALL_REPORTS_SQL),
    "all_reports_all_layouts": (catalog.all_reports_all_layouts, jobs.ALL_REPORTS_ALL_LAYOUTS_SQL),
    "trip_analysis_for_window": (catalog.trip_analysis_for_window, jobs.TRIP_ANALYSIS_FOR_DEFAULT_WINDOW_SQL),
    "run_named_job": (catalog.run_named_job, jobs.RUN_NAMED_TRIP_JOB_SQL),
    "run_all_jobs": (catalog.run_all_jobs, jobs.RUN_ALL_JOBS_SQL),
    "demand_cells": (catalog.demand_cells, demand.DEMAND_CELLS_SQL),
    "demand_features": (catalog.demand_features, demand.DEMAND_FEATURES_SQL),
    "demand_fit_repeatable": (catalog.demand_fit_repeatable, demand.DEMAND_FIT_REPEATABLE_SQL),
    "demand_metrics_repeatable": (catalog.demand_metrics_repeatable, demand.DEMAND_METRICS_REPEATABLE_SQL),
    "stream_trip_profile_by_hour": (catalog.stream_trip_profile_by_hour, reports.TRIP_PROFILE_BY_HOUR_SQL),
    "stream_top_pickup_zones": (catalog.stream_top_pickup_zones, reports.TOP_PICKUP_ZONES_SQL),
    "stream_tip_by_payment_type": (catalog.stream_tip_by_payment_type, reports.TIP_BY_PAYMENT_TYPE_SQL),
    "stream_fare_by_route": (catalog.stream_fare_by_route, reports.FARE_BY_ROUTE_SQL),
    "stream_hourly_pickup_windows": (catalog.stream_hourly_pickup_windows, streams.HOURLY_PICKUP_WINDOWS_SQL),
    "stream_demand_cells": (catalog.stream_demand_cells, demand.DEMAND_CELLS_SQL),
    "stream_dedup_trips": (catalog.stream_dedup_trips, cleaning.DEDUP_TRIPS_SQL),
    "stream_ingest_trips": (catalog.stream_ingest_trips, streams.STREAM_INGEST_TRIPS_SQL),
    "stream_ingest_all_layouts": (catalog.stream_ingest_all_layouts, ingest.INGEST_TRIPS_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    build, sql = CASES[name]
    path = data_dir(folder)
    assert_matches_sql(build(spark, path), duck(path), sql)
