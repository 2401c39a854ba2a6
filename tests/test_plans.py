"""Physical plans: pruned scans, pushed filters, top-k without a full sort, no Python."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import data_dir
from tripscope import catalog
from tripscope.plans.jobs import in_window
from tripscope.plans.onepass import base_aggregates
from tripscope.plans.reports import REPORTS, report
from tripscope.sources.readers import read_trips


def plan(df, mode: str = "formatted") -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    )


def test_single_report_reads_only_its_columns(spark):
    text = plan(report(read_trips(spark, data_dir("sf0.001")), "trip_profile_by_hour"))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "tpep_pickup_datetime" in schema and "trip_distance" in schema
    assert "fare_amount" not in schema and "VendorID" not in schema


def test_top_k_keeps_only_k_rows_per_task(spark):
    assert "TakeOrderedAndProject" in plan(report(read_trips(spark, data_dir("sf0.001")), "top_pickup_zones"))


def test_window_filter_reaches_the_scan(spark):
    trips = read_trips(spark, data_dir("sf0.001"))
    text = plan(trips.where(in_window(datetime(2022, 3, 1), datetime(2022, 4, 1))))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_one_pass_scans_once_and_shuffles_once(spark):
    text = plan(base_aggregates(read_trips(spark, data_dir("sf0.001")), REPORTS), "simple")
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert "Generate inline" in text


def test_zone_lookup_is_broadcast(spark):
    text = plan(catalog.trips_by_borough_pair(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


# Every query that builds a lazy plan without writing files first.
LAZY_QUERIES = [
    "distance_fare_correlation_pairwise",
    "speed_by_weekday_hour", "tip_by_route", "pickup_zone_profile", "route_profile",
    "pickups_by_zone_hour", "monthly_trip_volume", "trip_measures", "complete_trips",
    "paid_trips", "dedup_trips", "duplicate_trip_groups", "trip_quality_profile",
    "read_trip_files", "top_pickup_zones_named", "trips_by_borough_pair",
    "unmatched_zone_trips", "tip_by_borough_pair", "pickups_by_borough_hour",
    "approx_top_pickup_zones", "approx_duration_quantiles_by_hour",
    "approx_fare_quantiles_by_payment_type", "approx_speed_median_by_route",
    "approx_distinct_routes", "demand_cells", "demand_features",
]


def lazy_plans(spark, folder, name, mode="formatted"):
    """The plan of a lazy query, or of a report before it is written."""
    if name in REPORT_NAMES:
        return plan(report(read_trips(spark, folder), name), mode)
    return plan(getattr(catalog, name)(spark, folder), mode)


REPORT_NAMES = [spec.name for spec in REPORTS]


@pytest.mark.parametrize("name", LAZY_QUERIES + REPORT_NAMES)
def test_no_python_in_the_plan(spark, name):
    text = lazy_plans(spark, data_dir("sf0.001"), name)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_and_demand_cells_share_one_scan(spark):
    text = plan(base_aggregates(read_trips(spark, data_dir("sf0.001")), REPORTS, with_cells=True), "simple")
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_broadcast_only_below_the_row_bound(spark):
    from tripscope.operators.lookup import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(bounded_broadcast(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_window_prunes_month_partitions(spark, scratch):
    from tripscope.plans.ingest import load_by_month
    from tripscope.plans.jobs import restrict_to_window
    from tripscope.sources.readers import table_path

    folder = data_dir("sf0.001")
    load_by_month(spark, [table_path(folder, "trips")], scratch)
    stored = spark.read.parquet(scratch)
    window = (datetime(2022, 3, 1), datetime(2022, 4, 1))
    restricted = restrict_to_window(stored, *window)
    text = plan(restricted, "simple")
    assert "PartitionFilters: [isnotnull(pickup_year" in text
    direct = restrict_to_window(read_trips(spark, folder), *window)
    assert restricted.count() == direct.count() > 0


@pytest.mark.parametrize("name", LAZY_QUERIES + REPORT_NAMES)
def test_the_trip_file_is_scanned_once(spark, name):
    text = lazy_plans(spark, data_dir("sf0.001"), name, "simple")
    assert text.count("/trips.parquet]") == 1


def test_approx_top_counts_keeps_null_keys(spark):
    from tripscope.operators.sketches import approx_top_counts

    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "k bigint")
    assert [tuple(r) for r in approx_top_counts(df, "k", k=10).collect()] == [(None, 2), (2, 2), (1, 1)]
