"""Streams fed in pieces, stopped and restarted, end equal to the batch results."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, normalized
from tripscope.operators.cleaning import dedup_rows
from tripscope.plans import demand, ingest
from tripscope.plans.reports import report
from tripscope.sources.readers import read_trips
from tripscope.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def pieces(spark):
    """The sf0.001 trips cut into three groups of files, fed one group per run."""
    trips = read_trips(spark, data_dir("sf0.001"))
    a, b, c = trips.randomSplit([0.4, 0.3, 0.3], seed=11)
    return trips, [a, b, c]


def feed(spark, pieces, source, work, run):
    """Deliver the pieces one at a time, restarting the stream from its checkpoint."""
    result = None
    for piece in pieces:
        piece.write.mode("append").parquet(source)
        result = run(spark, source, "*.parquet", work)
    return result


def same(a, b):
    return normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


@pytest.mark.parametrize(
    "run,batch",
    [
        (stream_jobs.trip_profile_by_hour, lambda t: report(t, "trip_profile_by_hour")),
        (stream_jobs.top_pickup_zones, lambda t: report(t, "top_pickup_zones")),
        (stream_jobs.tip_by_payment_type, lambda t: report(t, "tip_by_payment_type")),
        (stream_jobs.fare_by_route, lambda t: report(t, "fare_by_route")),
        (stream_jobs.demand_cells, demand.demand_cells),
        (stream_jobs.dedup_trips, dedup_rows),
    ],
)
def test_restarted_stream_equals_batch(spark, pieces, scratch, run, batch):
    trips, parts = pieces
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    got = feed(spark, parts, source, os.path.join(scratch, "work"), run)
    assert same(got, batch(trips))


def test_rerun_without_new_files_changes_nothing(spark, pieces, scratch):
    trips, parts = pieces
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "work")
    first = feed(spark, parts, source, work, stream_jobs.ingest_trips)
    again = stream_jobs.ingest_trips(spark, source, "*.parquet", work)
    expected = ingest.with_partition_columns(trips).groupBy("pickup_year", "pickup_month").count()
    assert same(first, expected)
    assert same(again, expected)


def test_hourly_windows_count_every_row(spark, pieces, scratch):
    trips, parts = pieces
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    got = feed(spark, parts, source, os.path.join(scratch, "work"), stream_jobs.hourly_pickup_windows)
    assert got.agg({"pickups": "sum"}).first()[0] == trips.where("tpep_pickup_datetime IS NOT NULL").count()


def _trip(spark, pickups):
    """Made-up trips for the test: only the pickup time and the fare matter here."""
    from datetime import datetime

    from tripscope.schema import TRIP_SCHEMA

    rows = []
    for text in pickups:
        row = {f.name: None for f in TRIP_SCHEMA.fields}
        row["tpep_pickup_datetime"] = datetime.fromisoformat(text)
        row["tpep_dropoff_datetime"] = datetime.fromisoformat(text)
        row["fare_amount"] = 10.0
        rows.append(tuple(row[f.name] for f in TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_watermarked_windows_close_and_drop_rows_later_than_the_bound(spark, scratch):
    source = os.path.join(scratch, "source")
    work = os.path.join(scratch, "work")
    deliveries = [
        ["2022-03-01 10:05:00", "2022-03-01 11:20:00", "2022-03-01 12:30:00"],
        # 09:30 is older than the watermark (12:30 minus two hours): dropped.
        # 11:15 still falls in an open window: counted.
        ["2022-03-01 09:30:00", "2022-03-01 11:15:00"],
        # A much later pickup moves the watermark past every earlier window.
        ["2022-03-01 20:00:00"],
    ]
    result = None
    for pickups in deliveries:
        _trip(spark, pickups).write.mode("append").parquet(source)
        result = stream_jobs.watermarked_windows(spark, source, "*.parquet", work, lateness="2 hours")
    got = {r.window_start.strftime("%H:%M"): r.pickups for r in result.collect()}
    assert got == {"10:00": 1, "11:00": 2, "12:00": 1}


def test_both_layouts_stream_into_one_table(spark, scratch):
    from tripscope.schema import NEWER_TRIP_SCHEMA, TRIP_SCHEMA
    from tripscope.sources.readers import read_all_trips, read_table, table_path

    folder = data_dir("sf0.001")
    older = read_table(spark, table_path(folder, "trips"))
    newer = read_table(spark, table_path(folder, "trips_newfmt"))
    old_dir, new_dir = os.path.join(scratch, "older"), os.path.join(scratch, "newer")
    work = os.path.join(scratch, "work")
    sources = [(old_dir, "*.parquet", TRIP_SCHEMA), (new_dir, "*.parquet", NEWER_TRIP_SCHEMA)]
    result = None
    for i, (a, b) in enumerate(zip(older.randomSplit([0.5, 0.5], seed=1), newer.randomSplit([0.5, 0.5], seed=2))):
        a.write.mode("append").parquet(old_dir)
        b.write.mode("append").parquet(new_dir)
        result = stream_jobs.ingest_layouts(spark, sources, work)
    expected = ingest.with_partition_columns(read_all_trips(spark, folder)).groupBy(
        "pickup_year", "pickup_month").count()
    assert same(result, expected)
