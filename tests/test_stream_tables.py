"""The catalog's streams over tables stored as folders, with files added between runs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tripscope import catalog
from tripscope.schema import FARE, PICKUP, TRIP_SCHEMA
from tripscope.sources.readers import read_table, table_path
from tripscope.streaming import jobs as stream_jobs
from tripscope.streaming import streams

BATCH_TWINS = {
    "stream_trip_profile_by_hour": catalog.trip_profile_by_hour,
    "stream_top_pickup_zones": catalog.top_pickup_zones,
    "stream_tip_by_payment_type": catalog.tip_by_payment_type,
    "stream_fare_by_route": catalog.fare_by_route,
    "stream_demand_cells": catalog.demand_cells,
    "stream_dedup_trips": catalog.dedup_trips,
    "stream_ingest_all_layouts": catalog.ingest_trips_by_month,
}


@pytest.fixture(scope="module")
def parts(spark):
    """The small tables, each cut in two."""
    tables = {t: read_table(spark, table_path(data_dir("sf0.001"), t)) for t in ("trips", "trips_newfmt")}
    return {name: table.randomSplit([0.6, 0.4], seed=5) for name, table in tables.items()}


def run_in_two_deliveries(spark, parts, folder, name):
    read_table(spark, table_path(data_dir("sf0.001"), "zones")).write.parquet(table_path(folder, "zones"))
    for k in range(2):
        for table, pieces in parts.items():
            pieces[k].repartition(2).write.mode("append").parquet(table_path(folder, table))
        result = getattr(catalog, name)(spark, folder, work_dir=os.path.join(folder, "work"))
    return result


@pytest.mark.parametrize("name", BATCH_TWINS)
def test_stream_over_a_folder_table_equals_batch(spark, parts, scratch, name):
    got = run_in_two_deliveries(spark, parts, scratch, name)
    want = BATCH_TWINS[name](spark, scratch)
    assert got.count() > 0
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.select(got.columns).collect()))


def test_stream_joined_with_the_zone_lookup_equals_batch(spark, parts, scratch):
    got = run_in_two_deliveries(spark, parts, scratch, "stream_pickups_by_borough")
    want = catalog.pickups_by_borough_hour(spark, scratch)
    values = [{(r[0], r[1]): (r[2], r[3]) for r in frame.collect()} for frame in (got, want)]
    assert values[0].keys() == values[1].keys()
    assert all(values[0][key] == pytest.approx(values[1][key]) for key in values[1])


@pytest.mark.parametrize("name,column", [
    ("stream_hourly_pickup_windows", "pickups"), ("stream_ingest_trips", "rows"),
])
def test_stream_over_a_folder_table_counts_every_row(spark, parts, scratch, name, column):
    got = run_in_two_deliveries(spark, parts, scratch, name)
    assert got.agg({column: "sum"}).first()[0] == spark.read.parquet(table_path(scratch, "trips")).count()


def made_up_trips(spark, pickups):
    """Made-up trips for the test: only the pickup time matters here."""
    rows = []
    for text in pickups:
        row = dict.fromkeys(f.name for f in TRIP_SCHEMA.fields)
        row[PICKUP], row[FARE] = datetime.fromisoformat(text), 10.0
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1)


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_a_stray_pickup_closes_no_window(spark, scratch, monkeypatch, files_per_batch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", files_per_batch)
    deliveries = [
        ["2022-03-01 10:05:00", "2098-01-01 00:00:00"], ["2022-03-01 10:50:00"],
        ["2022-03-01 11:10:00"], ["2022-03-01 20:00:00"], ["2022-03-01 21:00:00"],
    ]
    for pickups in deliveries:
        made_up_trips(spark, pickups).write.mode("append").parquet(table_path(scratch, "trips"))
    work = os.path.join(scratch, "work")
    windows = catalog.stream_watermarked_windows(spark, scratch, work_dir=work).collect()
    assert {w.window_start.hour: w.pickups for w in windows} == {10: 2, 11: 1}
    assert [r[PICKUP].year for r in spark.read.parquet(os.path.join(work, "stray")).collect()] == [2098]


def test_changes_keep_every_key_when_old_batches_are_replaced(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "CHANGE_SLOTS", 2)
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 1)
    for hour in (1, 2, 3, 1, 4, 5, 6):
        made_up_trips(spark, [f"2022-03-01 0{hour}:00:00"]).write.mode("append").parquet(table_path(scratch, "trips"))
    work = os.path.join(scratch, "work")
    windows = catalog.stream_hourly_pickup_windows(spark, scratch, work_dir=work).collect()
    assert {w.window_start.hour: w.pickups for w in windows} == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    # Two slots hold the changes of one batch each, and two more the newest rows of earlier ones.
    stored = spark.read.parquet(os.path.join(work, "output")).groupBy("slot").agg(F.collect_list("batch_id").alias("batches")).collect()
    batches = {r.slot: sorted(r.batches) for r in stored}
    assert batches.keys() == {0, 1, 2, 3}
    assert batches[0] == [6] and batches[1] == [5]
    assert all(len(batches[slot]) > 1 for slot in (2, 3))
