"""The month-partitioned load is rerun-safe; quarantine writes kept and held rows apart."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tripscope.operators.cleaning import paid_trips
from tripscope.plans.ingest import LOADED_FILES, FilesAlreadyLoadedError, load_by_month
from tripscope.plans.profiles import clean_table_path, quarantine_path, write_quarantine
from tripscope.schema import DROPOFF, FARE, PICKUP, TRIP_SCHEMA
from tripscope.sources.readers import read_trips, table_path


def test_load_twice_stores_each_row_once(spark, scratch):
    folder = data_dir("sf0.001")
    paths = [table_path(folder, "trips"), table_path(folder, "trips_newfmt")]
    first = normalized(tuple(r) for r in load_by_month(spark, paths, scratch).collect())
    second = normalized(tuple(r) for r in load_by_month(spark, paths, scratch).collect())
    assert first == second
    total = sum(r[2] for r in first)
    assert total == spark.read.parquet(paths[0]).count() + spark.read.parquet(paths[1]).count()
    loads = spark.read.parquet(os.path.join(scratch, LOADED_FILES))
    assert loads.select("delivery").distinct().count() == 1
    assert loads.where(F.col("file").contains("trips_newfmt")).count() == 1


def _made_up_trips(spark, days, fare):
    """Made-up trips for the test, one per day of January 2021."""
    rows = []
    for day in days:
        row = dict.fromkeys(f.name for f in TRIP_SCHEMA.fields)
        row[PICKUP] = row[DROPOFF] = datetime(2021, 1, day, 8)
        row[FARE] = fare
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_late_delivery_joins_stored_months(spark, scratch):
    first, late, table = (os.path.join(scratch, name) for name in ("first", "late", "table"))
    _made_up_trips(spark, range(1, 11), 5.0).write.parquet(first)
    _made_up_trips(spark, [30, 31], 7.0).write.parquet(late)
    load_by_month(spark, [first], table)
    for _ in range(2):
        counts = load_by_month(spark, [late], table)
        assert [tuple(r) for r in counts.collect()] == [(2021, 1, 12)]
    with pytest.raises(FilesAlreadyLoadedError):
        load_by_month(spark, [first], table, delivery="another")
    stored = spark.read.parquet(table)
    assert stored.groupBy(FARE).count().orderBy(FARE).collect() == [(5.0, 10), (7.0, 2)]


def test_load_writes_few_files(spark, scratch):
    """Many input partitions do not each write a file for every month."""
    source, table = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    read_trips(spark, data_dir("sf0.001")).repartition(30).write.parquet(source)
    months = load_by_month(spark, [source], table).count()
    stored = spark.read.parquet(table).select(F.input_file_name()).distinct().count()
    assert stored <= months + spark.sparkContext.defaultParallelism


def test_quarantine_folders(spark, scratch):
    trips = read_trips(spark, data_dir("odd"))
    tagged = write_quarantine(trips, scratch)
    assert tagged.count() == trips.count()
    kept = spark.read.parquet(clean_table_path(scratch))
    assert normalized(tuple(r) for r in kept.select(trips.columns).collect()) == normalized(
        tuple(r) for r in paid_trips(trips).collect())
    reasons = {r.reason for r in tagged.select("reason").distinct().collect()}
    assert reasons <= {None, "incomplete", "unpaid_or_empty"}
    held = spark.read.parquet(quarantine_path(scratch))
    assert held.count() == tagged.where("reason IS NOT NULL").count() > 0
    assert held.where("reason IS NULL").count() == 0


def test_report_run_removes_only_its_own_base_table(spark):
    from tripscope.plans.onepass import ReportRun
    from tripscope.plans.reports import JOB_REPORTS
    from tripscope.sources.sinks import path_exists

    run = ReportRun(read_trips(spark, data_dir("sf0.001")), JOB_REPORTS["trip_analysis"])
    assert not path_exists(spark, run.base_path)
    assert run.long_form().count() > 0
