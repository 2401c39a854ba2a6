"""Readers conform drifting layouts; column checks report types before any write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripscope.schema import TRIP_SCHEMA
from tripscope.sources import checks
from tripscope.sources.readers import MissingColumnError, read_trip_files, read_table, table_path


def test_layouts_share_one_schema(spark):
    folder = data_dir("sf0.001")
    combined = read_trip_files(spark, [table_path(folder, "trips"), table_path(folder, "trips_newfmt")])
    assert combined.schema == TRIP_SCHEMA
    a = read_table(spark, table_path(folder, "trips")).count()
    b = read_table(spark, table_path(folder, "trips_newfmt")).count()
    assert combined.count() == a + b
    newer = read_table(spark, table_path(folder, "trips_newfmt"))
    assert combined.where(F.col("airport_fee").isNotNull()).count() >= newer.where(
        F.col("Airport_fee").isNotNull()).count()


def test_integer_and_double_files_read_apart_and_union(spark, scratch):
    spark.createDataFrame([(1,)], "fare bigint").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(2.5,)], "fare double").write.parquet(f"{scratch}/b")
    both = read_table(spark, f"{scratch}/a").select(F.col("fare").cast("double")).unionByName(
        read_table(spark, f"{scratch}/b"))
    assert sorted(r.fare for r in both.collect()) == [1.0, 2.5]


def test_missing_column_names_file_and_column(spark, scratch):
    read_table(spark, table_path(data_dir("sf0.001"), "trips")).drop("fare_amount").write.parquet(
        f"{scratch}/broken")
    with pytest.raises(MissingColumnError, match="broken.*fare_amount"):
        read_trip_files(spark, [f"{scratch}/broken"])


def test_column_checks(spark):
    folder = data_dir("sf0.001")
    tables = {
        "trips": read_table(spark, table_path(folder, "trips")),
        "trips_newfmt": read_table(spark, table_path(folder, "trips_newfmt")),
    }
    rows = checks.check_trip_columns(spark, tables).collect()
    assert len(rows) == 18 and all(r.ok for r in rows)
    assert {r.found_type for r in rows if r.column == "PULocationID"} == {"bigint", "int"}
    bad = {"trips": tables["trips"].withColumn("fare_amount", F.lit("x"))}
    with pytest.raises(checks.TripColumnError, match="fare_amount"):
        checks.require_trip_columns(bad)
