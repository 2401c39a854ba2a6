"""Load trip files into one Parquet table partitioned by pickup year and month.

Both layouts are conformed to the common schema and written by one job. Below year and month
the table has a level for the delivery a row came with, and a load replaces only the
partitions of its own delivery. Late rows of a new delivery therefore join the months stored
earlier, and a rerun, or a run resumed after a stop, stores every row of its delivery exactly
once. Each load also records its input files in ``_loaded_files`` beside the partitions (a
folder readers skip), and refuses files that another delivery has brought.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schema import PICKUP, TRIP_SCHEMA
from tripscope.sources.readers import READ_TRIP_FILES_SQL, read_trip_files
from tripscope.sources.sinks import path_exists

PARTITION_COLUMNS = ("pickup_year", "pickup_month")
DELIVERY = "delivery"
LOADED_FILES = "_loaded_files"


class FilesAlreadyLoadedError(ValueError):
    """Another delivery has already brought some of the files of a load."""


def with_partition_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"pickup_year": F.year(PICKUP), "pickup_month": F.month(PICKUP)}
    )


def write_delivery(trips: DataFrame, table_dir: str, delivery: str) -> None:
    """Store one delivery's trips by month, replacing only what that delivery stored before.

    Rows are dealt by month before the write: large months are split over several files and
    small ones share a task, so the number of files follows the size of the data.
    """
    (
        with_partition_columns(trips)
        .withColumn(DELIVERY, F.lit(delivery))
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, DELIVERY)
        .parquet(table_dir)
    )


def load_by_month(
    spark: SparkSession, paths: Sequence[str], table_dir: str, format: str = "parquet",
    delivery: str | None = None,
) -> DataFrame:
    """Load ``paths`` into ``table_dir``; returns rows stored per partition.

    ``delivery`` names the load; without a name, loading the same paths again counts as a
    rerun of the same delivery.
    """
    delivery = delivery or hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()
    files = input_files(spark, paths)
    refuse_loaded_files(spark, files, table_dir, delivery)
    write_delivery(read_trip_files(spark, paths, format), table_dir, delivery)
    record_loaded_files(files, table_dir, delivery)
    return partition_counts(spark, table_dir)


def input_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The names of all files below ``paths``, as a table; their contents are not read."""
    return spark.read.format("binaryFile").load(list(paths)).select(F.col("path").alias("file"))


def refuse_loaded_files(spark: SparkSession, files: DataFrame, table_dir: str, delivery: str) -> None:
    """Raise when the load record holds one of ``files`` under another delivery."""
    record = f"{table_dir.rstrip('/')}/{LOADED_FILES}"
    if not path_exists(spark, record):
        return
    others = spark.read.parquet(record).where(F.col(DELIVERY) != delivery)
    loaded = files.join(others, "file", "left_semi").take(1)
    if loaded:
        raise FilesAlreadyLoadedError(f"{loaded[0]['file']} came with another delivery already")


def record_loaded_files(files: DataFrame, table_dir: str, delivery: str) -> None:
    """Write the files of one delivery to the table's load record, once per delivery."""
    (
        files.distinct().withColumn("loaded_at", F.localtimestamp()).withColumn(DELIVERY, F.lit(delivery))
        .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(DELIVERY).parquet(f"{table_dir.rstrip('/')}/{LOADED_FILES}")
    )


STORED_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)


def partition_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows stored per (pickup_year, pickup_month) partition of a loaded table."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(table_dir)
    return stored.groupBy(
        F.col("pickup_year").cast("int").alias("pickup_year"),
        F.col("pickup_month").cast("int").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statement of the rows a load of both layouts stores per partition.
INGEST_TRIPS_BY_MONTH_SQL = f"""WITH all_trips AS ({READ_TRIP_FILES_SQL})
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM all_trips GROUP BY 1, 2"""
