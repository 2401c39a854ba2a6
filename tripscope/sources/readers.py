"""Readers for trip files whose layouts drift between deliveries.

Older and newer trip files disagree on integer widths, on whether ``passenger_count`` and
``RatecodeID`` are integers or doubles, and on the case of ``airport_fee``. Parquet files
that disagree on a column's type cannot be read as one relation, even with
``mergeSchema``, so each layout is read on its own, renamed and cast to the common schema,
and the layouts are combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schema import REQUIRED_COLUMNS, TRIP_SCHEMA, find_column

TRIPS = "trips"
TRIPS_NEWER = "trips_newfmt"
MESSAGES = "trip_messages"
ZONES = "zones"


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Load one path in any Spark format, with optional reader options and schema."""
    reader = spark.read.format(format)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_trip_input(
    spark: SparkSession, path: str, format: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Trip files in any Spark format.

    Self-describing formats (Parquet, ORC) keep their own schema. Text formats carry no
    types, so CSV and JSON are read with the trip schema given up front, and CSV with a
    header line, unless ``options`` say otherwise.
    """
    if format in ("csv", "json"):
        merged = {"header": "true"} if format == "csv" else {}
        merged.update(options or {})
        return read_table(spark, path, format, merged, schema=TRIP_SCHEMA)
    return read_table(spark, path, format, options)


class MissingColumnError(ValueError):
    """A trip input lacks a column the jobs need."""


def conform_trips(df: DataFrame, source: str = "input") -> DataFrame:
    """Cast one trip layout to the common schema.

    Columns are matched by name ignoring case; integers widen to BIGINT and the two
    count-like columns become DOUBLE with the same value. A required column that is
    missing raises an error naming the source and the column; an optional one becomes NULL.
    """
    missing = [name for name in REQUIRED_COLUMNS if find_column(df.schema, name) is None]
    if missing:
        raise MissingColumnError(f"{source}: missing required column(s) {', '.join(missing)}")
    out = []
    for field in TRIP_SCHEMA.fields:
        found = find_column(df.schema, field.name)
        if found is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif found.dataType == field.dataType and found.name == field.name:
            out.append(F.col(found.name))
        else:
            out.append(F.col(f"`{found.name}`").cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_trip_files(
    spark: SparkSession,
    paths: Sequence[str],
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read each trip file or folder with its own schema, conform it, and union by name."""
    if not paths:
        raise ValueError("no trip files given")
    frames = [conform_trips(read_table(spark, p, format, options), source=p) for p in paths]
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The older-layout trip table of a table folder, as stored."""
    return read_table(spark, table_path(folder, TRIPS))


def read_all_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip layouts of a table folder in the common schema."""
    return read_trip_files(
        spark, [table_path(folder, TRIPS), table_path(folder, TRIPS_NEWER)]
    )


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup of a table folder."""
    return read_table(spark, table_path(folder, ZONES))


# DuckDB statement of the combined trip table: both layouts cast to the common schema.
_COMMON_SELECT = """SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
  store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, airport_fee"""
READ_TRIP_FILES_SQL = f"{_COMMON_SELECT} FROM trips\nUNION ALL\n{_COMMON_SELECT} FROM trips_newfmt"
