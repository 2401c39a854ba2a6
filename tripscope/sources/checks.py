"""Validation of trip inputs before any output is written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripscope.schema import REQUIRED_COLUMNS, find_column, type_is_usable

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class TripColumnError(ValueError):
    """A trip input lacks a required column, or holds it with an unusable type."""


def column_report(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str | None, bool]]:
    """(table, column, found type, ok) for every required column of every table.

    Only schemas are read; no data is scanned.
    """
    rows = []
    for table, df in tables.items():
        for column, kind in REQUIRED_COLUMNS.items():
            field = find_column(df.schema, column)
            found = field.dataType.simpleString() if field is not None else None
            ok = field is not None and type_is_usable(field.dataType, kind)
            rows.append((table, column, found, ok))
    return rows


def check_trip_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column checks as a DataFrame of (table, column, found_type, ok)."""
    return spark.createDataFrame(column_report(tables), CHECK_SCHEMA)


def require_trip_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``TripColumnError`` listing every failed check, if any."""
    failed = [r for r in column_report(tables) if not r[3]]
    if failed:
        lines = [f"{t}.{c}: found {f or 'nothing'}" for t, c, f, _ in failed]
        raise TripColumnError("trip input fails column checks: " + "; ".join(lines))


# DuckDB statement of the column checks, from the catalog's column listing.
CHECK_TRIP_COLUMNS_SQL = """
WITH required(col, kind) AS (VALUES
  ('tpep_pickup_datetime', 'timestamp'), ('tpep_dropoff_datetime', 'timestamp'),
  ('PULocationID', 'integer'), ('DOLocationID', 'integer'), ('passenger_count', 'numeric'),
  ('trip_distance', 'numeric'), ('payment_type', 'integer'), ('fare_amount', 'numeric'),
  ('tip_amount', 'numeric')
), tables(tbl) AS (VALUES ('trips'), ('trips_newfmt')),
found AS (
  SELECT table_name AS tbl, column_name, CASE data_type
    WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
    WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
)
SELECT t.tbl AS "table", r.col AS "column", f.found_type,
  coalesce(CASE r.kind
    WHEN 'timestamp' THEN f.found_type IN ('timestamp', 'timestamp_ntz')
    WHEN 'integer' THEN f.found_type IN ('tinyint', 'smallint', 'int', 'bigint')
    ELSE f.found_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') END, false) AS ok
FROM tables t CROSS JOIN required r
LEFT JOIN found f ON f.tbl = t.tbl AND lower(f.column_name) = lower(r.col)"""
