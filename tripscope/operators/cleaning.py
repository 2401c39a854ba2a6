"""Row-level cleaning: completeness, the paid-trip filter, quarantine and repeated rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.schema import FARE, PASSENGERS

INCOMPLETE = "incomplete"
UNPAID_OR_EMPTY = "unpaid_or_empty"


def incomplete_expr(df: DataFrame) -> Column:
    """True when any column of the row is NULL, or any floating column is NaN."""
    tests = []
    for field in df.schema.fields:
        c = F.col(field.name)
        tests.append(c.isNull())
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            tests.append(F.isnan(c))
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def paid_expr() -> Column:
    """True for a trip that was paid and carried at least one passenger."""
    return (F.col(FARE) > 0) & (F.col(PASSENGERS) > 0)


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL and no NaN in any column, used or not; repeated rows kept.

    ``columns`` limits the test to those columns, which lets the scan skip the others;
    by default every column counts, as the demand model's cleaning requires.
    """
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def paid_trips(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Complete rows with a positive fare and at least one passenger.

    Completeness is tested first, so a NaN fare cannot pass ``> 0``.
    """
    return complete_rows(df, columns).where(paid_expr())


def quarantine(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Every input row plus the reason it cannot feed the demand model, NULL if it can."""
    return df.withColumn(
        reason,
        F.when(incomplete_expr(df), F.lit(INCOMPLETE))
        .when(~paid_expr(), F.lit(UNPAID_OR_EMPTY))
        .otherwise(F.lit(None).cast("string")),
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal.

    A hash aggregate over all columns with a map-side partial step, so a row repeated very
    many times collapses inside each task before the shuffle.
    """
    return df.dropDuplicates()


def repeated_row_groups(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row that occurs at least twice, with its number of copies."""
    return (
        df.groupBy(*[F.col(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) >= 2)
    )


# DuckDB statements of the cleaning steps over a view ``trips``.
_TRIP_FLOAT_COLUMNS = (
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
)
_TRIP_OTHER_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type",
)
INCOMPLETE_SQL = " OR ".join(
    [f"{c} IS NULL" for c in _TRIP_OTHER_COLUMNS + _TRIP_FLOAT_COLUMNS]
    + [f"isnan({c})" for c in _TRIP_FLOAT_COLUMNS]
)
COMPLETE_TRIPS_SQL = f"SELECT * FROM trips WHERE NOT ({INCOMPLETE_SQL})"
PAID_TRIPS_SQL = f"{COMPLETE_TRIPS_SQL} AND fare_amount > 0 AND passenger_count > 0"
QUARANTINE_TRIPS_SQL = f"""SELECT *, CASE WHEN {INCOMPLETE_SQL} THEN 'incomplete'
  WHEN fare_amount <= 0 OR passenger_count <= 0 THEN 'unpaid_or_empty' END AS reason FROM trips"""
DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM trips"
DUPLICATE_TRIP_GROUPS_SQL = "SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2"
