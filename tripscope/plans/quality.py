"""Data-quality profiles and volume summaries of trip tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_seconds, hour_of_day
from tripscope.schema import DISTANCE, DROPOFF, FARE, PASSENGERS, PICKUP, PU_ZONE, TOTAL
from tripscope.sources.readers import READ_TRIP_FILES_SQL

# Pickups outside this wall-clock span are stray clock values.
SPAN_START = "2021-01-01 00:00:00"
SPAN_END = "2023-07-01 00:00:00"
ONE_DAY_SECONDS = 86_400


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def quality_checks(span_start: str = SPAN_START, span_end: str = SPAN_END) -> dict[str, Column]:
    """Row-level checks, in output order; each is true when a row fails it."""
    return {
        "null_passenger_count": F.col(PASSENGERS).isNull(),
        "zero_passengers": F.col(PASSENGERS) == 0,
        "zero_fare": F.col(FARE) == 0,
        "negative_fare": F.col(FARE) < 0,
        "zero_duration": F.col(DROPOFF) == F.col(PICKUP),
        "negative_duration": F.col(DROPOFF) < F.col(PICKUP),
        "over_one_day": duration_seconds() > ONE_DAY_SECONDS,
        "zero_distance": F.col(DISTANCE) == 0,
        "stray_pickup": (F.col(PICKUP) < _ts(span_start)) | (F.col(PICKUP) >= _ts(span_end)),
    }


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of every column of a row: two independent 64-bit hashes.

    Identical rows (NULLs included) share a digest; distinct rows collide with probability
    about n**2 / 2**129, below 1e-13 for ten trillion rows. A hash skips NULLs, so the
    digest also covers which columns are NULL.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    columns = [nulls, *[F.col(c) for c in df.columns]]
    return F.struct(
        F.xxhash64(*columns).alias("h1"),
        F.xxhash64(F.lit("second digest"), *columns).alias("h2"),
    )


def quality_profile(
    tables: Mapping[str, DataFrame], span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """One row per (table, check): failing rows and their share of the table.

    Every check is a function of the row, so all copies of a row fail the same checks.
    Each row is reduced to its table name, a digest of the whole row and its check flags;
    one ``groupBy`` on (table, digest) over all tables then counts copies. Failing rows are
    the summed copies of failing distinct rows, and repeated rows are rows minus distinct
    rows. The single shuffle moves a digest and one integer of flags per row, not the row.
    """
    checks = quality_checks(span_start, span_end)
    flagged = None
    for table, df in tables.items():
        flags = df.select(
            F.lit(table).alias("table"),
            row_digest(df).alias("_digest"),
            sum(
                (F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(checks.values())), F.lit(0)
            ).alias("_failed"),
        )
        flagged = flags if flagged is None else flagged.unionByName(flags)
    groups = flagged.groupBy("table", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_failed").alias("_failed")
    )
    failed = {name: F.col("_failed").bitwiseAND(F.lit(1 << bit)) != 0 for bit, name in enumerate(checks)}
    totals = groups.groupBy("table").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.coalesce(F.sum(F.when(test, F.col("_copies"))), F.lit(0)).alias(name) for name, test in failed.items()],
    )
    # An empty table has no group; it still reports every check with zero rows.
    present = flagged.sparkSession.createDataFrame([(t,) for t in tables], "table string")
    totals = present.join(totals, "table", "left")
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"))
            for name in checks
        ],
        F.struct(
            F.lit("repeated_row").alias("check"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("_distinct"), F.lit(0)))
            .cast("bigint")
            .alias("rows"),
        ),
    )
    return totals.select("table", "_rows", F.inline(pairs)).select(
        "table", "check", "rows", F.try_divide(F.col("rows"), F.col("_rows")).alias("share")
    )


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and revenue per (year, month) of pickup; years kept apart."""
    return trips.groupBy(
        F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(FARE).alias("average_fare"),
        F.sum(TOTAL).alias("revenue"),
    )


def pickups_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Pickups per (zone, hour), the distinct pickup dates among them, and their ratio."""
    return (
        trips.groupBy(F.col(PU_ZONE), hour_of_day().alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.count_distinct(F.to_date(PICKUP)).alias("days"),
        )
        .withColumn("pickups_per_day", F.try_divide(F.col("pickups"), F.col("days")))
    )


# DuckDB statements of the profiles above.
PICKUPS_BY_ZONE_HOUR_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS pickups,
  count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS days,
  count(*) / nullif(count(DISTINCT CAST(tpep_pickup_datetime AS DATE)), 0) AS pickups_per_day
FROM trips GROUP BY 1, 2"""
MONTHLY_TRIP_VOLUME_SQL = f"""WITH all_trips AS ({READ_TRIP_FILES_SQL})
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips,
  avg(fare_amount) AS average_fare, sum(total_amount) AS revenue
FROM all_trips GROUP BY 1, 2"""


def _quality_sql(table: str) -> str:
    dur = "(epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000)"
    checks = [
        ("null_passenger_count", "passenger_count IS NULL"),
        ("zero_passengers", "passenger_count = 0"),
        ("zero_fare", "fare_amount = 0"),
        ("negative_fare", "fare_amount < 0"),
        ("zero_duration", "tpep_dropoff_datetime = tpep_pickup_datetime"),
        ("negative_duration", "tpep_dropoff_datetime < tpep_pickup_datetime"),
        ("over_one_day", f"{dur} > 86400"),
        ("zero_distance", "trip_distance = 0"),
        ("stray_pickup", "tpep_pickup_datetime < TIMESTAMP '2021-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2023-07-01'"),
    ]
    rows = [
        f"SELECT '{table}' AS \"table\", '{name}' AS \"check\", count_if({test}) AS rows, count(*) AS total FROM {table}"
        for name, test in checks
    ]
    rows.append(
        f"SELECT '{table}', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), count(*) FROM {table}"
    )
    return "\nUNION ALL\n".join(rows)


TRIP_QUALITY_PROFILE_SQL = f"""WITH q AS ({_quality_sql("trips")}
UNION ALL
{_quality_sql("trips_newfmt")})
SELECT "table", "check", CAST(rows AS BIGINT) AS rows, rows / nullif(total, 0) AS share FROM q"""
