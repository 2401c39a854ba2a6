"""Wider per-zone and per-route profiles, and the quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.measures import (
    day_of_week,
    duration_minutes,
    hour_of_day,
    speed_mph,
    tip_percentage,
)
from tripscope.operators.aggregates import group_medians
from tripscope.operators.cleaning import quarantine
from tripscope.plans.reports import TRIP_MEASURES_SQL
from tripscope.schema import DISTANCE, DO_ZONE, DROPOFF, FARE, PU_ZONE

TABLE = "table"
CLEAN = "clean"
QUARANTINE = "quarantine"


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


def speed_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Mean per-trip speed and trip count per (weekday, hour) of pickup."""
    return trips.groupBy(day_of_week().alias("dayofweek"), hour_of_day().alias("hour")).agg(
        F.avg(speed_mph()).alias("average_speed"), _trips()
    )


def tip_by_route(trips: DataFrame) -> DataFrame:
    """Mean tip percentage and trip count per directed route."""
    return trips.groupBy(PU_ZONE, DO_ZONE).agg(
        F.avg(tip_percentage()).alias("average_tip_percentage"), _trips()
    )


def pickup_zone_profile(trips: DataFrame) -> DataFrame:
    """Trip count and mean duration, distance, fare, tip percentage and speed per zone."""
    return trips.groupBy(PU_ZONE).agg(
        _trips(),
        F.avg(duration_minutes()).alias("average_trip_time_in_minutes"),
        F.avg(DISTANCE).alias("average_trip_distance"),
        F.avg(FARE).alias("average_fare"),
        F.avg(tip_percentage()).alias("average_tip_percentage"),
        F.avg(speed_mph()).alias("average_speed"),
    )


def route_profile(trips: DataFrame) -> DataFrame:
    """Trip count and mean distance, fare and speed per directed route."""
    return trips.groupBy(PU_ZONE, DO_ZONE).agg(
        _trips(),
        F.avg(DISTANCE).alias("average_trip_distance"),
        F.avg(FARE).alias("average_fare"),
        F.avg(speed_mph()).alias("average_speed"),
    )


def fare_per_mile_by_route(trips: DataFrame) -> DataFrame:
    """Median fare per mile per directed route; trips of no distance have none."""
    per_mile = F.try_divide(F.col(FARE), F.col(DISTANCE))
    return group_medians(trips, [PU_ZONE, DO_ZONE], per_mile, "median_fare_per_mile")


def zone_balance_by_hour(trips: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their difference per zone and hour of day.

    Each trip counts at its pickup and at its drop-off, in one pass over the trips.
    """
    def end(zone: str, hour: F.Column, pickups: int) -> F.Column:
        return F.struct(
            F.col(zone).alias("LocationID"), hour.alias("hour"), F.lit(pickups).alias("_pickup")
        )

    ends = trips.select(F.inline(F.array(end(PU_ZONE, hour_of_day(), 1), end(DO_ZONE, F.hour(DROPOFF), 0))))
    return ends.groupBy("LocationID", "hour").agg(
        F.sum("_pickup").alias("pickups"), F.sum(1 - F.col("_pickup")).alias("dropoffs")
    ).withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


def write_quarantine(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write every trip once: usable ones to a clean folder, the others to a quarantine folder.

    One scan and one write fill both folders, ``table=clean`` and ``table=quarantine``. The
    quarantined rows carry their ``reason``, which is NULL for clean rows. Returns every row
    with its reason, read back from what was written.
    """
    tagged = quarantine(trips)
    table = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    tagged.withColumn(TABLE, table).write.mode("overwrite").partitionBy(TABLE).parquet(output_dir)
    schema = T.StructType([*trips.schema.fields, T.StructField("reason", T.StringType())])
    return trips.sparkSession.read.schema(schema).parquet(output_dir).select(*trips.columns, "reason")


def clean_table_path(output_dir: str) -> str:
    """Folder of the usable trips written by ``write_quarantine``."""
    return f"{output_dir.rstrip('/')}/{TABLE}={CLEAN}"


def quarantine_path(output_dir: str) -> str:
    """Folder of the quarantined trips, with their reasons, written by ``write_quarantine``."""
    return f"{output_dir.rstrip('/')}/{TABLE}={QUARANTINE}"


# DuckDB statements of the profiles, over a view ``trips``.
SPEED_BY_WEEKDAY_HOUR_SQL = f"""WITH {TRIP_MEASURES_SQL}
SELECT k_dayofweek AS dayofweek, k_hour AS hour, avg(m_speed) AS average_speed, count(*) AS trips
FROM measured GROUP BY 1, 2"""
TIP_BY_ROUTE_SQL = f"""WITH {TRIP_MEASURES_SQL}
SELECT PULocationID, DOLocationID, avg(m_tip) AS average_tip_percentage, count(*) AS trips
FROM measured GROUP BY 1, 2"""
PICKUP_ZONE_PROFILE_SQL = f"""WITH {TRIP_MEASURES_SQL}
SELECT PULocationID, count(*) AS trips, avg(m_minutes) AS average_trip_time_in_minutes,
  avg(trip_distance) AS average_trip_distance, avg(fare_amount) AS average_fare,
  avg(m_tip) AS average_tip_percentage, avg(m_speed) AS average_speed
FROM measured GROUP BY 1"""
ROUTE_PROFILE_SQL = f"""WITH {TRIP_MEASURES_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_distance) AS average_trip_distance,
  avg(fare_amount) AS average_fare, avg(m_speed) AS average_speed
FROM measured GROUP BY 1, 2"""
TRIP_MEASURES_ROWS_SQL = f"""WITH {TRIP_MEASURES_SQL}
SELECT * EXCLUDE (k_hour, k_dayofweek, k_month, k_weekofyear, dur_s, m_tip, m_minutes, m_speed),
  m_minutes AS duration_time_in_minutes, dur_s / 3600 AS trip_duration_hours, m_speed AS average_speed,
  m_tip AS tip_percentage, k_hour AS hour, k_dayofweek AS dayofweek, k_month AS month,
  k_weekofyear AS weekofyear
FROM measured"""
FARE_PER_MILE_BY_ROUTE_SQL = """
SELECT PULocationID, DOLocationID, median(fare_amount / nullif(trip_distance, 0)) AS median_fare_per_mile
FROM trips GROUP BY 1, 2"""
ZONE_BALANCE_BY_HOUR_SQL = """
WITH ends AS (
  SELECT PULocationID AS LocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, 1 AS p, 0 AS d FROM trips
  UNION ALL SELECT DOLocationID, CAST(hour(tpep_dropoff_datetime) AS INTEGER), 0, 1 FROM trips
)
SELECT LocationID, hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(sum(d) - sum(p) AS BIGINT) AS net_arrivals
FROM ends GROUP BY 1, 2"""
