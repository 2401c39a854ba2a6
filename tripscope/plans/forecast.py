"""Hourly demand per zone for the coming week, from the same weekday hour of past weeks."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.schema import PICKUP, PU_ZONE
from tripscope.sources.readers import READ_TRIP_FILES_SQL

FIRST_HOUR = datetime(2021, 1, 1)
START = datetime(2023, 7, 1)
PAST_WEEKS = 8
WEEK_HOURS = 168


def _wall_clock(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def week_ahead(counts: np.ndarray, span: int) -> tuple[np.ndarray, np.ma.MaskedArray]:
    """The forecast of each hour of the week, and the mean absolute error that the rule made before.

    ``counts`` has a row per week back from the forecast one, which is row 0, and a column per hour
    of the week. Its last ``PAST_WEEKS`` rows are history only. ``span`` is the number of hours known.
    """
    sums = np.cumsum(counts, axis=0)
    ruled = (sums[PAST_WEEKS:] - sums[:-PAST_WEEKS]) / PAST_WEEKS
    hours_back = np.arange(len(ruled))[:, None] * WEEK_HOURS - np.arange(WEEK_HOURS)
    untested = hours_back > span - PAST_WEEKS * WEEK_HOURS
    errors = np.ma.array(np.abs(counts[: len(ruled)] - ruled), mask=untested)
    return ruled[0], errors[1:].mean(axis=0)


def zone_demand_forecast(trips: DataFrame, first_hour: datetime = FIRST_HOUR, start: datetime = START) -> DataFrame:
    """Forecast pickups per zone for the 168 hours from ``start``, with the rule's past error.

    An hour's forecast is the mean of the same weekday hour in the eight weeks before. The
    error is the mean absolute one the rule made for all earlier such hours that have eight
    weeks of history, and NULL without any. Trips are counted per zone and hour first, so that a
    zone's group has at most one row for each hour.
    """
    span = int((start - first_hour).total_seconds()) // 3600
    weeks = span // WEEK_HOURS + 1
    hours_before = F.ceil((F.unix_timestamp(_wall_clock(start)) - F.unix_timestamp(PICKUP)) / 3600)
    counted = trips.where((F.col(PICKUP) >= _wall_clock(first_hour)) & (F.col(PICKUP) < _wall_clock(start)))
    hourly = counted.groupBy(PU_ZONE, hours_before.alias("_before")).agg(F.count(F.lit(1)).alias("_pickups"))

    def forecast(zone: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        before = rows["_before"].to_numpy()
        week = -(-before // WEEK_HOURS)
        counts = np.zeros((weeks + PAST_WEEKS + 1, WEEK_HOURS), np.int64)
        counts[week, week * WEEK_HOURS - before] = rows["_pickups"].to_numpy()
        ahead, error = week_ahead(counts, span)
        return pa.table({
            PU_ZONE: pa.array([zone[0].as_py()] * WEEK_HOURS, pa.int64()), "_slot": pa.array(range(WEEK_HOURS), pa.int32()),
            "forecast": ahead, "mean_absolute_error": pa.array(error.filled(0), mask=np.ma.getmaskarray(error)),
        })

    hour = _wall_clock(start) + F.make_dt_interval(hours=F.col("_slot"))
    return hourly.groupBy(PU_ZONE).applyInArrow(
        forecast, f"{PU_ZONE} BIGINT, _slot INT, forecast DOUBLE, mean_absolute_error DOUBLE"
    ).select(PU_ZONE, hour.alias("hour_start"), "forecast", "mean_absolute_error")


def write_forecast(trips: DataFrame, output_dir: str, first_hour: datetime = FIRST_HOUR, start: datetime = START) -> DataFrame:
    """Write the forecast, replacing an earlier one, and return it as stored."""
    forecast = zone_demand_forecast(trips, first_hour, start)
    forecast.write.mode("overwrite").parquet(output_dir)
    return trips.sparkSession.read.schema(forecast.schema).parquet(output_dir)


# DuckDB statement of the forecast with the default hours.
ZONE_DEMAND_FORECAST_SQL = f"""
WITH counted AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS c FROM ({READ_TRIP_FILES_SQL})
  WHERE tpep_pickup_datetime >= TIMESTAMP '{FIRST_HOUR}' AND tpep_pickup_datetime < TIMESTAMP '{START}' GROUP BY 1, 2
), grid AS (
  SELECT PULocationID, h FROM (SELECT DISTINCT PULocationID FROM counted),
    (SELECT unnest(generate_series(TIMESTAMP '{FIRST_HOUR}', TIMESTAMP '{START}' + INTERVAL 167 HOUR, INTERVAL 1 HOUR)) AS h)
), dense AS (
  SELECT g.PULocationID, g.h, coalesce(c, 0) AS c FROM grid g LEFT JOIN counted USING (PULocationID, h)
), ruled AS (
  SELECT *, avg(c) OVER (PARTITION BY PULocationID, (epoch(h) // 3600) % {WEEK_HOURS} ORDER BY h
    ROWS BETWEEN {PAST_WEEKS} PRECEDING AND 1 PRECEDING) AS f FROM dense
), errors AS (
  SELECT PULocationID, (epoch(h) // 3600) % {WEEK_HOURS} AS slot, avg(abs(c - f)) AS e FROM ruled
  WHERE h < TIMESTAMP '{START}' AND h >= TIMESTAMP '{FIRST_HOUR}' + INTERVAL {7 * PAST_WEEKS} DAY GROUP BY 1, 2
)
SELECT r.PULocationID, h AS hour_start, f AS forecast, e AS mean_absolute_error
FROM ruled r LEFT JOIN errors e ON e.PULocationID = r.PULocationID AND e.slot = (epoch(h) // 3600) % {WEEK_HOURS}
WHERE h >= TIMESTAMP '{START}'"""
