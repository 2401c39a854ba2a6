"""The seventeen trip reports, declared as data over three operators.

Fourteen reports are a grouped mean of one or two per-trip measures, two are top-ten trip
counts and one is a correlation. A ``ReportSpec`` names each report's keys, measures,
output order and output folder; ``build_report`` turns a spec into a plain ``groupBy``.
For several reports at once see ``tripscope.plans.onepass``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import (
    CALENDAR_KEYS,
    duration_minutes,
    speed_mph,
    tip_percentage,
)
from tripscope.operators.aggregates import correlation, grouped_means, top_k_counts
from tripscope.schema import DISTANCE, DO_ZONE, FARE, PASSENGERS, PAYMENT, PU_ZONE

# Output orders.
BY_KEY = "key"  # keys ascending, NULL first
BY_MEASURE = "measure"  # the measure descending (NULL last), then keys ascending
BY_COUNT = "count"  # the count descending, then key ascending; a top-k report
SINGLE_ROW = "single"


def measure_expr(kind: str) -> Column:
    """Per-trip expression of a measure kind."""
    if kind == "duration_minutes":
        return duration_minutes()
    if kind == "distance":
        return F.col(DISTANCE)
    if kind == "tip_percentage":
        return tip_percentage()
    if kind == "fare":
        return F.col(FARE)
    if kind == "speed":
        return speed_mph()
    raise ValueError(f"unknown measure {kind!r}")


def key_expr(name: str) -> Column:
    """Grouping expression of a report key: a calendar key of the pickup or a column."""
    if name in CALENDAR_KEYS:
        return CALENDAR_KEYS[name]().alias(name)
    return F.col(name)


@dataclass(frozen=True)
class ReportSpec:
    """What one report computes and where it is written."""

    name: str
    output: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, str], ...]  # (output column, measure kind)
    order: str
    limit: int | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *[m for m, _ in self.measures]]

    def order_columns(self) -> list[Column]:
        """Sort expressions that put the report's rows in output order."""
        keys = [F.col(k).asc_nulls_first() for k in self.keys]
        if self.order == BY_KEY:
            return keys
        if self.order in (BY_MEASURE, BY_COUNT):
            return [F.col(self.measures[0][0]).desc_nulls_last(), *keys]
        return []


def _means(name, output, key, measures, order):
    return ReportSpec(name, output, key, measures, order)


_TRIP_PROFILE = (("average_trip_time_in_minutes", "duration_minutes"), ("average_trip_distance", "distance"))
_TIP = (("average_tip_percentage", "tip_percentage"),)
_FARE = (("average_fare", "fare"),)
_SPEED = (("average_speed", "speed"),)
_ROUTE = (PU_ZONE, DO_ZONE)

REPORTS: tuple[ReportSpec, ...] = (
    _means("trip_profile_by_hour", "1_hour_analysis", ("hour",), _TRIP_PROFILE, BY_KEY),
    _means("trip_profile_by_weekday", "1_dayofweek_analysis", ("dayofweek",), _TRIP_PROFILE, BY_KEY),
    _means("trip_profile_by_month", "1_month_analysis", ("month",), _TRIP_PROFILE, BY_KEY),
    ReportSpec("top_pickup_zones", "1_top_pickup_locations", (PU_ZONE,), (("count", "count"),), BY_COUNT, 10),
    ReportSpec("top_dropoff_zones", "1_top_dropoff_locations", (DO_ZONE,), (("count", "count"),), BY_COUNT, 10),
    _means("tip_by_pickup_zone", "2_location_tip_analysis", (PU_ZONE,), _TIP, BY_MEASURE),
    _means("tip_by_hour", "2_hour_tip_analysis", ("hour",), _TIP, BY_KEY),
    _means("tip_by_weekday", "2_dayofweek_tip_analysis", ("dayofweek",), _TIP, BY_KEY),
    _means("tip_by_month", "2_month_tip_analysis", ("month",), _TIP, BY_KEY),
    _means("tip_by_payment_type", "2_payment_tip_analysis", (PAYMENT,), _TIP, BY_MEASURE),
    _means("fare_by_route", "3_location_fare_analysis", _ROUTE, _FARE, BY_MEASURE),
    _means("fare_by_passenger_count", "3_passenger_fare_analysis", (PASSENGERS,), _FARE, BY_KEY),
    ReportSpec("distance_fare_correlation", "3_distance_fare_correlation", (), (("correlation", "correlation"),), SINGLE_ROW),
    _means("speed_by_route", "4_location_speed_analysis", _ROUTE, _SPEED, BY_MEASURE),
    _means("speed_by_hour", "4_hour_speed_analysis", ("hour",), _SPEED, BY_KEY),
    _means("speed_by_weekday", "4_dayofweek_speed_analysis", ("dayofweek",), _SPEED, BY_KEY),
    _means("speed_by_week", "4_weekofyear_speed_analysis", ("weekofyear",), _SPEED, BY_KEY),
)

REPORTS_BY_NAME = {r.name: r for r in REPORTS}
REPORTS_BY_OUTPUT = {r.output: r for r in REPORTS}

# The four report jobs and the reports each writes, in order.
JOB_REPORTS = {
    "trip_analysis": tuple(r for r in REPORTS if r.output.startswith("1_")),
    "tip_analysis": tuple(r for r in REPORTS if r.output.startswith("2_")),
    "fare_analysis": tuple(r for r in REPORTS if r.output.startswith("3_")),
    "traffic_analysis": tuple(r for r in REPORTS if r.output.startswith("4_")),
}


def build_report(trips: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report over a trip table, as a single grouped aggregate."""
    if spec.order == SINGLE_ROW:
        return correlation(trips, DISTANCE, FARE, nulls_as_zero=True)
    if spec.order == BY_COUNT:
        return top_k_counts(trips, spec.keys[0], k=spec.limit or 10)
    measures = {name: measure_expr(kind) for name, kind in spec.measures}
    return grouped_means(trips, [key_expr(k) for k in spec.keys], measures)


def report(trips: DataFrame, name: str) -> DataFrame:
    """The named report over a trip table."""
    return build_report(trips, REPORTS_BY_NAME[name])


def distance_fare_correlation_pairwise(trips: DataFrame) -> DataFrame:
    """Correlation of distance and fare over complete pairs only."""
    return correlation(trips, DISTANCE, FARE, nulls_as_zero=False)


# DuckDB statements of what each report computes, over a view ``trips``. The tests compare
# the reports with them. DuckDB's ``dayofweek`` counts from 0 on Sunday, its ``hour``
# returns BIGINT, and a double divided by zero is infinite there, hence the adjustments.

TRIP_MEASURES_SQL = """
trip_measures AS (
  SELECT *,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS k_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS k_dayofweek,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS k_month,
    CAST(weekofyear(tpep_pickup_datetime) AS INTEGER) AS k_weekofyear,
    CAST(epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS DOUBLE) AS dur_s,
    tip_amount / nullif(fare_amount, 0) * 100 AS m_tip
  FROM trips
), measured AS (
  SELECT *, dur_s / 60 AS m_minutes, trip_distance / nullif(dur_s / 3600, 0) AS m_speed
  FROM trip_measures
)"""


def _calendar_sql(key: str, measures: str) -> str:
    return f"WITH {TRIP_MEASURES_SQL} SELECT k_{key} AS {key}, {measures} FROM measured GROUP BY 1"


_PROFILE = "avg(m_minutes) AS average_trip_time_in_minutes, avg(trip_distance) AS average_trip_distance"
_TIP_SQL = "avg(m_tip) AS average_tip_percentage"
_SPEED_SQL = "avg(m_speed) AS average_speed"

TRIP_PROFILE_BY_HOUR_SQL = _calendar_sql("hour", _PROFILE)
TRIP_PROFILE_BY_WEEKDAY_SQL = _calendar_sql("dayofweek", _PROFILE)
TRIP_PROFILE_BY_MONTH_SQL = _calendar_sql("month", _PROFILE)
TOP_PICKUP_ZONES_SQL = """SELECT PULocationID, count(*) AS count FROM trips GROUP BY 1
ORDER BY count DESC, PULocationID ASC NULLS FIRST LIMIT 10"""
TOP_DROPOFF_ZONES_SQL = """SELECT DOLocationID, count(*) AS count FROM trips GROUP BY 1
ORDER BY count DESC, DOLocationID ASC NULLS FIRST LIMIT 10"""
TIP_BY_PICKUP_ZONE_SQL = f"WITH {TRIP_MEASURES_SQL} SELECT PULocationID, {_TIP_SQL} FROM measured GROUP BY 1"
TIP_BY_HOUR_SQL = _calendar_sql("hour", _TIP_SQL)
TIP_BY_WEEKDAY_SQL = _calendar_sql("dayofweek", _TIP_SQL)
TIP_BY_MONTH_SQL = _calendar_sql("month", _TIP_SQL)
TIP_BY_PAYMENT_TYPE_SQL = f"WITH {TRIP_MEASURES_SQL} SELECT payment_type, {_TIP_SQL} FROM measured GROUP BY 1"
FARE_BY_ROUTE_SQL = "SELECT PULocationID, DOLocationID, avg(fare_amount) AS average_fare FROM trips GROUP BY 1, 2"
FARE_BY_PASSENGER_COUNT_SQL = "SELECT passenger_count, avg(fare_amount) AS average_fare FROM trips GROUP BY 1"
DISTANCE_FARE_CORRELATION_SQL = """
WITH z AS (SELECT coalesce(trip_distance, 0) AS x, coalesce(fare_amount, 0) AS y FROM trips)
SELECT covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS correlation FROM z"""
DISTANCE_FARE_CORRELATION_PAIRWISE_SQL = """
WITH z AS (SELECT trip_distance AS x, fare_amount AS y FROM trips
           WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL)
SELECT covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS correlation FROM z"""
SPEED_BY_ROUTE_SQL = f"WITH {TRIP_MEASURES_SQL} SELECT PULocationID, DOLocationID, {_SPEED_SQL} FROM measured GROUP BY 1, 2"
SPEED_BY_HOUR_SQL = _calendar_sql("hour", _SPEED_SQL)
SPEED_BY_WEEKDAY_SQL = _calendar_sql("dayofweek", _SPEED_SQL)
SPEED_BY_WEEK_SQL = _calendar_sql("weekofyear", _SPEED_SQL)

REPORT_SQL = {
    "trip_profile_by_hour": TRIP_PROFILE_BY_HOUR_SQL,
    "trip_profile_by_weekday": TRIP_PROFILE_BY_WEEKDAY_SQL,
    "trip_profile_by_month": TRIP_PROFILE_BY_MONTH_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "top_dropoff_zones": TOP_DROPOFF_ZONES_SQL,
    "tip_by_pickup_zone": TIP_BY_PICKUP_ZONE_SQL,
    "tip_by_hour": TIP_BY_HOUR_SQL,
    "tip_by_weekday": TIP_BY_WEEKDAY_SQL,
    "tip_by_month": TIP_BY_MONTH_SQL,
    "tip_by_payment_type": TIP_BY_PAYMENT_TYPE_SQL,
    "fare_by_route": FARE_BY_ROUTE_SQL,
    "fare_by_passenger_count": FARE_BY_PASSENGER_COUNT_SQL,
    "distance_fare_correlation": DISTANCE_FARE_CORRELATION_SQL,
    "speed_by_route": SPEED_BY_ROUTE_SQL,
    "speed_by_hour": SPEED_BY_HOUR_SQL,
    "speed_by_weekday": SPEED_BY_WEEKDAY_SQL,
    "speed_by_week": SPEED_BY_WEEK_SQL,
}


def long_form_sql(specs, trips_view: str = "trips") -> str:
    """DuckDB statement of the given reports in long form, from their report statements."""
    parts = []
    for spec in specs:
        sql = REPORT_SQL[spec.name].replace("FROM trips", f"FROM {trips_view}")
        k1 = f"CAST(r.{spec.keys[0]} AS DOUBLE)" if spec.keys else "CAST(NULL AS DOUBLE)"
        k2 = f"CAST(r.{spec.keys[1]} AS DOUBLE)" if len(spec.keys) > 1 else "CAST(NULL AS DOUBLE)"
        for name, _ in spec.measures:
            parts.append(
                f"SELECT '{spec.output}' AS report, {k1} AS key1, {k2} AS key2, "
                f"'{name}' AS measure, CAST(r.{name} AS DOUBLE) AS value FROM ({sql}) AS r"
            )
    return "\nUNION ALL\n".join(parts)
