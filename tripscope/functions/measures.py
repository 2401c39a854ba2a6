"""Derived per-trip measures.

All are built-in expressions, so they stay inside whole-stage code generation. Divisions
use ``try_divide``: a zero divisor gives NULL, which a mean then skips, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schema import DISTANCE, DROPOFF, FARE, PICKUP, TIP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Signed trip duration in whole seconds.

    Each timestamp is first truncated to whole epoch seconds, so 0.9 s to 1.1 s is one
    second. For wall-clock (TIMESTAMP_NTZ) values this is the wall-clock difference.
    """
    return F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))


def duration_minutes(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Signed, fractional trip duration in minutes."""
    return duration_seconds(pickup, dropoff) / 60


def duration_hours(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Signed, fractional trip duration in hours."""
    return duration_seconds(pickup, dropoff) / 3600


def speed_mph(
    distance: str | Column = DISTANCE,
    pickup: str | Column = PICKUP,
    dropoff: str | Column = DROPOFF,
) -> Column:
    """Miles per hour of one trip; NULL at zero duration, negative for negative durations."""
    return F.try_divide(_col(distance), duration_hours(pickup, dropoff))


def tip_percentage(tip: str | Column = TIP, fare: str | Column = FARE) -> Column:
    """Tip as a percentage of the fare; NULL at a zero fare; not capped."""
    return F.try_divide(_col(tip), _col(fare)) * 100


def hour_of_day(ts: str | Column = PICKUP) -> Column:
    """0 to 23."""
    return F.hour(_col(ts))


def day_of_week(ts: str | Column = PICKUP) -> Column:
    """1 is Sunday, 7 is Saturday."""
    return F.dayofweek(_col(ts))


def month_of_year(ts: str | Column = PICKUP) -> Column:
    """1 to 12; years are pooled."""
    return F.month(_col(ts))


def iso_week(ts: str | Column = PICKUP) -> Column:
    """ISO week number 1 to 53, weeks starting on Monday; years are pooled."""
    return F.weekofyear(_col(ts))


CALENDAR_KEYS = {
    "hour": hour_of_day,
    "dayofweek": day_of_week,
    "month": month_of_year,
    "weekofyear": iso_week,
}


def calendar_key(name: str, ts: str | Column = PICKUP) -> Column:
    """The named calendar key of a timestamp, aliased to its name."""
    return CALENDAR_KEYS[name](ts).alias(name)


def with_trip_measures(trips):
    """All input columns plus the derived measures and the pickup's calendar keys."""
    return trips.withColumns(
        {
            "duration_time_in_minutes": duration_minutes(),
            "trip_duration_hours": duration_hours(),
            "average_speed": speed_mph(),
            "tip_percentage": tip_percentage(),
            "hour": hour_of_day(),
            "dayofweek": day_of_week(),
            "month": month_of_year(),
            "weekofyear": iso_week(),
        }
    )
