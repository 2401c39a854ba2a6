"""Per-trip measures and calendar keys as Spark Column expressions."""

from tripscope.functions.measures import (
    CALENDAR_KEYS,
    calendar_key,
    day_of_week,
    duration_hours,
    duration_minutes,
    duration_seconds,
    hour_of_day,
    iso_week,
    month_of_year,
    speed_mph,
    tip_percentage,
    with_trip_measures,
)

__all__ = [
    "CALENDAR_KEYS",
    "calendar_key",
    "day_of_week",
    "duration_hours",
    "duration_minutes",
    "duration_seconds",
    "hour_of_day",
    "iso_week",
    "month_of_year",
    "speed_mph",
    "tip_percentage",
    "with_trip_measures",
]
