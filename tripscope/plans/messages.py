"""How late trip messages come in, to choose the lateness bound of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.schema import DROPOFF

RECEIVED = "received_at"
LIMITS = {"share_over_10_minutes": "10 MINUTES", "share_over_2_hours": "2 HOURS", "share_over_1_day": "24 HOURS"}


def message_delay_profile(messages: DataFrame) -> DataFrame:
    """Share of each provider's messages received later than three limits after the drop-off."""
    shares = [
        F.avg((F.col(RECEIVED) > F.col(DROPOFF) + F.expr(f"INTERVAL {limit}")).cast("double")).alias(name)
        for name, limit in LIMITS.items()
    ]
    return messages.groupBy("VendorID").agg(F.count(F.lit(1)).alias("messages"), *shares)


# DuckDB statement of the same profile over a view ``trip_messages``.
MESSAGE_DELAY_PROFILE_SQL = f"""SELECT VendorID, count(*) AS messages, {", ".join(
    f"avg(CAST(received_at > tpep_dropoff_datetime + INTERVAL {limit} AS INTEGER)) AS {name}" for name, limit in LIMITS.items()
)} FROM trip_messages GROUP BY VendorID"""
