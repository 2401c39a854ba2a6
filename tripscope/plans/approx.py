"""Approximate trip statistics: robust quantiles, busiest zones and route variety."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_minutes, hour_of_day, speed_mph
from tripscope.operators.sketches import approx_distinct, approx_quantiles, approx_top_counts
from tripscope.schema import DO_ZONE, FARE, PAYMENT, PU_ZONE


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Estimated ``k`` busiest pickup zones, NULL a zone of its own."""
    return approx_top_counts(trips, PU_ZONE, k=k)


def duration_quantiles_by_hour(trips: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the duration in minutes per pickup hour."""
    return approx_quantiles(
        trips,
        [hour_of_day().alias("hour")],
        duration_minutes(),
        (0.5, 0.9, 0.99),
        ("p50", "p90", "p99"),
    )


def fare_quantiles_by_payment_type(trips: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of the fare per payment type; trips counts rows."""
    return approx_quantiles(
        trips,
        [F.col(PAYMENT)],
        F.col(FARE),
        (0.25, 0.5, 0.75, 0.95),
        ("p25", "p50", "p75", "p95"),
        count=F.count(F.lit(1)),
    )


def speed_median_by_route(trips: DataFrame) -> DataFrame:
    """Median per-trip speed per directed route; trips counts the route's rows."""
    return approx_quantiles(
        trips,
        [F.col(PU_ZONE), F.col(DO_ZONE)],
        speed_mph(),
        (0.5,),
        ("median_speed",),
        count=F.count(F.lit(1)),
    )


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Distinct drop-off zones per pickup zone, plus one NULL-keyed row for all routes.

    One scan: grouping sets (pickup zone) and (), each with its own sketch.
    """
    route = F.when(
        F.col(PU_ZONE).isNotNull() & F.col(DO_ZONE).isNotNull(),
        F.struct(F.col(PU_ZONE), F.col(DO_ZONE)),
    )
    sets = trips.groupingSets([[F.col(PU_ZONE)], []], PU_ZONE).agg(
        F.grouping_id().alias("_gid"),
        approx_distinct(F.col(DO_ZONE)).alias("_per_zone"),
        approx_distinct(route).alias("_all"),
    )
    overall = F.col("_gid") == 1
    rows = sets.where(((F.col("_gid") == 0) & F.col(PU_ZONE).isNotNull()) | overall).select(
        F.when(overall, F.lit(None)).otherwise(F.col(PU_ZONE)).cast("bigint").alias(PU_ZONE),
        F.when(overall, F.col("_all")).otherwise(F.col("_per_zone")).alias("routes"),
    )
    # The whole-table set has no row on an empty input; its count is then 0. Every key is
    # unique, so the final max only merges that zero with the real overall count.
    zero = trips.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias(PU_ZONE), F.lit(0).cast("bigint").alias("routes")
    )
    return rows.unionByName(zero).groupBy(PU_ZONE).agg(F.max("routes").alias("routes"))
