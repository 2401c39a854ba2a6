"""Travel-time model: trip duration in minutes from what is known at pickup.

The model is a table of mean durations per route, each drawn towards the mean of its pickup
zone as if that had ``STRENGTH`` trips more, and likewise per zone towards the overall mean.
Routes with few past trips, and zones never seen, thus fall back on what is known of more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_minutes, duration_seconds
from tripscope.operators.lookup import bounded_broadcast
from tripscope.plans.demand import EmptyTrainingSetError
from tripscope.schema import DO_ZONE, PASSENGERS, PICKUP, PU_ZONE

CUTOFF = datetime(2022, 10, 1)
STRENGTH = 10
MINUTES = "duration_time_in_minutes"
MODEL_SCHEMA = f"level INT, {PU_ZONE} BIGINT, {DO_ZONE} BIGINT, minutes DOUBLE"
ROUTE, ZONE, ALL = 0, 1, 3


def fit(trips: DataFrame, model_dir: str) -> DataFrame:
    """Fit the mean durations of ``trips`` and store them, replacing an earlier model."""
    sums = trips.rollup(PU_ZONE, DO_ZONE).agg(
        F.grouping_id().cast("int").alias("level"), F.sum(duration_minutes()).alias("total"), F.count(F.lit(1)).alias("n")
    ).where("n > 0")
    overall = sums.where(F.col("level") == ALL).select((F.col("total") / F.col("n")).alias("overall"))
    first = overall.first()
    if first is None:
        raise EmptyTrainingSetError("no trip was picked up before the cutoff to learn durations from")

    def drawn(mean: Column) -> Column:
        return (F.col("total") + STRENGTH * mean) / (F.col("n") + STRENGTH)

    zones = sums.where(F.col("level") == ZONE).select(F.col(PU_ZONE).alias("_zone"), drawn(F.lit(first[0])).alias("zone_minutes"))
    model = sums.join(bounded_broadcast(zones), F.col(PU_ZONE).eqNullSafe(F.col("_zone")), "left").select(
        "level", PU_ZONE, DO_ZONE,
        F.when(F.col("level") == ALL, F.lit(first[0])).when(F.col("level") == ZONE, F.col("zone_minutes"))
        .otherwise(drawn(F.col("zone_minutes"))).alias("minutes"),
    )
    # Only the finished model moves into one file; its sums are added up in many tasks.
    model.repartition(1).write.mode("overwrite").parquet(model_dir)
    return load(trips.sparkSession, model_dir)


def load(spark: SparkSession, model_dir: str) -> DataFrame:
    """A stored model."""
    return spark.read.schema(MODEL_SCHEMA).parquet(model_dir)


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with the model's ``prediction`` in minutes, which is never NULL."""
    routes = bounded_broadcast(model.where(F.col("level") == ROUTE).select(
        F.col(PU_ZONE).alias("_pu"), F.col(DO_ZONE).alias("_do"), F.col("minutes").alias("_route")))
    zones = bounded_broadcast(model.where(F.col("level") == ZONE).select(
        F.col(PU_ZONE).alias("_zone"), F.col("minutes").alias("_by_zone")))
    overall = model.where(F.col("level") == ALL).first()["minutes"]
    same_route = F.col(PU_ZONE).eqNullSafe(F.col("_pu")) & F.col(DO_ZONE).eqNullSafe(F.col("_do"))
    return (
        trips.join(routes, same_route, "left").join(zones, F.col(PU_ZONE).eqNullSafe(F.col("_zone")), "left")
        .withColumn("prediction", F.coalesce("_route", "_by_zone", F.lit(overall)))
        .drop("_pu", "_do", "_route", "_zone", "_by_zone")
    )


def held_out_predictions(trips: DataFrame, model_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Fit on trips picked up before ``cutoff``, save the model, and predict the later ones.

    Only durations above zero and below a day count. The predictions come from the model as
    loaded back.
    """
    usable = trips.where((duration_seconds() > 0) & (duration_seconds() < 86_400))
    earlier = F.col(PICKUP) < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    model = fit(usable.where(earlier), model_dir)
    later = usable.where(~earlier).select(
        "VendorID", PICKUP, PASSENGERS, PU_ZONE, DO_ZONE, duration_minutes().alias(MINUTES)
    )
    return predict(model, later)
