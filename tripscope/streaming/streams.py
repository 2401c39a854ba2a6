"""Incremental reports over trip files that keep arriving.

Every stream reads Parquet trip files from a folder with the trip schema given up front
and keeps its progress and state in a checkpoint folder, so a restart resumes after the
last committed batch without reading a file twice or skipping one. Results go to sinks
that stay correct when a batch is replayed after a failure:

* snapshot sinks (complete mode) write the whole, small report of each batch, taking turns
  between two folders; the current report is the latest batch;
* changelog sinks (update mode) write the rows that changed, taking turns between a fixed
  number of folders; the first of each turn also gathers the latest row of every key, so the
  others can be overwritten without losing one. The current report is the latest row per key;
* delivery sinks store each batch in the month-partitioned trip table as its own delivery;
* file sinks (append mode) use Spark's exactly-once file commit log.

A batch always writes to the same folder, which Spark replaces as a whole at commit, so a
replayed batch replaces its own rows.

No watermark bounds the state of the report streams: rows that arrive late, even years
out of order, still count, as the batch reports count them. The state therefore grows
with the number of keys (zones, routes, hours, cells); at scale give the session a
RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.functions.measures import duration_minutes, hour_of_day
from tripscope.operators.cleaning import dedup_rows
from tripscope.operators.lookup import bounded_broadcast
from tripscope.plans.demand import FEATURES
from tripscope.plans.demand import demand_cells as cells_of
from tripscope.plans.ingest import write_delivery
from tripscope.plans.reports import report
from tripscope.schema import FARE, PICKUP, PU_ZONE, TRIP_SCHEMA
from tripscope.sources.readers import conform_trips

BATCH_ID = "batch_id"
SLOT = "slot"
SNAPSHOT_SLOTS = 2
CHANGE_SLOTS = 16


def trip_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Trip rows from Parquet files arriving in ``source_dir``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def layouts_stream(
    spark: SparkSession,
    sources: Sequence[tuple[str, str | None, T.StructType]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream of trips in the common schema from several file layouts.

    Each (folder, file glob, layout schema) is streamed with its own schema, conformed to
    the common schema and the streams are unioned, so files of both layouts may keep
    arriving, each in its own place.
    """
    frames = [
        conform_trips(
            trip_stream(spark, folder, glob, max_files_per_trigger, schema=schema), source=folder
        )
        for folder, glob, schema in sources
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def write_slot(rows: DataFrame, slot: int, output_dir: str) -> None:
    """Store rows in the folder of a slot, replacing what that held."""
    (
        rows.withColumn(SLOT, F.lit(slot))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT)
        .parquet(output_dir)
    )


def run_snapshot(
    result: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Complete mode: store each batch's whole report; the last two batches stay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = (shape(batch) if shape else batch).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        # A shuffle moves the finished rows into one file; merging partitions would pull the
        # whole aggregation into one task.
        write_slot(out.repartition(1), batch_id % SNAPSHOT_SLOTS, output_dir)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.foreachBatch(write), available_now).start()


def stored_batches(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of a sink with their batch id; ``schema`` is given, as batches may hold no rows."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    return spark.read.schema(stored).parquet(output_dir).drop(SLOT)


def latest_snapshot(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The report of the latest committed batch of a snapshot sink."""
    stored = stored_batches(spark, output_dir, schema)
    newest = stored.agg(F.max(BATCH_ID)).first()[0]
    return stored.where(F.col(BATCH_ID) == newest).drop(BATCH_ID)


def run_changelog(
    result: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str],
    available_now: bool = True,
    bounded: bool = False,
) -> StreamingQuery:
    """Update mode: store each batch's changed rows, and nothing else, in the slot whose turn it is.

    Before the slots are used again, the newest row of every key moves to one of two slots of
    their own. These take turns, so a failure while one is replaced loses nothing.

    ``bounded`` marks a result whose size has a fixed bound (routes, hours): each batch is
    then written as one file instead of one per state partition.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        def store(rows: DataFrame, slot: int) -> None:
            write_slot(rows.repartition(1) if bounded else rows, slot, changes_dir)

        turn, slot = divmod(batch_id, CHANGE_SLOTS)
        if turn and not slot:
            earlier = stored_batches(batch.sparkSession, changes_dir, batch.schema).where(F.col(BATCH_ID) < batch_id)
            store(newest_rows(earlier, keys), CHANGE_SLOTS + turn % 2)
        store(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")), slot)

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.foreachBatch(write), available_now).start()


def newest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch, with its batch id."""
    values = [c for c in changes.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_newest")
    return changes.groupBy(*keys).agg(newest).select(*keys, "_newest.*")


def latest(spark: SparkSession, changes_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current report from a changelog: per key, the row of the latest batch."""
    return newest_rows(stored_batches(spark, changes_dir, schema), keys).drop(BATCH_ID)


def run_deliveries(
    trips: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Store each batch of trips in the month-partitioned table as a delivery of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_delivery(batch, table_dir, f"batch-{batch_id}")

    writer = trips.writeStream.option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.foreachBatch(write), available_now).start()


def run_append_files(
    result: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append mode into Parquet files, committed exactly once through the sink's log."""
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start(output_dir)


# The streamed results. Each takes a trip stream and returns the streaming DataFrame;
# where a batch report exists, the stream runs the very same plan.


def trip_profile_by_hour(trips: DataFrame) -> DataFrame:
    return report(trips, "trip_profile_by_hour")


def pickup_zone_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(PU_ZONE).agg(F.count(F.lit(1)).alias("count"))


def top_ten(counts: DataFrame) -> DataFrame:
    """The ten largest counts of a snapshot, ties broken by zone ascending."""
    return counts.orderBy(F.col("count").desc(), F.col(PU_ZONE).asc_nulls_first()).limit(10)


def tip_by_payment_type(trips: DataFrame) -> DataFrame:
    return report(trips, "tip_by_payment_type")


def fare_by_route(trips: DataFrame) -> DataFrame:
    return report(trips, "fare_by_route")


def pickups_by_borough_hour(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and mean duration per pickup borough and hour; every batch meets the whole lookup.

    A stream takes one aggregation only, so the lookup joins before it and not after.
    """
    names = bounded_broadcast(lookup.select(F.col("LocationID").alias("_zone"), F.col("Borough").alias("pickup_borough")))
    named = trips.join(names, trips[PU_ZONE] == names["_zone"], "left")
    return named.groupBy("pickup_borough", hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(duration_minutes()).alias("average_trip_time_in_minutes")
    )


def hourly_pickup_windows(trips: DataFrame, lateness: str | None = None) -> DataFrame:
    """Pickups and mean fare per one-hour window of pickup time.

    Without ``lateness`` every window stays open, so late rows update it. With
    ``lateness`` the stream keeps a watermark that far behind the latest pickup seen: a
    window is final, and emitted once, when the watermark passes its end, and rows arriving
    later than that are dropped. Watermarks need an instant, so the wall-clock pickup is
    read as UTC for the event time; the windows reported stay wall-clock.
    """
    start = F.make_timestamp_ntz(
        F.year(PICKUP), F.month(PICKUP), F.dayofmonth(PICKUP), F.hour(PICKUP), F.lit(0), F.lit(0)
    ).alias("window_start")
    if lateness:
        event = F.timestamp_seconds(F.unix_timestamp(PICKUP)).alias("_event")
        keyed = trips.select(event, start, F.col(FARE)).withWatermark("_event", lateness)
        grouped = keyed.groupBy(F.window("_event", "1 hour"), "window_start")
    else:
        grouped = trips.where(F.col(PICKUP).isNotNull()).groupBy(start)
    return grouped.agg(F.count(F.lit(1)).alias("pickups"), F.avg(FARE).alias("average_fare")).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "pickups",
        "average_fare",
    )


def demand_cells(trips: DataFrame) -> DataFrame:
    """Demand cell counts, the demand job's cleaning applied row by row."""
    return cells_of(trips)


def first_seen_rows(trips: DataFrame) -> DataFrame:
    """Each distinct row once, at its first arrival; state keeps every distinct row seen."""
    return dedup_rows(trips)


DEMAND_KEYS = list(FEATURES)


# DuckDB statements of the final results that have no batch twin, over a view ``trips``.
HOURLY_PICKUP_WINDOWS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  count(*) AS pickups, avg(fare_amount) AS average_fare
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""
STREAM_INGEST_TRIPS_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM trips GROUP BY 1, 2"""
