"""Run a streamed report over a folder of trip files and read back its current result.

Each function starts the stream with an available-now trigger (process every file present,
then stop), waits for it, and returns the result as stored by its sink. Called again with
the same ``work_dir`` it resumes from the checkpoint and picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.plans.ingest import partition_counts
from tripscope.schema import DO_ZONE, PICKUP, PU_ZONE
from tripscope.sources.sinks import path_exists, shared_work_dir
from tripscope.streaming import publications, streams


# Most files one micro-batch takes: a large backlog is worked off in bounded batches, so a
# failure replays at most one batch.
FILES_PER_BATCH = 1000


class StreamFolders:
    """Output and checkpoint folders of one streamed result."""

    def __init__(self, spark: SparkSession, name: str, work_dir: str | None):
        self.root = (work_dir or shared_work_dir(spark, f"stream-{name}")).rstrip("/")
        self.output = f"{self.root}/output"
        self.checkpoint = f"{self.root}/checkpoint"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored result, or an empty one with ``schema`` when no batch has written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _snapshot(spark, trips, name, work_dir, build, shape=None):
    folders = StreamFolders(spark, name, work_dir)
    result = build(trips)
    streams.run_snapshot(result, folders.output, folders.checkpoint, shape=shape).awaitTermination()
    schema = (shape(result) if shape else result).schema
    if not path_exists(spark, folders.output):
        return spark.createDataFrame([], schema)
    return streams.latest_snapshot(spark, folders.output, schema)


def _changelog(spark, trips, name, work_dir, build, keys, bounded=False):
    folders = StreamFolders(spark, name, work_dir)
    result = build(trips)
    streams.run_changelog(result, folders.output, folders.checkpoint, keys, bounded=bounded).awaitTermination()
    if not path_exists(spark, folders.output):
        return spark.createDataFrame([], result.schema)
    return streams.latest(spark, folders.output, keys, result.schema)


def _files(spark, trips, name, work_dir, build):
    folders = StreamFolders(spark, name, work_dir)
    result = build(trips)
    streams.run_append_files(result, folders.output, folders.checkpoint).awaitTermination()
    return _stored(spark, folders.output, result.schema)


def _deliveries(spark, trips, name, work_dir):
    folders = StreamFolders(spark, name, work_dir)
    streams.run_deliveries(trips, folders.output, folders.checkpoint).awaitTermination()
    return partition_counts(spark, folders.output)


def trip_profile_by_hour(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _snapshot(spark, trips, "hour-profile", work_dir, streams.trip_profile_by_hour)


def top_pickup_zones(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _snapshot(
        spark, trips, "top-pickups", work_dir, streams.pickup_zone_counts, shape=streams.top_ten
    )


def tip_by_payment_type(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _snapshot(spark, trips, "payment-tips", work_dir, streams.tip_by_payment_type)


def fare_by_route(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _changelog(
        spark, trips, "route-fares", work_dir, streams.fare_by_route, [PU_ZONE, DO_ZONE], bounded=True
    )


def pickups_by_borough_hour(spark, lookup, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _snapshot(
        spark, trips, "borough-hours", work_dir, lambda t: streams.pickups_by_borough_hour(t, lookup)
    )


def message_corrections(spark, source_dir, file_glob=None, work_dir=None, delay=publications.DELAY):
    """Publish first counts and corrections of the messages in ``source_dir``; returns all of them."""
    folders = StreamFolders(spark, "message-corrections", work_dir)
    messages = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH, schema=publications.MESSAGE_SCHEMA)
    counts = f"{folders.root}/counts"
    publications.run_publications(messages, folders.output, counts, folders.checkpoint, delay).awaitTermination()
    if not path_exists(spark, counts):
        return spark.createDataFrame([], publications.PUBLISHED)
    return publications.all_publications(spark, folders.output, counts)


def hourly_pickup_windows(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _changelog(
        spark, trips, "hourly-windows", work_dir, streams.hourly_pickup_windows,
        ["window_start", "window_end"], bounded=True,
    )


def watermarked_windows(
    spark, source_dir, file_glob=None, work_dir=None, lateness="2 hours", latest_pickup=None
):
    """Windows closed after a lateness bound.

    One stray clock value from the far future would move the watermark past every window to
    come. Pickups from ``latest_pickup`` on are therefore kept from the windows and stored in
    the folder ``stray`` under ``work_dir``.
    """
    folders = StreamFolders(spark, "watermarked-windows", work_dir)
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    if latest_pickup is not None:
        is_stray = F.col(PICKUP) >= F.lit(str(latest_pickup)).cast("timestamp_ntz")
        streams.run_append_files(
            trips.where(is_stray), f"{folders.root}/stray", f"{folders.root}/stray-checkpoint"
        ).awaitTermination()
        trips = trips.where(~is_stray)
    return _files(
        spark, trips, "watermarked-windows", folders.root,
        lambda t: streams.hourly_pickup_windows(t, lateness=lateness),
    )


def demand_cells(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _changelog(spark, trips, "demand-cells", work_dir, streams.demand_cells, streams.DEMAND_KEYS)


def dedup_trips(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _files(spark, trips, "dedup", work_dir, streams.first_seen_rows)


def ingest_trips(spark, source_dir, file_glob=None, work_dir=None):
    trips = streams.trip_stream(spark, source_dir, file_glob, FILES_PER_BATCH)
    return _deliveries(spark, trips, "ingest", work_dir)


def ingest_layouts(spark, sources, work_dir=None):
    """Load arriving files of several layouts into the month-partitioned trip table.

    ``sources`` lists (folder, file glob, layout schema) for each layout.
    """
    trips = streams.layouts_stream(spark, sources, FILES_PER_BATCH)
    return _deliveries(spark, trips, "ingest-layouts", work_dir)
