"""Live hourly pickup counts that are published once, and corrected by further publications.

The time of receipt is the clock. Soon after an hour ends, its first count is published. Messages
that come later are summed up at midnight. When a message is published therefore depends on the
message alone, and each publication is complete as soon as the clock has passed it.

The stream keeps what is still to come as a small table of counts. Each batch adds its messages to
the table that the batch before left, stores the result as its own, and appends what is due to the
published rows. A replay after a failure starts from the same table and replaces its own rows by
equal ones. Published rows are never changed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.plans.messages import RECEIVED
from tripscope.schema import PICKUP, TRIP_SCHEMA
from tripscope.streaming.streams import BATCH_ID, SNAPSHOT_SLOTS, latest_snapshot, stored_batches, write_slot

MESSAGE_SCHEMA = T.StructType([T.StructField(RECEIVED, T.TimestampNTZType()), *TRIP_SCHEMA.fields])
DELAY = "2 HOURS"
PUBLISHED = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("published_at", T.TimestampNTZType()), T.StructField("added", T.LongType()),
])
# With the latest time of receipt so far. A row without a publication only keeps that time.
COUNTED = T.StructType([*PUBLISHED.fields, T.StructField("clock", T.TimestampNTZType())])


def counted_messages(messages: DataFrame, clock: datetime | None, delay: str = DELAY) -> DataFrame:
    """Messages per hour of pickup and time of publication.

    Messages received before ``clock``, the latest time of receipt in earlier batches, count as
    received then: what was due before it is already published.
    """
    hour = F.make_timestamp_ntz(F.year(PICKUP), F.month(PICKUP), F.dayofmonth(PICKUP), F.hour(PICKUP), F.lit(0), F.lit(0))
    received = F.greatest(F.col(RECEIVED), F.lit(clock).cast("timestamp_ntz"))
    first = hour + F.expr(f"INTERVAL 1 HOUR + INTERVAL {delay}")
    midnight = F.date_add(F.to_date(received), 1).cast("timestamp_ntz")
    return messages.groupBy(
        hour.alias("window_start"), F.when(received < first, first).otherwise(midnight).alias("published_at")
    ).agg(F.count(F.lit(1)).alias("added"), F.max(received).alias("clock"))


def run_publications(
    messages: DataFrame, published_dir: str, counts_dir: str, checkpoint_dir: str, delay: str = DELAY
) -> StreamingQuery:
    """Publish the counts of a stream of messages as they become due, until all its files are read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, clock, counted = batch.sparkSession, None, []
        if batch_id:
            left = stored_batches(spark, counts_dir, COUNTED).where(F.col(BATCH_ID) == batch_id - 1).drop(BATCH_ID)
            clock = left.agg(F.max("clock")).first()[0]
            counted.append(left.where(F.col("published_at") > F.lit(clock).cast("timestamp_ntz")))
        counted.append(spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in PUBLISHED], F.lit(clock).cast("timestamp_ntz").alias("clock")))
        every = reduce(DataFrame.unionByName, counted, counted_messages(batch, clock, delay))
        summed = every.groupBy("window_start", "published_at").agg(F.sum("added").alias("added"), F.max("clock").alias("clock"))
        # One row per publication to come, so one window over all of them is small.
        clocked = summed.withColumn("clock", F.max("clock").over(Window.partitionBy()))
        write_slot(clocked.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")), batch_id % SNAPSHOT_SLOTS, counts_dir)
        due = stored_batches(spark, counts_dir, COUNTED).where((F.col(BATCH_ID) == batch_id) & (F.col("published_at") <= F.col("clock")))
        due.select(PUBLISHED.names).repartition(1).write.mode("overwrite").parquet(f"{published_dir}/batch={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    return writer.foreachBatch(write).start()


def all_publications(spark: SparkSession, published_dir: str, counts_dir: str) -> DataFrame:
    """The published rows, and those that the messages so far will lead to once their time has come."""
    published = spark.read.schema(PUBLISHED).parquet(published_dir).select(PUBLISHED.names)
    to_come = latest_snapshot(spark, counts_dir, COUNTED).where(F.col("published_at") > F.col("clock"))
    return published.unionByName(to_come.select(PUBLISHED.names))


# DuckDB statement of all publications over a view ``trip_messages``.
STREAM_MESSAGE_CORRECTIONS_SQL = """WITH m AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, received_at FROM trip_messages)
SELECT window_start, CASE WHEN received_at < window_start + INTERVAL 3 HOUR THEN window_start + INTERVAL 3 HOUR
  ELSE date_trunc('day', received_at) + INTERVAL 1 DAY END AS published_at, count(*) AS added FROM m GROUP BY 1, 2"""
