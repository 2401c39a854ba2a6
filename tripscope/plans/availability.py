"""When zones are busy and taxis are free: waits, spells of pickups, shared rides, occupied taxis.

Times count in whole seconds, as everywhere in the reports. A busy zone or route never lands in
one task as it is: its trips are dealt out by time, or first summed per short slot of time, of
which a calendar has only so many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_seconds
from tripscope.operators.cleaning import dedup_rows
from tripscope.schema import DO_ZONE, DROPOFF, PICKUP, PU_ZONE

LONGEST_WAIT = 30 * 60
SPELL_GAP = 10 * 60
SHARING_WAIT = 10 * 60
LONGEST_TRIP = 24 * 3600
HOUR = 3600


def slot(time: Column, seconds: int) -> Column:
    """The number of the stretch of so many seconds that a time in seconds lies in."""
    return F.floor(time / seconds)


def next_pickup_wait(trips: DataFrame, longest: int = LONGEST_WAIT) -> DataFrame:
    """Minutes from each drop-off to the next pickup in that zone, NULL beyond ``longest`` seconds.

    Only trips that end after they began count, on either side. A pickup that can answer a
    drop-off lies in the same stretch of ``longest`` seconds or in the one after it. Each pickup
    therefore joins two stretches, and every stretch of a zone is a group of its own.
    """
    began, ended = F.unix_timestamp(PICKUP), F.unix_timestamp(DROPOFF)

    def event(zone: str, stretch: Column, second: Column, dropoff: Column, pickup: Column) -> Column:
        return F.struct(
            F.col(zone).alias("zone"), stretch.alias("stretch"), second.alias("second"), dropoff.alias("dropoff"), pickup.alias("pickup")
        )

    nothing, no_time = F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz")
    events = trips.where(duration_seconds() > 0).select(F.inline(F.array(
        event(DO_ZONE, slot(ended, longest), ended, F.col(DROPOFF).cast("timestamp_ntz"), nothing),
        *[event(PU_ZONE, slot(began, longest) - back, began, no_time, began) for back in (0, 1)],
    ))).where("dropoff IS NOT NULL OR zone IS NOT NULL")
    # From the latest event back, the least pickup so far is the next one.
    onwards = Window.partitionBy("zone", "stretch").orderBy(F.desc("second"))
    wait = F.min("pickup").over(onwards) - F.col("second")
    return events.select("zone", "dropoff", wait.alias("wait")).where("dropoff IS NOT NULL").select(
        F.col("zone").alias(DO_ZONE), F.col("dropoff").alias(DROPOFF), F.when(F.col("wait") <= longest, F.col("wait") / 60).alias("wait_minutes")
    )


def spells(trips: DataFrame, keys: Sequence[str], gap: int, gap_belongs: bool) -> DataFrame:
    """Runs of pickups per key, each following the one before within ``gap`` seconds.

    ``gap_belongs`` says whether a gap of exactly that length continues a run. Pickups in one slot
    of ``gap`` seconds always belong together, so they are first summed per slot.
    """
    began = F.unix_timestamp(PICKUP)
    slots = trips.groupBy(*keys, slot(began, gap).alias("_slot")).agg(
        F.min(PICKUP).alias("spell_start"), F.max(PICKUP).alias("spell_end"), F.count(F.lit(1)).alias("pickups")
    )
    order = Window.partitionBy(*keys).orderBy("_slot")
    away = F.unix_timestamp("spell_start") - F.unix_timestamp(F.lag("spell_end").over(order))
    begins = F.coalesce(away > gap if gap_belongs else away >= gap, F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn("_spell", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("pickups").alias("pickups")
    ).drop("_spell")


def zone_busy_spells(trips: DataFrame, gap: int = SPELL_GAP) -> DataFrame:
    """Spells of pickups per zone, each ended by ``gap`` seconds without one."""
    return spells(trips, [PU_ZONE], gap, gap_belongs=False)


def shared_ride_potential(trips: DataFrame, longest_wait: int = SHARING_WAIT) -> DataFrame:
    """Most pairs of trips per route that began at most ``longest_wait`` seconds apart.

    Within a run of pickups each at most that far from the one before, neighbours pair up, which
    leaves out one trip at most. Repeated rows are one trip.
    """
    runs = spells(dedup_rows(trips), [PU_ZONE, DO_ZONE], longest_wait, gap_belongs=True)
    return runs.groupBy(PU_ZONE, DO_ZONE).agg(
        F.sum("pickups").alias("trips"), F.sum(F.floor(F.col("pickups") / 2)).alias("shared_pairs")
    )


def occupied_taxis_by_hour(trips: DataFrame, longest_trip: int = LONGEST_TRIP) -> DataFrame:
    """Average and peak number of taxis with riders per calendar hour.

    A trip counts in each hour that it reaches into. Trips that do not end after they began, or
    last ``longest_trip`` seconds or more, take no part; repeated rows are one trip. Arrivals and
    departures are summed per second before they are put in order, hour by hour.
    """
    seconds = duration_seconds()
    ridden = dedup_rows(trips).where((seconds > 0) & (seconds < longest_trip)).select(
        F.unix_timestamp(PICKUP).alias("began"), F.unix_timestamp(DROPOFF).alias("ended")
    )
    hours = ridden.withColumn("hour", F.explode(F.sequence(slot(F.col("began"), HOUR), slot(F.col("ended") - 1, HOUR))))
    first, last = F.greatest("began", F.col("hour") * HOUR), F.least("ended", (F.col("hour") + 1) * HOUR)
    changes = hours.select("hour", F.inline(F.array(
        F.struct(first.alias("second"), F.lit(1).alias("change"), (last - first).alias("occupied")),
        F.struct(last.alias("second"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("occupied")),
    )))
    summed = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("occupied").alias("occupied"))
    at_once = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return summed.withColumn("at_once", at_once).groupBy("hour").agg(
        (F.sum("occupied") / HOUR).alias("average_occupied"), F.max("at_once").alias("peak_occupied")
    ).select(start.alias("hour_start"), "average_occupied", "peak_occupied")


# DuckDB statements of the same results over a view ``trips``.
NEXT_PICKUP_WAIT_SQL = """WITH t AS (
  SELECT *, CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS began, CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) AS ended
  FROM trips WHERE floor(epoch(tpep_dropoff_datetime)) > floor(epoch(tpep_pickup_datetime)))
SELECT t.DOLocationID, t.tpep_dropoff_datetime, CASE WHEN n.began - t.ended <= 1800 THEN (n.began - t.ended) / 60 END AS wait_minutes
FROM t ASOF LEFT JOIN (SELECT DISTINCT PULocationID AS zone, began FROM t) n ON t.DOLocationID = n.zone AND n.began >= t.ended"""
ZONE_BUSY_SPELLS_SQL = """WITH t AS (SELECT PULocationID, tpep_pickup_datetime AS began,
    tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime) AS gap FROM trips),
  s AS (SELECT *, sum(CASE WHEN gap < INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY PULocationID ORDER BY began ROWS UNBOUNDED PRECEDING) AS spell FROM t)
SELECT PULocationID, min(began) AS spell_start, max(began) AS spell_end, count(*) AS pickups FROM s GROUP BY PULocationID, spell"""
SHARED_RIDE_POTENTIAL_SQL = """WITH t AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS began, tpep_pickup_datetime
    - lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime) AS gap FROM (SELECT DISTINCT * FROM trips)),
  s AS (SELECT *, sum(CASE WHEN gap <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY PULocationID, DOLocationID ORDER BY began ROWS UNBOUNDED PRECEDING) AS run FROM t),
  r AS (SELECT PULocationID, DOLocationID, count(*) AS n FROM s GROUP BY PULocationID, DOLocationID, run)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs FROM r GROUP BY 1, 2"""
OCCUPIED_TAXIS_BY_HOUR_SQL = """WITH t AS (SELECT tpep_pickup_datetime AS began, tpep_dropoff_datetime AS ended FROM (SELECT DISTINCT * FROM trips)
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 24 HOUR),
  h AS (SELECT *, unnest(generate_series(date_trunc('hour', began), date_trunc('hour', ended - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS hour_start FROM t),
  p AS (SELECT hour_start, greatest(began, hour_start) AS a, least(ended, hour_start + INTERVAL 1 HOUR) AS b FROM h),
  e AS (SELECT hour_start, a AS moment, 1 AS change, epoch(b - a) AS occupied FROM p UNION ALL SELECT hour_start, b, -1, 0 FROM p),
  n AS (SELECT *, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS at_once FROM e)
SELECT hour_start, sum(occupied) / 3600 AS average_occupied, CAST(max(at_once) AS BIGINT) AS peak_occupied FROM n GROUP BY 1"""
