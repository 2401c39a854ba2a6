"""Reports that name zones and boroughs through the zone lookup.

Trips are aggregated to zones or routes first; only the small aggregate meets the lookup,
which is broadcast after its size is checked. A hot zone therefore never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_minutes, hour_of_day, speed_mph, tip_percentage
from tripscope.operators.aggregates import group_medians, mean_of_sums, top_k_counts
from tripscope.operators.lookup import bounded_broadcast
from tripscope.schema import DO_ZONE, FARE, PU_ZONE

UNKNOWN_BOROUGH = "Unknown"
AIRPORTS = "Airports"


def top_pickup_zones_named(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones with their borough and zone names as stored."""
    top = top_k_counts(trips, PU_ZONE, k=k)
    names = bounded_broadcast(
        zones.select(F.col("LocationID"), "Borough", "Zone", "service_zone")
    )
    return top.join(names, top[PU_ZONE] == names["LocationID"], "left").select(
        top[PU_ZONE], "Borough", "Zone", "service_zone", top["count"]
    )


def trips_by_borough_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per (pickup borough, drop-off borough)."""
    routes = trips.groupBy(PU_ZONE, DO_ZONE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(FARE).alias("fare_sum"),
        F.count(FARE).alias("fare_n"),
    )
    boroughs = bounded_broadcast(zones.select("LocationID", "Borough"))
    pu = boroughs.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"))
    do = boroughs.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"))
    named = routes.join(pu, routes[PU_ZONE] == pu["_pu"], "left").join(
        do, routes[DO_ZONE] == do["_do"], "left"
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("average_fare"),
    )


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (side, zone code) whose code has no usable borough in the lookup.

    A code is unmatched when no lookup row has it, or that row's borough is NULL or
    'Unknown'; a NULL code is unmatched.
    """
    per_zone = trips.groupingSets([[F.col(PU_ZONE)], [F.col(DO_ZONE)]], PU_ZONE, DO_ZONE).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("trips")
    )
    sided = per_zone.select(
        F.when(F.col("_gid") == 1, F.lit("pickup")).otherwise(F.lit("dropoff")).alias("side"),
        F.when(F.col("_gid") == 1, F.col(PU_ZONE)).otherwise(F.col(DO_ZONE)).alias("LocationID"),
        "trips",
    )
    usable = bounded_broadcast(
        zones.where(F.col("Borough").isNotNull() & (F.col("Borough") != UNKNOWN_BOROUGH))
        .select(F.col("LocationID").alias("_usable"))
        .distinct()
    )
    return sided.join(usable, sided["LocationID"] == usable["_usable"], "left_anti")



def _borough_names(boroughs: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    """One side of the (size-checked, broadcast) borough lookup under its own names."""
    return boroughs.select(F.col("LocationID").alias(id_alias), F.col("Borough").alias(name_alias))


def tip_by_borough_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean tip percentage and trips per (pickup borough, drop-off borough).

    Sums and counts of the per-trip tip percentage are taken per route first, so the
    lookup joins at most one row per route.
    """
    tip = tip_percentage()
    routes = trips.groupBy(PU_ZONE, DO_ZONE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(tip).alias("tip_sum"), F.count(tip).alias("tip_n")
    )
    boroughs = bounded_broadcast(zones.select("LocationID", "Borough"))
    pu = _borough_names(boroughs, "_pu", "pickup_borough")
    do = _borough_names(boroughs, "_do", "dropoff_borough")
    named = routes.join(pu, routes[PU_ZONE] == pu["_pu"], "left").join(
        do, routes[DO_ZONE] == do["_do"], "left"
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.try_divide(F.sum("tip_sum"), F.sum("tip_n")).alias("average_tip_percentage"),
        F.sum("n").alias("trips"),
    )


def pickups_by_borough_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean duration in minutes per pickup borough and hour of pickup."""
    minutes = duration_minutes()
    per_zone = trips.groupBy(F.col(PU_ZONE), hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("min_sum"), F.count(minutes).alias("min_n")
    )
    pu = _borough_names(bounded_broadcast(zones.select("LocationID", "Borough")), "_pu", "pickup_borough")
    named = per_zone.join(pu, per_zone[PU_ZONE] == pu["_pu"], "left")
    return named.groupBy("pickup_borough", "hour").agg(
        F.sum("n").alias("trips"),
        F.try_divide(F.sum("min_sum"), F.sum("min_n")).alias("average_trip_time_in_minutes"),
    )


def speed_by_route_named(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and mean speed (mph) per directed route, with both zone names as stored."""
    routes = group_medians(trips, [PU_ZONE, DO_ZONE], speed_mph(), "median_speed", mean="average_speed")
    names = bounded_broadcast(zones.select("LocationID", "Zone"))
    pu = names.select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("pickup_zone"))
    do = names.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone"))
    named = routes.join(pu, routes[PU_ZONE] == pu["_pu"], "left").join(do, routes[DO_ZONE] == do["_do"], "left")
    return named.select(PU_ZONE, DO_ZONE, "pickup_zone", "dropoff_zone", "median_speed", "average_speed")


def airport_trip_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare, tip percentage and duration per hour, airport pickups apart."""
    measures = {
        "average_fare": F.col(FARE), "average_tip_percentage": tip_percentage(),
        "average_trip_time_in_minutes": duration_minutes(),
    }
    parts = [part for name, m in measures.items() for part in (F.sum(m).alias(f"{name}_sum"), F.count(m).alias(f"{name}_n"))]
    per_zone = trips.groupBy(PU_ZONE, hour_of_day().alias("hour")).agg(F.count(F.lit(1)).alias("n"), *parts)
    airports = bounded_broadcast(
        zones.where(F.col("service_zone") == AIRPORTS).select(F.col("LocationID").alias("_airport")).distinct()
    )
    sided = per_zone.join(airports, per_zone[PU_ZONE] == airports["_airport"], "left")
    return sided.groupBy(F.col("_airport").isNotNull().alias("airport_pickup"), "hour").agg(
        F.sum("n").alias("trips"),
        *[mean_of_sums(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in measures],
    )


# DuckDB statements of the zone reports, over views ``trips`` and ``zones``.
TOP_PICKUP_ZONES_NAMED_SQL = """
WITH top AS (SELECT PULocationID, count(*) AS count FROM trips GROUP BY 1
             ORDER BY count DESC, PULocationID ASC NULLS FIRST LIMIT 10)
SELECT t.PULocationID, z.Borough, z.Zone, z.service_zone, t.count
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID"""
TRIPS_BY_BOROUGH_PAIR_SQL = """
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips,
  avg(t.fare_amount) AS average_fare
FROM trips t LEFT JOIN zones pz ON pz.LocationID = t.PULocationID
LEFT JOIN zones dz ON dz.LocationID = t.DOLocationID
GROUP BY 1, 2"""
UNMATCHED_ZONE_TRIPS_SQL = """
WITH usable AS (SELECT DISTINCT LocationID FROM zones WHERE Borough IS NOT NULL AND Borough <> 'Unknown'),
sided AS (
  SELECT 'pickup' AS side, PULocationID AS LocationID FROM trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM trips
)
SELECT side, LocationID, count(*) AS trips FROM sided
WHERE LocationID IS NULL OR LocationID NOT IN (SELECT LocationID FROM usable)
GROUP BY 1, 2"""
TIP_BY_BOROUGH_PAIR_SQL = """
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
  avg(t.tip_amount / nullif(t.fare_amount, 0) * 100) AS average_tip_percentage, count(*) AS trips
FROM trips t LEFT JOIN zones pz ON pz.LocationID = t.PULocationID
LEFT JOIN zones dz ON dz.LocationID = t.DOLocationID
GROUP BY 1, 2"""
PICKUPS_BY_BOROUGH_HOUR_SQL = """
SELECT z.Borough AS pickup_borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
  avg(CAST(epoch_us(t.tpep_dropoff_datetime) // 1000000 - epoch_us(t.tpep_pickup_datetime) // 1000000 AS DOUBLE) / 60)
    AS average_trip_time_in_minutes
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
GROUP BY 1, 2"""
SPEED_BY_ROUTE_NAMED_SQL = """
WITH speeds AS (
  SELECT PULocationID, DOLocationID, trip_distance / nullif(CAST(epoch_us(tpep_dropoff_datetime) // 1000000
    - epoch_us(tpep_pickup_datetime) // 1000000 AS DOUBLE) / 3600, 0) AS speed
  FROM trips
), routes AS (
  SELECT PULocationID, DOLocationID, median(speed) AS median_speed, avg(speed) AS average_speed
  FROM speeds GROUP BY 1, 2
)
SELECT r.PULocationID, r.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, median_speed, average_speed
FROM routes r LEFT JOIN zones pz ON pz.LocationID = r.PULocationID
LEFT JOIN zones dz ON dz.LocationID = r.DOLocationID"""
AIRPORT_TRIP_PROFILE_SQL = """
SELECT coalesce(z.service_zone = 'Airports', false) AS airport_pickup,
  CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, avg(t.fare_amount) AS average_fare,
  avg(t.tip_amount / nullif(t.fare_amount, 0) * 100) AS average_tip_percentage,
  avg(CAST(epoch_us(t.tpep_dropoff_datetime) // 1000000 - epoch_us(t.tpep_pickup_datetime) // 1000000 AS DOUBLE) / 60)
    AS average_trip_time_in_minutes
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID GROUP BY 1, 2"""
