"""Zones seen together: where taxis end up in the long run, and which zones share a weekly rhythm.

Both start from counts that are as many as pairs of zones, or zones and hours of a week, whatever
the number of trips. Spark makes those counts; one task then works on that small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import day_of_week, hour_of_day
from tripscope.schema import DO_ZONE, PU_ZONE

FOLLOWED = 0.85
MOST_STEPS = 10_000
CLUSTERS = 4
STARTS = 20
SEED = 3
WEEK_HOURS = 7 * 24


def long_run_shares(start: np.ndarray, end: np.ndarray, trips: np.ndarray, followed: float) -> tuple[np.ndarray, np.ndarray]:
    """Zones and the share of time a taxi spends in each, from the trips between pairs of zones.

    Steps are repeated until none changes the shares any more.
    """
    zones, places = np.unique(np.concatenate([start, end]), return_inverse=True)
    start, end = np.split(places, 2)
    pickups = np.bincount(start, trips, len(zones))
    chance = followed * trips / pickups[start]
    drawn = pickups / pickups.sum()
    shares = drawn
    for _ in range(MOST_STEPS):
        carried = np.bincount(end, shares[start] * chance, len(zones))
        after = carried + (1 - carried.sum()) * drawn
        change, shares = np.abs(after - shares).max(), after
        if change < 1e-16:
            break
    return zones, shares


def zone_flow_rank(trips: DataFrame, followed: float = FOLLOWED) -> DataFrame:
    """The chance of finding a taxi in each zone after endlessly many trips.

    With chance ``followed`` a taxi takes one of the trips from its zone. Otherwise, and where no
    trip starts, it drives empty to the pickup zone of any trip. Trips without a zone are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if routes:
            found = long_run_shares(*(column.to_numpy() for column in routes.columns), followed)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["LocationID", "long_run_share"])

    known = trips.where(F.col(PU_ZONE).isNotNull() & F.col(DO_ZONE).isNotNull())
    routes = known.groupBy(F.col(PU_ZONE).cast("bigint"), F.col(DO_ZONE).cast("bigint")).agg(F.count(F.lit(1)).alias("trips"))
    return routes.repartition(1).sortWithinPartitions(*routes.columns[:2]).mapInArrow(run, "LocationID BIGINT, long_run_share DOUBLE")


def moved_until_stable(shapes: np.ndarray, cluster: np.ndarray, clusters: int) -> tuple[float, np.ndarray]:
    """Move single rows between clusters until no move lowers the spread; returns both."""
    while True:
        member = np.eye(clusters)[cluster]
        sizes = member.sum(axis=0)
        centres = member.T @ shapes / np.maximum(sizes, 1)[:, None]
        away = ((shapes[:, None] - centres) ** 2).sum(axis=2)
        own = away[np.arange(len(shapes)), cluster]
        # Centres follow the row: it weighs less in the cluster that it joins, and more in its own.
        left = own * sizes[cluster] / np.maximum(sizes[cluster] - 1, 1)
        gain = left[:, None] - away * (sizes / (sizes + 1))
        gain[np.arange(len(shapes)), cluster] = 0
        row, target = np.unravel_index(gain.argmax(), gain.shape)
        if gain[row, target] <= 1e-12 * own.sum():
            return own.sum(), cluster
        cluster = cluster.copy()
        cluster[row] = target


def clustered(shapes: np.ndarray, clusters: int) -> np.ndarray:
    """Clusters of rows from 1 on, numbered by their first row: the best of several fixed starts."""
    rng, best = np.random.default_rng(SEED), (np.inf, np.zeros(len(shapes), int))
    for _ in range(STARTS):
        # Each further centre is drawn among the rows far from those before.
        centres = shapes[[rng.integers(len(shapes))]]
        while len(centres) < clusters:
            gap = ((shapes[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            drawn = np.searchsorted(np.cumsum(gap), rng.random() * gap.sum())
            centres = np.vstack([centres, shapes[min(drawn, len(shapes) - 1)]])
        found = moved_until_stable(shapes, ((shapes[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1), clusters)
        best = min(best, found, key=lambda each: each[0])
    names, first, number = np.unique(best[1], return_index=True, return_inverse=True)
    return np.argsort(np.argsort(first))[number] + 1


def zone_clusters(trips: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Groups of pickup zones whose demand follows the same weekly rhythm.

    A zone's rhythm is the share of its pickups in each hour of the week. Clusters are numbered by
    their lowest zone. Trips without a zone or a pickup time are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            zone, hour, pickups = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
            zones, place = np.unique(zone, return_inverse=True)
            counts = np.bincount(place * WEEK_HOURS + hour, pickups, len(zones) * WEEK_HOURS).reshape(-1, WEEK_HOURS)
            number = clustered(counts / counts.sum(axis=1, keepdims=True), clusters)
            yield pa.RecordBatch.from_arrays([pa.array(zones), pa.array(number.astype(np.int32))], names=[PU_ZONE, "cluster"])

    hour = ((day_of_week() - 1) * 24 + hour_of_day()).cast("bigint").alias("hour")
    counts = trips.select(F.col(PU_ZONE).cast("bigint").alias(PU_ZONE), hour).na.drop().groupBy(PU_ZONE, "hour").count()
    return counts.repartition(1).mapInArrow(run, f"{PU_ZONE} BIGINT, cluster INT")
