"""Trips that were probably charged more than once under slightly different records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.cleaning import dedup_rows
from tripscope.operators.components import connected_components
from tripscope.operators.lookup import bounded_broadcast
from tripscope.schema import DO_ZONE, DROPOFF, PICKUP, PU_ZONE, TOTAL
from tripscope.sources.sinks import materialize

MOST_APART = 5 * 60
GROUP = "charge_group"
ROUTE = ["VendorID", PU_ZONE, DO_ZONE]
CELL = [*ROUTE, "_began", "_ended"]
# Pickup cells whose trips are put in order together: an hour, for cells of five minutes.
BLOCK = 12


def with_cells(trips: DataFrame, apart: int) -> DataFrame:
    """Charged trips with the cell of ``apart`` by ``apart`` seconds that their two times lie in."""
    charged = trips.where((F.col(TOTAL) > 0) & F.col("VendorID").isNotNull() & F.col(PU_ZONE).isNotNull() & F.col(DO_ZONE).isNotNull())
    return charged.withColumns({
        name: F.floor(F.unix_timestamp(time) / apart) for name, time in (("_began", PICKUP), ("_ended", DROPOFF))
    })


def with_close_pickup(trips: DataFrame, apart: int) -> DataFrame:
    """The trips of ``with_cells`` whose provider and route have another pickup at most ``apart`` seconds away.

    No other trip can have a like one. Each block of pickup cells is put in order on its own, so a
    busy route spreads over many tasks; it also sees the cell before it and the one after it.
    """
    began = F.col("_began")
    blocks = F.sequence(F.floor((began - 1) / BLOCK), F.floor((began + 1) / BLOCK))
    order = Window.partitionBy(*ROUTE, "_block").orderBy("_pickup")
    pickup = F.col("_pickup")
    return (
        trips.select(*CELL, F.unix_timestamp(PICKUP).alias("_pickup"), F.unix_timestamp(DROPOFF).alias("_dropoff"), F.explode(blocks).alias("_block"))
        .withColumn("_close", (pickup - F.lag(pickup).over(order) <= apart) | (F.lead(pickup).over(order) - pickup <= apart))
        .where(F.col("_close") & (F.col("_block") == F.floor(began / BLOCK)))
    )


def alike_cells(trips: DataFrame, apart: int) -> DataFrame:
    """The cells whose trips have a like one, each with the number of its group.

    Trips of one provider and route that share a cell are alike without being compared. Those in
    cells next to each other may be, so only such cells meet, each with its distinct pairs of
    times: at most ``apart`` times ``apart``, however many trips there are.
    """
    times = F.struct(F.col("_pickup").alias("a"), F.col("_dropoff").alias("b"))
    # With the block as a key, trips stay in the task that put them in order.
    cells = materialize(
        with_close_pickup(with_cells(trips, apart), apart).groupBy("_block", *CELL)
        .agg(F.collect_set(times).alias("times"), F.count(F.lit(1)).alias("rows")).drop("_block")
        .withColumn("cell", F.monotonically_increasing_id()),
        "charge-cells",
    )
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    others = cells.select(*ROUTE, "_began", "_ended", F.col("times").alias("other_times"), F.col("cell").alias("other"))
    close = F.exists("times", lambda x: F.exists("other_times", lambda y: (F.abs(x["a"] - y["a"]) <= apart) & (F.abs(x["b"] - y["b"]) <= apart)))
    links = (
        cells.withColumn("step", F.explode(steps))
        .select(*ROUTE, (F.col("_began") + F.col("step.a")).alias("_began"), (F.col("_ended") + F.col("step.b")).alias("_ended"), "times", "cell")
        .join(others, CELL).where(close).select("cell", "other")
    )
    groups = connected_components(links)
    grouped = cells.join(groups, cells["cell"] == groups["node"], "left").select(
        *CELL, "rows", F.coalesce("component", "cell").alias(GROUP), F.col("node").isNotNull().alias("linked")
    )
    # The first cell of a linked group is not listed as a node, but has another cell that names it.
    linked = groups.select(F.col("component").alias(GROUP)).distinct().withColumn("named", F.lit(True))
    return grouped.join(linked, GROUP, "left").where("rows > 1 OR linked OR named").select(*CELL, GROUP)


def suspected_double_charges(trips: DataFrame, output_dir: str, apart: int = MOST_APART) -> DataFrame:
    """Groups of trips that look like one trip charged several times, and the amount at stake.

    Trips with a positive total are alike when provider and route are equal and both their times
    are at most ``apart`` seconds apart; chains of alike trips are one group. A repeated row is one
    charge. The trips of all groups are written to ``output_dir`` with the number of their group.
    """
    cells = bounded_broadcast(materialize(alike_cells(trips, apart), "alike-cells"))
    members = materialize(dedup_rows(with_cells(trips, apart).join(cells, CELL).select(*trips.columns, GROUP)), "alike-charges")
    several = members.groupBy(GROUP).count().where("count > 1").select(GROUP)
    members.join(several, GROUP).select(*trips.columns, GROUP).write.mode("overwrite").parquet(output_dir)
    written = trips.sparkSession.read.schema(members.schema).parquet(output_dir)
    return written.groupBy(*ROUTE, GROUP).agg(
        F.min(PICKUP).alias("first_pickup"), F.count(F.lit(1)).alias("charges"), (F.sum(TOTAL) - F.max(TOTAL)).alias("excess_amount")
    ).drop(GROUP)
