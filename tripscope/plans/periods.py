"""Months and days compared: stored monthly summaries, shifts of fares, lasting changes of demand."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators.aggregates import mean_of_sums
from tripscope.schema import DO_ZONE, FARE, PICKUP, PU_ZONE
from tripscope.sources.readers import READ_TRIP_FILES_SQL

# Sketches of 2**14 buckets are within 5% of the exact count at more than six standard errors.
SKETCH_BITS = 14
FIRST_DAY, END_DAY = date(2021, 1, 1), date(2023, 7, 1)
LEAST_DAYS = 28
TIE = 1e-9


def month_start() -> Column:
    """The first day of the pickup's month."""
    return F.trunc(F.to_date(PICKUP), "month")


def write_month_summaries(trips: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one summary per month of pickup.

    It holds the number of trips, the sum of fares and a sketch of the routes, all of which can be
    merged over any months.
    """
    route = F.xxhash64(PU_ZONE, DO_ZONE)
    trips.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(FARE).alias("fares"), F.count(FARE).alias("fare_rows"),
        F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"),
    ).repartition(1).write.mode("overwrite").parquet(output_dir)


def read_month_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The stored monthly summaries."""
    schema = "month DATE, trips BIGINT, fares DOUBLE, fare_rows BIGINT, routes BINARY"
    return spark.read.schema(schema).parquet(summary_dir)


def routes_in_any_period(summaries: DataFrame) -> DataFrame:
    """Trips, mean fare and estimated distinct routes of every span from one month to another.

    ``summaries`` is a table of ``write_month_summaries``. A span extends the one that ends a month
    earlier, so each is one merge.
    """
    until_now = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    begins = summaries.where("month IS NOT NULL").withColumn("begins", F.collect_list("month").over(until_now))
    spans = begins.withColumn("first_month", F.explode("begins"))
    span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "first_month", F.col("month").alias("last_month"), F.sum("trips").over(span).alias("trips"),
        mean_of_sums(F.sum("fares").over(span), F.sum("fare_rows").over(span)).alias("average_fare"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(span)).alias("routes"),
    )


def fare_shift_by_month(trips: DataFrame) -> DataFrame:
    """How far the distribution of fares moved since the month before, from 0 to 1.

    That is the largest difference between the two months' shares of fares up to any amount, NULL
    without trips in the month before. Fares are first counted by amount. The counts of a month
    then go into two comparisons, with the months before and after it.
    """
    month = (F.year(PICKUP) * 12 + F.month(PICKUP) - 1).alias("month")
    amounts = trips.groupBy(month, F.col(FARE).alias("fare")).agg(F.count(F.lit(1)).alias("rows"))
    none = F.lit(0).cast("bigint")
    compared = amounts.select("fare", F.inline(F.array(
        F.struct("month", F.col("rows").alias("now"), none.alias("before")),
        F.struct((F.col("month") + 1).alias("month"), none.alias("now"), F.col("rows").alias("before")),
    ))).groupBy("month", "fare").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    whole, rising = Window.partitionBy("month"), Window.partitionBy("month").orderBy("fare")
    shares = [F.try_divide(F.sum(side).over(rising), F.sum(side).over(whole)) for side in ("now", "before")]
    shifts = compared.select("month", "now", F.abs(shares[0] - shares[1]).alias("shift")).groupBy("month").agg(
        F.sum("now").alias("trips"), F.max("shift").alias("fare_shift")
    )
    return shifts.where("trips > 0").select(
        F.floor(F.col("month") / 12).cast("int").alias("pickup_year"), (F.pmod("month", F.lit(12)) + 1).cast("int").alias("pickup_month"),
        "trips", "fare_shift",
    )


def steady_periods(counts: np.ndarray, least_days: int = LEAST_DAYS) -> list[int]:
    """Where each period of a daily series begins when it is cut at the least cost.

    A period costs the squared differences from its mean and a fixed amount, which grows with the
    noise from day to day. Among equally cheap divisions the one with the fewest periods counts,
    then the one whose periods begin earliest.
    """
    n = len(counts)
    noise = np.mean(np.diff(counts) ** 2) / 2 if n > 1 else 0.0
    sums, squares = (np.append(0.0, np.cumsum(values)) for values in (counts, counts * counts))
    begin, end = np.arange(n)[:, None], np.arange(1, n + 1)
    days = end - begin
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / days + 3 * np.log(n) * noise
    cost = np.where(days >= least_days, np.maximum(cost, 0), np.inf)
    if n < 2 * least_days:
        return [0]
    # The least cost of the days from each one on, in any number of periods.
    free = np.append(np.full(n, np.inf), 0.0)
    for day in range(n - least_days, -1, -1):
        free[day] = (cost[day] + free[1:]).min()
    most = free[0] * (1 + TIE)
    # rest[k] is the same in exactly k + 1 periods, up to the first number that is cheap enough.
    rest = [cost[:, -1]]
    while rest[-1][0] > most:
        rest.append((cost[:, :-1] + rest[-1][1:]).min(axis=1))
    left = len(rest) - 1
    begins, spent = [0], 0.0
    while left:
        left -= 1
        here = begins[-1]
        totals = spent + cost[here, :-1] + rest[left][1:]
        end_here = int(np.flatnonzero(totals <= max(most, totals.min()))[0])
        spent += cost[here, end_here]
        begins.append(end_here + 1)
    return begins


def demand_change_points(trips: DataFrame, first_day: date = FIRST_DAY, end_day: date = END_DAY) -> DataFrame:
    """Periods of steady daily pickups per zone, each with its mean.

    Pickups from ``first_day`` up to ``end_day`` count. They are summed by day first, so a zone's
    group has as many rows as the calendar has days.
    """
    size = (end_day - first_day).days

    def run(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(size)
        counts[zone["day"]] = zone["pickups"]
        begins = np.array(steady_periods(counts))
        lengths = np.diff(begins, append=size)
        return pd.DataFrame({
            PU_ZONE: zone[PU_ZONE].iloc[0], "begin": begins, "end": begins + lengths - 1, "average_pickups": np.add.reduceat(counts, begins) / lengths,
        })

    day = F.date_diff(F.to_date(PICKUP), F.lit(first_day)).alias("day")
    daily = trips.where((F.to_date(PICKUP) >= first_day) & (F.to_date(PICKUP) < end_day) & F.col(PU_ZONE).isNotNull()).groupBy(
        F.col(PU_ZONE).cast("bigint").alias(PU_ZONE), day
    ).agg(F.count(F.lit(1)).alias("pickups"))
    # The counts are few but each zone takes a while, so the zones are spread over all cores.
    spread = daily.repartition(trips.sparkSession.sparkContext.defaultParallelism, PU_ZONE)
    periods = spread.groupBy(PU_ZONE).applyInPandas(run, f"{PU_ZONE} BIGINT, begin INT, end INT, average_pickups DOUBLE")
    return periods.select(
        PU_ZONE, F.date_add(F.lit(first_day), F.col("begin")).alias("first_day"), F.date_add(F.lit(first_day), F.col("end")).alias("last_day"), "average_pickups"
    )


# DuckDB statement of the same shifts over both trip tables.
FARE_SHIFT_BY_MONTH_SQL = f"""WITH t AS (SELECT year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS m, fare_amount AS fare FROM ({READ_TRIP_FILES_SQL})),
  n AS (SELECT m, count(*) AS trips FROM t GROUP BY m),
  both_months AS (SELECT m, fare, 1 / trips AS share FROM t JOIN n USING (m) UNION ALL SELECT m + 1, fare, -1 / trips FROM t JOIN n USING (m)),
  gaps AS (SELECT m, abs(sum(sum(share)) OVER (PARTITION BY m ORDER BY fare)) AS gap FROM both_months GROUP BY m, fare)
SELECT CAST(n.m // 12 AS INTEGER) AS pickup_year, CAST(n.m % 12 + 1 AS INTEGER) AS pickup_month, any_value(n.trips) AS trips,
  CASE WHEN n.m - 1 IN (SELECT m FROM n) THEN max(gap) END AS fare_shift
FROM n JOIN gaps USING (m) GROUP BY n.m"""
