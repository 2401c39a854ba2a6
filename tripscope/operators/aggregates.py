"""Grouped means, top-k counts and correlation.

Each aggregate is a plain ``groupBy``/``agg``: Spark runs a partial aggregate in every map
task before the shuffle, so a hot key (one zone holding a large share of all trips) is
summed locally and crosses the network as one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_means(
    df: DataFrame, keys: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """One row per distinct key combination with the unweighted mean of each measure.

    A NULL key forms its own group; a mean skips NULL values and is NULL if none remain.
    """
    return df.groupBy(*keys).agg(*[F.avg(expr).alias(name) for name, expr in measures.items()])


def top_k_counts(df: DataFrame, key: Column | str, k: int = 10, name: str = "count") -> DataFrame:
    """The ``k`` keys with the most rows, ties broken by key ascending (NULL first).

    Planned as ``TakeOrderedAndProject``: every task keeps only its own top ``k``.
    """
    key = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    key_name = counts.columns[0]
    return counts.orderBy(F.col(name).desc(), F.col(key_name).asc_nulls_first()).limit(k)


def correlation(
    df: DataFrame, x: str, y: str, nulls_as_zero: bool = True, name: str = "correlation"
) -> DataFrame:
    """Pearson correlation of two columns as a lazy one-row DataFrame.

    With ``nulls_as_zero`` a NULL reads as 0 and the row is kept; otherwise only complete
    pairs count. The value is the population covariance over the product of population
    standard deviations, and NULL when there are no rows or either column is constant.
    """
    if nulls_as_zero:
        xs = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
        ys = F.coalesce(F.col(y).cast("double"), F.lit(0.0))
        rows = df
    else:
        xs = F.col(x).cast("double")
        ys = F.col(y).cast("double")
        rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.agg(correlation_expr(xs, ys).alias(name))


def correlation_expr(xs: Column, ys: Column) -> Column:
    """Aggregate expression for the Pearson correlation of two non-NULL columns."""
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def mean_of_sums(total: Column, count: Column) -> Column:
    """Mean from a pre-aggregated sum and count; NULL when the count is zero."""
    return F.try_divide(total, count)


def value_band(value: Column) -> Column:
    """A number that rises with ``value`` and is equal for values within about one per cent."""
    octave = F.least(F.log2(F.abs(value)), F.lit(2_000.0))
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * (F.floor(octave * 64) + 100_000))


def group_medians(df: DataFrame, keys: Sequence[str], value: Column, name: str, mean: str | None = None) -> DataFrame:
    """The exact median of ``value`` per group, NULLs skipped; a group without values has NULL.

    Equal values are counted first, then summed up in narrow bands. Running counts over a
    group's bands, of which there are a few thousand at most in practice, tell which hold the
    middle one or two values. Only the values of those bands are sorted, so a group with a large
    share of all rows spreads over many tasks. ``mean`` adds the mean.
    """
    value = value.cast("double")
    counted = df.groupBy(*keys, value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_value", value_band(F.col("_value")).alias("_band"),
        F.when(F.col("_value").isNotNull(), F.col("_rows")).otherwise(0).alias("_known"),
    )
    bands = counted.groupBy(*keys, "_band").agg(
        F.sum("_known").alias("_in_band"), F.sum(F.col("_value") * F.col("_known")).alias("_sum")
    )
    group = Window.partitionBy(*keys)
    rising = group.orderBy(F.col("_band").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_in_band").over(group)
    low, high = F.expr("(_total + 1) DIV 2"), F.expr("(_total + 2) DIV 2")
    middle = bands.select(
        *[F.col(key).alias(f"_key_{n}") for n, key in enumerate(keys)], F.col("_band").alias("_middle"),
        (F.sum("_in_band").over(rising) - F.col("_in_band")).alias("_before"), "_in_band", total.alias("_total"),
        mean_of_sums(F.sum("_sum").over(group), total).alias("_mean"),
    ).where((F.col("_before") < high) & (low <= F.col("_before") + F.col("_in_band")))
    same = F.col("_band").eqNullSafe(F.col("_middle"))
    for n, key in enumerate(keys):
        same &= counted[key].eqNullSafe(F.col(f"_key_{n}"))
    in_band = Window.partitionBy(*keys, "_band").orderBy(F.col("_value")).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.join(middle, same).withColumn("_upto", F.col("_before") + F.sum("_known").over(in_band))
    ends = [
        F.max(F.when((F.col("_upto") - F.col("_known") < rank) & (rank <= F.col("_upto")), F.col("_value")))
        for rank in (low, high)
    ]
    means = [F.max("_mean").alias(mean)] if mean else []
    return placed.groupBy(*keys).agg(((ends[0] + ends[1]) / 2).alias(name), *means)
