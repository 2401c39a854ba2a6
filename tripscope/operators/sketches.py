"""Approximate aggregates with bounded memory per group.

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group, merged across
tasks); top-k uses ``approx_top_k`` (a frequent-items sketch); distinct counts use
HyperLogLog++ through ``approx_count_distinct``. Each summary has a fixed size whatever the
number of rows, so a group holding a third of the table costs no more memory than a small
one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Summary size of percentile_approx: rank error at most count / QUANTILE_ACCURACY, a
# tenth of the 1% the quantile reports promise, with a per-group summary of fixed size.
QUANTILE_ACCURACY = 1_000
# Items a top-k sketch tracks; counts are exact while distinct keys stay below it.
TOP_K_TRACKED = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column],
    value: Column,
    quantiles: Sequence[float],
    names: Sequence[str],
    count: Column | None = None,
    count_name: str = "trips",
) -> DataFrame:
    """Estimated quantiles of ``value`` per group, plus an exact count.

    Every estimate is a value of the group whose rank is within count / 1,000 of the
    exact rank. NULL values are skipped; a group with none gives NULL estimates.
    """
    q = F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)
    grouped = df.groupBy(*keys).agg(
        q.alias("_q"), (count if count is not None else F.count(value)).alias(count_name)
    )
    key_names = [c for c in grouped.columns if c not in ("_q", count_name)]
    return grouped.select(
        *key_names,
        *[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
        count_name,
    )


def approx_top_counts(df: DataFrame, key: str, k: int = 10, name: str = "count") -> DataFrame:
    """Estimated ``k`` most frequent values of ``key`` with their counts.

    One global aggregate over a frequent-items sketch; NULL is tracked as a key of its own.
    """
    key_type = df.schema[key].dataType.simpleString()
    summary = df.agg(F.expr(f"approx_top_k(`{key}`, {k}, {TOP_K_TRACKED})").alias("_top"))
    items = summary.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").cast(key_type).alias(key), F.col("_t.count").cast("bigint").alias(name)
    )
    return items.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k)


def approx_distinct(column: Column) -> Column:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``column``."""
    return F.approx_count_distinct(column, DISTINCT_RSD)
