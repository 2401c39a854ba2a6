"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads only as far as ``max_rows + 1`` rows, so the check stays cheap when
    the side is large; a large side is left to a shuffle join.
    """
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df
