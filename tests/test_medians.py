"""Grouped medians against plain Python, on values of every sign and size."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tripscope.operators.aggregates import group_medians, value_band


def test_group_medians(spark):
    rng = random.Random(7)
    groups = {0: [None, None], 1: [None, 2.5], None: [-1.0, 1.0, 0.0, None], 2: [5e-324, -1.7e308, 1.7e308, float("inf")]}
    for key in range(3, 60):
        kinds = [lambda: rng.gauss(0, 3), lambda: rng.choice([-2.0, 0.0, 2.0, None]), lambda: rng.gauss(0, 1) * 10.0 ** rng.randint(-30, 30)]
        groups[key] = [rng.choice(kinds)() for _ in range(rng.randint(1, 90))]
    # One group holds most rows, and values that lie close together.
    groups[60] = [20 + rng.random() for _ in range(4_000)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    rng.shuffle(rows)
    found = group_medians(spark.createDataFrame(rows, "key INT, value DOUBLE"), ["key"], F.col("value"), "median", mean="mean")
    result = {r.key: (r.median, r.mean) for r in found.collect()}
    assert result.keys() == groups.keys()
    for key, values in groups.items():
        known = [v for v in values if v is not None]
        if known:
            # Means of values that cancel out depend on the order of the sum.
            slack = 1e-9 * max(map(abs, known))
            assert result[key] == (statistics.median(known), pytest.approx(sum(known) / len(known), abs=slack))
        else:
            assert result[key] == (None, None)


def test_bands_rise_with_values(spark):
    values = sorted([0.0, 5e-324, -5e-324, 1e308, -1e308, float("inf"), -float("inf"), *(s * 1.001**n for n in range(-3_000, 3_000) for s in (-1, 1))])
    rows = spark.createDataFrame([(v,) for v in values], "value DOUBLE")
    bands = [b for _, b in sorted((r.value, r.band) for r in rows.select("value", value_band(F.col("value")).alias("band")).collect())]
    assert bands == sorted(bands) and bands[0] < 0 < bands[-1]
