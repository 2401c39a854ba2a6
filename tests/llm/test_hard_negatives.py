"""Hard negatives against plain Python that scores every row for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, query INT, leaf STRING"


def expected(rows, is_anchor):
    """All results by sorting all rows for each anchor."""
    rows = {(n, tuple(math.floor(x * 256) for x in v), label) for n, v, label in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(a[1], b[1]))

    found = set()
    for anchor in filter(is_anchor, rows):
        ranked = sorted(rows - {anchor}, key=lambda row: (-score(anchor, row), row[0]))
        others = [r for r in ranked if r[2] != anchor[2]]
        for positive in [r for r in ranked if r[2] == anchor[2]][:5]:
            best = score(anchor, positive)
            hard = [r for r in others if 80 * best <= 100 * score(anchor, r) <= 100 * best][:5]
            found |= {(anchor[0], positive[0], k + 1, r[0], best, score(anchor, r)) for k, r in enumerate(hard)}
    return sorted(found)


@pytest.mark.parametrize("leaf_rows,piece", [(15, 7), (2_000, 4_096)])
def test_against_all_pairs(spark, monkeypatch, leaf_rows, piece):
    for name, value in (("LEAF_ROWS", leaf_rows), ("PIECE", piece), ("QUERIES", piece), ("FANOUT", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = [centres[n % 6] + rng.normal(size=8) * 0.3 for n in range(240)]
    rows = [(n, [float(x) for x in v], n % 4) for n, v in enumerate(vectors)]
    # Copies under other ids, some of them with other labels, tie with each other.
    rows += [(300 + n, rows[0][1], n % 2) for n in range(30)] + [(400, rows[3][1][:5], 1), (401, [], 1), rows[8]]
    odd = [
        (500, None, 1), (505, [float("nan")] * 8, 1), (510, [None] * 8, 1), (515, rows[0][1], None), (None, rows[0][1], 1),
        (520, [float("inf")] + [0.0] * 7, 1),
    ]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows + odd], SCHEMA)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    want = expected(rows, lambda row: row[0] % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(centre, 0.1, (200, 3)) for centre in (0, 20, 40, 60)])
    tree = hard_negatives.HyperplaneTree(3, float((points * points).sum(axis=1).max()))
    lifted = tree.lifted(points)
    tree.grow(lifted, 16, np.random.default_rng(3))
    leaf = tree.home_leaf(lifted)
    for node, splits in enumerate(tree.splits):
        side, away = tree.leaves_below(node)[leaf], tree.distances(node, lifted)
        ends = [(away[side == k].min(axis=0), away[side == k].max(axis=0)) for k in range(len(splits))]
        tree.nearest.append(np.column_stack([low for low, _ in ends]))
        tree.farthest.append(np.column_stack([high for _, high in ends]))
    query = np.array([[60.0, 60.0, 60.0, 0.0]])
    to_all = np.sqrt(((lifted - query) ** 2).sum(axis=1))
    near, far = np.sort(to_all)[[0, 20]]
    _, reached = tree.reachable(query, np.array([near]), np.array([far]))
    assert set(leaf[(to_all >= near) & (to_all <= far)]) <= set(reached) and len(reached) < tree.leaves / 2


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
