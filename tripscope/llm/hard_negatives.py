"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

For an anchor and one of its positives, the negatives wanted lie in a window of scores just
below the positive's. A multiway hyperplane tree finds them. Each of its nodes has several split
points, and a vector belongs to the subtree of the nearest one. Every split point also knows the
range of its distances to the vectors of each sibling subtree. As a window of scores is a ring of
distances around the anchor, a subtree whose range misses what the ring allows is left out with
all it holds. The leaves that remain are compared exactly, in blocks of bounded size.

Scores are inner products. With one more coordinate that gives all vectors the same length, the
distance to an anchor is a function of the score, so that the triangle inequality holds for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.common import per_batch
from tripscope.sources.sinks import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Negatives score from the first to the second of these percentages of the positive's score.
WINDOW = (80, 100)

FANOUT = 16
LEAF_ROWS = 2_000
# The split points come from a sample of at most so many vectors, and of so many numbers in all.
SAMPLE_ROWS = 20_000
SAMPLE_NUMBERS = 4_000_000
# Most vectors and most queries of a leaf that are compared in one piece.
PIECE = 4_096
QUERIES = 1_024
# Distances count as equal within this share, so that rounding leaves out no subtree.
SLACK = 1e-6
SEED = 5

QUERY_SCHEMA = "query BIGINT, label BIGINT, vector ARRAY<DOUBLE>, low DOUBLE, high DOUBLE"


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return numbers.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = numbers
    return rows


@dataclass
class HyperplaneTree:
    """Split points per node, and how far each is from the vectors below its siblings."""

    width: int
    square: float  # The squared length that the added coordinate gives to every vector.
    splits: list[np.ndarray] = field(default_factory=list)
    # Per node and child: the number of another node, or -1 less the number of a leaf.
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    nearest: list[np.ndarray] = field(default_factory=list)
    farthest: list[np.ndarray] = field(default_factory=list)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes them all equally long."""
        rest = np.sqrt(np.maximum(self.square - (rows * rows).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def distances(self, node: int, points: np.ndarray) -> np.ndarray:
        """Distance of each point to each split point of a node."""
        splits = self.splits[node]
        squares = (points * points).sum(axis=1)[:, None] + (splits * splits).sum(axis=1) - 2 * (points @ splits.T)
        return np.sqrt(np.maximum(squares, 0))

    def grow(self, points: np.ndarray, leaves: float, rng: np.random.Generator) -> int:
        """Add a subtree of about so many leaves for some sample points; returns its number."""
        fanout = min(FANOUT, math.ceil(leaves))
        if fanout < 2 or len(points) < 2 * fanout:
            self.leaves += 1
            return -self.leaves
        # Of a few candidates, each split point is the farthest from those before it.
        candidates = points[rng.choice(len(points), min(len(points), 3 * fanout), replace=False)]
        chosen, gap = [0], np.full(len(candidates), np.inf)
        while len(chosen) < fanout:
            gap = np.minimum(gap, ((candidates - candidates[chosen[-1]]) ** 2).sum(axis=1))
            if not gap.max():
                break
            chosen.append(int(gap.argmax()))
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.splits)
        self.splits.append(candidates[chosen])
        self.children.append([])
        side = self.distances(node, points).argmin(axis=1)
        for k in range(len(chosen)):
            below = points[side == k]
            self.children[node].append(self.grow(below, leaves * len(below) / len(points), rng))
        return node

    def home_leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        leaf, waiting = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))] if self.splits else []
        while waiting:
            node, members = waiting.pop()
            side = self.distances(node, points[members]).argmin(axis=1)
            for k, child in enumerate(self.children[node]):
                below = members[side == k]
                if child < 0:
                    leaf[below] = -1 - child
                elif len(below):
                    waiting.append((child, below))
        return leaf

    def leaves_below(self, node: int) -> np.ndarray:
        """For every leaf, the child of ``node`` that it lies under, or -1."""
        child_of = np.full(self.leaves, -1)
        for k, child in enumerate(self.children[node]):
            waiting = [child]
            while waiting:
                number = waiting.pop()
                if number < 0:
                    child_of[-1 - number] = k
                else:
                    waiting += self.children[number]
        return child_of

    def reachable(self, queries: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for every leaf that may hold points from ``near`` to ``far`` of a query."""
        everyone = np.arange(len(queries))
        if not self.splits:
            return everyone, np.zeros(len(queries), np.int64)
        found, waiting = [], [(0, everyone)]
        while waiting:
            node, members = waiting.pop()
            away = self.distances(node, queries[members])[:, :, None]
            low, high = self.nearest[node], self.farthest[node]
            # A point at distance d of a split point is |away - d| to away + d from the query.
            meets = (low <= away + far[members, None, None]) & (high >= away - far[members, None, None])
            meets &= high >= near[members, None, None] - away
            for k, child in enumerate(self.children[node]):
                below = members[meets[:, :, k].all(axis=1)]
                if child < 0:
                    found.append((below, np.full(len(below), -1 - child)))
                elif len(below):
                    waiting.append((child, below))
        return tuple(np.concatenate(each) for each in zip(*found))


def fitted_tree(rows: DataFrame) -> HyperplaneTree:
    """A tree whose split points come from a bounded sample of ``rows``, the same in every run."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    tree = HyperplaneTree(width or 0, square or 0.0)
    size = min(SAMPLE_ROWS, SAMPLE_NUMBERS // max(tree.width, 1))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toArrow()
    tree.grow(tree.lifted(matrix(sample["vector"], tree.width)), count / LEAF_ROWS, np.random.default_rng(SEED))
    return tree


def with_leaves(rows: DataFrame, tree: HyperplaneTree) -> DataFrame:
    """``rows`` with the ``leaf`` of each; adds the distance ranges of all of them to ``tree``."""
    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaf = tree.home_leaf(tree.lifted(matrix(batch["vector"], tree.width)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = [tree.leaves_below(node) for node in range(len(tree.splits))]
        low = [np.full((len(s), len(s)), np.inf) for s in tree.splits]
        high = [np.full((len(s), len(s)), -np.inf) for s in tree.splits]
        for batch in batches:
            points, leaf = tree.lifted(matrix(batch["vector"], tree.width)), batch["leaf"].to_numpy()
            for node in range(len(tree.splits)):
                side = below[node][leaf]
                inside = np.flatnonzero(side >= 0)
                away = tree.distances(node, points[inside])
                for k in np.unique(side[inside]):
                    these = away[side[inside] == k]
                    low[node][:, k] = np.minimum(low[node][:, k], these.min(axis=0))
                    high[node][:, k] = np.maximum(high[node][:, k], these.max(axis=0))
        for node, (lows, highs) in enumerate(zip(low, high)):
            split, child = np.nonzero(highs >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(split), node)), pa.array(split), pa.array(child), pa.array(lows[split, child]), pa.array(highs[split, child])],
                names=["node", "split", "child", "low", "high"],
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = materialize(per_batch(rows, place, f"{schema}, leaf INT"), "leaves")
    ranges = (
        placed.select("vector", "leaf").mapInArrow(measure, "node BIGINT, split BIGINT, child BIGINT, low DOUBLE, high DOUBLE")
        .groupBy("node", "split", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    )
    node, split, child, low, high = (column.to_numpy() for column in ranges.columns)
    for k, splits in enumerate(tree.splits):
        here = node == k
        nearest, farthest = (np.full((len(splits), len(splits)), end) for end in (np.inf, -np.inf))
        nearest[split[here], child[here]] = low[here] * (1 - SLACK)
        farthest[split[here], child[here]] = high[here] * (1 + SLACK)
        tree.nearest.append(nearest)
        tree.farthest.append(farthest)
    return placed


def best_in_piece(queries: pa.Table, rows: pa.Table, width: int, same_label: bool, wanted: int) -> pa.Table:
    """The best ``wanted`` rows of one piece of a leaf for each query, by score and then ``vec_id``."""
    scores = matrix(queries["vector"], width) @ matrix(rows["vector"], width).T
    low, high, label = (queries[c].to_numpy()[:, None] for c in ("low", "high", "label"))
    allowed = ((label == rows["label"].to_numpy()) == same_label) & (scores >= low) & (scores <= high)
    scores[~allowed] = -np.inf
    least = np.partition(scores, -wanted, axis=1)[:, -wanted] if scores.shape[1] > wanted else np.full(len(scores), -np.inf)
    query, row = np.nonzero(allowed & (scores >= least[:, None]))
    score, vec_id = scores[query, row], rows["vec_id"].to_numpy()[row]
    order = np.lexsort((vec_id, -score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < wanted
    return pa.table({
        "query": queries["query"].to_numpy()[query[first]], "vec_id": vec_id[first], "score": score[first].astype(np.int64),
    })


def search(
    rows: DataFrame, queries: DataFrame, tree: HyperplaneTree, same_label: bool, wanted: int, home_only: bool = False
) -> DataFrame:
    """(``query``, ``vec_id``, ``score``, ``nth``): the best ``wanted`` rows for each query.

    ``queries`` has the columns of ``QUERY_SCHEMA``. Rows count whose score is from ``low`` to
    ``high`` and whose label is that of the query, or is not. With ``home_only``, only the leaf
    that the query's vector belongs to is searched.
    """
    def visits(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = matrix(batch["vector"], tree.width)
        if home_only:
            query, leaf = np.arange(len(vectors)), tree.home_leaf(tree.lifted(vectors))
        else:
            square = (vectors * vectors).sum(axis=1) + tree.square
            near, far = (np.sqrt(np.maximum(square - 2 * batch[c].to_numpy(), 0)) for c in ("high", "low"))
            margin = SLACK * np.sqrt(square) + SLACK
            points = np.column_stack([vectors, np.zeros(len(vectors))])
            query, leaf = tree.reachable(points, near - margin, far + margin)
        taken = batch.take(pa.array(query))
        return pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaf.astype(np.int32))], names=[*taken.schema.names, "leaf"])

    asked = materialize(per_batch(queries, visits, f"{QUERY_SCHEMA}, leaf INT"), "visits")
    # One row per leaf, of which there are fewer than sample points.
    pieces = F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")
    blocks = F.ceil(F.col("count") / QUERIES).cast("int").alias("blocks")
    sizes = F.broadcast(materialize(
        rows.groupBy("leaf").count().select("leaf", pieces).join(asked.groupBy("leaf").count().select("leaf", blocks), "leaf"), "leaf-sizes"
    ))

    def dealt(side: DataFrame, number: str, own: str, count: str, other: str, others: str) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other side."""
        return (
            side.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64(number), F.col(count)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("pieces", "blocks")
        )

    group, width = ["leaf", "piece", "block"], tree.width
    found = (
        dealt(asked, "query", "block", "blocks", "piece", "pieces").groupBy(group)
        .cogroup(dealt(rows.select("leaf", "vec_id", "label", "vector"), "vec_id", "piece", "pieces", "block", "blocks").groupBy(group))
        .applyInArrow(
            lambda left, right: best_in_piece(left, right, width, same_label, wanted), "query BIGINT, vec_id BIGINT, score BIGINT"
        )
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= wanted)


def best_rows(rows: DataFrame, queries: DataFrame, tree: HyperplaneTree, same_label: bool, wanted: int) -> DataFrame:
    """``search`` in two steps: what the home leaf holds narrows the ring for all other leaves."""
    queries = materialize(queries, "queries")
    home = search(rows, queries, tree, same_label, wanted, home_only=True)
    bound = home.groupBy("query").agg(F.when(F.count("*") >= wanted, F.min("score")).alias("bound"))
    narrowed = queries.join(bound, "query", "left").withColumn("low", F.greatest("low", F.col("bound").cast("double")))
    columns = [name.split()[0] for name in QUERY_SCHEMA.split(", ")]
    return materialize(search(rows, narrowed.select(columns), tree, same_label, wanted), "best-rows")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW, scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of each anchor and positive among ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``anchors`` is true for the rows to find negatives for. Every component counts as a whole
    number of 1/``scale``, rounded down, so that scores are exact up to 2**53. An anchor's
    positives are the ``positives`` best other rows of its label; the negatives of a positive are
    the ``negatives`` best rows of other labels whose score is within ``window`` percent of the
    positive's. Better is a higher score, then a smaller ``vec_id``.

    Rows without a ``vec_id`` or label, and those whose vector is NULL or has a NULL or non-finite
    component, take no part. A shorter vector counts as if it ended in zeros. Equal rows count
    once; different rows may share a ``vec_id``, and each of them counts.
    Anchors without positives, and positives without negatives, have no rows. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchors.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    content = ["label", "key1", "key2"]
    keyed = materialize(usable.withColumns({f"key{k}": F.xxhash64(F.lit(k), "vector") for k in (1, 2)}), "vectors")
    # Of many copies of one vector only the first few can be results.
    copies = Window.partitionBy(*content).orderBy("vec_id")
    most = max(positives + 1, negatives)
    rows = (
        keyed.withColumn("nth", F.dense_rank().over(copies)).where(F.col("nth") <= most)
        .withColumn("before", F.lag("vec_id").over(copies)).where("before IS NULL OR before != vec_id")
        .select("vec_id", "label", "vector")
    )
    rows = materialize(rows, "distinct-vectors")
    tree = fitted_tree(rows)
    rows = with_leaves(rows, tree)

    # Anchors with equal vectors and labels are one query.
    asking = keyed.where("is_anchor")
    own_score = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    classes = materialize(
        asking.groupBy(*content).agg(F.first("vector").alias("vector"))
        .withColumns({"query": F.monotonically_increasing_id(), "own_score": own_score}),
        "anchor-classes",
    )
    members = asking.select("vec_id", *content).distinct().join(classes.drop("vector"), content).select(
        F.col("vec_id").alias("anchor_id"), "query", "own_score"
    )
    ends = [F.lit(float(end)).alias(name) for end, name in (("-inf", "low"), ("inf", "high"))]
    near = best_rows(rows, classes.select("query", "label", "vector", *ends), tree, True, positives + 1)
    order = Window.partitionBy("anchor_id", "query").orderBy("nth")
    chosen = (
        members.join(near, "query").where("vec_id != anchor_id OR score != own_score").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= positives)
        .select("anchor_id", "query", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    chosen = materialize(chosen, "positives")

    least, highest = (F.col("positive_score") * percent / 100 for percent in window)
    asked = chosen.select("query", "positive_score").distinct().withColumn("ring", F.monotonically_increasing_id())
    asked = materialize(asked, "rings")
    rings = (
        asked.join(classes.select("query", "label", "vector"), "query")
        .select(F.col("ring").alias("query"), "label", "vector", F.ceil(least).cast("double").alias("low"), F.floor(highest).cast("double").alias("high"))
        .where("low <= high")
    )
    hard = best_rows(rows, rings, tree, False, negatives).select(
        F.col("query").alias("ring"), F.col("nth").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return chosen.join(asked, ["query", "positive_score"]).join(hard, "ring").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
