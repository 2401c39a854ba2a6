"""Near-duplicate embeddings by random-hyperplane hashing with exact verification.

The signs of a vector's products with random hyperplanes form a short code in each of several
tables. Vectors at a small angle share a code in at least one table almost surely, so only
vectors with equal codes are compared, by their exact cosine. The number of tables follows
from the threshold and the accepted chance of missing a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import per_batch, read_documents
from tripscope.operators.components import connected_components
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

LEAST_COSINE = 0.98
MISSED = 1e-6
# Vectors of one bucket that are compared in one piece; larger buckets are split into pieces.
PIECE = 1_024
SEED = 7
GROUP = ["label", "width", "table", "code", "one", "other"]


def hash_size(vectors: int, least_cosine: float) -> tuple[int, int]:
    """Bits per code and number of tables for so many vectors."""
    bits = min(30, max(6, math.ceil(math.log2(max(vectors, 1) / 500))))
    same = (1 - math.acos(min(least_cosine, 1.0)) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-same)) if same < 1 else 1


def vector_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equally long lists of numbers as the unit rows of a matrix of doubles."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def with_codes(classes: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add ``codes``, one number per table, to ``classes`` (with ``vector`` and its ``width``)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        widths = batch["width"].to_numpy()
        codes = np.zeros((batch.num_rows, tables), np.int32)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            planes = np.random.default_rng([SEED, width]).standard_normal((width, tables * bits))
            sides = vector_matrix(batch["vector"].take(pa.array(chosen)), width) @ planes > 0
            codes[chosen] = sides.reshape(-1, tables, bits) @ (1 << np.arange(bits))
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * tables
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, codes.ravel())],
            names=[*batch.schema.names, "codes"],
        )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return per_batch(classes, run, f"{schema}, codes ARRAY<INT>")


def links_in_group(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of one group: their ids, numbers of links and a smaller id they link to.

    A pair that shares a code in an earlier table is left to that table.
    """
    ids = rows["class_id"].to_numpy()
    copies, piece = rows["copies"].to_numpy(), rows["piece"].to_numpy()
    table, one, other = (rows[c][0].as_py() for c in ("table", "one", "other"))
    unit = vector_matrix(rows["vector"].combine_chunks(), rows["width"][0].as_py())
    codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
    left, right = np.flatnonzero(piece == one), np.flatnonzero(piece == other)
    a, b = np.nonzero(unit[left] @ unit[right].T >= rows["least_cosine"][0].as_py())
    a, b = left[a], right[b]
    a, b = (a[a < b], b[a < b]) if one == other else (a, b)
    new = ~(codes[a] == codes[b]).any(axis=1)
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    # The smallest id that links reach inside the group stands for the whole of them.
    reached = ids.copy()
    while len(a):
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        np.minimum.at(reached, b, before[a])
        if (reached == before).all():
            break
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), reached[linked]


def verified_links(grouped: DataFrame) -> DataFrame:
    """Links of each group of rows, which lie together and in order of ``GROUP``."""

    def results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.stack([rows[c].to_numpy() for c in GROUP])
        bounds = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
        found = [links_in_group(rows.slice(a, b - a)) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(each)) for each in zip(*found)], names=["class_id", "links", "reached"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            keys = np.stack([rows[c].to_numpy() for c in GROUP])
            same_as_last = (keys == keys[:, -1:]).all(axis=0)
            whole = rows.num_rows - int(same_as_last.sum())
            if whole:
                yield from results(rows.slice(0, whole))
            waiting = rows.slice(whole)
        if waiting is not None:
            yield from results(waiting)

    return grouped.mapInArrow(run, "class_id BIGINT, links BIGINT, reached BIGINT")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``n_links`` and ``component_id`` of each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Vectors
    link when their labels and lengths are equal and their cosine is at least
    ``least_cosine``. Without a label, and with NULL, empty, zero or non-finite vectors, a row
    links with nothing. Equal vectors form one class, so that many copies cost one
    comparison. ``component_id`` is the smallest ``vec_id`` that links reach, itself included.
    An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    content = [F.xxhash64(F.lit(k), "label", "embedding") for k in (1, 2)]
    keyed = vectors.select(
        "vec_id", "embedding", "label", usable.alias("usable"), content[0].alias("key1"), content[1].alias("key2")
    )
    classes = materialize(
        keyed.where("usable").groupBy("key1", "key2").agg(
            F.min("vec_id").cast("long").alias("class_id"), F.count("*").alias("copies"),
            F.first("label").cast("int").alias("label"), F.first("embedding").alias("vector"),
        ).withColumn("width", F.size("vector")),
        "vectors",
    )
    bits, tables = hash_size(classes.count(), least_cosine)
    coded = with_codes(classes.drop("key1", "key2"), bits, tables)
    rows = materialize(coded, "codes").select("*", F.posexplode("codes").alias("table", "code"))
    bucket = GROUP[:4]
    large = (
        rows.groupBy(*bucket).count().where(F.col("count") > PIECE)
        .select(*bucket, F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    )
    pieces = F.coalesce("pieces", F.lit(1))
    # Every two pieces of a large bucket meet in one group, so each vector goes to as many groups.
    split = (
        rows.join(bounded_broadcast(materialize(large, "large-buckets")), bucket, "left")
        .withColumn("piece", F.pmod(F.xxhash64("class_id"), pieces).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .withColumn("one", F.least("piece", "partner")).withColumn("other", F.greatest("piece", "partner"))
        .withColumn("least_cosine", F.lit(float(least_cosine))).drop("partner", "pieces")
    )
    links = materialize(verified_links(split.repartition(*GROUP).sortWithinPartitions(*GROUP)), "vector-links")
    sums = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("class_id", "reached"))
    found = (
        classes.select("key1", "key2", "class_id", "copies").join(sums, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"), F.lit(True).alias("usable"),
        )
    )
    return keyed.drop("embedding", "label").join(found, ["key1", "key2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors; of each group the smallest ``vec_id`` is kept."""
    groups = near_duplicate_vectors(read_documents(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
