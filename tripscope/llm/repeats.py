"""Removal of long passages that repeat anywhere in a corpus, down to the byte.

A passage is a run of ``length`` bytes. Every passage is named by one of its shorter grams, an
anchor: the gram with the smallest hash. Equal passages have equal anchors, so only texts
around anchors that occur more than once can repeat. Where a text says the same words over and
over, the same anchor comes in every round; such a run is one row. Prefix sums of a polynomial
in a text's bytes give the hash of any part of it at once. Where everything around an anchor is
the same in two places, one comparison settles all passages there. Where it differs, near the
ends of a repeated part, the passages that start there are put in order of their hashes, so that
equal ones meet, and a second hash verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import per_batch, read_documents, row_key, slices_by_bytes, text_bytes
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

PASSAGE_BYTES = 400
GRAM_BYTES = 128
# Bytes of text whose anchors are found at once; their places must fit in POSITION_BITS.
BYTES_AT_ONCE = 1 << 20
# Most different surroundings of one anchor that are compared in one piece.
PIECE = 4_096
# Places from which on equal surroundings count as frequent; their rows stay where they are.
FREQUENT = 1_000
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
POSITION_BITS = np.uint64(28)
NONE = np.uint64(2**64 - 1)


class PartHashes:
    """Hashes of any parts of some bytes: differences of prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, base: int):
        powers = np.cumprod(np.full(len(data), base, np.uint64))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers)])
        self.inverse = np.cumprod(np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each part from ``starts`` up to ``ends``."""
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return (mixed ^ mixed >> np.uint64(32)) * np.uint64(BASES[0])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, NONE)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all passages of some texts, with the run of passages that each one names.

    Returns the text's number, the anchor's place, the first and last passage start (in the
    text), the last start of all equal anchors that follow each other from there on, their
    number, the hash of the anchor's gram, and the hash of all that its passages cover.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 8
    hashes = PartHashes(data, BASES[0])
    grams = hashes.of(np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1))
    # Of equal grams the first one counts, so that repeated passages agree on their anchor.
    keys = grams >> POSITION_BITS << POSITION_BITS | np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum(keys, length - gram + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    least[np.arange(len(least)) + length > ends] = NONE
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    whole = least[first] != NONE
    first, last = first[whole], last[whole]
    anchor = (least[first] & (np.uint64(1) << POSITION_BITS) - np.uint64(1)).astype(np.int64)
    text = np.searchsorted(offsets, first, side="right") - 1
    around = PartHashes(data, BASES[1]).of(first, last + length) + (anchor - first).astype(np.uint64)
    gram_hash = grams[anchor]
    # The anchors of a text leave no passage out, so equal neighbours cover one part without a gap.
    changes = [np.diff(values) != 0 for values in (text, gram_hash, around)]
    new = np.flatnonzero(np.append(np.ones(min(len(text), 1), bool), np.logical_or.reduce(changes)))
    count = np.diff(np.append(new, len(text)))
    through = last[new + count - 1]
    text, anchor, first, last = text[new], anchor[new], first[new], last[new]
    start = offsets[text]
    return (
        text, anchor - start, first - start, last - start, through - start, count,
        gram_hash[new].view(np.int64), around[new].view(np.int64),
    )


ANCHOR_SCHEMA = (
    "key BIGINT, content BIGINT, anchor INT, first INT, last INT, through INT, times INT, gram BIGINT, around BIGINT"
)


def anchors(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """All anchors of ``rows`` (``key``, ``content``, ``text``).

    Equal anchors that follow each other are one row: the first of them, how many ``times`` it
    comes, and the last passage start ``through`` which they reach.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for part in slices_by_bytes(batch, BYTES_AT_ONCE):
            data, offsets = text_bytes(part["text"])
            # Only a text that is alone can be longer. It is read in parts that share the bytes of a passage
            # but one, so that each passage lies whole in one part.
            for begin in range(0, max(len(data) - length + 1, 1), BYTES_AT_ONCE) if part.num_rows == 1 else (0,):
                piece = data[begin : begin + BYTES_AT_ONCE + length - 1] if part.num_rows == 1 else data
                bounds = np.array([0, len(piece)]) if part.num_rows == 1 else offsets
                text, *places, times, grams, around = find_anchors(piece, bounds, length, gram)
                ids = [part[c].to_numpy()[text] for c in ("key", "content")]
                found.append([*ids, *((p + begin).astype(np.int32) for p in places), times.astype(np.int32), grams, around])
        names = [field.split()[0] for field in ANCHOR_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return per_batch(rows, run, ANCHOR_SCHEMA)


def passage_hashes(rows: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """All passages in the ``surroundings`` of some anchors: row, start in it and two hashes.

    The hashes cover the gram of the anchor and the passage's distance from it.
    """
    data, offsets = text_bytes_of_binary(rows["surroundings"])
    counts = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[row] + start
    place = (rows["before"].to_numpy()[row] - start).astype(np.uint64) * np.uint64(BASES[1])
    place += rows["gram"].to_numpy().view(np.uint64)[row]
    one, two = (PartHashes(data, base).of(at, at + length) for base in BASES)
    return row, start, (one + place).view(np.int64), two.view(np.int64)


def text_bytes_of_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column as one array, and the offsets of its rows."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.append(0, np.cumsum([len(v) for v in values]))


SPAN_SCHEMA = "key BIGINT, content BIGINT, start INT, end INT"


def spans_of_starts(rows: pa.Table, row: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Neighbouring passages, given in order, as spans of their texts."""
    breaks = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1)))[: len(row)]
    last = np.append(breaks[1:], len(row)) - 1 if len(row) else breaks
    owner = row[breaks]
    shift = rows["first"].to_numpy()[owner]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows["key"].to_numpy()[owner]), pa.array(rows["content"].to_numpy()[owner]),
            pa.array((start[breaks] + shift).astype(np.int32)), pa.array((start[last] + shift + length).astype(np.int32)),
        ],
        names=["key", "content", "start", "end"],
    )


def equal_passages(grouped: DataFrame, length: int) -> DataFrame:
    """Spans of passages that occur in two rows with the same ``gram``; such rows lie together."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        row, start, one, two = passage_hashes(rows, length)
        order = np.argsort(one, kind="stable")
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        repeated = np.zeros(len(row), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        return spans_of_starts(rows, row[repeated], start[repeated], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            grams = rows["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            if whole:
                yield compare(rows.slice(0, whole))
            waiting = rows.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield compare(waiting)

    return grouped.mapInArrow(run, SPAN_SCHEMA)


def counted_passages(rows: DataFrame, length: int) -> DataFrame:
    """``equal_passages`` for anchors with very many surroundings: passages counted by hash."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = pa.Table.from_batches([batch])
        row, start, one, two = passage_hashes(table, length)
        begins = (start + table["first"].to_numpy()[row]).astype(np.int32)
        ids = [pa.array(table[c].to_numpy()[row]) for c in ("key", "content")]
        return pa.RecordBatch.from_arrays(
            [*ids, pa.array(begins), pa.array(one), pa.array(two)], names=["key", "content", "start", "one", "two"]
        )

    passages = per_batch(rows, run, "key BIGINT, content BIGINT, start INT, one BIGINT, two BIGINT")
    repeated = passages.groupBy("one", "two").count().where("count > 1").drop("count")
    return passages.join(repeated, ["one", "two"]).select("key", "content", "start", (F.col("start") + length).alias("end"))


def surroundings(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text around each wanted anchor, as far as its passages reach."""
    places = F.collect_list(F.struct("gram", "anchor", "first", "last", "large")).alias("places")
    per_text = materialize(wanted.groupBy("key", "content").agg(places), "anchor-places")
    text = F.encode("text", "UTF-8")
    return (
        rows.join(per_text, ["key", "content"])
        .select("key", "content", text.alias("bytes"), F.explode("places").alias("p"))
        .select(
            "key", "content", "p.gram", "p.large", "p.first", (F.col("p.anchor") - F.col("p.first")).alias("before"),
            F.substring("bytes", F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + length).alias("surroundings"),
        )
    )


def in_repeated_surroundings(found: DataFrame, kinds: DataFrame) -> DataFrame:
    """The anchors of ``found`` whose surroundings occur at more than one place.

    Frequent surroundings are few, at most one for every ``FREQUENT`` anchors. They are looked up
    where the anchors lie, so that no task gets all places of one; only the others are dealt.
    """
    frequent = kinds.where(F.col("places") >= FREQUENT).select("gram", "around", F.lit(True).alias("frequent"))
    marked = found.join(bounded_broadcast(frequent), ["gram", "around"], "left")
    others = kinds.where((F.col("places") > 1) & (F.col("places") < FREQUENT)).select("gram", "around")
    return marked.where("frequent").unionByName(
        marked.where("frequent IS NULL").join(others, ["gram", "around"], "left_semi")
    ).drop("frequent")


def repeated_spans(rows: DataFrame, length: int = PASSAGE_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Spans (``start``, ``end``) of ``rows`` that repeated passages cover; spans may overlap."""
    found = materialize(anchors(rows, length, gram), "anchors")
    # Stored before the join, so that Spark can split the rows of a frequent gram there.
    grams = materialize(
        found.groupBy("gram").agg(
            F.sum("times").alias("places"), (F.min("around") != F.max("around")).alias("mixed")
        ).where("places > 1"),
        "grams",
    )
    shared = materialize(found.join(grams.drop("places"), "gram"), "shared-anchors")
    mixed = shared.where("mixed")
    kinds = materialize(
        mixed.groupBy("gram", "around").agg(
            F.sum("times").alias("places"), F.min(F.struct("key", "content", "anchor", "first", "last")).alias("one")
        ),
        "surroundings",
    )
    whole = shared.where("NOT mixed").drop("around", "mixed").unionByName(
        in_repeated_surroundings(mixed, kinds).drop("around", "mixed")
    ).select("key", "content", F.col("first").alias("start"), (F.col("through") + length).alias("end"))
    large = kinds.groupBy("gram").count().where(F.col("count") > PIECE).select("gram", F.lit(True).alias("large"))
    wanted = kinds.select("gram", "one.*").join(bounded_broadcast(large), "gram", "left").withColumn(
        "large", F.coalesce("large", F.lit(False))
    )
    texts = materialize(surroundings(rows, wanted, length), "surrounding-texts")
    small = texts.where("NOT large").drop("large").repartition("gram").sortWithinPartitions("gram")
    return whole.union(equal_passages(small, length)).union(counted_passages(texts.where("large").drop("large"), length))


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Each document without the bytes that repeated passages cover.

    ``docs`` has ``doc_id`` and ``text``. A passage repeats when it starts
    anywhere else too, in the same text or another; all its places go, the first included.
    Returns doc_id, n_bytes, ``removed`` (the maximal runs, start and end in bytes) and
    ``kept`` (the remaining bytes). NULL and empty texts have none, and texts shorter than a
    passage stay whole. Repeated rows are separate places, so their long texts go. An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(row_key("doc_id").alias("key"), F.xxhash64(text).alias("content"), text.alias("text"))
    spans = repeated_spans(rows, length, gram)
    per_text = materialize(
        spans.groupBy("key", "content").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans"
    )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data, runs = text.as_py().encode(), []
            for span in spans or ():
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            bounds = [0, *(p for run in runs for p in (run["start"], run["end"])), len(data)]
            sizes.append(len(data))
            removed.append(runs)
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, span_type), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )

    joined = docs.select(
        "doc_id", text.alias("text"), row_key("doc_id").alias("key"), F.xxhash64(text).alias("content")
    ).join(per_text, ["key", "content"], "left")
    return per_batch(
        joined.select("doc_id", "text", "spans"), cut,
        "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY",
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages takes from each document of a corpus.

    ``repeated`` tells whether the document had any such passage.
    """
    cut = without_repeats(read_documents(spark, folder))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), (F.size("removed") > 0).alias("repeated"),
    )
