"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all word
shingles. Fingerprints within a few bits of each other link. To find those without comparing
all pairs, a fingerprint is cut into segments: two that are close must nearly agree in one of
them. Each fingerprint therefore looks up, per segment, all values within a small Hamming
ball of its own, and complete distances are checked on what it meets.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import DOCUMENT_KEY, document_key, key_id, per_batch, read_documents, with_document_key
from tripscope.operators.components import connected_components
from tripscope.sources.sinks import materialize

SHINGLE_WORDS = 3
MOST_BITS = 2
SEGMENTS = 2
SEED = 42
# Bit j of a byte as byte j of a 64-bit number, so that one addition counts eight bits.
SPREAD = np.array([sum((b >> j & 1) << 8 * j for j in range(8)) for b in range(256)], np.uint64)


def shingle_hashes(text: str | None, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words, blanks between them; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(length, len(words)) :]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of ``sizes`` hashes: the bits set in over half of them."""
    prints = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return prints
    sizes = sizes[full]
    # A byte counts to 255, so longer runs are first counted in parts.
    parts = -(-sizes // 255)
    first_part = np.cumsum(parts) - parts
    nth = np.arange(parts.sum()) - np.repeat(first_part, parts)
    begins = np.repeat(np.cumsum(sizes) - sizes, parts) + nth * 255
    counted = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], begins, axis=0)
    bits = np.add.reduceat(counted.view(np.uint8).reshape(-1, 64), first_part, axis=0, dtype=np.int64)
    set_bits = bits * 2 > sizes[:, None]
    prints[full] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``document``, ``fingerprint``) of each row, by its key; one without words has fingerprint 0."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = []
        for k in range(0, batch.num_rows, 500):
            hashes = [shingle_hashes(t, shingle_words) for t in batch["text"][k : k + 500].to_pylist()]
            flat = np.array([h for each in hashes for h in each], np.uint64)
            prints.append(majority_bits(flat, np.array([len(each) for each in hashes])))
        return pa.RecordBatch.from_arrays(
            [batch["document"], pa.array(np.concatenate(prints).view(np.int64))], names=["document", "fingerprint"]
        )

    return per_batch(docs.select(document_key().alias("document"), "text"), run, f"document {DOCUMENT_KEY}, fingerprint BIGINT")


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``most_bits`` bits.

    If no segment differs in fewer than its share of the bits, the sum exceeds the maximum.
    That gives each segment the radius of the ball to enumerate.
    """
    distinct = prints.select("fingerprint").distinct()
    width = 64 // segments
    radius, rest = divmod(most_bits, segments)
    tables, probes = [], []
    for k in range(segments):
        bits = width if k < segments - 1 else 64 - width * (segments - 1)
        value = F.expr(f"shiftrightunsigned(fingerprint, {k * width}) & {(1 << bits) - 1}L")
        ball = radius if k <= rest else radius - 1
        flips = [
            sum(1 << bit for bit in chosen)
            for size in range(ball + 1) for chosen in combinations(range(bits), size)
        ]
        tables.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        probes += [F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(F.lit(f)).alias("value")) for f in flips]
    table = distinct.select(F.col("fingerprint").alias("b"), F.inline(F.array(*tables)))
    probe = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes)))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return probe.join(table, ["segment", "value"]).where((F.col("a") != F.col("b")) & (distance <= most_bits)).select("a", "b")


def first_documents(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(``fingerprint``, ``first``): the smallest document key in the group of each fingerprint."""
    groups = connected_components(close_fingerprints(prints, most_bits))
    classes = prints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    group = F.coalesce("component", "fingerprint").alias("group")
    members = materialize(
        classes.join(groups, classes["fingerprint"] == groups["node"], "left").select("fingerprint", "first", group),
        "classes",
    )
    firsts = members.groupBy("group").agg(F.min("first").alias("first"))
    # Stored before the join, so that Spark can split the rows of a frequent fingerprint there.
    return materialize(members.drop("first").join(firsts, "group").select("fingerprint", "first"), "groups")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its group.

    ``docs`` has ``doc_id`` and ``text``. Documents with equal fingerprints are one class, so
    groups of exact copies cost no pairs. Texts that are NULL, empty or blank share
    fingerprint 0 and link like any other. Rows keep their number, also when ids repeat. An
    empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    return prints.join(first_documents(prints, most_bits), "fingerprint").select(
        key_id("document").alias("doc_id"), "fingerprint", key_id("first").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest ``doc_id``.

    Ids may be NULL or repeat: different texts are documents of their own. All columns are kept.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    kept = first_documents(prints, most_bits).select(F.col("first").alias("key")).distinct()
    return with_document_key(docs).join(kept, "key").dropDuplicates(["key"]).select("row.*")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints as hexadecimal digits, and near-duplicate groups, of a whole corpus."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
