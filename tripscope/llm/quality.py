"""Quality selection by importance resampling.

Two generative models are counted over hashed n-grams of words and punctuation: one of target
text (documents labelled good and not toxic) and one of all raw text. A document's importance
weight is the ratio of its probabilities under the two. Gumbel top-k then samples documents
without replacement in proportion to their weights: noise is added to each log weight and the
k largest sums stay, where k is the number of documents that may be target text by their
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import DOCUMENT_KEY, FACTOR, INVERSE, document_key, key_id, per_batch, read_documents, text_bytes, token_hashes, with_document_key
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

# Buckets of each of the two hash tables, as a power of 2.
BUCKET_BITS = 18
# Most labelled documents that the target model is counted from.
TARGET_SAMPLE = 50_000
# Pseudo-counts that hold the ratio of a rare bucket near 1.
SMOOTHING = 0.5
# Standard errors by which every log ratio is drawn towards 0, so that chance differences vanish.
CAUTION = 2.0
# Documents with at least this chance of being target text count towards the sample's size.
LEAST_CHANCE = 0.02
DOCUMENTS_AT_ONCE = 256
SEED = "quality"

def gram_buckets(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all tokens and token pairs of some texts in two tables, and the text of each.

    A pair that comes again at once, one or two tokens on, counts as the n-gram "repetition",
    whatever its tokens are.
    """
    tokens, text = token_hashes(data, offsets)
    if not len(tokens):
        return (np.zeros(0, np.int64),) * 3
    pairs = (tokens[:-1] * np.uint64(31) + tokens[1:]) * FACTOR
    again = np.zeros(len(pairs), bool)
    for period in (1, 2):
        again[period:] |= pairs[period:] == pairs[:-period]
    pairs[again] = FACTOR
    together = text[:-1] == text[1:]
    hashes = np.concatenate([tokens, pairs[together]])
    tables = [(h >> np.uint64(64 - bits)).astype(np.int64) for h in (hashes, (hashes ^ hashes >> np.uint64(31)) * INVERSE)]
    return tables[0], tables[1] + (1 << bits), np.concatenate([text, text[:-1][together]])


def gram_counts(docs: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Texts per bucket among all (``raw``) and among those where ``is_target``.

    A text counts once per bucket, so that one text repeating itself proves little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(2 << bits, np.int64), np.zeros(2 << bits, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(k, DOCUMENTS_AT_ONCE)
                *tables, text = gram_buckets(*text_bytes(part["text"]), bits)
                chosen = part["is_target"].to_numpy(zero_copy_only=False)
                for buckets in tables:
                    distinct = np.unique(text << bits + 1 | buckets)
                    buckets, owner = distinct & (2 << bits) - 1, distinct >> bits + 1
                    raw += np.bincount(buckets, minlength=2 << bits)
                    target += np.bincount(buckets[chosen[owner]], minlength=2 << bits)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"]
        )

    counted = docs.select("text", "is_target").mapInArrow(run, "bucket BIGINT, raw BIGINT, target BIGINT")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, bits: int = BUCKET_BITS) -> np.ndarray:
    """Log ratio of the target and raw models per bucket: ``2 ** bits`` numbers for each table."""
    buckets, *found = (column.to_numpy() for column in counts.toArrow().columns)
    raw, target = np.zeros(2 << bits), np.zeros(2 << bits)
    raw[buckets], target[buckets] = found
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    error = np.sqrt(1 / (target + SMOOTHING) + 1 / (expected + SMOOTHING))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - CAUTION * error, 0)


def log_weights(docs: DataFrame, ratios: np.ndarray, bits: int = BUCKET_BITS) -> DataFrame:
    """(``document``, ``log_weight``, ``n_grams``) of each row, by its key; without tokens both are 0.

    Of an n-gram's ratios in the two tables, the one nearer 0 counts: the other may come from
    n-grams that share its bucket.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, sizes = [], []
        for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(k, DOCUMENTS_AT_ONCE)
            first, second, text = gram_buckets(*text_bytes(part["text"]), bits)
            one, other = shared.value[first], shared.value[second]
            ratio = np.where(np.abs(one) < np.abs(other), one, other)
            weights.append(np.bincount(text, ratio, part.num_rows).astype(np.float64))
            sizes.append(np.bincount(text, minlength=part.num_rows))
        return pa.RecordBatch.from_arrays(
            [batch["document"], pa.array(np.concatenate(weights)), pa.array(np.concatenate(sizes))],
            names=["document", "log_weight", "n_grams"],
        )

    keyed = docs.select(document_key().alias("document"), "text")
    return per_batch(keyed, run, f"document {DOCUMENT_KEY}, log_weight DOUBLE, n_grams BIGINT")


def kth_largest(values: DataFrame, k: int, bins: int = 1_000, few: int = 10_000) -> float:
    """The ``k``-th largest number of the column ``value``, found by narrowing histograms."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above = 0
    while low < high:
        inside = values.where(F.col("value").between(low, high))
        width = (high - low) / bins
        counts = dict(
            inside.groupBy(F.least(F.lit(bins - 1), ((F.col("value") - low) / width).cast("int")).alias("bin"))
            .agg(F.struct(F.count("*"), F.min("value"), F.max("value"))).collect()
        )
        for bin in sorted(counts, reverse=True):
            count, low, high = counts[bin]
            if above + count >= k:
                break
            above += count
        if count <= few:
            rest = values.where(F.col("value").between(low, high)).orderBy(F.desc("value")).collect()
            return rest[min(k - above, len(rest)) - 1][0]
    return low


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample target-like documents: doc_id, log_weight and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``
    for some documents. Counts and weights cover every whole text. Equal texts have equal
    weights, but noise of their own by ``doc_id``, or by text where that is NULL. NULL, empty and blank texts have weight 1
    and count as raw text. Without usable labels, or without documents, nothing is rejected.
    """
    return keyed_selection(docs, labels).select(key_id("document").alias("doc_id"), "log_weight", "kept")


def keyed_selection(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``select_documents`` with the key of each ``document`` in place of its id."""
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    share = known.agg(F.avg(good.cast("double"))).first()[0]
    targets = known.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_SAMPLE)
    targets = F.broadcast(targets.withColumn("labelled", F.lit(True)))
    flagged = docs.select("doc_id", "text").join(targets, "doc_id", "left").select(
        "text", F.coalesce("labelled", F.lit(False)).alias("is_target")
    )
    ratios = log_ratios(gram_counts(flagged))
    weight = F.col("log_weight")
    uniform = (F.pmod(F.xxhash64(F.coalesce(key_id("document"), "document.hash"), F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighted = materialize(
        log_weights(docs, ratios).withColumn("key", weight - F.log(-F.log(uniform))), "weights"
    )
    if not share:
        return weighted.select("document", "log_weight", F.lit(True).alias("kept"))
    # The share of target text times the weight is the chance that a document is target text.
    k = weighted.where(share * F.exp(F.least(weight, F.lit(50.0))) >= LEAST_CHANCE).count()
    threshold = kth_largest(weighted.select(F.col("key").alias("value")), k) if k else float("inf")
    return weighted.select("document", "log_weight", (F.col("key") >= threshold).alias("kept"))


def keep_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents; all columns are kept."""
    rejected = keyed_selection(docs, labels).where("NOT kept").select(F.col("document").alias("key"))
    return with_document_key(docs).join(bounded_broadcast(materialize(rejected, "rejected")), "key", "left_anti").select("row.*")


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and decision for every document of a corpus with a table of labels."""
    return select_documents(read_documents(spark, folder), read_documents(spark, folder, "labels"))
