"""Collocations: phrases of two to four words that occur together more often than their parts.

All counts come from stripes. A stripe belongs to a prefix, a phrase of some words, and counts
each word that follows it. Tasks build the stripes of their texts, which are then merged element
by element. Merged stripes hold the frequency of every extension of a prefix, the total of all
words (in the stripe of the empty prefix) and the greatest frequency among a phrase's extensions.

A phrase cannot be more frequent than its parts. The corpus is therefore read once per phrase
length, and a stripe only counts what extends a phrase found to be frequent before. Tasks know
those from a table of bits of fixed size; a chance hit in it costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import FACTOR, per_batch, read_documents, text_bytes
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase goes if a longer one around it has at least this percentage of its frequency.
SUBSUMED = 80
REPORTED = 2_000
SCORE_UNIT = 2_000_000
NO_LANGUAGE = "und"

# Kinds of bytes: blanks (0), parts of words (1) and ends of pieces (2).
BYTE_KINDS = np.ones(256, np.uint8)
BYTE_KINDS[[*b" \t"]] = 0
BYTE_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER_BYTES = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# Bytes of text that are counted at once.
CHUNK = 8 << 20
FILTER_BITS = 26
# Stripes of words that make up at least this share of all words are dealt out in parts.
WIDE_SHARE = 0.001
PARTS = 64

STRIPE_SCHEMA = "lang STRING, prefix STRING, part INT, words ARRAY<STRING>, counts ARRAY<BIGINT>"


def words_of(data: np.ndarray, starts_text: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some texts in lower case, the number of each one's piece and its first byte."""
    kinds = BYTE_KINDS[data]
    inside = kinds == 1
    edge = np.zeros(len(data), bool)
    edge[starts_text[starts_text < len(data)]] = True
    starts = np.flatnonzero(inside & (edge | ~np.append(False, inside[:-1])))
    piece = np.searchsorted(np.flatnonzero(edge | (kinds == 2)), starts, side="right")
    # Without the bytes between them, words lie one after another.
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    letters = LOWER_BYTES[data[inside]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)), piece, starts


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    data, offsets = text_bytes(words)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, FACTOR))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place]))
    return scattered(sums[offsets[1:]] - sums[offsets[:-1]])


def scattered(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose top bits depend on all bits."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * FACTOR
    return hashes ^ hashes >> np.uint64(29)


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, given the hashes of the words."""
    size = max(0, len(words) - length + 1)
    found = words[:size]
    for k in range(1, length):
        found = scattered(found * np.uint64(31) + words[k : k + size])
    return found >> np.uint64(64 - FILTER_BITS)


def chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of some texts of about ``CHUNK`` bytes, cut between texts or, in a very long one, between pieces."""
    begin = 0
    while begin < len(data):
        end = int(offsets[np.searchsorted(offsets, min(begin + CHUNK, len(data)))])
        if end > begin + 2 * CHUNK:
            stops = np.flatnonzero(BYTE_KINDS[data[begin + CHUNK : begin + 2 * CHUNK]] == 2)
            end = begin + CHUNK + int(stops[0]) + 1 if len(stops) else end
        yield begin, end
        begin = end


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at some places of a table are set."""
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def stripes_of(
    words: pa.Array, piece: np.ndarray, lang: np.ndarray, length: int, frequent: np.ndarray, wide: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array, pa.Array] | None:
    """Language, prefix, part, followers and their counts of all stripes of some words.

    Prefixes have ``length`` words. ``frequent`` is the table of bits for phrases of that length,
    and ``wide`` has the hashes of words whose stripes are dealt out in parts.
    """
    encoded = words.dictionary_encode()
    distinct, code = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
    own = word_hashes(distinct)
    begins = np.arange(len(code) - length)
    if length:
        # The prefix must be frequent, and so must the phrase without its first word.
        known = is_set(frequent, phrase_hashes(own[code], length))
        begins = np.flatnonzero(known[:-1] & known[1:] & (piece[:-length] == piece[length:]))
    prefix = lang[begins]
    for k in range(length):
        prefix = np.unique(prefix * len(distinct) + code[begins + k], return_inverse=True)[1]
    pairs, first, counts = np.unique(prefix * len(distinct) + code[begins + length], return_index=True, return_counts=True)
    if not len(pairs):
        return None
    at, follower = begins[first], pairs % len(distinct)
    spread = (own[follower] >> np.uint64(32)).astype(np.int64) % PARTS
    part = np.where(np.isin(own, wide)[code[at]], spread, 0) if length else spread
    order = np.argsort(pairs // len(distinct) * PARTS + part, kind="stable")
    stripe = (pairs // len(distinct) * PARTS + part)[order]
    cut = np.flatnonzero(np.diff(stripe, prepend=-1))
    head = at[order][cut]
    offsets = pa.array(np.append(cut, len(order)).astype(np.int32))
    names = [distinct.take(pa.array(code[head + k])) for k in range(length)]
    prefixes = pc.binary_join_element_wise(*names, pa.scalar(" ", pa.large_string())) if names else pa.array([""] * len(cut))
    return (
        lang[head], prefixes.cast(pa.string()), part[order][cut].astype(np.int32),
        pa.ListArray.from_arrays(offsets, distinct.take(pa.array(follower[order])).cast(pa.string())),
        pa.ListArray.from_arrays(offsets, pa.array(counts[order].astype(np.int64))),
    )


def merged_stripes(docs: DataFrame, length: int, frequent: np.ndarray, wide: np.ndarray) -> DataFrame:
    """(``lang``, ``prefix``, ``word``, ``count``): the elements of all stripes of prefixes of ``length`` words."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, wide))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            langs = batch["lang"].dictionary_encode()
            lang_of_text = langs.indices.to_numpy().astype(np.int64)
            for begin, end in chunks(data, offsets):
                inner = offsets[(offsets >= begin) & (offsets < end)] - begin
                words, piece, starts = words_of(data[begin:end], inner)
                lang = lang_of_text[np.searchsorted(offsets, starts + begin, side="right") - 1]
                found = stripes_of(words, piece, lang, length, *shared.value) if len(words) > length else None
                if found:
                    names = langs.dictionary.take(pa.array(found[0])).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [names, found[1], pa.array(found[2]), *found[3:]], names=["lang", "prefix", "part", "words", "counts"]
                    )

    stripes = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(run, STRIPE_SCHEMA)
    # Stripes cross the network whole; where they meet, equal elements are summed without another shuffle.
    elements = stripes.repartition("lang", "prefix", "part").select(
        "lang", "prefix", "part", F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    )
    return elements.groupBy("lang", "prefix", "part", "word").agg(F.sum("count").alias("count")).drop("part")


def frequency_bits(phrases: DataFrame, length: int) -> np.ndarray:
    """A table of bits in which the hashes of all ``phrases`` (of ``length`` words) are set.

    Its size is fixed, however many phrases there are.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch["phrase"])
        words, _, starts = words_of(data, offsets[:-1])
        places = phrase_hashes(word_hashes(words), length)[np.searchsorted(starts, offsets[:-1])]
        bits = np.left_shift(np.uint64(1), places & np.uint64(63)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(bits)], names=["place", "bits"])

    found = per_batch(phrases.select("phrase"), run, "place BIGINT, bits BIGINT").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (``lang``, ``prefix``, ``word``, ``phrase``, ``size``, ``count``), and all words per ``lang`` (``n``)."""
    frequent, wide, found, totals = np.zeros(0, np.uint8), np.zeros(0, np.uint64), None, None
    for length in range(most_words):
        elements = merged_stripes(docs, length, frequent, wide)
        if not length:
            elements = materialize(elements, "word-counts")
            totals = materialize(elements.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals")
            least = (totals.agg(F.sum("n")).first()[0] or 0) * WIDE_SHARE
            common = elements.where(F.col("count") >= least).select("word").distinct().toArrow()["word"]
            wide = word_hashes(common.combine_chunks())
        phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word")
        phrases = materialize(
            elements.where(F.col("count") >= least_count).select("lang", "prefix", "word", phrase.alias("phrase"), F.lit(length + 1).alias("size"), "count"),
            "phrases",
        )
        found = phrases if found is None else found.union(phrases)
        if length < most_words - 1:
            frequent = frequency_bits(phrases, length + 1)
    return found, totals


def collocations(
    docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, subsumed: int = SUBSUMED, reported: int = REPORTED
) -> DataFrame:
    """The phrases of each language in ``docs`` (``text``, ``lang``) whose words belong together most.

    Texts are lower-cased in A-Z and cut into pieces at punctuation and line breaks; phrases never
    cross those. A phrase of frequency a that is cut in two parts of frequencies l and r scores
    2a / (l + r), in millionths; its weakest cut counts. Phrases below ``least_count`` do not take
    part, nor do those that mostly occur inside one longer phrase.

    NULL and empty texts have no words; texts without a language have the language "und". Repeated rows
    count each. An empty table gives no rows. Returns lang, rank, phrase, a, l, r, n (all words of
    the language) and score, at most ``reported`` rows per language.
    """
    phrases, totals = phrase_counts(docs, most_words, least_count)
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    words = F.split("phrase", " ")

    # Each cut gives two rows, one for either part.
    cuts = """inline(flatten(transform(sequence(1, size - 1), k -> array(
        struct(k, true AS first, array_join(slice(words, 1, k), ' ') AS part),
        struct(k, false AS first, array_join(slice(words, k + 1, size - k), ' ') AS part)))))"""
    parts = (
        phrases.where("size > 1").withColumn("words", words).select("lang", "phrase", "count", F.expr(cuts))
        .join(known, ["lang", "part"])
    )
    sides = [F.max(F.when(F.col("first") == first, F.col("part_count"))).alias(name) for name, first in (("l", True), ("r", False))]
    scored = parts.groupBy("lang", "phrase", "count", "k").agg(*sides).withColumn(
        "score", F.expr(f"(CAST({SCORE_UNIT} AS DECIMAL(38, 0)) * count) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    )
    weakest = scored.groupBy("lang", "phrase", "count").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The greatest extension of a phrase by a word after it or before it. If a phrase two words
    # longer is frequent enough, so is one of these.
    tail = F.array_join(F.slice(words, 2, F.col("size") - 1), " ")
    around = (
        phrases.where("size > 2").select("lang", "count", F.explode(F.array("prefix", tail)).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    )
    free = F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("count").cast("decimal(20, 0)") * subsumed)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(around, ["lang", "phrase"], "left").where(free)
        .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= reported)
        .join(bounded_broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of a corpus."""
    return collocations(read_documents(spark, folder))
