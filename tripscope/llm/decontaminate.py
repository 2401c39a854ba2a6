"""Benchmark decontamination: find and remove documents that hold test n-grams.

The normalised word n-grams of all benchmark items form a set of hashes that is broadcast to
every task. Each document's word windows are hashed in the same way, by combining the hashes
of neighbouring runs of one, two, four and eight words, and looked up in that set. What is
found is verified against the benchmark's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import LOWER, UPPER, document_key, read_documents, with_document_key
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

WINDOW_WORDS = 10
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Most places with hits, of eight bytes each, that are sent to all tasks for the second look at their texts.
BROADCAST_HITS = 2_000_000


def normalised_words(text: Column) -> Column:
    """Words of ASCII letters in lower case, digits and non-ASCII characters; NULL has none."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORDS)
    return F.array_remove(split, "")


def with_window_hashes(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Add an array of one hash per word of ``words``, of the window that starts there.

    Windows that would run over the end get some other hash; verification rejects them.
    """
    def joined(a: str, b: str, offset: int) -> Column:
        rest = F.slice(b, F.lit(offset + 1), F.greatest(F.size(b), F.lit(1)))
        return F.zip_with(a, rest, lambda x, y: F.xxhash64(x, y))

    size, run = 1, "_run1"
    if run not in rows.columns:
        rows = rows.withColumn(run, F.transform("words", lambda w: F.xxhash64(w)))
    covered, result = 0, None
    parts = []
    while size <= length:
        if length & size:
            parts.append((size, run))
        size *= 2
        if size <= length:
            longer = f"_run{size}"
            if longer not in rows.columns:
                rows = rows.withColumn(longer, joined(run, run, size // 2))
            run = longer
    for size, run in reversed(parts):
        if result is None:
            rows, result = rows.withColumn(name, F.col(run)), name
        else:
            rows = rows.withColumn(name, joined(name, run, covered))
        covered += size
    return rows


def benchmark_grams(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct n-grams of the items: ``hash``, ``length``, ``gram`` and the ``items`` holding it.

    An item shorter than a window is one n-gram of its own length.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where("size(words) > 0")
    items = materialize(items.withColumn("length", F.least(F.size("words"), F.lit(window_words))), "items")
    grams = None
    for (length,) in items.select("length").distinct().collect():
        hashed = with_window_hashes(items.where(F.col("length") == length), length, "hashes")
        found = hashed.select("item_id", "length", "words", F.posexplode("hashes").alias("at", "hash")).where(
            "at + length <= size(words)"
        ).select("item_id", "length", "hash", F.array_join(F.slice("words", F.col("at") + 1, length), " ").alias("gram"))
        grams = found if grams is None else grams.union(found)
    if grams is None:
        grams = items.select("item_id", "length", F.lit(0).cast("long").alias("hash"), F.lit("").alias("gram"))
    return materialize(
        grams.groupBy("hash", "length", "gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")),
        "grams",
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words of each document that lie in an n-gram of the benchmark.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Returns
    doc_id, n_words, n_hit (words inside any hit) and items (the ids, sorted as strings).
    NULL and blank texts have no words and no hits; so has everything when the benchmark is
    empty. Rows equal in ``doc_id`` and ``text`` count as one document.
    """
    return keyed_overlap(docs, benchmark, window_words).drop("key")


def keyed_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``benchmark_overlap`` with the ``key`` of each document."""
    grams = benchmark_grams(benchmark, window_words)
    lengths = sorted(row[0] for row in grams.select("length").distinct().collect())
    words = docs.select(document_key().alias("key"), "doc_id", normalised_words(F.col("text")).alias("words"))
    hashed = words
    for length in lengths:
        hashed = with_window_hashes(hashed, length, f"_windows{length}")
    # One array holds the windows of every length, each as long as the document.
    windows = F.concat(*[F.col(f"_windows{n}") for n in lengths]) if lengths else F.array().cast("array<bigint>")
    entries = hashed.select("key", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(windows).alias("entry", "hash"))
    hash_set = bounded_broadcast(grams.select("hash", F.lit(True).alias("known")).distinct())
    # The first entry of a document stays without a hit, so that every document has a row.
    scanned = entries.join(hash_set, "hash", "left").where("known OR coalesce(entry, 0) = 0")
    found = materialize(
        scanned.groupBy("key").agg(
            F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
            F.collect_list(F.when(F.col("known"), F.col("entry"))).alias("entries"),
        ),
        "windows",
    )
    hits = found.where("size(entries) > 0").select("key", "entries")
    # A document's key takes as much room as a few places.
    if (hits.agg(F.sum(F.size("entries") + 5)).first()[0] or 0) <= BROADCAST_HITS:
        hits = F.broadcast(hits)
    length = F.element_at(F.array(*map(F.lit, lengths or [1])), (F.col("entry") / F.size("words")).cast("int") + 1)
    places = (
        words.join(hits, "key").select("key", "words", F.explode("entries").alias("entry"))
        .where("entry < size(words) * " + str(len(lengths) or 1))
        .select("key", length.alias("length"), (F.col("entry") % F.size("words")).alias("start"), "words")
        .select("key", "length", "start", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("gram"))
    )
    verified = places.join(bounded_broadcast(grams.select("length", "gram", "items")), ["length", "gram"])
    covered = F.transform(
        F.collect_set(F.struct("start", "length")), lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)
    )
    overlap = verified.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return found.join(overlap, "key", "left").select(
        "key", "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark n-gram; all columns are kept."""
    hit = keyed_overlap(docs, benchmark, window_words).where("n_hit > 0")
    keys = materialize(hit.select("key"), "contaminated")
    return with_document_key(docs).join(bounded_broadcast(keys), "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of a corpus with its benchmark table."""
    overlap = benchmark_overlap(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
