"""Mixing sources to target weights by entropy balancing.

Each source has a token target. Among all non-negative document rates that meet the targets,
entropy balancing takes those closest (in relative entropy, counted per word) to the prior
rates. They are the prior rates tilted by one exponential factor per source, held at a
maximum. The factors solve a convex dual problem, found by Newton steps whose sums Spark
gathers over all documents. Rates then become whole copies: within small groups of a source,
from the longest document to the shortest, each rounding error passes to the next document,
so that a group ends within about half its shortest document of its share.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import document_key, read_documents, with_document_key
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP_DOCUMENTS = 5_000
TOLERANCE = 1e-6
# The fields of a document's key.
KEY = ["no_id", "id", "hash", "other_hash"]
SEED = 17
MOST_STEPS = 50


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most: float = MOST_COPIES,
) -> DataFrame:
    """Add each source's ``target`` in words to (``source``, ``source_size``).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``total_share`` of all words by weight. No target exceeds ``most`` times its source's
    size; what is over goes to the other sources by weight. Works on one row per source.
    """
    ranked = sources.withColumn(
        "_weight",
        F.element_at(
            F.array(*map(F.lit, map(float, weights))),
            ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
            .cast("int"),
        ),
    ).withColumn("_limit", F.col("source_size") * float(most))
    # Sources that fill up first come first. The common level per weight is the highest that
    # is reached when only those before a source are held at their limits.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    held = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(total_share)
    return (
        ranked.withColumn("_level", (budget - held) / open_weight)
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def balance(docs: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add the balanced ``rate`` to ``docs`` (``source``, ``size``, ``prior``).

    ``targets`` has one row per source with ``source``, ``source_size`` and ``target``. Each source's
    tilt begins at 0. A Newton step that would leave the range known to hold the solution, as may
    happen near the maximum rate, goes to the middle of that range.
    """
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    positive = (F.col("target") > 0) & (F.col("source_size") > 0)
    no_bound = F.lit(None).cast("double")
    tilts = targets.withColumnRenamed("source", "_source").withColumns(
        {"tilt": F.when(positive, F.lit(0.0)), "low": no_bound, "high": no_bound}
    )
    # Documents of one source and prior rate have one rate, so the steps need only their sums.
    sums = materialize(docs.groupBy("source", "prior").agg(F.sum("size").alias("size")), "words-by-rate")

    def with_rates(rows: DataFrame) -> DataFrame:
        # Rounding keeps the last digits of sums, which depend on task order, out of the result.
        rate = F.coalesce(F.round(F.col("prior") * F.exp("tilt"), 9), F.lit(0.0))
        return rows.join(bounded_broadcast(tilts), same_source, "left").withColumn("rate", F.least(rate, F.lit(float(most))))

    gap, slope, tilt = F.col("target") - F.col("_mass"), F.col("_slope"), F.col("tilt")
    for _ in range(MOST_STEPS):
        words = F.col("size") * F.col("rate")
        found = materialize(
            with_rates(sums).groupBy(tilts.columns).agg(
                F.sum(words).alias("_mass"), F.sum(F.when(F.col("rate") < float(most), words).otherwise(0.0)).alias("_slope")
            ),
            "tilts",
        )
        # A source whose documents all have the maximum rate cannot take more words.
        error = F.when((slope > 0) | (gap < 0), F.abs(gap) / F.col("target"))
        if (found.agg(F.max(error)).first()[0] or 0.0) <= TOLERANCE:
            break
        bounds = {"low": F.when(gap > 0, tilt).otherwise(F.col("low")), "high": F.when(gap < 0, tilt).otherwise(F.col("high"))}
        step = F.coalesce(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.try_divide(gap, slope))), F.signum(gap) * 2)
        inside = (F.col("low").isNull() | (F.col("next") > F.col("low"))) & (F.col("high").isNull() | (F.col("next") < F.col("high")))
        tilts = (
            found.withColumns(bounds).withColumn("next", tilt + step)
            .withColumn("tilt", F.when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)).drop("next", "_mass", "_slope")
        )
    return with_rates(docs).drop("_source", "tilt", "low", "high")


def whole_copies(rated: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Round ``rate`` to whole ``copies`` so that each source keeps its number of words.

    Groups hold about ``GROUP_DOCUMENTS`` documents of one source, whatever its size.
    """

    def round_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", *KEY], ascending=False, kind="stable")
        copies, carried = [], 0.0
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
            wanted = size * rate + carried
            taken = min(most, max(0, int(wanted / size + 0.5))) if size else min(most, int(rate + 0.5))
            carried = wanted - taken * size
            copies.append(taken)
        return group.assign(copies=copies)

    groups = F.pmod(F.xxhash64(*KEY, F.lit("mix")), F.ceil(F.col("source_rows") / GROUP_DOCUMENTS))
    columns = [*KEY, "source", "size", "source_size", "target", "rate"]
    rows = rated.select(*columns, groups.alias("_group"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return (
        rows.groupBy("source", "_group")
        .applyInPandas(lambda g: round_group(g)[[*columns, "copies"]], f"{schema}, copies BIGINT")
    )


def document_copies(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most: int = MOST_COPIES, prior: Column | None = None,
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``prior`` is an optional preference
    per document. A NULL or empty text has size 0 and never adds words. Rows with equal or no ids,
    or equal texts, count as documents of their own. NULL sources form one source. An empty table
    gives no rows. Returns doc_id, source, size, source_size, target, rate and copies.
    """
    return keyed_copies(docs, weights, total_share, most, prior).withColumn("doc_id", F.when(~F.col("no_id"), F.col("id"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def keyed_copies(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most: int = MOST_COPIES, prior: Column | None = None,
) -> DataFrame:
    """``document_copies`` with the fields of each document's key in place of its id."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    given = F.coalesce(prior, F.lit(0.0)) if prior is not None else F.lit(1.0)
    sized = materialize(
        docs.select(document_key().alias("key"), "source", size.alias("size"), given.cast("double").alias("prior"))
        .select("key.*", "source", "size", "prior"),
        "sizes",
    )
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    targets = materialize(source_targets(sources, weights, total_share, most), "targets")
    return whole_copies(balance(sized, targets, most), most)


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, all columns kept.

    Rows equal in ``doc_id`` and ``text`` share their copies evenly; chance decides about the rest.
    """
    copies = keyed_copies(docs, **parameters).groupBy(F.struct(*KEY).alias("key")).agg(F.avg("copies").alias("copies"))
    times = F.floor(F.col("copies") + F.rand(SEED)).cast("int")
    joined = with_document_key(docs).join(copies.where("copies > 0"), "key").select("row", times.alias("times"))
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("copy")).select("row.*")


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of a corpus."""
    mixed = document_copies(read_documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )
