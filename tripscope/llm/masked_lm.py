"""Scores of documents by a masked language model.

A small network predicts each token from the two tokens before and the two after it. The sum
of the logarithms of these conditional probabilities, the pseudo-likelihood, scores a text.
Tokens are words and runs of punctuation: frequent ones have classes of their own, found by
counting all tokens of the corpus, and the rest share classes by their hash. The probability of
a token is that of its class times the token's share of the class in the whole corpus, so a rare
word scores lower than a common one. The network is trained in numpy by every task on its own
part of the corpus, with every token as a target in every round; after each round the tasks'
parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import per_batch, read_documents, text_bytes, token_hashes
from tripscope.sources.sinks import materialize

FREQUENT_TOKENS = 192
SHARED_CLASSES = 64
GROUP_CLASSES = 16
HIDDEN = 16
NEIGHBOURS = (-2, -1, 1, 2)
ROUNDS = 2
TARGETS_AT_ONCE = 1_024
LEARNING_RATE = 0.1
DOCUMENTS_AT_ONCE = 256
SEED = 11
# Most tokens whose shares of their classes go to every task; those of the others are joined.
COMMON_TOKENS = 65_536
# Shares of tokens are summed as whole numbers of this unit, so that the order of rows does not matter.
LOG_UNIT = 2.0**-26


class WindowNetwork:
    """Embeddings of the neighbours, summed, one hidden layer, and a softmax in two levels.

    The first level gives the probability of each group of classes, the second that of each class
    within one group. A token so needs the outputs of all groups and of its own group's classes.
    """

    def __init__(self, classes: int, flat: np.ndarray | None = None):
        groups = -(-classes // GROUP_CLASSES)
        self.shapes = [
            (len(NEIGHBOURS), classes + 1, HIDDEN), (HIDDEN,), (HIDDEN, groups), (groups,),
            (groups, HIDDEN, GROUP_CLASSES), (groups, GROUP_CLASSES),
        ]
        sizes = [int(np.prod(shape)) for shape in self.shapes]
        if flat is None:
            flat = np.random.default_rng(SEED).normal(0, 0.1, sum(sizes))
        self.flat = flat.astype(np.float32)
        self.embeddings, self.shift, self.group_output, self.group_bias, self.output, self.bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, np.cumsum(sizes)[:-1]), self.shapes)
        )
        self.squares = np.full(len(self.flat), 1e-4, np.float32)

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """Values of the hidden layer for each row of neighbours."""
        return np.tanh(self.shift + sum(self.embeddings[k].take(context[:, k], axis=0) for k in range(len(NEIGHBOURS))))

    def chances(self, hidden: np.ndarray, bounds: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all groups, and of the classes of each token's own group; a column per token.

        ``bounds`` has each group with the tokens of its classes, which lie together.
        """
        groups = self.group_output.T @ hidden.T
        groups += self.group_bias[:, None]
        members = np.empty((GROUP_CLASSES, len(hidden)), np.float32)
        for group, a, b in bounds:
            members[:, a:b] = self.output[group].T @ hidden[a:b].T + self.bias[group][:, None]
        for scores in (groups, members):
            scores -= scores.max(axis=0)
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=0)
        return groups, members

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each row's ``target`` class."""
        order, group, member, bounds = by_group(target)
        groups, members = self.chances(self.hidden(context[order]), bounds)
        tokens, likely = np.arange(len(target)), np.empty(len(target))
        likely[order] = np.log(groups[group, tokens]) + np.log(members[member, tokens])
        return likely

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        """One step of gradient descent with a rate per parameter (Adagrad)."""
        order, group, member, bounds = by_group(target)
        context, tokens = context[order], np.arange(len(target))
        hidden = self.hidden(context)
        of_group, of_member = self.chances(hidden, bounds)
        for error, chosen in ((of_group, group), (of_member, member)):
            error[chosen, tokens] -= 1
            error *= np.float32(1 / len(target))
        back = self.group_output @ of_group
        output, bias = np.zeros_like(self.output), np.zeros_like(self.bias)
        for k, a, b in bounds:
            error = of_member[:, a:b]
            back[:, a:b] += self.output[k] @ error
            output[k], bias[k] = (error @ hidden[a:b]).T, error.sum(axis=1)
        back = back.T * (1 - hidden * hidden)
        added, size = back.astype(np.float64).ravel(), self.embeddings[0].size
        places = (context[:, k, None] * HIDDEN + np.arange(HIDDEN) for k in range(len(NEIGHBOURS)))
        embeddings = [np.bincount(place.ravel(), added, size) for place in places]
        gradient = np.concatenate([
            *embeddings, back.sum(axis=0), (of_group @ hidden).T.ravel(), of_group.sum(axis=1), output.ravel(), bias.ravel(),
        ], dtype=np.float32)
        self.squares += gradient * gradient
        self.flat -= LEARNING_RATE * gradient / np.sqrt(self.squares)


def by_group(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """An order of some classes by group, their groups and places in it in that order, and each group's rows."""
    group = target // GROUP_CLASSES
    # Numpy sorts short integers by their digits, which is faster.
    order = np.argsort(group.astype(np.uint16), kind="stable")
    group = group[order]
    member = target[order] - group * GROUP_CLASSES
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    return order, group, member, list(zip(group[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(group)]))


def token_classes(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Classes of token hashes; ``frequent`` holds those with a class of their own, sorted."""
    shared = len(frequent) + (tokens >> np.uint64(40)).astype(np.int64) % SHARED_CLASSES
    if not len(frequent):
        return shared
    place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return np.where(frequent[place] == tokens, place, shared)


def windows(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours' classes, own class and text of every token; an edge of a text has the last class."""
    tokens, text = token_hashes(*text_bytes(column))
    own = token_classes(tokens, frequent)
    return neighbour_classes(own, text, frequent), own, text


def neighbour_classes(own: np.ndarray, text: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The classes of every token's neighbours, from the classes and texts of all tokens."""
    context = np.full((len(own), len(NEIGHBOURS)), len(frequent) + SHARED_CLASSES)
    for k, step in enumerate(NEIGHBOURS):
        here = slice(max(0, -step), len(own) - max(0, step))
        there = slice(max(0, step), len(own) - max(0, -step))
        same = text[here] == text[there]
        context[here, k][same] = own[there][same]
    return context


def token_counts(docs: DataFrame) -> DataFrame:
    """(``token``, ``count``): how often each token hash comes in all texts."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            token_hashes(*text_bytes(batch["text"][k : k + DOCUMENTS_AT_ONCE]))[0]
            for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE)
        ]
        tokens, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "count"])

    counted = per_batch(docs.select("text"), run, "token BIGINT, count BIGINT")
    return counted.groupBy("token").agg(F.sum("count").alias("count"))


def frequent_tokens(docs: DataFrame, counts: DataFrame | None = None) -> np.ndarray:
    """Hashes of the most frequent tokens of all texts, sorted; ``counts`` are their counts, if known."""
    counts = token_counts(docs) if counts is None else counts
    rows = counts.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).collect()
    return np.sort(np.array([row["token"] for row in rows], np.int64).view(np.uint64))


def train(docs: DataFrame, frequent: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters of a network trained on all texts, each task on its own part per round."""
    classes = len(frequent) + SHARED_CLASSES
    flat = WindowNetwork(classes).flat
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen = WindowNetwork(classes, shared.value), 0
            for batch in batches:
                for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                    context, own, _ = windows(batch["text"][k : k + DOCUMENTS_AT_ONCE], frequent)
                    for a in range(0, len(own), TARGETS_AT_ONCE):
                        network.learn(context[a : a + TARGETS_AT_ONCE], own[a : a + TARGETS_AT_ONCE])
                    seen += len(own)
            if seen:
                size = len(network.flat)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(network.flat.astype(np.float64) * seen), pa.array(np.full(size, float(seen)))],
                    names=["place", "value", "weight"],
                )

        parts = docs.select("text").mapInArrow(run, "place BIGINT, value DOUBLE, weight DOUBLE")
        mean = materialize(parts.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")), "parameters").toPandas()
        if len(mean):
            flat = np.zeros(len(flat), np.float32)
            flat[mean["place"]] = mean["value"]
    return flat


def rare_tokens(tokens: np.ndarray, text: np.ndarray, rare: np.ndarray, texts: int) -> pa.Array:
    """For each text, its distinct tokens among the ``rare`` ones and how often each comes."""
    tokens, text = tokens[rare], text[rare]
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    first = np.flatnonzero(np.diff(tokens, prepend=0).astype(bool) | (np.diff(text, prepend=-1) > 0))
    times = np.diff(first, append=len(tokens))
    pairs = pa.StructArray.from_arrays([pa.array(tokens[first].view(np.int64)), pa.array(times)], names=["token", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(texts + 1)).astype(np.int32)), pairs)


def score(
    docs: DataFrame, frequent: np.ndarray, flat: np.ndarray, common: tuple[np.ndarray, np.ndarray] | None = None
) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``log_likelihood``, ``shares``, ``rare``) of each document under a trained network.

    The likelihood is that of the tokens' classes. ``shares`` sums the log shares of the tokens in
    ``common``, and ``rare`` has the other tokens that share a class.
    """
    common = common or (np.zeros(0, np.uint64), np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast((flat, *common))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, common, log_shares = shared.value
        network = WindowNetwork(len(frequent) + SHARED_CLASSES, flat)
        sizes, sums, shares, rare = [], [], [], []
        for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            column = batch["text"][k : k + DOCUMENTS_AT_ONCE]
            tokens, text = token_hashes(*text_bytes(column))
            own = token_classes(tokens, frequent)
            context = neighbour_classes(own, text, frequent)
            likely = np.zeros(len(own))
            for a in range(0, len(own), 4_096):
                likely[a : a + 4_096] = network.log_probability(context[a : a + 4_096], own[a : a + 4_096])
            sizes.append(np.bincount(text, minlength=len(column)))
            sums.append(np.bincount(text, likely, len(column)).astype(np.float64))
            others = np.flatnonzero(own >= len(frequent))
            place = np.searchsorted(common, tokens[others])
            known = np.append(common, np.uint64(0))[place] == tokens[others]
            known &= place < len(common)
            shares.append(np.bincount(text[others[known]], log_shares[place[known]], len(column)).astype(np.int64))
            rare.append(rare_tokens(tokens, text, others[~known], len(column)))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), *(pa.array(np.concatenate(c)) for c in (sizes, sums, shares)), pa.concat_arrays(rare)],
            names=["doc_id", "n_tokens", "log_likelihood", "shares", "rare"],
        )

    schema = "doc_id BIGINT, n_tokens BIGINT, log_likelihood DOUBLE, shares BIGINT, rare ARRAY<STRUCT<token: BIGINT, times: BIGINT>>"
    return per_batch(docs.select("doc_id", "text"), run, schema)


def token_shares(counts: DataFrame, frequent: np.ndarray) -> tuple[DataFrame, Column]:
    """The ``counts`` of tokens that share a class, and the log of a token's share of it, in ``LOG_UNIT``.

    Each class keeps one count for tokens that ``counts`` lacks, which is the share of such a token.
    """
    shared_class = (F.shiftrightunsigned("token", 40) % SHARED_CLASSES).alias("class")
    rare = counts.where(~F.col("token").isin(frequent.view(np.int64).tolist()))
    totals = dict(rare.groupBy(shared_class).agg(F.sum("count") + 1).collect())
    total = F.element_at(F.array(*[F.lit(totals.get(k, 1)) for k in range(SHARED_CLASSES)]), shared_class.cast("int") + 1)
    return rare, F.log(F.coalesce("count", F.lit(1)) / total) / LOG_UNIT


def common_tokens(rare: DataFrame, share: Column) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens of ``rare``, sorted, and their log shares as whole numbers."""
    most = rare.orderBy(F.desc("count"), "token").limit(COMMON_TOKENS)
    found = most.select("token", F.round(share).alias("share")).toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["share"].to_numpy(np.float64)[order]


def with_token_shares(scored: DataFrame, rare: DataFrame, share: Column) -> DataFrame:
    """Add to each ``log_likelihood`` the log of every token's share of its class."""
    # Stored, so that the numbers of the rows stay the same in both uses.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    joined = (
        scored.select("row", F.inline("rare")).join(rare, "token", "left")
        .groupBy("row").agg(F.sum(F.round(F.col("times") * share).cast("long")).alias("joined"))
    )
    likelihood = F.col("log_likelihood") + (F.col("shares") + F.coalesce("joined", F.lit(0))) * LOG_UNIT
    return scored.join(joined, "row", "left").select("doc_id", "n_tokens", likelihood.alias("log_likelihood"))


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Train on ``docs`` (``doc_id``, ``text``) and score each: tokens, log likelihood and its mean.

    NULL, empty and blank texts have no tokens, log likelihood 0 and no mean. Equal texts
    have equal scores. An empty table gives no rows.
    """
    counts = materialize(token_counts(docs), "token-counts")
    frequent = frequent_tokens(docs, counts)
    rare, share = token_shares(counts, frequent)
    scored = score(docs, frequent, train(docs, frequent, rounds), common_tokens(rare, share))
    scored = with_token_shares(scored, rare, share)
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return scored.withColumn("mean_log_likelihood", mean)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document of a corpus under a network trained on it."""
    return score_documents(read_documents(spark, folder))
