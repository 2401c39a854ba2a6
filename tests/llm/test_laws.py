"""Round trips, held-out accuracy and other laws that the corpus operators keep."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import invented_text, table
from tripscope.llm import decontaminate, licenses, masked_lm, mixing, quality, simhash, token_files


@pytest.mark.parametrize("largest", [1, 2**5, 2**16, 2**32 - 1])
def test_packed_ids_come_back(largest):
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 2_000, 20)
    ids = np.where(rng.random(sizes.sum()) < 0.9, rng.integers(0, 20, sizes.sum()), rng.integers(0, largest + 1, sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    words, first = token_files.pack(ids, starts)
    assert (token_files.unpack(words) == ids).all()
    assert set(starts) <= set(first)  # Every block begins a word and can be read on its own.


def test_encoder_agrees_with_the_tokenizer():
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    rng = random.Random(7)
    pieces = [
        "a", "the", " ", "  ", "\n", "\n\n", "\t", "\r", ".", "!!", "'s", "'", "'ll", "é", "ñß", "12", "²", "“", "漢", "🙂", "\x85", "\xa0",
        "\u2009", "<|endoftext|>", "\0", "\x1c", "\u3000", "word", "\u0301",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(60_000)]
    for part in (texts[:5], texts[5:40_000], texts[40_000:]):
        ids, sizes = encoder.encode(pa.array([*part, None]))
        plain = encoder.tokenizer.encode_batch(part, add_special_tokens=False)
        assert [each.tolist() for each in np.split(ids, np.cumsum(sizes)[:-1])] == [*[e.ids for e in plain], []]


def test_token_files_round_trip(spark, scratch):
    rng = random.Random(8)
    texts = [None, "", *(invented_text(rng, rng.randint(1, 900)) for _ in range(40))]
    token_files.encode_documents(table(spark, texts[::-1], range(len(texts))[::-1])).write.parquet(f"{scratch}/ids")
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(token_files.default_tokenizer()), 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_targets_fill_up_in_turn(spark):
    sizes = {"a": 100, "b": 1_000, "c": 50, None: 850}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source STRING, source_size BIGINT"))
    targets = {r.source: r.target for r in rows.collect()}
    # Weights 3, 1, 2, 3 share 3,000 words; a and c fill up, b and NULL share the rest 1 to 3.
    assert targets == pytest.approx({"a": 200, "c": 100, "b": 1_000, None: 1_700})


def test_mix_reaches_its_targets_again_and_again(spark):
    rng = random.Random(9)
    docs = table(spark, [invented_text(rng, rng.choice([1, 5, 30, 200])) for _ in range(300)])
    runs = [sorted(map(str, mixing.document_copies(docs).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    taken = mixing.document_copies(docs).selectExpr("source", "target", "copies", "copies * size AS words")
    assert taken.where("copies NOT BETWEEN 0 AND 2").count() == 0
    for row in taken.groupBy("source").agg({"words": "sum", "target": "first"}).collect():
        assert row["sum(words)"] == pytest.approx(row["first(target)"], rel=0.02)


def test_mix_reaches_its_targets_without_ids(spark):
    rng = random.Random(15)
    texts = [invented_text(rng, rng.choice([1, 5, 30, 200])) for _ in range(900)] + ["the same text"] * 300
    docs = table(spark, texts, [n if n % 3 else None for n in range(900)] + [None] * 300)
    targets = mixing.document_copies(docs).select("source", "target").distinct().collect()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()}
    for row in targets:
        assert words[row.source] == pytest.approx(row.target, rel=0.02)


def test_newton_steps_lead_to_the_rates(spark, monkeypatch):
    rng = random.Random(16)
    docs = table(spark, [invented_text(rng, 50) for _ in range(300)])
    monkeypatch.setattr(mixing, "MOST_STEPS", 0)
    assert {r.rate for r in mixing.document_copies(docs).collect()} == {1.0}
    monkeypatch.undo()
    rows = mixing.document_copies(docs).collect()
    assert all(r.rate == pytest.approx(r.target / r.source_size, rel=1e-5) for r in rows) and len({r.rate for r in rows}) > 1


def test_prior_rates_need_newton_steps(spark):
    docs = spark.createDataFrame([(n, "s", 100 + n, 0.1 if n % 2 else 1.0) for n in range(100)], "doc_id INT, source STRING, size INT, prior DOUBLE")
    targets = spark.createDataFrame([("s", 14_950, 20_000.0)], "source STRING, source_size INT, target DOUBLE")
    rates = mixing.balance(docs, targets).collect()
    assert sum(r.size * r.rate for r in rates) == pytest.approx(20_000, rel=1e-5)
    assert {r.rate for r in rates if r.prior == 1.0} == {2.0} and max(r.rate for r in rates) == 2.0


def test_quality_on_held_out_labels(spark):
    rng = random.Random(10)
    common = invented_text(rng, 400).split()
    texts = []
    for number in range(3_000):
        words = " ".join(rng.choices(common, k=60))
        texts.append(words if number % 5 else words.upper().replace(" ", "!! "))
    labels = spark.createDataFrame([(n, int(n % 5 > 0), 0) for n in range(0, 3_000, 2)], "doc_id INT, quality INT, toxic INT")
    found = {r.doc_id: r.kept for r in quality.select_documents(table(spark, texts), labels).collect()}
    assert all(found[n] == (n % 5 > 0) for n in range(1, 3_000, 2))


@pytest.mark.parametrize("number", [None, 7])
def test_texts_with_null_or_equal_ids_are_decided_on_their_own(spark, number):
    rng = random.Random(13)
    texts = [invented_text(rng, 60) for _ in range(6)]
    docs = table(spark, [*texts, texts[0]], [number] * 7)
    assert sorted(r.text for r in simhash.without_near_duplicates(docs).collect()) == sorted(texts)
    benchmark = spark.createDataFrame([(1, texts[2])], "item_id BIGINT, text STRING")
    clean = decontaminate.without_benchmark_documents(docs, benchmark).collect()
    assert sorted(r.text for r in clean) == sorted([*texts[:2], *texts[3:], texts[0]])
    assert sorted(r.n_hit for r in decontaminate.benchmark_overlap(docs, benchmark).collect()) == [0] * 5 + [60]


def test_quality_rejects_only_the_bad_texts_without_an_id(spark):
    rng = random.Random(14)
    common = invented_text(rng, 400).split()
    good = [" ".join(rng.choices(common, k=60)) for _ in range(2_400)]
    bad = [" ".join(rng.choices(common, k=60)).upper().replace(" ", "!! ") for _ in range(600)]
    docs = table(spark, good + bad, [n if n % 2 else None for n in range(3_000)])
    labels = spark.createDataFrame([(n, int(n < 2_400), 0) for n in range(1, 3_000, 2)], "doc_id INT, quality INT, toxic INT")
    kept = {r.text for r in quality.keep_quality_documents(docs, labels).where("doc_id IS NULL").collect()}
    assert kept == set(good[::2])


def test_kth_largest(spark):
    values = [round(random.Random(n).gauss(0, 9), 1) for n in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "value DOUBLE")
    for k in (1, 250, 500):
        assert quality.kth_largest(frame, k, bins=7, few=5) == sorted(values, reverse=True)[k - 1]


def test_network_predicts_held_out_text_better_than_frequencies(spark):
    rng = random.Random(11)
    follows = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def text():
        words = ["a"]
        while len(words) < 400:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    docs = table(spark, [text() for _ in range(200)])
    frequent = masked_lm.frequent_tokens(docs)
    flat = masked_lm.train(docs, frequent)
    held_out = [text() for _ in range(20)]
    scored = masked_lm.score(table(spark, held_out), frequent, flat).collect()
    mean = sum(r.log_likelihood for r in scored) / sum(r.n_tokens for r in scored)
    _, own, _ = masked_lm.windows(pa.array(held_out), frequent)
    shares = np.bincount(own) / len(own)
    assert mean > (shares[shares > 0] * np.log(shares[shares > 0])).sum() + 0.5


def test_every_token_is_a_training_target(spark):
    text = "a b c d e f g h"
    frequent = np.sort(masked_lm.token_hashes(*masked_lm.text_bytes(pa.array([text])))[0])
    flat = masked_lm.train(table(spark, [text] * 2_000), frequent)
    network = masked_lm.WindowNetwork(len(frequent) + masked_lm.SHARED_CLASSES, flat)
    # A class gains only as a target, and so does a group of classes.
    first = network.bias[0]
    assert first[: len(frequent)].min() > 0 > first[len(frequent) :].max()
    assert network.group_bias[0] > 0 > network.group_bias[1:].max()


def test_gradient_and_probabilities():
    rng = np.random.default_rng(1)
    network = masked_lm.WindowNetwork(40)
    context = rng.integers(0, 41, (1, len(masked_lm.NEIGHBOURS)))
    chances = [np.exp(network.log_probability(context, np.array([k]))[0]) for k in range(48)]
    assert sum(chances) == pytest.approx(1, abs=1e-5)
    context, target = rng.integers(0, 41, (50, len(masked_lm.NEIGHBOURS))), rng.integers(0, 40, 50)
    before, squares = network.flat.astype(np.float64), network.squares.copy()
    places = rng.integers(0, len(before), 300)
    slopes = []
    for place in places:
        ends = []
        for step in (0.01, -0.01):
            moved = before.copy()
            moved[place] += step
            ends.append(-masked_lm.WindowNetwork(40, moved).log_probability(context, target).mean())
        slopes.append((ends[0] - ends[1]) / 0.02)
    network.learn(context, target)
    gradient = np.sign(before - network.flat) * np.sqrt(network.squares - squares)
    assert gradient[places] == pytest.approx(np.array(slopes), abs=1e-3)


def test_rare_words_score_lower_than_common_ones_of_their_class(spark):
    rng = random.Random(12)
    frequent = [f"w{n}" for n in range(masked_lm.FREQUENT_TOKENS)]
    known = np.sort(masked_lm.token_hashes(*masked_lm.text_bytes(pa.array([" ".join(frequent)])))[0])
    tokens = masked_lm.token_hashes(*masked_lm.text_bytes(pa.array(["common " + " ".join(f"x{n}" for n in range(999))])))[0]
    classes = masked_lm.token_classes(tokens, known)
    rare = f"x{np.flatnonzero(classes[1:] == classes[0])[0]}"
    texts = [" ".join(rng.sample(frequent, len(frequent))) for _ in range(30)]
    texts += [f"w1 {word} w2 {word}" for word in ["common"] * 10 + [rare]]
    found = {r.doc_id: r.log_likelihood for r in masked_lm.score_documents(table(spark, texts)).collect()}
    assert found[30] == found[39]
    assert found[39] - found[40] == pytest.approx(2 * np.log(20 / 2), abs=1e-4)


def test_only_uncommon_tokens_are_left_to_join(spark, monkeypatch):
    rng = random.Random(13)
    docs = table(spark, [" ".join(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(300)) for _ in range(40)])
    counts = masked_lm.token_counts(docs).cache()
    frequent = masked_lm.frequent_tokens(docs, counts)
    flat = masked_lm.WindowNetwork(len(frequent) + masked_lm.SHARED_CLASSES).flat
    rare, share = masked_lm.token_shares(counts, frequent)
    scores, left = [], []
    for most in (0, 50, 65_536):
        monkeypatch.setattr(masked_lm, "COMMON_TOKENS", most)
        scored = masked_lm.score(docs, frequent, flat, masked_lm.common_tokens(rare, share))
        left.append(len({pair.token for row in scored.collect() for pair in row.rare}))
        scores.append([r.log_likelihood for r in masked_lm.with_token_shares(scored, rare, share).orderBy("doc_id").collect()])
    assert left == [rare.count(), rare.count() - 50, 0]
    assert scores[1] == pytest.approx(scores[0], abs=1e-4) and scores[2] == pytest.approx(scores[0], abs=1e-4)


@pytest.mark.parametrize("expression,names,score", [
    ("MIT OR (Apache-2.0 WITH LLVM-exception AND GPL-2.0)", {"mit", "apache-2.0", "gpl-2.0"}, 1.0),
    ("MIT AND GPL-3.0-only */", {"mit", "gpl-3.0-only"}, 0.4),
    ("MIT OR (", {"mit"}, 1.0), ("MIT AND ()", {"mit"}, 1.0), ("GPL-2.0 WITH (", {"gpl-2.0"}, 0.4), ("A OR (B AND (", {"a", "b"}, 0.5),
    ("(MIT", {"mit"}, 1.0), ("MIT OR", {"mit"}, 1.0), (") x", set(), 0.5), ("AND", set(), 0.5),
])
def test_license_expressions(expression, names, score):
    assert licenses.evaluate(expression) == (names, score)


def test_no_text_stops_the_license_scan(spark):
    rng = random.Random(17)
    parts = ["MIT", "GPL-2.0", "(", ")", "OR", "and", "With", "SPDX-License-Identifier:", "spdx-license-identifier: ", "\n", "\r", "é", ",", ""]
    texts = ["SPDX-License-Identifier: " + " ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(8_000)]
    found = licenses.scan_licenses(table(spark, texts)).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    for row in found:
        named = {w for w in re.split(r"[^a-z0-9.-]+", texts[row.doc_id].lower()) if w in ("mit", "gpl-2.0")}
        assert set(filter(None, row.labels.split(","))) <= named | {"spdx-license-identifier"}


def test_long_license_expressions_are_read_whole(spark):
    names = [f"mit-{n}" for n in range(100)] + ["gpl-3.0-only"]
    text = f"SPDX-License-Identifier: {' AND '.join(names)}\nx"
    (found,) = licenses.scan_licenses(table(spark, [text])).collect()
    assert set(names) == set(found.labels.split(",")) and found.score == 0.4


def test_license_places(spark):
    texts = ["The MIT License, and the mit-license; mit license", "permit license", "SPDX-License-Identifier: GPL-2.0-or-later\nx", None]
    found = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert tuple(found[0])[1:7] == (9, 3, 1, 7, "mit", "mit")
    assert tuple(found[1])[1:] == (2, 0, None, None, "", "", 0.5)
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "gpl-2.0-or-later", 0.4)
    assert tuple(found[3])[1:] == (0, 0, None, None, "", "", 0.5)
