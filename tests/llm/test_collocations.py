"""Collocations against plain Python that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripscope.llm import collocations

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, word STRING, count INT"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, subsumed, reported):
    """All results by counting all phrases of one to four words."""
    counts, totals, found = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[k : k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        inside = {
            long[k : k + size] for long, b in frequent.items() for size in range(2, len(long)) for k in range(len(long) - size + 1)
            if 100 * b >= subsumed * own[long[k : k + size]]
        }
        scored = []
        for phrase in frequent.keys() - inside:
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * own[phrase] // sum(cut), k) for k, cut in enumerate(cuts))
            scored.append((-score, -own[phrase], " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("chunk,bits", [(300, 12), (8 << 20, 26)])
def test_against_all_phrases(spark, monkeypatch, chunk, bits):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "WIDE_SHARE", 0.05)
    rng = random.Random(1)
    fixed = ["New York City", "as well as", "ÉTÉ é", "the the the the", "one two three four five"]
    texts = [None, "", " . ", "the " * 3_000]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(["the", "a", "New", "x\0y", "\t", "é"]) for _ in range(rng.randint(1, 30))]
        texts.append("".join(part + rng.choice([" ", " ", " ", ". ", "\n", ","]) for part in parts))
    rows = [(text, rng.choice(["en", "en", "fr", None])) for text in texts]
    docs = spark.createDataFrame([(n, *row, "w", 1) for n, row in enumerate(rows)], SCHEMA)
    found = collocations.collocations(docs, least_count=10, reported=40)
    want = expected(rows, 10, 80, 40)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 60


def test_scores_beyond_64_bits(spark, monkeypatch):
    many = 7 * 10**15
    rows = [("en", "", "a", "a", 1, many), ("en", "", "b", "b", 1, many + 1), ("en", "a", "b", "a b", 2, many - 1)]
    phrases = spark.createDataFrame(rows, "lang STRING, prefix STRING, word STRING, phrase STRING, size INT, count BIGINT")
    totals = spark.createDataFrame([("en", 2 * many)], "lang STRING, n BIGINT")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (phrases, totals))
    (row,) = collocations.collocations(phrases).collect()
    assert row.score == 2_000_000 * (many - 1) // (2 * many + 1)


def test_very_long_text_is_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 50)
    data = np.frombuffer(b"some words. " * 100 + b"x" * 500, np.uint8)
    parts = list(collocations.chunks(data, np.array([0, len(data)])))
    assert [a for a, _ in parts[1:]] == [b for _, b in parts[:-1]] and parts[-1][1] == len(data)
    assert all(data[end - 1] == ord(".") for _, end in parts[:-1]) and len(parts) > 15


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
