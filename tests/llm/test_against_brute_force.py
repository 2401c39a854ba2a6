"""Operators against plain Python that compares everything with everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import invented_text, table
from tripscope.llm import decontaminate, embeddings, repeats, secrets, simhash
from tripscope.operators import components


def groups_of(nodes, links):
    """The smallest node that links reach from each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(1_000, 1_030)]
    star = [(2_000, n) for n in range(2_001, 2_050)]
    loose = [(rng.randrange(100), rng.randrange(100)) for _ in range(45)]
    links = chain + star + loose + [(5, 5), (None, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()))
    pairs = [p for p in links if None not in p]
    expected = groups_of({n for p in pairs for n in p}, pairs)
    assert found == {n: root for n, root in expected.items() if n != root}


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_decontamination(spark):
    rng = random.Random(2)
    items = [invented_text(rng, n) for n in (25, 12, 10, 4, 1)] + [None, "...", "Short ITEM Here"]
    texts = [None, "", "short item here", "Short-item; HERE and short item here", "short item"]
    for item in items[:5]:
        texts += [item, f"{invented_text(rng, 20)} {item.upper()}, {invented_text(rng, 5)} {item}", item[3:]]
    grams = {}
    for number, item in enumerate(items):
        found = words(item)
        length = min(10, len(found))
        for k in range(len(found) - length + 1 if length else 0):
            grams.setdefault(tuple(found[k : k + length]), set()).add(str(number))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    result = {r.doc_id: r for r in decontaminate.benchmark_overlap(table(spark, texts), benchmark).collect()}
    for number, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for gram, holders in grams.items():
            for k in range(len(own) - len(gram) + 1):
                if tuple(own[k : k + len(gram)]) == gram:
                    hit |= set(range(k, k + len(gram)))
                    names |= holders
        row = result[number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
    kept = {r.doc_id for r in decontaminate.without_benchmark_documents(table(spark, texts), benchmark).collect()}
    assert kept == {n for n, r in result.items() if not r.n_hit}


@pytest.mark.parametrize("piece", [3, 1_024])
def test_embeddings(spark, monkeypatch, piece):
    monkeypatch.setattr(embeddings, "PIECE", piece)
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(12):
        centre = rng.normal(size=16)
        vectors += [centre + rng.normal(size=16) * s for s in (0, 0, 0.05, 0.1, 0.15, 0.3)]
    rows = [(n, [float(x) for x in v], n % 2) for n, v in enumerate(vectors)]
    rows += [(n + 100, [float(x) for x in vectors[0]], 0) for n in range(20)]
    rows += [(200, None, 0), (201, [], 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, [None] * 16, 0),
             (205, rows[0][1], None), (206, rows[0][1][:8], 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"))
    usable = [r for r in rows if r[0] < 200 or r[0] == 206]
    unit = {n: np.array(v) / np.linalg.norm(v) for n, v, _ in usable}
    links = [
        (a, b) for a, u, x in usable for b, v, y in usable
        if a < b and x == y and len(u) == len(v) and unit[a] @ unit[b] >= 0.98
    ]
    roots = groups_of([r[0] for r in rows], links)
    expected = {n: (sum(n in pair for pair in links), roots[n]) for n in roots}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert len(links) > 200


@pytest.mark.parametrize("piece,at_once,frequent", [(1, 1 << 20, 1_000), (4_096, 1 << 20, 3), (4_096, 70, 1_000)])
def test_repeated_passages(spark, monkeypatch, piece, at_once, frequent):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", at_once)
    rng = random.Random(4)
    shared = [invented_text(rng, n) for n in (12, 20, 40)] + ["é漢" * 15]
    texts = [None, "", "ab " * 60, shared[2], shared[2], shared[1] * 3]
    for _ in range(40):
        parts = [invented_text(rng, rng.randint(0, 30)), rng.choice(shared), invented_text(rng, rng.randint(0, 9)), rng.choice(shared)]
        texts.append("".join(parts))
    rounds = "is so. " * 30
    texts += [rounds, shared[0] + rounds, rounds * 2 + shared[1], "or " + rounds + "is not. " + rounds, "once more " * 12]
    length = 60
    places = {}
    data = [(t or "").encode() for t in texts]
    for number, text in enumerate(data):
        for k in range(len(text) - length + 1):
            places.setdefault(text[k : k + length], []).append((number, k))
    gone = {(n, k + j) for found in places.values() if len(found) > 1 for n, k in found for j in range(length)}
    result = {r.doc_id: r for r in repeats.without_repeats(table(spark, texts), length, gram=20).collect()}
    for number, text in enumerate(data):
        assert bytes(result[number].kept) == bytes(b for k, b in enumerate(text) if (number, k) not in gone)
        assert sum(r.end - r.start for r in result[number].removed) == sum(n == number for n, _ in gone)


def test_words_said_over_and_over_are_one_anchor(spark):
    def found(times):
        texts = table(spark, ["so it begins. " + "is so. " * times + "so it ends."] * 3)
        rows = texts.selectExpr("CAST(doc_id AS BIGINT) AS key", "xxhash64(text) AS content", "text")
        return repeats.anchors(rows, 60, 20).collect()

    few, many = found(50), found(500)
    assert len(many) == len(few) < 3 * 20
    assert sum(r.times for r in many) - sum(r.times for r in few) == 3 * 450


def test_secrets(spark):
    # All of these credentials are made up.
    texts = [
        None, "", "password = hunter2hunter2 and PassWord:'short'", "token=secret: abcdefghij", 'é"api_key": "0123456789"',
        "AKIA" + "Q" * 12 + " AKIA123 " + "AKIA" * 5, "a" * 31 + " " + "0af" * 20 + "g" + "f" * 32, "secret:" + "f" * 40,
        "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "zQ" * 20, "password: " * 50 + "x" * 9,
    ]
    patterns = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    result = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, texts)).collect()}
    for number, text in enumerate(texts):
        expected = sorted(
            (m.start(), order, kind, m.end())
            for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        )
        assert [tuple(s) for s in result[number] if s.order < 3] == expected
    assert [s.kind for s in result[8]] == ["private_key"] and [s.kind for s in result[9]] == ["github"]


def test_trigram_queries():
    queries = {rule.kind: secrets.trigram_query(rule.pattern) for rule in secrets.BASE_RULES}
    assert queries["hex"] == [frozenset()]
    assert queries["access"] == [frozenset({"aki", "kia"})]
    assert frozenset({"sec", "ecr", "cre", "ret"}) in queries["assign"] and len(queries["assign"]) == 6


def test_fingerprints(spark):
    rng = random.Random(5)
    texts = [None, " ", "One", "one", "one two", "two one"]
    for _ in range(15):
        base = invented_text(rng, 300).split()
        for changes in (0, 0, 1, 2):
            copy = base.copy()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = {}
    for number, text in enumerate(texts):
        own = (text or "").lower().split()
        runs = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        prints[number] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups_of(prints, links)
    docs = table(spark, texts)
    found = simhash.near_duplicate_groups(docs, most_bits=4).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    kept = simhash.without_near_duplicates(docs, most_bits=4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))

