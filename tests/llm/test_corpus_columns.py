"""Every column that the corpus queries return for a small folder, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import invented_text
from tripscope.llm import decontaminate, embeddings, licenses, mixing, repeats, secrets, simhash, token_files

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def places(words: list[str], phrase: list[str]) -> list[int]:
    return [k for k in range(len(words) - len(phrase) + 1) if words[k : k + len(phrase)] == phrase]


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder of made-up tables, with the texts of its documents and benchmark items."""
    rng = random.Random(21)
    items = {2: invented_text(rng, 25), 10: invented_text(rng, 10), 3: "Éa b-c", 4: None, 5: "...", 30: invented_text(rng, 14)}
    shared = invented_text(rng, 120)
    # The credentials are made up.
    parts = [
        *(t for t in items.values() if t), " ".join(items[2].split()[4:16]), "the MIT License and\nApache license,", "GNU General Public License",
        shared, shared, 'Password: "abcDEF123456" ', "AKIA" + "Z9" * 9, " " + "0123456789abcdef" * 3 + "\n", "é漢🙂 ", "api_key=short ",
    ]
    texts = [None, "", " \t", "MIT license", "mit LICENSE mit license", shared[:400], shared[:399]]
    for _ in range(25):
        texts.append(" ".join(p for _ in range(3) for p in (invented_text(rng, rng.randint(0, 60)), rng.choice(parts))))
    texts += [texts[8], texts[9] + " more", f"{shared} {invented_text(rng, 30)} {shared}"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = [None if n % 9 == 0 else "abcé"[n % 4] for n in range(len(texts))]
    spark.createDataFrame(list(zip(range(len(texts)), texts, sources)), "doc_id BIGINT, text STRING, source STRING").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items, sources


def rows_by_id(df, *columns):
    """The named columns of each row, by ``doc_id``."""
    found = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) for row in found}
    assert len(result) == len(found)
    return result


def test_contaminated_documents(spark, corpus):
    folder, texts, items, _ = corpus
    expected = {}
    for number, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, passage in items.items():
            own = words_of(passage)
            size = min(len(own), 10)
            for window in {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else ():
                for place in places(words, list(window)):
                    found.add(str(item))
                    hit.update(range(place, place + size))
        expected[number] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows_by_id(decontaminate.contaminated_documents(spark, folder), *columns) == expected
    assert {e[2] for e in expected.values()} >= {0, 1, 2}


def test_license_scan(spark, corpus):
    folder, texts, *_ = corpus
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    expected = {}
    for number, text in enumerate(texts):
        found = {label: places(words_of(text), phrase.split()) for label, phrase in phrases.items()}
        starts = sorted(k for each in found.values() for k in each)
        ends = (starts[0], starts[-1]) if starts else (None, None)
        expected[number] = (len(words_of(text)), len(starts), *ends, ",".join(sorted(label for label in found if found[label])))
    scan = licenses.license_scan(spark, folder)
    assert rows_by_id(scan, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for base, labels, score in rows_by_id(scan, "base_labels", "labels", "score").values():
        assert set(filter(None, base.split(","))) <= set(labels.split(",")) and 0 <= score <= 1


def test_passage_removal(spark, corpus):
    folder, texts, *_ = corpus
    data, length, found = [(t or "").encode() for t in texts], 400, {}
    for number, text in enumerate(data):
        for k in range(len(text) - length + 1):
            found.setdefault(text[k : k + length], []).append((number, k))
    gone = [np.zeros(len(text), bool) for text in data]
    for starts in found.values():
        for number, k in starts if len(starts) > 1 else ():
            gone[number][k : k + length] = True
    expected = {
        number: (
            len(text), int(gone[number].sum()), int((np.diff(gone[number].astype(int), prepend=0) == 1).sum()),
            sha256(np.frombuffer(text, np.uint8)[~gone[number]].tobytes()), bool(gone[number].any()),
        )
        for number, text in enumerate(data)
    }
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "repeated"]
    assert rows_by_id(repeats.passage_removal(spark, folder), *columns) == expected
    assert {e[2] for e in expected.values()} >= {0, 1, 2}


def test_secret_scan(spark, corpus):
    folder, texts, *_ = corpus
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rules = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    expected = {}
    for number, text in enumerate(texts):
        spans = sorted(
            (m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(rules)
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        )
        listed = ",".join(f"{rules[order][0]}:{start}:{end}" for start, order, end in spans)
        expected[number] = (*(sum(s[1] == order for s in spans) for order in range(3)), sha256(listed))
    assert rows_by_id(secrets.secret_scan(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert all(any(e[order] for e in expected.values()) for order in range(3))


def test_fingerprint_groups(spark, corpus):
    folder, texts, *_ = corpus
    prints = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    roots = list(range(len(prints)))
    for _ in prints:  # Smallest ids spread along the links until nothing changes.
        roots = [min(roots[m] for m, other in enumerate(prints) if (own ^ other).bit_count() <= 2) for own in prints]
    expected = {n: (f"{value:016x}", roots[n]) for n, value in enumerate(prints)}
    assert rows_by_id(simhash.fingerprint_groups(spark, folder), "fingerprint", "component_id") == expected


def test_token_file_index(spark, corpus):
    from tokenizers import Tokenizer

    folder, texts, *_ = corpus
    tokenizer, start, expected = Tokenizer.from_file(token_files.default_tokenizer()), 0, {}
    for number, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[number] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_by_id(token_files.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_mix_of_sources(spark, corpus):
    folder, texts, _, sources = corpus
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    order = sorted(set(sources), key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[n % 3] for n, source in enumerate(order)}
    total = {source: sum(size for size, own in zip(sizes, sources) if own == source) for source in order}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(sizes) - sum(2 * total[s] for s in full)
        shares = sum(weight[s] for s in order if s not in full)
        target = {s: 2 * total[s] if s in full else left * weight[s] / shares for s in order}
        above = {s for s in order if target[s] > 2 * total[s]}
        if not above:
            break
        full |= above
    found = rows_by_id(mixing.mix_of_sources(spark, folder), "size", "source_size", "target", "taken")
    assert found.keys() == set(range(len(texts)))
    for number, (size, source_size, aim, taken) in found.items():
        assert (size, source_size, aim) == (sizes[number], total[sources[number]], pytest.approx(target[sources[number]]))
        assert taken <= 2 * size and (size == 0 or taken % size == 0)
    for source in order:
        taken = sum(found[n][3] for n, own in enumerate(sources) if own == source)
        assert abs(taken - target[source]) <= max(size for size, own in zip(sizes, sources) if own == source)


def test_embedding_groups(spark):
    rng = np.random.default_rng(22)
    vectors = []
    for centre in rng.normal(size=(12, 24)):
        vectors += [(centre + rng.normal(size=24) * spread).astype(np.float32) for spread in (0, 0, 0.05, 0.12)]
    rows = [(n, v.tolist(), n % 5 and 1, "x", 0) for n, v in enumerate(vectors)] + [(90, None, 1, "x", 0), (91, vectors[0].tolist(), None, "x", 0)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The last two columns have names that the query also returns or could use.
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, component_id STRING, n_links INT"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/embeddings.parquet")
    linked = {n: {n} for n, *_ in rows}
    for a, u, x, *_ in rows[:-2]:
        for b, v, y, *_ in rows[:-2]:
            if x == y and np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98:
                linked[a].add(b)
    roots = {n: n for n in linked}
    for _ in linked:
        roots = {n: min(roots[m] for m in linked[n]) for n in linked}
    found = embeddings.embedding_groups(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(n, len(linked[n]) - 1, roots[n], roots[n] == n) for n in sorted(linked)]
    assert any(len(each) > 2 for each in linked.values())
