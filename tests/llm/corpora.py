"""Made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id BIGINT, text STRING, source STRING, _row_key STRING, key INT, spans STRING, kept STRING, row INT, copy INT, _copies INT"
ODD_TEXTS = [None, "", " \n ", "one", "one", "é ß 漢字 🙂 \x00 end", "word " * 30_000, "MIT License", "x" * 5_000]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None if k % 3 == 0 else f"s{k % 3}", "r", 1, "s", "k", 2, 3, 4) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_table(spark):
    """NULL, empty, blank, long and repeated texts, a repeated row and a NULL id."""
    texts = [*ODD_TEXTS, "one", "two"]
    return table(spark, texts, [*range(len(ODD_TEXTS)), 3, None])


def invented_text(rng: random.Random, words: int) -> str:
    """Words of random letters, so that no two texts share passages by chance."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))
