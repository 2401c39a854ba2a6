"""Every operator and pipeline stage on odd and empty tables, with clashing extra columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import SCHEMA, odd_table
from tripscope.llm import decontaminate, embeddings, licenses, masked_lm, mixing, quality, repeats, secrets, simhash, token_files


def benchmark(spark):
    return spark.createDataFrame([(1, "one"), (2, None), (3, "")], "item_id BIGINT, text STRING")


def labels(spark):
    rows = [(0, 1, 0), (3, 1, None), (4, 0, 0), (None, 1, 1), (5, None, None)]
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")


OPERATORS = {
    "decontamination": lambda s, d: decontaminate.benchmark_overlap(d, benchmark(s)),
    "licenses": lambda s, d: licenses.scan_licenses(d),
    "quality": lambda s, d: quality.select_documents(d, labels(s)),
    "repeats": lambda s, d: repeats.without_repeats(d),
    "masked_lm": lambda s, d: masked_lm.score_documents(d),
    "secrets": lambda s, d: secrets.find_secrets(d),
    "simhash": lambda s, d: simhash.near_duplicate_groups(d),
    "token_files": lambda s, d: token_files.encode_documents(d),
    "mixing": lambda s, d: mixing.document_copies(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    docs = odd_table(spark)
    found = OPERATORS[name](spark, docs).collect()
    # Decontamination reports a repeated id once; every other operator keeps all rows.
    assert len(found) == docs.count() - (name == "decontamination")


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert embeddings.near_duplicate_vectors(empty).collect() == []


@pytest.fixture
def folder(spark, scratch):
    benchmark(spark).write.parquet(f"{scratch}/benchmark.parquet")
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages(spark, folder, name, stage):
    for docs in (odd_table(spark), spark.createDataFrame([], SCHEMA)):
        found = stage(spark, docs, folder)
        if name != "token files":
            assert found.columns == docs.columns
            # Columns that the operator does not use come through as they were.
            extra = docs.drop("doc_id", "text", "source")
            assert found.select(extra.columns).exceptAll(extra.crossJoin(spark.range(2)).drop("id")).count() == 0
        assert (found.count() > 0) == (docs.count() > 0)


def test_whole_pipeline(spark, folder):
    odd_table(spark).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in rows]
    assert 3 not in ids and 4 not in ids  # They hold the benchmark's only passage.
    assert 6 in ids and all(r.n_tokens >= 1 for r in rows)
