"""Prepare a text corpus for training, stage by stage.

The corpus is a folder with the tables ``documents`` (``doc_id``, ``text``, ``source`` and
more), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``). Documents that do not look like good text go first. Of near duplicates one stays,
then documents that hold benchmark passages go. The rest is mixed to the weights of its
sources, where a document may come in twice, and encoded as token ids.

Every stage reads what the one before it stored, so that a failure repeats one stage. Each
takes NULLs in any column, empty and repeated texts and empty tables, as its operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.common import read_documents
from tripscope.llm.decontaminate import without_benchmark_documents
from tripscope.llm.mixing import mixed_documents
from tripscope.llm.quality import keep_quality_documents
from tripscope.llm.simhash import without_near_duplicates
from tripscope.llm.token_files import encode_documents
from tripscope.sources.sinks import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted to the folder's labels, keeps."""
    return keep_quality_documents(docs, read_documents(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, at most two bits apart."""
    return without_near_duplicates(docs, shingle_words=3, most_bits=2)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return without_benchmark_documents(docs, read_documents(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def token_rows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of token-id files: one per document, in ascending order of ``doc_id``."""
    return encode_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_sources),
    ("token files", token_rows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus in ``folder`` and return the rows of the last."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
