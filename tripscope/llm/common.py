"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.readers import read_table, table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

# Maps each byte of UTF-8 text to its lower-case letter, digit or non-ASCII byte, else to a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
# Bytes that end a token (0), belong to words (1) or to runs of punctuation (2).
TOKEN_KINDS = np.array(
    [0 if b <= 32 else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8
)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A corpus table stored as ``<folder>/<table>.parquet``."""
    return read_table(spark, table_path(folder, table))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column as one array, and the offsets of its rows.

    A NULL has no bytes. The bytes are a view of the Arrow buffer, not a copy.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices_by_bytes(batch: pa.RecordBatch, most_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts take about ``most_bytes``; a longer text is alone."""
    offsets, start = text_bytes(batch[column])[1], 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and runs of punctuation of some texts, and the text of each.

    A token's hash is the difference of two prefix sums of a polynomial in the texts' bytes,
    so all tokens are hashed at once.
    """
    kinds = TOKEN_KINDS[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    change = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | starts_text[:-1])
    first = change[kinds[change] > 0]
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.append(change, len(data))[np.searchsorted(change, first) + 1]
    powers = np.cumprod(np.full(len(data), FACTOR))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    tokens = (sums[last] - sums[first]) * np.cumprod(np.full(len(data), INVERSE))[first]
    tokens ^= tokens >> np.uint64(29)
    tokens *= FACTOR
    return tokens, np.searchsorted(offsets, first, side="right") - 1


def row_key(column: str) -> Column:
    """An id to join on: NULL becomes a number of its own instead of matching nothing."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(1 << 63)))


DOCUMENT_KEY = "STRUCT<no_id: BOOLEAN, id: BIGINT, hash: BIGINT, other_hash: BIGINT>"


def document_key() -> Column:
    """A key of ``doc_id`` and ``text`` that only rows equal in both share, without any NULL.

    Ids may be NULL or repeat, so an id alone does not tell different texts apart. Texts count
    by two hashes, together 128 bits. Keys sort by id, those without one last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("hash"), F.xxhash64(F.lit("other"), "text").alias("other_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, as ``row``, beside its ``key``; so no column's name is in the way."""
    return docs.select(F.struct("*").alias("row"), document_key().alias("key"))


def key_id(key: str) -> Column:
    """The ``doc_id`` in a document key."""
    return F.when(~F.col(key)["no_id"], F.col(key)["id"])


def per_batch(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``rows``, partition by partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return rows.mapInArrow(run, schema)
