"""Token-id files: documents encoded by a tokenizer and packed with Simple-8b coding.

A file is a Parquet part whose rows are documents in ascending ``doc_id`` order. ``words``
holds the document's ids in 64-bit words: the top four bits select how many ids share the
word and how wide each is, the other sixty bits hold them. An id too wide to share takes the
escape selector and a word of its own. Every ``BLOCK`` ids start a new word, and ``blocks``
holds the offset of each block's first word, so a reader can decode any block on its own and
all blocks at once with array operations.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, slices_by_bytes, text_bytes
from tripscope.operators.lookup import bounded_broadcast
from tripscope.sources.sinks import shared_work_dir

BLOCK = 1024
END_ID = 2
# Ids per word by selector; each id gets 60 // count bits. The last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
CACHED_PIECES = 600_000
BYTES_AT_ONCE = 4 << 20
DOCUMENTS_AT_ONCE = 256

# Kinds of bytes that tell where pieces begin.
LETTER, DIGIT, MARK, OTHER, UNCLEAR, BREAK, BLANK = range(7)
PIECE_KINDS = np.array([
    BLANK if b == 32 else BREAK if 9 <= b <= 13 else OTHER if b > 127
    else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK for b in range(256)
], np.uint8)
# White space beyond ASCII in UTF-8.
RARE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
RARE_BLANK_LEADS = np.isin(np.arange(256), [blank[0] for blank in RARE_BLANKS])
# One word, number or run of marks, after a blank or none, in letters that every version of Unicode has.
SINGLE_WORD = r"^ ?(?:[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+|[0-9]+|[!-/:-@\[-`{-~]+)$"

FILE_SCHEMA = (
    "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, "
    "blocks ARRAY<INT>, words BINARY"
)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``ids`` into words; a new word begins at each of the ascending ``starts``.

    Returns the words and, for each word, the index of its first id.
    """
    ids = ids.astype(np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    width = np.maximum(np.frexp(ids.astype(np.float64))[1], 1).astype(np.uint8)
    ends = np.append(starts[1:], len(ids))
    room = np.repeat(ends, ends - starts) - np.arange(len(ids))
    selector = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    # widest[i] is the greatest width among the ids i to i + reach - 1.
    widest, reach = width, 1
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        if count > len(ids):
            break
        while 2 * reach <= count:
            widest, reach = np.maximum(widest[:-reach], widest[reach:]), 2 * reach
        both = np.maximum(widest[: len(ids) - count + 1], widest[count - reach :])
        selector[: len(both)][(both <= 60 // count) & (room[: len(both)] >= count)] = s
    # All blocks advance together, one word of each per step.
    at, until, found = starts[starts < ends], ends[starts < ends], []
    while len(at):
        found.append(at)
        at = at + COUNTS[selector[at]]
        at, until = at[at < until], until[at < until]
    first = np.sort(np.concatenate(found))
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        where = np.flatnonzero(chosen == s)
        count = int(COUNTS[s])
        for k in range(count):
            words[where] |= ids[first[where] + k] << np.uint64(k * (60 // count))
    return words, first


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids held by ``words``, in order."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(COUNTS[chosen])])
    ids = np.zeros(first[-1], np.uint32)
    for s in np.unique(chosen):
        where = np.flatnonzero(chosen == s)
        count = int(COUNTS[s])
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            ids[first[where] + k] = (words[where] >> np.uint64(k * (60 // count))) & mask
    return ids


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts begin, given where each text begins and the last one ends.

    A byte-level tokenizer first cuts a text into words, numbers, runs of marks and white space. The
    places found here are among those cuts, so pieces encode independently. Next to characters
    that the bytes alone do not tell apart there is no cut, which leaves longer pieces.
    """
    kinds = np.append(PIECE_KINDS[data], BLANK).astype(np.uint8)
    # White space beyond ASCII takes two or three bytes, all of which become UNCLEAR.
    for lead in np.flatnonzero(RARE_BLANK_LEADS[data]):
        for blank in RARE_BLANKS:
            if data[lead : lead + len(blank)].tobytes() == blank:
                kinds[lead : lead + len(blank)] = UNCLEAR
    before, here, after = kinds[:-2], kinds[1:-1], kinds[2:]
    blank = [each >= BREAK for each in (before, here, after)]
    solid = [each <= OTHER for each in (before, here, after)]
    cut = blank[1] & solid[0] | blank[0] & blank[1] & solid[2] | (before == BREAK) & solid[1]
    plain = (before < OTHER) & (here < OTHER) & (before != here)
    cut |= plain & ~((data[:-1] == ord("'")) & (here == LETTER))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = cut
    # The last blank of a text belongs to the blanks before it.
    last = texts[1:][texts[1:] > 1] - 1
    starts[last] &= ~((kinds[last] >= BREAK) & (kinds[last - 1] >= BREAK))
    starts[texts] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    The ids of up to ``CACHED_PIECES`` pieces are kept from one call to the next.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as a printable character, the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.characters = "".join(chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256))
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, one after another, and the number of each text's."""
        data, texts = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        starts = piece_starts(data, texts)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data)))
        pieces = pieces.dictionary_encode()
        place = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        firsts, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(firsts[place] - ends + sizes, sizes)]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(starts, texts)])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """The place of each distinct piece among the known ones; new ones are encoded first."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.ids, self.sizes = self.known[:0], self.ids[:0], self.sizes[:0]
        found = pc.index_in(pieces, self.known)
        new = pieces.filter(found.is_null())
        if len(new):
            coded = self._encode_pieces(new)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32)])
            self.sizes = np.append(self.sizes, np.fromiter(map(len, coded), np.int64, len(coded)))
            places = found.fill_null(-1).to_numpy().astype(np.int64)
            places[places < 0] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            return places
        return found.to_numpy()

    def _encode_pieces(self, pieces: pa.Array) -> list[list[int]]:
        """The ids of each piece. Single words go straight to the tokenizer's model."""
        single = pc.match_substring_regex(pieces, SINGLE_WORD)
        words = b"\n".join(pieces.filter(single).cast(pa.large_binary()).to_pylist())
        words = codecs.charmap_decode(words, "strict", self.characters)[0].split(self.characters[10]) if words else []
        tokenize = self.tokenizer.model.tokenize
        coded = iter([[token.id for token in tokenize(word)] for word in words])
        rest = self.tokenizer.encode_batch_fast(pieces.filter(pc.invert(single)).to_pylist(), add_special_tokens=False)
        others = iter([each.ids for each in rest])
        return [next(coded if is_single else others) for is_single in single.to_pylist()]


def encode_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The rows of token-id files for ``docs`` (``doc_id``, ``text``), in ascending order.

    Every document ends with ``end_id``; one with a NULL or empty text holds only that.
    Documents with equal text, or with equal ``doc_id``, each keep a row. Other columns are
    ignored. An empty table gives no rows.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = PieceEncoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices_by_bytes(batch, BYTES_AT_ONCE):
                ids, sizes = encoder.encode(part["text"])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                firsts = np.cumsum(sizes) - sizes
                per_doc = -(-sizes // BLOCK)
                nth = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
                begins = np.repeat(firsts, per_doc) + nth * BLOCK
                words, at = pack(ids, begins)
                doc_words = np.append(np.searchsorted(at, firsts), len(words))
                offsets = np.searchsorted(at, begins) - np.repeat(doc_words[:-1], per_doc)
                data = words.astype("<u8").tobytes()
                bounds = (doc_words * 8).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()),
                        pa.array(np.full(len(sizes), shard, np.int32)),
                        pa.array(start + firsts),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(
                            np.append(0, np.cumsum(per_doc)).astype(np.int32), offsets.astype(np.int32)
                        ),
                        pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    names=["doc_id", "shard", "start_in_shard", "n_tokens", "blocks", "words"],
                )
                start += int(sizes.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, FILE_SCHEMA)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token-id files in ``path``: doc_id, start, n_tokens and ids.

    ``start`` is the number of ids in all documents before this one. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(k, DOCUMENTS_AT_ONCE)
                ids = unpack(np.frombuffer(b"".join(part["words"].to_pylist()), "<u8")).astype("<u4")
                bounds = np.append(0, np.cumsum(part["n_tokens"].to_numpy())) * 4
                data, bounds = ids.tobytes(), bounds.tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], part["shard"], part["start_in_shard"], part["n_tokens"],
                        pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"],
                )

    decoded = files.mapInArrow(
        decode, "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, ids BINARY"
    )
    # One row per file, so the running total over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    )
    return decoded.join(bounded_broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def token_file_index(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Encode a corpus into token-id files, read them back and list each document's ids.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of the ids read back.
    """
    path = output_dir or shared_work_dir(spark, "token-files")
    encode_documents(read_documents(spark, folder)).write.parquet(path)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
