"""Token-id files with fixed-width bit packing.

A token file is a Parquet table with one row per block. A block holds the ids of
consecutive whole documents, each id in the fewest bits that hold the vocabulary
(16 for 50,257 tokens), little-endian and without gaps. Fixed widths let numpy
unpack a whole block at once and find any id by its position alone. The columns:

* ``part``, ``start``: the file part, and the position in it of the block's first id;
* ``doc_ids``, ``lengths``: the block's documents and their ids' counts;
* ``payload``: the packed ids.

Documents are in ascending doc_id order over parts, blocks and the rows of a
block. Parquet is written and read by Spark, so files can lie in any store that
the cluster reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffscope.llm.tasks import limit_batches, slices, tokenizer_file
from staffscope.llm.text_units import SENTENCE_MARKS, UnitTokenizer, byte_level_lengths, library_tokenize
from staffscope.sources.scratch import stored

BLOCK_IDS = 1 << 18
FILE_SCHEMA = "part int, start bigint, n_ids bigint, bits int, doc_ids array<bigint>, lengths array<bigint>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``first`` on, read from their own bytes only."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    begin, end = first * bits // 8, -(-(first + count) * bits // 8)
    flat = np.unpackbits(np.frombuffer(payload, np.uint8, end - begin, begin), bitorder="little")
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = flat[first * bits % 8:][:count * bits].reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[UnitTokenizer, int]:
    tokenizer = Tokenizer.from_file(path)
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer:
        raise ValueError(f"{path} is not a byte-level vocabulary")
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return (UnitTokenizer(library_tokenize(tokenizer, byte_level_lengths(tokenizer)), marks=SENTENCE_MARKS),
            max(1, (size - 1).bit_length()))


def token_blocks(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0,
                 folder: str | None = None) -> DataFrame:
    """The rows of a token file for ``docs``: every whole text's ids and ``end_id``, by ascending doc_id.

    A null text counts as empty and gives the end id alone. Rows without a doc_id
    come first. Rows that repeat a doc_id all stay, ordered by their text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bits = _encoder(tokenizer_file(tokenizer, folder))
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, 2 << 20):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            row = 0
            while row < batch.num_rows:
                to = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_IDS))), batch.num_rows)
                block = ids[offsets[row]:offsets[to]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([start]), pa.array([len(block)]), pa.array([bits], pa.int32()),
                     pa.array([batch.column("doc_id").slice(row, to - row).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(offsets[row:to + 1])], pa.list_(pa.int64())), pa.array([pack(block, bits)], pa.binary())],
                    names=["part", "start", "n_ids", "bits", "doc_ids", "lengths", "payload"])
                start, row = start + len(block), to

    limit_batches(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, FILE_SCHEMA))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack(block["payload"], block["bits"], 0, block["n_ids"])
            lengths = np.array(block["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), block["part"], np.int32)), pa.array(block["doc_ids"], pa.int64()),
                 pa.array(block["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(blocks: DataFrame) -> DataFrame:
    """For every document of a token file: doc_id, start, n_tokens, ids_crc32, from the ids in it.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian 32-bit integers.
    """
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    # One row per part: the window and the broadcast hold no more rows than the file has parts.
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    rows = blocks.mapInArrow(_documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(blocks: DataFrame, part: int, start: int, count: int) -> np.ndarray:
    """``count`` ids of one part from position ``start`` on; only the blocks that hold them are read."""
    near = blocks.where((F.col("part") == part) & (F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    found = []
    for block in near.orderBy("start").select("start", "n_ids", "bits", "payload").toLocalIterator():
        first = max(start - block.start, 0)
        found.append(unpack(bytes(block.payload), block.bits, first, min(start + count - block.start, block.n_ids) - first))
    return np.concatenate([*found, np.zeros(0, "<u4")])


def write_and_index_tokens(docs: DataFrame, **options) -> DataFrame:
    """Write ``docs`` as a token file in the shared folder and return :func:`token_index` of the file."""
    return token_index(stored(token_blocks(docs, **options), "token-file"))
