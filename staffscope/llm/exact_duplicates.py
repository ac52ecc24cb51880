"""Exact duplicate documents, found by content-defined chunk recipes.

Each text is cut into chunks where its own bytes say so, so equal passages give
equal chunks wherever they stand. Distinct chunks are gathered in one table, where
each gets a short identifier, the beginning of its SHA-256 digest. The table shows
whether an identifier stands for one chunk alone; where it does not, the whole
digests are used. A text is known by its recipe, the ordered list of its chunks'
identifiers, and equal recipes mean equal texts. Only digests and recipes (about 40
bytes for 2,500 bytes of text) are shuffled, grouped and compared; long texts never
leave the task that reads them.

Copies are counted and their kept row chosen by a grouped aggregation, which
sums up within each task first, so a text that fills a third of the corpus
sends one row per task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices
from staffscope.llm.word_hashing import PIECE_BYTES, text_bytes
from staffscope.sources.scratch import stored

LEAST_CHUNK = 512
CUT_BITS = 11
_WINDOW = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
IDENTIFIER_BYTES = 8
CHUNK_SCHEMA = "doc_id bigint, n_bytes bigint, text_sha256 string, chunks array<binary>"


def cut_points(data: np.ndarray) -> list[int]:
    """Positions after which a chunk may end: the eight bytes before them hash to zero."""
    found: list[int] = []
    for begin in range(0, len(data) - _WINDOW + 1, PIECE_BYTES):
        count = min(PIECE_BYTES, len(data) - _WINDOW + 1 - begin)
        windows = np.ndarray((count,), "<u8", np.ascontiguousarray(data[begin:begin + count + _WINDOW - 1]), strides=(1,))
        found += (np.flatnonzero(windows * _FACTOR >> np.uint64(64 - CUT_BITS) == 0) + begin + _WINDOW).tolist()
    return found


def chunk_ends(cuts: list[int], begin: int, end: int) -> list[int]:
    """Ends of the chunks of the text in [begin, end); each but the last has LEAST_CHUNK bytes or more."""
    ends, at = [], begin
    while (k := bisect_left(cuts, at + LEAST_CHUNK)) < len(cuts) and cuts[k] < end:
        ends.append(at := cuts[k])
    return [*ends, end] if end > begin else []


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        cuts, view = cut_points(data), memoryview(np.ascontiguousarray(data))
        digests, chunks = [], []
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            whole = hashlib.sha256(view[begin:end])
            digests.append(whole.hexdigest())
            ends = chunk_ends(cuts, begin, end)
            chunks.append([whole.digest()] if len(ends) == 1 else [
                hashlib.sha256(view[a:b]).digest() for a, b in zip([begin, *ends], ends, strict=False)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(digests, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
            names=["doc_id", "n_bytes", "text_sha256", "chunks"])


def text_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, text_sha256, chunks) of every row; chunks are the digests of its chunks in order."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_chunks, CHUNK_SCHEMA)


def with_recipes(texts: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """Adds ``recipe``, the identifiers of the row's chunks.

    Identifiers that several distinct chunks share are gathered on the driver. With eight
    bytes, 100 TB of different texts (4 * 10^10 chunks) have about 40 of them.
    """
    def identifier(digest: Column) -> Column:
        return F.substring(digest, 1, identifier_bytes)

    distinct = texts.select(F.explode("chunks").alias("digest")).distinct()
    shared = [r.id for r in distinct.groupBy(identifier(F.col("digest")).alias("id")).agg(F.count(F.lit(1)).alias("chunks")).where("chunks > 1").collect()]
    short = F.transform("chunks", identifier)
    unclear = F.exists("chunks", lambda digest: identifier(digest).isin(shared)) if shared else F.lit(False)
    return texts.withColumn("recipe", F.when(unclear, F.col("chunks")).otherwise(short))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts count as equal when every byte is; a null text is an empty one, and
    empty texts are copies of each other. Of equal texts the row with the
    largest doc_id stays. A row without a doc_id stays only if none of its
    copies has one. Rows that repeat a doc_id and its text each get a row and
    count in group_size. Other columns of ``docs`` play no part. Texts of any length
    are read whole; an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    rows = with_recipes(stored(text_chunks(docs), "text-chunks"))
    groups = stored(rows.groupBy("recipe").agg(F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "copied-recipes")
    keep_id = F.when(F.col("copies") > 1, F.col("last")).otherwise(F.col("doc_id"))
    return rows.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
