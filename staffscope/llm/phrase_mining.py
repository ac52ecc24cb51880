"""Frequent phrases whose words belong together, by a weighted de Bruijn graph.

1. The longest phrases counted are edges: five words that lead from the node of their
   first four to the node of their last four. Each word of the corpus starts one edge,
   which is shorter where its piece of text ends sooner.
2. The count of a shorter phrase is the flow through its node: the edges that start
   with it, those cut short by a piece's end included. So one entry for each word is
   shuffled, not one for each phrase of each length.
3. A node whose whole flow enters or leaves along a single edge lies on an unbranched
   path. It says nothing that the longer phrase does not, and is merged into it.

Most edges hold a pair of neighbours too rare for any frequent phrase. Pairs are
therefore counted first in a fixed number of hashed counters. Where even the counter,
which several pairs share, stays below the least count, edges are cut as at a piece's
end. This changes no count of a frequent phrase; it only saves shuffling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices
from staffscope.llm.word_hashing import WORD_BYTES, hash_segments, mix, text_bytes
from staffscope.sources.scratch import stored

LONGEST = 5
# Hashed counters of neighbouring pairs; the filter that comes of them has one bit for each.
FILTER_BITS = 23
_COUNTERS_A_ROW = 1 << 14
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[9, 32]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_WORD_VALUES = np.where(SEPARATORS, np.uint64(0), WORD_BYTES)
_PLACES = np.random.default_rng(41).integers(0, 2**63, LONGEST + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """The words of a batch of texts: where they lie, their hashes, and which follow each other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, rows = text_bytes(batch.column("text"))
        data = _PLAIN[data]
        blank = data == 32
        kept = np.append(True, ~(blank[1:] & blank[:-1]))[:len(data)]
        # One blank at most is left between words, so a phrase's bytes are its text.
        self.data, rows = data[kept], np.concatenate([[0], np.cumsum(kept)])[rows]
        inside = np.append(~SEPARATORS[self.data], False)
        first = np.zeros(len(inside), dtype=bool)
        first[rows] = True
        self.begins = np.flatnonzero(inside[:-1] & (first[:-1] | ~np.append(False, inside[:-2])))
        self.ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
        self.row = np.searchsorted(rows, self.begins, side="right") - 1
        self.hashes = hash_segments(self.data, self.begins, _WORD_VALUES)[0]
        piece = np.cumsum(PIECE_ENDS[self.data])[self.begins]
        self.followed = np.append((piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1]), False)[:len(piece)]
        languages = batch.column("lang").dictionary_encode()
        names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages.dictionary.to_pylist()]
        self.language = np.array(names, np.uint64)[languages.indices.to_numpy()][self.row] if names else np.zeros(0, np.uint64)

    def pairs(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(place of the first word, number of the counter) of each pair of neighbours."""
        at = np.flatnonzero(self.followed)
        names = mix(self.hashes[at] * _PLACES[0] + self.hashes[at + 1] * _PLACES[1] + self.language[at])
        return at, (names >> np.uint64(64 - bits)).astype(np.int64)


def _counters(bits: int, least: int):
    kind = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's counters, none above ``least``, in rows of equal length."""
        total = np.zeros(1 << bits, kind)
        for batch in slices(batches):
            counters, found = np.unique(Words(batch).pairs(bits)[1], return_counts=True)
            total[counters] = np.minimum(total[counters] + found, least)
        for number, part in enumerate(total.reshape(-1, min(_COUNTERS_A_ROW, 1 << bits))):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["number", "counters"])
    return count


def _reached(least: int):
    kind = np.min_scalar_type(least)

    def reached(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One bit for each counter: whether all tasks together counted ``least``."""
        total = 0
        for batch in batches:
            for part in batch.column("counters"):
                total = total + np.frombuffer(part.as_buffer(), kind).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())],
                                         names=["number", "bits"])
    return reached


def frequent_pair_filter(rows: DataFrame, least: int, bits: int) -> np.ndarray:
    """2^bits bits; that of every pair with ``least`` occurrences or more is set."""
    found = (rows.mapInArrow(_counters(bits, least), "number int, counters binary")
             .groupBy("number").applyInArrow(_reached(least), "number int, bits binary"))
    size = max(min(_COUNTERS_A_ROW, 1 << bits) // 8, 1)
    out = np.zeros(max((1 << bits) // 8, 1), np.uint8)
    for row in found.collect():
        out[row.number * size:(row.number + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _edges(frequent: np.ndarray, bits: int):
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            count = len(words.hashes)
            if not count:
                continue
            at, counters = words.pairs(bits)
            followed = words.followed.copy()
            followed[at] = frequent[counters >> 3] >> (7 - (counters & 7)) & 1
            last = np.flatnonzero(~followed)
            length = np.minimum(last[np.searchsorted(last, np.arange(count))] - np.arange(count) + 1, LONGEST)
            names = words.language + length.astype(np.uint64) * _PLACES[LONGEST]
            for place in range(LONGEST):
                part = np.flatnonzero(length > place)
                names[part] += words.hashes[part + place] * _PLACES[place]
            _, first, times = np.unique(mix(names), return_index=True, return_counts=True)
            begins, ends = words.begins[first], words.ends[first + length[first] - 1]
            offsets = np.concatenate([[0], np.cumsum(ends - begins)])
            text = words.data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)]
            phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(words.row[first])), phrases.cast(pa.string()), pa.array(times.astype(np.int64))],
                names=["lang", "phrase", "times"])
    return edges


def phrase_edges(docs: DataFrame, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, times): one occurrence for each word of the corpus, of the up to five words from it on."""
    limit_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    frequent = frequent_pair_filter(rows, least, filter_bits)
    edges = rows.mapInArrow(_edges(frequent, filter_bits), "lang string, phrase string, times bigint")
    return edges.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def phrase_collocations(docs: DataFrame, least: int = 100, most: int = 2000, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to five words of one piece of text; pieces end at ``.,;:!?`` and
    line ends, A-Z count as a-z. It occurs ``a`` times, ``least`` or more, among the
    language's ``n`` words. Of its cuts in two parts, with ``l`` and ``r`` occurrences,
    the one with the lowest score floor(1000 a n / (l r)) counts. Phrases that only
    occur within one longer phrase are left out.

    Rows without a language form the language ``und``; null and empty texts, and an
    empty table, have no phrases. Repeated rows count as often as they occur. Texts
    are read whole, however long. Further columns play no part.
    """
    edges = stored(phrase_edges(docs, least, filter_bits), "phrase-edges")
    sizes = edges.groupBy("lang").agg(F.sum("times").alias("n"))
    starts = F.expr("transform(sequence(1, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k))")
    flow = stored(edges.select("lang", F.explode(starts).alias("phrase"), "times").groupBy("lang", "phrase")
                  .agg(F.sum("times").alias("a")).where(F.col("a") >= least), "phrase-flow")

    words = F.size(F.split("phrase", " "))
    candidates = flow.where(F.instr("phrase", " ") > 0).withColumn("words", words)
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    unbranched = candidates.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "a").distinct()
    kept = candidates.join(unbranched, ["lang", "phrase", "a"], "left_anti")

    cuts = (kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    cuts = (cuts.join(flow.toDF("lang", "left", "l"), ["lang", "left"]).join(flow.toDF("lang", "right", "r"), ["lang", "right"])
            .join(sizes, "lang"))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("over", (wide["a"] * 1000).cast("decimal(20,0)") * wide["n"]).withColumn("under", wide["l"] * wide["r"])
    best = (cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each task first keeps its own best, so no language is gathered whole.
    best = best.withColumn("task", F.spark_partition_id())
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "task").orderBy(*order))).where(F.col("rank") <= most)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
