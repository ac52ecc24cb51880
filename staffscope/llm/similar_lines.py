"""Lines that repeat across a corpus, exactly or within a few edits.

Two lines within ``edits`` edits agree on at least one of ``edits + 1`` segments,
since an edit touches one segment only. Every line therefore puts its segments into
an index under their number, its length and their bytes, and looks up those of its
own substrings that could be a segment of an equally long or shorter line: the
edits left and right of a segment bound how far it can have moved. Lines that meet
there are compared by a small sketch of their bytes first and then by banded
bit-parallel edit distance.

Thousands of lines may share a segment, such as a common beginning. They would all
meet each other, so in such a crowded place two lines must also share one of their
rarest runs of a few bytes. ``edits`` edits change at most ``edits * width`` runs of
``width`` bytes, so of two near lines' rarest ``edits * width + 1`` runs one is common.

Everything but the last comparison works on 64-bit names of lines and substrings,
computed for whole text columns at once. Exact repeats share a name and are one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import slices
from staffscope.llm.word_hashing import EXACT_BYTES, hash_segments, mix, text_bytes
from staffscope.operators.graph import connected_components
from staffscope.sources.scratch import discard, stored

_LINE_BYTES = EXACT_BYTES.copy()
_LINE_BYTES[10] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
PROBE_SCHEMA = "key bigint, line bigint, owner boolean"
# A segment is crowded if more pairs of lines than this would meet in it.
CROWDED_PAIRS = 1 << 20
# Runs of bytes are counted by hash in this many counters; any count gives right results.
RUN_COUNTERS = 1 << 18
# A line is very common if it fills more than one in this many places.
COMMON_SHARE = 1000


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of every line; a newline ends a line, and none follows the last one."""
    begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    return begins, ends - (data[ends - 1] == 10)


def probes(length: np.ndarray, edits: int):
    """(segment number, segment length, segmented length, place in the line, own) for each lookup of lines of ``length``."""
    for shorter in range(edits + 1):
        other = length - shorter
        size = other // (edits + 1)
        for number in range(edits + 1):
            begin = size * number
            width = size if number < edits else other - begin
            for shift in range(max(-number, shorter - edits + number), min(number, shorter + edits - number) + 1):
                yield number, width, other, begin + shift, shorter == 0 and shift == 0


def sketch(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 parities for each line: 32 of its bytes, 32 of its pairs of bytes.

    One edit changes at most two of the former and four of the latter.
    """
    pairs = (data[:-1].astype(np.uint32) * np.uint32(40503) + data[1:] * np.uint32(30011)) >> np.uint32(5) & np.uint32(31)
    bits = np.uint64(1) << (data & 31).astype(np.uint64)
    bits[:-1] ^= np.uint64(1) << (pairs + np.uint32(32)).astype(np.uint64)
    running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(bits)])
    last = np.maximum(ends - 1, begins)
    # The last byte's pair reaches beyond the line and is left out.
    tail = np.where(ends > begins, np.uint64(1) << (data[np.minimum(last, len(data) - 1)] & 31).astype(np.uint64), np.uint64(0))
    return running[last] ^ running[begins] ^ tail


def _column_lines(batch: pa.RecordBatch):
    data, offsets = text_bytes(batch.column("text"))
    begins, ends = line_starts(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    names = hash_segments(data, begins, _LINE_BYTES)[0] if len(begins) else np.zeros(0, np.uint64)
    return data, offsets, begins, ends, names.view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets, begins, ends, names = _column_lines(batch)
        marks = sketch(data, begins, ends).view(np.int64) if len(begins) else names
        row = np.searchsorted(offsets, begins, side="right") - 1
        number = np.arange(len(begins)) - np.searchsorted(begins, offsets[row])
        empty = np.flatnonzero(offsets[:-1] == offsets[1:])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(np.concatenate([row, empty]))),
             pa.array(np.concatenate([number, np.full(len(empty), -1)]).astype(np.int32)),
             *(pa.array(np.concatenate([c, np.zeros(len(empty), np.int64)])) for c in (names, marks))],
            names=["doc_id", "number", "line", "sketch"])


def _substring_hashes(data: np.ndarray):
    """A function that hashes the substrings of ``data`` from places on, of given widths."""
    # Running sums weighted by powers of an odd base: a substring's sum is a
    # difference, and the inverse power makes it independent of its place.
    sums = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(EXACT_BYTES[data] * sums[:-1])])
    to_start = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _INVERSE)]))
    return lambda low, width: mix((sums[low + width] - sums[low]) * to_start[low])


def _lookups(edits: int, least_bytes: int):
    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            data, _, begins, ends, names = _column_lines(batch)
            names, first = np.unique(names, return_index=True)
            begins, ends = begins[first], ends[first]
            long = ends - begins >= least_bytes
            names, begins, ends = names[long], begins[long], ends[long]
            if not len(names):
                continue
            hashes = _substring_hashes(data)
            for number, width, other, place, own in probes(ends - begins, edits):
                text = hashes(begins + place, width)
                keys = mix(text + (other * (edits + 1) + number).astype(np.uint64) * _BASE)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(names), pa.array(np.full(len(names), own))],
                                                 names=["key", "line", "owner"])
    return lookups


def _runs(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each distinct run of ``width`` bytes in each row's content."""
    data, offsets = text_bytes(batch.column("content"))
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    low = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    found = _substring_hashes(data)(low, width)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[fresh], found[fresh]


def _run_counts(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(RUN_COUNTERS, np.int64)
        for batch in slices(batches, 1 << 20):
            totals += np.bincount((_runs(batch, width)[1] % np.uint64(RUN_COUNTERS)).astype(np.int64), minlength=RUN_COUNTERS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["counter", "lines"])
    return count


def _rare_runs(width: int, edits: int, lines: np.ndarray):
    """Each line's rarest runs; run 0 stands for lines with so few that two near ones may share none."""
    most = edits * width

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            row, runs = _runs(batch, width)
            order = np.lexsort((runs, lines[(runs % np.uint64(RUN_COUNTERS)).astype(np.int64)], row))
            row, runs = row[order], runs[order]
            begins = np.searchsorted(row, np.arange(batch.num_rows + 1))
            rare = np.arange(len(row)) - begins[row] <= most
            few = np.flatnonzero(np.diff(begins) <= most)
            yield pa.RecordBatch.from_arrays(
                [batch.column("line").take(pa.array(np.concatenate([row[rare], few]))),
                 pa.array(np.concatenate([runs[rare], np.zeros(len(few), np.uint64)]).view(np.int64))], names=["line", "run"])
    return rarest


def within_edits(one: bytes, two: bytes, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements of bytes turn one line into the other.

    One bit stands for each of the 2 edits + 1 cells of a column that such a path
    can cross; all cells of a column are computed together from the last column's.
    The distance is followed down the band's lower edge, then along the last row.
    Other cells of the column are at most 2 edits lower, so 3 edits end the search.
    """
    same = next((place for place, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))
    one, two = one[same:], two[same:]
    if len(one) > len(two):
        one, two = two, one
    if len(two) - len(one) > edits:
        return False
    if len(two) <= edits:
        return True
    where: dict[int, int] = {}
    for place, byte in enumerate(two):
        where[byte] = where.get(byte, 0) | 1 << place
    full, edge = (1 << 2 * edits + 1) - 1, 1 << 2 * edits
    up, down, distance, last = (1 << edits + 1) - 1 << edits, 0, edits, edge >> 1
    for column, byte in enumerate(one):
        match = (where.get(byte, 0) << edits >> column) & full
        level = ((((match & up) + up) ^ up) | match | down) & full
        rise, fall = (down | ~(level | up)) & full, level & up
        if column + edits < len(two):
            distance += not level & edge
        else:
            distance += bool(rise & last) - bool(fall & last)
            last >>= 1
        if distance > 3 * edits:
            return False
        up, down = (fall | ~(level >> 1 | rise)) & full, level >> 1 & rise
    return distance <= edits


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, content) of the wanted lines of each document."""
    for batch in slices(batches):
        data, offsets, begins, ends, names = _column_lines(batch)
        first = np.searchsorted(begins, offsets[:-1])
        at = [first[row] + n for row, numbers in enumerate(batch.column("numbers").to_pylist()) for n in numbers]
        yield pa.RecordBatch.from_arrays([pa.array(names[np.array(at, np.int64)]), pa.array([data[begins[i]:ends[i]].tobytes() for i in at], pa.binary())],
                                         names=["line", "content"])


def _verified(edits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a, b, edits) for a, b in
                    zip(batch.column("content_a").to_pylist(), batch.column("content_b").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return verify


def similar_lines(docs: DataFrame, edits: int = 2, least_bytes: int = 24) -> DataFrame:
    """For every document: doc_id, n_lines, repeated_lines.

    ``repeated_lines`` numbers, from 0, the lines that also occur earlier in the
    corpus (in a smaller doc_id, or above in the same text), either exactly or,
    from ``least_bytes`` bytes on, through a chain of lines within ``edits`` byte
    edits of each other. A newline ends a line; null and empty texts have no lines.
    Rows without a doc_id take no part, and rows that repeat one are one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    occurrences = stored(rows.mapInArrow(_occurrences, "doc_id bigint, number int, line bigint, sketch bigint"), "line-places")
    # One row for each different line, so that a very common one is a single row from here on.
    lines = stored(occurrences.where("number >= 0").groupBy("line")
                   .agg(F.min("sketch").alias("sketch"), F.min(F.struct("doc_id", "number")).alias("place"), F.count(F.lit(1)).alias("places")), "lines")
    lookups = rows.mapInArrow(_lookups(edits, least_bytes), PROBE_SCHEMA)
    busy = (lookups.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.max("owner").alias("owned"))
            .where("low < high and owned").select("key"))
    shared = stored(lookups.join(busy, "key").groupBy("key", "line").agg(F.max("owner").alias("owner")), "line-lookups")
    met = stored(_thinned(shared, rows, lines, edits, least_bytes).join(lines.select("line", "sketch"), "line"), "line-sketches")
    discard(shared)
    differing = F.col("sketch").bitwiseXOR(F.col("other_sketch"))
    pairs = (met.where("owner").select("key", "line", "sketch")
             .join(met.select("key", F.col("line").alias("other"), F.col("sketch").alias("other_sketch")), "key")
             .where((F.col("line") != F.col("other")) & (F.bit_count(differing.bitwiseAND(F.lit(2**32 - 1))) <= 2 * edits)
                    & (F.bit_count(F.shiftrightunsigned(differing, 32)) <= 4 * edits))
             .select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct())
    pairs = stored(pairs, "line-pairs")
    discard(met)

    texts = _contents(rows, lines.join(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "line", "left_semi"))
    links = (pairs.join(texts.toDF("a", "content_a"), "a").join(texts.toDF("b", "content_b"), "b")
             .mapInArrow(_verified(edits), "a bigint, b bigint"))
    classes = connected_components(links, "a", "b").toDF("line", "class")
    discard(texts, pairs)

    known = lines.join(classes, "line", "left").select("line", "place", "places", F.coalesce("class", "line").alias("class"))
    firsts = (known.groupBy("class").agg(F.min("place").alias("first"), F.sum("places").alias("class_places"))
              .where("class_places > 1").select("class", "first"))
    repeating = stored(known.join(firsts, "class").select("line", "first", "places"), "repeating-lines")
    # There are fewer than COMMON_SHARE very common lines, so they can be sent to all tasks.
    is_common = F.col("places") > occurrences.count() / COMMON_SHARE
    common = F.broadcast(repeating.where(is_common).select("line", "first"))
    marked = (occurrences.join(common, "line").select("doc_id", "number", "first")
              .unionByName(occurrences.join(common, "line", "left_anti").join(repeating.where(~is_common), "line", "left")
                           .select("doc_id", "number", "first")))
    repeated = F.when((F.col("number") >= 0) & (F.struct("doc_id", "number") != F.col("first")), F.col("number"))
    return (marked.groupBy("doc_id")
            .agg((F.max("number") + 1).alias("n_lines"), F.sort_array(F.collect_set(repeated)).alias("repeated_lines")))


def _contents(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, content) of ``lines``, each read from the text in which it comes first."""
    places = lines.groupBy("place.doc_id").agg(F.collect_list("place.number").alias("numbers"))
    return stored(rows.join(stored(places, "line-texts-wanted"), "doc_id")
                  .mapInArrow(_texts, "line bigint, content binary").dropDuplicates(["line"]), "line-texts")


def _thinned(met: DataFrame, rows: DataFrame, lines: DataFrame, edits: int, least_bytes: int) -> DataFrame:
    """``met`` with crowded keys replaced by keys that also name one of the line's rarest runs."""
    crowded = stored(met.groupBy("key").agg((F.count_if("owner") * F.count(F.lit(1))).alias("pairs"))
                     .where(F.col("pairs") > CROWDED_PAIRS).select("key"), "crowded-segments")
    if crowded.isEmpty():
        return met
    # The shortest lines compared still have more runs of this width than the edits can change.
    width = max(1, min(8, least_bytes // (edits + 1)))
    inside = met.join(crowded, "key", "left_semi")
    texts = _contents(rows, lines.join(inside.select("line").distinct(), "line", "left_semi"))
    counts = (texts.mapInArrow(_run_counts(width), "counter bigint, lines bigint")
              .groupBy("counter").agg(F.sum("lines").alias("lines")).toArrow())
    totals = np.zeros(RUN_COUNTERS, np.int64)
    totals[counts["counter"].to_numpy()] = counts["lines"].to_numpy()
    runs = texts.mapInArrow(_rare_runs(width, edits, totals), "line bigint, run bigint")
    return (met.join(crowded, "key", "left_anti")
            .unionByName(inside.join(runs, "line").select(F.xxhash64("key", "run").alias("key"), "line", "owner")))


def without_repeated_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`similar_lines` numbers taken out of their texts."""
    marks = found.select(F.col("doc_id").alias("of"), F.col("repeated_lines").alias("drop_lines"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(marks, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.coalesce(F.array_contains("drop_lines", i), F.lit(False)))
    return rows.select(F.col("row").withField("text", F.array_join(lines, "\n")).alias("row")).select("row.*")
