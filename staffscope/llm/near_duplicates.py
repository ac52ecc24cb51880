"""Near-duplicate documents by one-permutation MinHash, star edges and exact checks.

1. A document is the set of its distinct five-word shingles. One hash of each
   shingle sorts the set into 128 bins, and the smallest hash of each bin is its
   signature. An empty bin borrows from the first filled one in an order fixed
   for that bin, so signatures of small sets still agree as often as the sets do.
2. Bands of four signature values name buckets. Sets with 85% of their shingles in
   common share about half of their 32 buckets; the chance to share none is below
   one in ten billion.
3. A bucket yields a star, not all its pairs: each member meets the bucket's most
   central one (the one with the most company over all of its own buckets) and one
   picked at random. A group of n copies thus yields a number of candidates that
   grows as n, while the members next to the group's origin, to which near copies
   are closer than to each other, are the ones that all others meet.
4. Candidates are confirmed on the full sets, and confirmed links joined to
   components.
5. Where many texts share a long notice, a bucket can hold two linked texts of which
   neither is linked to its hubs. Members of buckets that still span several components
   therefore meet once more, through their shingles: each set meets the smallest one that
   holds the same shingle. Linked texts share shingles that few others have, or else only
   common ones, and then both are at least as close to the smallest set that holds these.

Documents with the same set are one vertex throughout, so exact copies never meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices
from staffscope.llm.word_hashing import mix, shingle_sets
from staffscope.operators.graph import connected_components
from staffscope.sources.scratch import discard, stored

BINS, BAND = 128, 4
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_order = np.random.default_rng(17)
_LENDERS = np.stack([_order.permutation(BINS) for _ in range(BINS)])
_BAND_FACTORS = _order.integers(0, 2**63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_id binary, signature binary, buckets array<bigint>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a non-empty sorted set, empty bins filled from others."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    lenders = _LENDERS[empty]
    source[empty] = lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]
    return shingles[first[source]]


def buckets(values: np.ndarray) -> np.ndarray:
    """One 64-bit name for each band of a signature."""
    return mix((values * _BAND_FACTORS).reshape(-1, BAND).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2 << 20):
        sizes, names, signatures, found = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
            values = signature(shingles) if len(shingles) else shingles
            signatures.append((values & np.uint64(255)).astype(np.uint8).tobytes())
            found.append(buckets(values) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "signature", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2 << 20):
        sets = list(shingle_sets(batch.column("text")))
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        shingles = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles))],
                                         names=["doc_id", "shingles"])


def bucket_members(vertices: DataFrame) -> DataFrame:
    """(bucket, vertex, size) of the buckets with several members."""
    named = vertices.select("vertex", F.explode("buckets").alias("bucket"))
    shared = named.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(named.join(shared, "bucket"), "bucket-members")


def _met(stars: DataFrame) -> DataFrame:
    """(a, b) with a < b of the distinct pairs of ``vertex`` and ``hub``."""
    return (stars.where("vertex != hub")
            .select(F.least("vertex", "hub").alias("a"), F.greatest("vertex", "hub").alias("b")).distinct())


def candidate_pairs(members: DataFrame) -> DataFrame:
    """(a, b) with a < b: members of a shared bucket and the hubs of its star."""
    company = members.groupBy("vertex").agg(F.sum("size").alias("company"))
    hubs = members.join(company, "vertex").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("vertex")).alias("rank"), "vertex")).getField("vertex").alias("central"),
        F.max(F.struct(F.xxhash64("vertex", "bucket").alias("rank"), "vertex")).getField("vertex").alias("random"))
    return _met(members.join(hubs, "bucket").select("vertex", F.explode(F.array("central", "random")).alias("hub")))


def pairs_left_open(rows: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """(a, b) with a < b: members of buckets that span components, and the smallest set with one of their shingles."""
    placed = members.where("size > 2").join(components, "vertex", "left").withColumn("component", F.coalesce("joined", "vertex"))
    spread = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    wanted = placed.join(spread, "bucket", "left_semi").select(F.col("vertex").alias("doc_id"), "component").distinct()
    sets = stored(rows.join(wanted.select("doc_id"), "doc_id", "left_semi").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>"), "open-sets")
    held = sets.select(F.col("doc_id").alias("vertex"), F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # Stored, so that the many holders of a common shingle can be dealt to several tasks.
    hubs = stored(held.groupBy("shingle").agg(F.min(F.struct("size", "vertex")).alias("least"), F.count(F.lit(1)).alias("holders"))
                  .where("holders > 1").select("shingle", F.col("least.vertex").alias("hub")), "shingle-hubs")
    pairs = _met(held.join(hubs, "shingle"))
    ends = wanted.select("doc_id", "component")
    pairs = stored(pairs.join(ends.toDF("a", "of_a"), "a").join(ends.toDF("b", "of_b"), "b").where("of_a != of_b").select("a", "b"), "open-pairs")
    discard(sets, hubs)
    return pairs


def _plausible(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop pairs whose signatures agree over four standard deviations too rarely."""
        for batch in batches:
            size_a, size_b = batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy()
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("sig_a", "sig_b"))
            slack = 2.5 / np.sqrt(np.minimum(np.minimum(size_a, size_b), BINS))
            near = (one == two).mean(axis=1) >= percent / 100 - slack
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return keep


def confirmed_links(rows: DataFrame, vertices: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets have ``percent`` of their union in common."""
    ends = vertices.select("vertex", "n_shingles", "signature")
    pairs = (pairs.join(ends.toDF("a", "size_a", "sig_a"), "a").join(ends.toDF("b", "size_b", "sig_b"), "b")
             .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
    pairs = stored(pairs.mapInArrow(_plausible(percent), "a bigint, b bigint"), "near-candidates")

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-ids")
    sets = rows.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>")
    sets = stored(sets.dropDuplicates(["doc_id"]), "near-sets")
    # Compared row by row in the JVM: batches of pairs of long documents' sets would fill a Python worker.
    links = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
             .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
             .where(F.col("common") * 100 >= percent * (F.size("set_a") + F.size("set_b") - F.col("common"))).select("a", "b"))
    links = stored(links, "near-links")
    discard(pairs, wanted, sets)
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets have ``percent`` of their union
    in common. Words are separated by blanks and ASCII control white space, and A-Z
    count as a-z. A text of fewer than five words has its whole word sequence as
    its one shingle. Texts without words, null ones included, are linked with
    nothing. The component's smallest doc_id is kept. Rows without a doc_id stay
    alone; rows that repeat a doc_id each give a row. An empty table gives no rows.
    Texts are read whole, however long. Other columns play no part.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(rows.mapInArrow(_sketches, SKETCH_SCHEMA), "sketches")
    filled = sketches.where("set_id is not null and doc_id is not null")
    smallest = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("vertex")), "set-vertices")
    vertices = (filled.join(smallest.select("vertex"), F.col("doc_id") == F.col("vertex"))
                .select("vertex", "n_shingles", "signature", "buckets"))

    members = bucket_members(vertices)
    links = confirmed_links(rows, vertices, candidate_pairs(members), percent)
    components = connected_components(links, "a", "b").withColumnRenamed("component", "joined")
    late = confirmed_links(rows, vertices, pairs_left_open(rows, members, components), percent)
    discard(members)
    # Late links join whole components, so only these are followed again.
    joined = late.join(components.toDF("a", "of_a"), "a", "left").join(components.toDF("b", "of_b"), "b", "left")
    merged = connected_components(joined.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), "a", "b")

    found = (smallest.join(components, "vertex", "left").withColumn("joined", F.coalesce("joined", "vertex"))
             .join(merged.toDF("joined", "merged"), "joined", "left").select("set_id", F.coalesce("merged", "joined").alias("joined")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("joined", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
