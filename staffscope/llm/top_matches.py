"""Exact top-k search by inner product with the threshold algorithm.

Vectors are packed into blocks of a few thousand. A block keeps, for every
dimension, the list of its vectors sorted by that component. A query walks all
lists from the end that its own component favours and scores each vector it meets
in full. What the lists show at the reached depth bounds the score of every vector
not met yet; once this bound falls below the k-th best score, the block is done.

Every block meets every group of queries, and the best of each block are merged.
The queries are copied to the blocks, which are far larger, so each block is moved
once and searched by itself.
The query set is a stated share of the rows, so no step pairs all rows with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.sources.scratch import stored

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SCALE = 256
BLOCK_SCHEMA = "ids binary, vectors binary, lists binary, width int"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vectors hold finite numbers only."""
    vector = F.col("embedding").cast("array<double>") if "embedding" in vectors.columns else F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(256 x); shorter vectors are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(SCALE * column.flatten().to_numpy())
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(begin, BLOCK_ROWS)
            column = pa.concat_arrays([part.column("vector")])
            width = int(np.diff(column.offsets.to_numpy()).max())
            order = np.argsort(part.column("vec_id").to_numpy(), kind="stable")
            vectors = _matrix(column, width)[order]
            lists = np.argsort(-vectors, axis=0, kind="stable").T.astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary()) for x in (part.column("vec_id").to_numpy()[order].tobytes(), vectors.tobytes(),
                                                      np.ascontiguousarray(lists).tobytes())] + [pa.array([width], pa.int32())],
                names=["ids", "vectors", "lists", "width"])


def threshold_search(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray,
                     k: int) -> list[tuple[int, int]]:
    """The k best (score, vec_id) of a block, ``own`` left out; ties go to the smaller id.

    ``vectors`` are in ascending order of ``ids``; ``lists[d]`` has their places
    by falling component d.
    """
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    met = ids == own
    best_scores, best_at = np.zeros(0), np.zeros(0, np.int64)
    depth, step, count = 0, 2 * k, len(ids)
    while depth < count:
        to = min(depth + step, count)
        seen = np.concatenate([lists[up, depth:to].ravel(), lists[down, count - to:count - depth].ravel()])
        fresh = np.zeros(count, dtype=bool)
        fresh[seen] = True
        if not len(up) and not len(down):
            fresh[:] = True
        at = np.flatnonzero(fresh & ~met)
        met[at] = True
        best_scores, best_at = np.concatenate([best_scores, vectors[at] @ query]), np.concatenate([best_at, at])
        order = np.lexsort((best_at, -best_scores))[:k]
        best_scores, best_at = best_scores[order], best_at[order]
        bound = vectors[lists[up, to - 1], up] @ query[up] + vectors[lists[down, count - to], down] @ query[down]
        if len(order) == k and bound < best_scores[-1]:
            break
        depth, step = to, 2 * step
    return [(int(s), int(ids[i])) for s, i in zip(best_scores, best_at, strict=True)]


def top_matches(vectors: DataFrame, is_query: Column | None = None, k: int = 5) -> DataFrame:
    """The k best matches of every query row: query_id, rank, vec_id, score.

    Components count as floor(256 x), scores are their integer inner product, and
    ties go to the smaller vec_id. Queries are the rows where ``is_query`` holds
    (by default a vec_id divisible by 50); candidates are all rows but those with
    the query's own id. Vectors that are null or hold null or non-finite
    components take no part, nor do rows without a vec_id; shorter vectors count
    as filled up with zeros. Scores are exact while they stay below 2^53. Rows that
    repeat a vec_id are candidates of their own, and the matches of repeated queries
    are ranked together. An empty table gives no rows; other columns play no part.
    """
    rows = whole_vectors(vectors)
    queries = rows.where(F.col("vec_id") % 50 == 0 if is_query is None else is_query)
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    queries = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group")).agg(
        F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries"))
    blocks = stored(rows.mapInArrow(_blocks, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    copies = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).join(queries, "group").drop("group")
    pairs = blocks.join(copies, "block").drop("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                value = {name: batch.column(name)[at] for name in batch.schema.names}
                width = value["width"].as_py()
                ids = np.frombuffer(value["ids"].as_buffer(), np.int64)
                block = np.frombuffer(value["vectors"].as_buffer()).reshape(len(ids), width)
                lists = np.frombuffer(value["lists"].as_buffer(), "<i4").reshape(width, len(ids))
                column = pa.concat_arrays([value["queries"].values])
                wanted = _matrix(column, max(width, int(np.diff(column.offsets.to_numpy()).max())))[:, :width]
                query_ids = value["query_ids"].values.to_numpy()
                found = [(q, i, s) for q, vector in zip(query_ids.tolist(), wanted, strict=True)
                         for s, i in threshold_search(vector, q, ids, block, lists, k)]
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)],
                                                 names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
