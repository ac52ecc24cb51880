import numpy as np
import pytest
from pyspark.sql import functions as F

from staffscope.llm.top_matches import threshold_search, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, queries, k):
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for q in queries:
        if q in good:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "other") for i, v in rows], SCHEMA).repartition(4)


def test_equals_scoring_all_vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(0, 0.2, 16).tolist()) for i in range(3_000)]
    rows += [(i, rows[50][1]) for i in range(3_000, 3_300)]  # many ties
    rows += [(3_300, [0.0] * 16), (3_350, None), (3_400, [None] + [0.1] * 15), (3_450, [float("nan")] * 16), (3_500, [float("inf")] * 16), (None, [1.0] * 16)]
    got = sorted(map(tuple, top_matches(table(spark, rows)).collect()))
    assert got == expected(rows, range(0, 3_600, 50), 5)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [0.5, -0.5]), (1, [0.25, 0.0]), (2, [-1.0, 1.0])]
    assert sorted(map(tuple, top_matches(table(spark, rows)).collect())) == expected(rows, [0], 5)
    assert top_matches(table(spark, [(0, [0.5])])).collect() == []
    assert top_matches(table(spark, [])).collect() == []


@pytest.mark.parametrize("k", [1, 7])
def test_own_query_set_and_k(spark, k):
    random = np.random.default_rng(k)
    rows = [(i, random.normal(0, 1, 4).round(1).tolist()) for i in range(500)]
    got = sorted(map(tuple, top_matches(table(spark, rows), F.col("vec_id") < 9, k).collect()))
    assert got == expected(rows, range(9), k)


def test_search_stops_before_the_end_of_the_lists():
    random = np.random.default_rng(8)
    vectors = np.floor(random.normal(0, 3, (4_000, 4)))
    vectors[:20] += 400

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, key):
            out = super().__getitem__(key)
            if out.ndim == 2 and isinstance(key, np.ndarray):
                Counting.read += len(out)
            return out

    lists = np.argsort(-vectors, axis=0, kind="stable").T
    found = threshold_search(np.ones(4), -1, np.arange(4_000), vectors.view(Counting), lists, 5)
    order = np.lexsort((np.arange(4_000), -vectors.sum(axis=1)))[:5]
    assert found == [(int(vectors[i].sum()), int(i)) for i in order]
    assert 0 < Counting.read < 1_000


def test_rows_that_repeat_an_id(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [3.0]), (2, [2.0]), (2, [1.0])]
    got = [tuple(r)[1:] for r in top_matches(table(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, 1, 3 << 16), (2, 1, 3 << 16), (3, 2, 2 << 16)]
