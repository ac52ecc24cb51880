import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_rows import documents, prose, with_clashes
from staffscope.llm.source_mixing import mix_sources, repetition_rates


def corpus(spark):
    sizes = {"large": 6_000, "middle": 600, "small": 60, None: 40}
    parts = [documents(spark, [" ".join(prose(i, 8)) for i in range(n)], range(10_000 * k, 10_000 * k + n), source)
             for k, (source, n) in enumerate(sizes.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def poisson(rate, point):
    """The smallest count whose distribution function exceeds ``point``."""
    count, term = 0, math.exp(-rate)
    below = term
    while below <= point:
        count += 1
        term *= rate / count
        below += term
    return count


def test_copies_follow_the_inverted_distribution(spark):
    docs = corpus(spark)
    rates = {r.source: r.rate for r in repetition_rates(docs).collect()}
    draws = docs.select("doc_id", "source", F.xxhash64(F.lit(1), "doc_id", "text").alias("draw")).collect()
    expected = Counter({r.doc_id: n for r in draws if (n := poisson(rates[r.source], ((r.draw % 2**64) >> 11) / 2**53))})
    mixed = mix_sources(with_clashes(docs))
    assert mixed.columns == with_clashes(docs).columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == expected


def test_sources_reach_their_weights(spark):
    docs = corpus(spark)
    weights = {"large": 0.5, "middle": 0.5}
    sizes = {r.source: r.size for r in mix_sources(docs, weights).groupBy("source").agg(F.sum(F.length("text") + 1).alias("size")).collect()}
    assert set(sizes) == {"large", "middle"}
    assert sizes["middle"] / sum(sizes.values()) == pytest.approx(0.5, abs=0.03)
    whole = docs.agg(F.sum(F.length("text") + 1)).first()[0]
    assert sum(sizes.values()) == pytest.approx(whole, rel=0.05)


def test_same_seed_same_rows_in_mixed_order(spark):
    docs = corpus(spark)
    one, two, other = (mix_sources(docs, seed=s).select("doc_id", "source").collect() for s in (1, 1, 2))
    assert Counter(one) == Counter(two) != Counter(other)
    ids = [r.doc_id for r in one]
    assert sum(a < b for a, b in zip(ids, ids[1:], strict=False)) == pytest.approx(len(ids) / 2, rel=0.1)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a", "a"], [1, None, 2, 2], None)
    assert set(mix_sources(docs, flatten=1, seed=4).select("doc_id").distinct().toPandas()["doc_id"].dropna()) <= {1, 2}
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive weight"):
        mix_sources(docs, {"web": 1.0})


def test_no_python_in_the_plan(spark):
    plan = mix_sources(corpus(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
