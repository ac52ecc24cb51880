import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_rows import ODD_TEXTS, documents, prose, with_clashes
from staffscope.llm.toxicity import THRESHOLD, fit, toxicity, train, without_toxic

# Stand-ins for insults, made up for the test.
BAD = ["grobnak", "snarvik", "plotzer"]


def labelled_corpus(count=2_000):
    pick = random.Random(6)
    texts, toxic = [], []
    for i in range(count):
        words = prose(i, pick.randint(5, 80))
        toxic.append(int(pick.random() < 0.3))
        for _ in range(toxic[-1]):
            words.insert(pick.randrange(len(words)), pick.choice(BAD))
        texts.append(" ".join(words))
    return texts, toxic


def labels_of(spark, toxic):
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int")


def test_held_out_rows_are_told_apart(spark):
    texts, toxic = labelled_corpus()
    rows = toxicity(with_clashes(documents(spark, texts)), labels_of(spark, toxic)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= THRESHOLD)
    held_out = [r.predicted == toxic[r.doc_id] for r in rows if r.held_out]
    assert np.mean(held_out) > 0.97


def test_given_labels_are_learnt(spark):
    """About a tenth of the texts labelled toxic hold nothing toxic, so no score can reach them."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85
    assert hits / sum(r.predicted for r in rows) > 0.9


def test_labels_of_held_out_rows_change_nothing(spark):
    texts, toxic = labelled_corpus(400)
    docs, labels = documents(spark, texts), labels_of(spark, toxic)
    changed = labels.withColumn("toxic", F.expr("if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - toxic, toxic)"))
    one, two = fit(docs, labels), fit(docs, changed)
    column = pa.array(texts)
    assert np.array_equal(one.scores(column), two.scores(column))


def test_odd_rows_get_a_score(spark):
    texts, toxic = labelled_corpus(300)
    docs = documents(spark, [*texts, *ODD_TEXTS, *ODD_TEXTS], [*range(len(texts)), *[None] * len(ODD_TEXTS) * 2])
    rows = toxicity(docs, labels_of(spark, toxic)).where("doc_id is null").collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 and r.held_out is False for r in rows)


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len({r.score for r in toxicity(documents(spark, ["a b", "c", None]), none).collect()}) == 1
    assert toxicity(documents(spark, []), none).collect() == []


def test_filter_keeps_columns_and_clean_rows(spark):
    texts, toxic = labelled_corpus(1_200)
    docs = with_clashes(documents(spark, texts))
    kept = without_toxic(docs, labels_of(spark, toxic))
    assert kept.columns == docs.columns
    kept = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = {i for i, t in enumerate(toxic) if not t}
    assert len(kept & clean) > 0.97 * len(clean) and len(kept - clean) < 0.05 * sum(toxic)


@pytest.mark.parametrize("toxic", [0.0, 1.0])
def test_one_class_alone(toxic):
    scores = train(pa.array(["a b c", "d e f"] * 20), np.full(40, toxic, np.float32)).scores(pa.array(["a b c", ""]))
    assert np.isfinite(scores).all()
