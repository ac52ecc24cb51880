import random

import corpus_pipeline
from corpus_rows import ODD_TEXTS, documents, prose
from staffscope.llm.tasks import without_dropped


def write(spark, folder, rows, toxic):
    documents(spark, [t for _, t in rows], [i for i, _ in rows]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_apply_their_decisions(spark, tmp_path):
    pick = random.Random(2)
    texts, toxic = [], []
    for i in range(900):
        # The insult is made up for the test.
        toxic.append((i, 1, int(pick.random() < 0.3)))
        texts.append(" ".join([*prose(i, 60), *["grobnak"] * toxic[-1][2]]))
    clean = [i for i, _, bad in toxic if not bad]
    copies = {900 + n: texts[i] for n, i in enumerate(clean[:50])}
    near = {950 + n: texts[i] + " more" for n, i in enumerate(clean[50:100])}
    docs = write(spark, tmp_path, [*enumerate(texts), *copies.items(), *near.items()], toxic)
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}

    kept = stages["toxicity"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert len(ids(kept) & set(clean)) > 0.95 * len(clean) and len(ids(kept) - set(clean) - set(copies) - set(near)) < 10

    once = stages["exact duplicates"](spark, docs, str(tmp_path))
    assert once.columns == docs.columns and once.count() == 950
    assert set(copies) <= ids(once) and not ids(once) & set(clean[:50])

    apart = stages["near duplicates"](spark, once, str(tmp_path))
    assert apart.columns == docs.columns
    assert ids(once) - ids(apart) == set(near)

    mixed = stages["source mixing"](spark, apart, str(tmp_path))
    assert mixed.columns == docs.columns and ids(mixed) <= ids(apart)
    coded = stages["encoding"](spark, mixed, str(tmp_path))
    assert coded.count() == mixed.count() and coded.where("not round_trip").count() == 0


def test_whole_run_over_odd_rows(spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS), *enumerate(ODD_TEXTS), (None, "no id"), (None, None)]
    write(spark, tmp_path, rows, [])
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert out.where("not round_trip").select("doc_id").distinct().count() <= 1


def test_one_row_of_each_kept_id_stays(spark):
    docs = documents(spark, ["a", "b", "b", "c", "d"], [1, 2, 2, 3, None])
    decisions = spark.createDataFrame([(1, False), (2, True), (2, True), (3, True), (None, True)], "doc_id long, kept boolean")
    rows = without_dropped(docs, decisions).select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "d"), (2, "b"), (3, "c")]
