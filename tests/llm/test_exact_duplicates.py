import hashlib
import random

import numpy as np

from corpus_rows import ODD_TEXTS, documents, prose, with_clashes
from staffscope.llm.exact_duplicates import LEAST_CHUNK, chunk_ends, cut_points, exact_duplicates, text_chunks, with_recipes


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    found = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        found.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(found, key=repr)


def result(docs):
    return sorted(map(tuple, exact_duplicates(docs).collect()), key=repr)


def test_equals_grouping_by_whole_text(spark):
    long = [" ".join(prose(i, 3_000)) for i in range(4)]
    texts = ODD_TEXTS * 2 + long * 3 + [long[0] + " ", long[0][:-1], " " + long[0], long[0].upper()] + ["same text"] * 500
    ids = random.Random(1).sample(range(10_000), len(texts))
    assert result(with_clashes(documents(spark, texts, ids))) == expected(list(zip(ids, texts, strict=True)))


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (3, "a"), (None, "alone"), (5, "b"), (5, "b"), (7, None), (8, "")]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    assert result(docs) == expected(rows)


def test_no_rows(spark):
    assert result(documents(spark, [])) == []


def test_chunks_follow_the_content():
    text = np.frombuffer(" ".join(prose(9, 20_000)).encode(), np.uint8)
    moved = np.concatenate([np.frombuffer(b"something before ", np.uint8), text])
    chunks = []
    for data in (text, moved):
        ends = chunk_ends(cut_points(data), 0, len(data))
        assert ends[-1] == len(data) and min(np.diff([0, *ends])[:-1]) >= LEAST_CHUNK
        chunks.append({data[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2


def test_shared_identifiers_are_told_apart(spark):
    texts = [f"text {i % 400}" for i in range(1_000)] + [" ".join(prose(i % 3, 3_000)) for i in range(6)]
    chunks = text_chunks(documents(spark, texts)).cache()
    assert chunks.selectExpr("explode(chunks) c").distinct().count() > 256
    for size in (1, 8):
        recipes = with_recipes(chunks, identifier_bytes=size).collect()
        by_recipe, by_text = {}, {}
        for row in recipes:
            by_recipe.setdefault(tuple(map(bytes, row.recipe)), set()).add(row.doc_id)
            by_text.setdefault(texts[row.doc_id], set()).add(row.doc_id)
        assert sorted(map(sorted, by_recipe.values())) == sorted(map(sorted, by_text.values()))
        assert any(len(r.recipe[0]) == 32 for r in recipes) == (size == 1)
