"""Phrase mining against counting every phrase. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from corpus_rows import DOCUMENT_COLUMNS, documents, odd_texts, with_clashes
from staffscope.llm.phrase_mining import phrase_collocations

SIGNS = [" "] * 12 + ["  ", "\t", ".", ", ", ";", "\n", "\r\n", "! ", "\x0b"]


def expected(rows, least, most):
    """Every phrase of every length counted on its own."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        plain = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", plain):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    frequent = [p for p, a in counts.items() if a >= least and len(p) > 2]
    inner = {(p[0], *p[i:j]) for p in frequent for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and counts[p] >= counts[(p[0], *p[i:j])]}
    out = {}
    for p in set(frequent) - inner:
        a, n = counts[p], sizes[p[0]]
        score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[(p[0], *p[k:])]), k, counts[p[:k]], counts[(p[0], *p[k:])])
                                    for k in range(2, len(p)))
        out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return {(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], x[5], -x[0]) for lang, found in out.items()
            for i, x in enumerate(sorted(found)[:most])}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["of", "The", "the", "new", "York", "city", "é", "a", "b", "Éa"] + [f"w{i}" for i in range(40)]
    weights = [12, 5, 9, 8, 8, 6, 3, 5, 5, 2] + [1] * 40
    texts = ["".join(w + pick.choice(SIGNS) for w in pick.choices(words, weights, k=pick.randrange(80))) for _ in range(250)]
    texts += ["united states of america today"] * 30 + ["again and again and again and again"] * 9 + odd_texts(count=60)
    return [(t, pick.choice(["en", "en", "de", None, ""])) for t in texts]


@pytest.mark.parametrize(("least", "most", "bits"), [(8, 2000, 20), (8, 15, 3), (1, 40, 12), (300, 5, 20)])
def test_equals_counting_every_phrase(spark, rows, least, most, bits):
    docs = spark.createDataFrame([(i, t, lang, "web", 0) for i, (t, lang) in enumerate(rows)], DOCUMENT_COLUMNS).repartition(5)
    found = [tuple(r) for r in phrase_collocations(with_clashes(docs), least, most, bits).collect()]
    assert found and len(found) == len(set(found)) and set(found) == expected(rows, least, most)


def test_very_long_text_and_repeated_rows(spark):
    text = "red green blue " * 40_000
    found = phrase_collocations(documents(spark, [text, text], [1, 1]), 1000, 3).collect()
    assert {(r.lang, r.n, r.a) for r in found} <= {("en", 240_000, a) for a in range(79_990, 80_001)} and len(found) == 3


def test_no_phrases(spark):
    assert phrase_collocations(documents(spark, [])).isEmpty()
    assert phrase_collocations(documents(spark, [None, "", " ,. ", "word"]), 1).isEmpty()
