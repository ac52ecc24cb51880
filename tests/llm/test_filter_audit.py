"""The filter audit against applying every order to every document. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from corpus_rows import DOCUMENT_COLUMNS, documents, odd_texts, prose, with_clashes
from staffscope.llm.filter_audit import lehmer_rank, quality_filter_audit


def failures(rows):
    """The letters that each row fails, one document after the other."""
    out = []
    for doc_id, text, _ in rows:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        found = "A" if len(words) < 200 else ""
        found += "B" if 100 * len(set(words)) < 50 * len(words) else ""
        found += "C" if 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or "") else ""
        found += "D" if re.search("[#$%&*|]", text or "") else ""
        same = any(i is not None and doc_id is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in rows)
        out.append(found + ("E" if same else ""))
    return out


def expected(rows, good, toxic):
    failed, out, shapley = failures(rows), {}, Counter()
    parts = defaultdict(list)
    for (doc_id, _, source), letters in zip(rows, failed, strict=True):
        parts[source or ""].append((doc_id, letters))
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                redundant = sum(letter in m[1] for m in members) - len(gone)
                left = [m for m in left if letter not in m[1]]
                shapley[part, letter] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(m[1] == letter for m in members),
                                                   sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone)]
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    texts = [" ".join(prose(i, pick.choice([150, 199, 200, 260]))) for i in range(12)]
    texts += [" ".join(f"{pick.choice(['w', 'W', 'Wort'])}{n}" for n in range(pick.choice([190, 230, 260]))) + pick.choice(["", "", " #", "|"]) for _ in range(20)]
    texts += odd_texts(count=20)
    picked = pick.choices(texts, k=150)
    return [(pick.choice([i, i, i, i, 7, None]), t, pick.choice(["web", "web", "books", None, ""])) for i, t in enumerate(picked)]


def test_equals_applying_every_order(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], DOCUMENT_COLUMNS).repartition(4)
    marks = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (6, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in quality_filter_audit(with_clashes(docs), labels).collect()]
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    want = expected(rows, good, toxic)
    assert len(found) == len(want) == 120 * 5 * 3 and set(found) == want


def test_ranks_follow_the_dictionary():
    assert [lehmer_rank(order, 5) for order in permutations(range(5))] == list(range(120))
    assert lehmer_rank((3,), 5) == 72 and lehmer_rank((3, 4), 5) == 90


def test_empty_table_and_very_long_text(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_filter_audit(documents(spark, []), labels).isEmpty()
    found = quality_filter_audit(documents(spark, ["much the same " * 100_000, "x" * 1_000_000]), labels).where("filter_order = 'BADCE'").orderBy("step")
    assert [(r.kept, r.removed) for r in found.collect()] == [(1, 1), (0, 1), (0, 0), (0, 0), (0, 0)]
