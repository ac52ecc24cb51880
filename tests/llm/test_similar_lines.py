import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_rows import ODD_TEXTS, components, documents, prose, with_clashes
from staffscope.llm import similar_lines as module
from staffscope.llm.similar_lines import similar_lines, within_edits, without_repeated_lines


def distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def lines_of(text):
    lines = (text or "").encode().split(b"\n")
    return lines[:-1] if lines[-1] == b"" else lines


def expected(texts, edits, least):
    places = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate(lines_of(text))]
    lines = sorted({line for *_, line in places})
    long = [line for line in lines if len(line) >= least]
    links = [(a, b) for n, a in enumerate(long) for b in long[:n] if abs(len(a) - len(b)) <= edits and distance(a, b) <= edits]
    of, seen = components(lines, links), set()
    found = {i: (len(lines_of(text)) or None, []) for i, text in enumerate(texts)}
    for i, n, line in places:
        if of[line] in seen:
            found[i][1].append(n)
        seen.add(of[line])
    return {i: (count or 0, numbers) for i, (count, numbers) in found.items()}


def edited(line, pick):
    signs = list(line)
    for _ in range(pick.randint(0, 3)):
        at = pick.randrange(len(signs))
        signs[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "é"])
    return "".join(signs) or "-"


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_equals_comparing_all_lines(spark, edits):
    pick = random.Random(edits)
    common = [" ".join(prose(i, pick.choice([1, 4, 6, 9]))) for i in range(25)]
    texts = ["\n".join(edited(pick.choice(common), pick) if pick.random() < 0.6 else " ".join(prose(pick.random(), 6))
                       for _ in range(pick.randint(1, 6))) for _ in range(60)]
    texts += [t for t in ODD_TEXTS if t is None or len(t) < 200] + ["\n", "a\n\na\n"]
    got = similar_lines(with_clashes(documents(spark, texts)), edits, 24).collect()
    assert {r.doc_id: (r.n_lines, r.repeated_lines) for r in got} == expected(texts, edits, 24)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_with_a_common_beginning_equal_comparing_all(spark, monkeypatch, edits):
    """With every shared segment treated as crowded, no near line is lost; rules of few different bytes included."""
    monkeypatch.setattr(module, "CROWDED_PAIRS", 0)
    pick = random.Random(edits)
    tails = [" ".join(prose(i, 2)) for i in range(30)]
    lines = ["All rights to this text belong to " + edited(pick.choice(tails), pick) for _ in range(150)]
    lines += [edited(sign * pick.randint(24, 30), pick) for sign in "-=" for _ in range(12)]
    lines += [edited("ab" * 13, pick) for _ in range(10)]
    pick.shuffle(lines)
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)]
    got = similar_lines(documents(spark, texts), edits, 24).collect()
    assert {r.doc_id: (r.n_lines, r.repeated_lines) for r in got} == expected(texts, edits, 24)


def test_very_long_lines_and_repeated_ids(spark):
    """Rows that repeat a doc_id are one document, and a line of 200,000 bytes is compared whole."""
    long = "".join(prose(1, 60_000))[:200_000]
    texts = [long, "x" + long[:-1], long[:100_000] + "-----" + long[100_000:], "this line stands here twice"]
    got = similar_lines(documents(spark, texts + texts[3:], [0, 1, 2, 3, 3])).collect()
    assert {r.doc_id: r.repeated_lines for r in got} == {0: [], 1: [0], 2: [], 3: []}


@settings(max_examples=400, deadline=None)
@given(st.binary(max_size=12), st.binary(max_size=12), st.integers(0, 5))
def test_banded_distance_is_exact(one, two, edits):
    one, two = bytes(b % 3 for b in one), bytes(b % 3 for b in two)
    assert within_edits(one, two, edits) == (distance(one, two) <= edits)


def test_repeated_lines_can_be_taken_out(spark):
    docs = documents(spark, ["this line is a common footer\nfirst", "second\nthis line is a common Footer\nthird", None])
    kept = without_repeated_lines(docs, similar_lines(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "this line is a common footer\nfirst", 1: "second\nthird", 2: None}


def test_missing_ids_and_no_rows(spark):
    assert similar_lines(documents(spark, ["a", "a"], [None, None])).collect() == []
    assert similar_lines(documents(spark, [])).collect() == []
