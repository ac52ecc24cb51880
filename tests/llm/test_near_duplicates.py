import random
import re

import pytest

from corpus_rows import ODD_TEXTS, components, documents, prose, with_clashes
from staffscope.llm.near_duplicates import near_duplicates

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for n, a in enumerate(ids) for b in ids[:n]
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = components(sets, links)
    return sorted((i, len(sets[i]), found[i], found[i] == i) for i in sets)


def edited(words, pick, changes):
    words = list(words)
    for _ in range(changes):
        at = pick.randrange(len(words))
        words[at:at + pick.randint(0, 1)] = [pick.choice(["new", "other", "word"])]
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_comparing_all_pairs(spark, percent):
    pick = random.Random(percent)
    texts = list(ODD_TEXTS) * 2
    for group in range(40):
        words = prose(group, pick.choice([6, 20, 80, 300, 1_000]))
        texts += [edited(words, pick, pick.randint(0, 1 + len(words) // 40)) for _ in range(pick.choice([1, 2, 3, 12]))]
    ids = pick.sample(range(100_000), len(texts))
    got = sorted(map(tuple, near_duplicates(with_clashes(documents(spark, texts, ids)), percent).collect()))
    assert got == expected(list(zip(ids, texts, strict=True)), percent)


def test_short_texts_match_as_whole_sequences(spark):
    texts = ["one two three", "ONE  two\tthree", "one two", "one two three four", None, ""]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 3), 4: (0, 4), 5: (0, 5)}


def test_missing_and_repeated_ids(spark):
    text = " ".join(prose(1, 50))
    got = near_duplicates(documents(spark, [text, text, text, "other"], [4, 4, None, None])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (False, 4, 4, True), (False, 4, 4, True), (True, 0, 0, True), (True, 0, 0, True)]


def test_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_links_inside_a_large_group_that_is_not_linked(spark):
    """Texts around one notice: similar, but under the limit, apart from planted pairs that share more."""
    notice = prose(1, 600)
    texts, pairs = [], set()
    for number in range(1_200):
        texts.append([*notice, *(f"own{number}x{i}" for i in range(62))])
    for number in range(100):
        extra = [f"both{number}x{i}" for i in range(18 + number % 5)]
        for text in texts[2 * number:2 * number + 2]:
            text[600:600 + len(extra)] = extra
        pairs.add((2 * number, 2 * number + 1))
    found = near_duplicates(documents(spark, [" ".join(t) for t in texts])).collect()
    shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    assert all(100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]) for a, b in pairs)
    assert 100 * len(shingles[0] & shingles[2]) < 85 * len(shingles[0] | shingles[2])
    assert {(r.component_id, r.doc_id) for r in found if not r.kept} == pairs
