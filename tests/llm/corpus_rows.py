"""Small corpora for the tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti", "vo") for c in ("n", "s", "l", "", "m")]

ODD_TEXTS = [
    None, "", " ", "\n\n", "\t", "a", "two words", "  double  blanks  between  and around  ", "it's what we'll say, don't you think?",
    "x" * 20_000, "long " * 5_000, "ünïcödé straße naïve ΑΒΓ кириллица 漢字かな", "emoji 🙂🙂 and flags 🇫🇷", "<|endoftext|> inside <|endoftext|>",
    "marker ▁ inside", "no-break blank and wide　blank and separator", "next\x85line and \x1c control \x1f signs", "zero​width",
    "line one\r\nline two\r\n", "12345 67.89 1,000,000", "....,,,,;;;;!!!!", "MiXeD CaSe TeXt", "trailing newline\n", "́combining first",
]

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Further columns whose names the operators use for their own intermediate columns.
CLASHING = ["row", "kept", "rate", "below", "draw", "copies", "place", "component", "group", "line", "first", "recipe", "vertex"]


def prose(seed: int, count: int) -> list[str]:
    """``count`` random words."""
    return random.Random(seed).choices(WORDS, k=count)


def documents(spark, texts, ids=None, source="web"):
    """A documents table with one row for each text."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(3)


def with_clashes(docs):
    """``docs`` with a further column under each clashing name."""
    for name in CLASHING:
        docs = docs.selectExpr("*", f"'{name}' as `{name}`")
    return docs


def odd_texts(seed: int = 5, count: int = 400) -> list[str | None]:
    """The odd texts and random strings of characters on which tokenizers differ."""
    pick = random.Random(seed)
    signs = list("aAbz09 .,;'!?-_\n\t\r") + ["  ", "é", "ß", " ", "　", " ", "\x85", "\x1c", "漢", "🙂", "'s", "'ll", "the", " of", "́", "½", "²"]
    return ODD_TEXTS + ["".join(pick.choices(signs, k=pick.randint(1, 60))) for _ in range(count)]


def components(vertices, links) -> dict:
    """Smallest connected vertex of each vertex, by plain search."""
    near = {v: set() for v in vertices}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(vertices):
        todo = [start]
        while todo:
            if (v := todo.pop()) not in found:
                found[v] = start
                todo += near[v]
    return found
