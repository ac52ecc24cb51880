"""The secret scan. All credentials, digests and ids are made up for the test."""

import random
import re
import string

from corpus_rows import documents, odd_texts, prose, with_clashes
from staffscope.llm.secret_scan import KNOWN_KINDS, find_secrets, without_secrets


def random_text(signs, length, seed):
    return "".join(random.Random(seed).choices(signs, k=length))


def plain_matches(text):
    """Known forms by their patterns, each match tested after it was found."""
    kinds = [("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def spans(spark, texts, **options):
    rows = find_secrets(documents(spark, texts), **options).collect()
    return [[(s.kind, s.start, s.end, s.found) for s in r.spans] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_known_forms_equal_their_patterns(spark):
    pick = random.Random(8)
    parts = ["password", "TOKEN", "Secret", "api_key", "apikey", "ſecret", "toKen", "passwd", ":", "=", " ", "  ", '"', "'", "AKIA", "AKIAAKIA",
             "0123456789ABCDEF", "abcdef0123", "deadbeef", "é", "🙂", "-", "short", "longer_value", "\n", "."]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(1500)] + odd_texts(count=50)
    found = [[s[:3] for s in row if s[0] in KNOWN_KINDS] for row in spans(spark, texts)]
    assert found == [plain_matches(t) for t in texts] and sum(map(len, found)) > 500


def test_random_strings_are_found_in_prose(spark):
    keys = [random_text(string.ascii_letters + string.digits, length, n) for n, length in enumerate([24, 32, 40, 64] * 25)]
    texts = [f"{' '.join(prose(n, 30))} {key} {' '.join(prose(n + 1, 30))}" for n, key in enumerate(keys)]
    found = [[s[3] for s in row if s[0] == "random"] for row in spans(spark, texts)]
    assert sum(row == [key] for row, key in zip(found, keys, strict=True)) >= 99


def test_digests_identifiers_and_words_are_not_random(spark):
    digits = "0123456789abcdef"
    harmless = [random_text(digits, n, n).upper() for n in (32, 40, 56, 64, 96, 128)]
    harmless += ["123E4567-e89b-12d3-a456-426614174000", "4111-1111-1111-1111-1111", "sha256-" + random_text(string.ascii_letters, 43, 1) + "=",
                 "documentation/installation/requirements", "internationalisation", "get_current_assignment_history", "=" * 80, "-" * 200]
    assert [s for row in spans(spark, harmless) for s in row if s[0] == "random"] == []


def test_odd_rows(spark):
    long = "word " * 200_000 + "token=abcdefghijkl"
    docs = documents(spark, [None, "", "x" * 300_000, long, long], [1, 1, None, 2, 2])
    rows = find_secrets(with_clashes(docs)).collect()
    assert sorted((r.doc_id or 0, [s.start for s in r.spans if s.kind == "assign"]) for r in rows) == [(0, []), (1, []), (1, []), (2, [1_000_000]), (2, [1_000_000])]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_masking(spark):
    key = random_text(string.ascii_letters + string.digits, 32, 5)
    docs = documents(spark, [f'é token = "{key}" and {key}, end', "nothing here", None])
    masked = {r.doc_id: r.text for r in without_secrets(docs, find_secrets(docs)).collect()}
    assert masked == {0: 'é [secret]" and [secret], end', 1: "nothing here", 2: None}
