"""Secrets in texts: known forms, and random strings that a vocabulary hardly shortens.

A byte-pair vocabulary learns the sequences that people write, so words, names and
paths take few tokens for their length. Keys and passwords are drawn at random and fall
apart into tokens of one or two characters. A string of ``LEAST_RANDOM`` characters or
more with fewer than ``characters_per_token`` is therefore reported, unless it is random
by nature and harmless: a digest, a UUID or a plain number.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices, tokenizer_file
from staffscope.llm.token_counts import PATTERN

# The kinds of findings; of those that begin at one place, this is their order.
KNOWN_KINDS = ["assign", "access", "hex"]
KINDS = [*KNOWN_KINDS, "random"]
_NAMES = ("passw", "secret", "token", "api")
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_LEAST_ASSIGNED = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

LEAST_RANDOM = 20
_DENSE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")
# Hexadecimal digests of the usual lengths (MD5, SHA-1, SHA-2), digests in base 64 behind their
# algorithm's name, UUIDs, and numbers with or without dashes.
_HARMLESS = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                       r"|sha(?:1|256|384|512)[-=][a-z0-9+/]+=*|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_-]+")
SPANS = "array<struct<kind: string, start: int, end: int, found: string>>"


@lru_cache(maxsize=2)
def _token_count(path: str) -> Callable[[str], int]:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned secrets, access keys and long hexadecimal strings."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= _LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def random_strings(text: str, token_count: Callable[[str], int], characters_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings that take a token for every few characters."""
    return [(m.start(), 3, m.end()) for m in _DENSE.finditer(text)
            if not _HARMLESS.fullmatch(m[0]) and len(m[0]) < characters_per_token * token_count(m[0])]


def find_secrets(docs: DataFrame, characters_per_token: float = 1.8, vocabulary: str = "byte_bpe_50k.tiktoken",
                 folder: str | None = None) -> DataFrame:
    """For every row of ``docs``: doc_id and its ``spans`` in order of start and kind.

    A span has its kind, start and end in characters (end exclusive) and the string
    found. Spans of one kind never overlap; those of different kinds may, as in an
    assignment of a random value. ``vocabulary`` is a tiktoken rank file in ``folder``
    (by default TOKENIZER_DIR, read where the task runs).

    Null and empty texts have no spans, and an empty table gives no rows. Each row gives
    one row, also where ids are null or repeat. Texts are read whole, however long.
    Further columns play no part.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = _token_count(tokenizer_file(vocabulary, folder))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("found", pa.string())]))
        for batch in slices(batches):
            spans = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = sorted(known_secrets(text) + random_strings(text, token_count, characters_per_token))
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "found": text[a:b]} for a, k, b in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id bigint, spans {SPANS}")


def without_secrets(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each string that :func:`find_secrets` found replaced by ``mark``.

    Overlapping spans are replaced once, as a whole. Rows are matched by doc_id, so the
    ids of ``docs`` must be unique; rows without one keep their text.
    """
    marks = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("of"), "spans")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(marks, F.col("row.doc_id") == F.col("of"), "left")
    masked = F.expr(f"""
        aggregate(spans, named_struct('text', '', 'at', 0),
          (done, s) -> if(s.end <= done.at, done, named_struct(
            'text', concat(done.text, substring(row.text, done.at + 1, greatest(s.start - done.at, 0)), if(s.start < done.at, '', '{mark}')),
            'at', s.end)),
          done -> concat(done.text, substring(row.text, done.at + 1)))""")
    return rows.select(F.col("row").withField("text", F.coalesce(masked, "row.text")).alias("row")).select("row.*")
