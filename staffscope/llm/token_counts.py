"""Token counts of whole documents under a byte-level BPE vocabulary.

A word's tokens are found by merging: start from its bytes, and again and again
join the adjacent pair of lowest rank. A heap yields that pair and a linked list
keeps the neighbours, so a word of n bytes takes O(n log n) steps however long it
is. The count is the number of bytes less the number of merges; no token ids are
made. Each distinct word is merged once per worker (see ``text_units``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices, tokenizer_file
from staffscope.llm.text_units import SENTENCE_MARKS, UnitTokenizer
from staffscope.llm.word_hashing import text_bytes

# The characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of the byte-level vocabulary.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class BytePairCounter:
    """Counts tokens with the merges of a tokenizers-library JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        vocab = model["vocab"]
        self.first = [vocab[c] for c in byte_characters()]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left] << 32 | vocab[right]] = (rank << 32, vocab[left + right])
        self.words = regex.compile(PATTERN)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def word_count(self, word: bytes) -> int:
        """Tokens of one word: its bytes less the merges made."""
        ids = [self.first[b] for b in word]
        count = size = len(ids)
        merges = self.merges
        heap = [found[0] | i for i in range(size - 1) if (found := merges.get(ids[i] << 32 | ids[i + 1]))]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            item = heappop(heap)
            i = item & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= size:
                continue
            found = merges.get(ids[i] << 32 | ids[j])
            if not found or found[0] != item - i:
                continue  # one of the two has been merged since
            ids[i], ids[j] = found[1], -1
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get(ids[i] << 32 | ids[k]):
                    heappush(heap, found[0] | i)
            if (h := before[i]) >= 0 and (found := merges.get(ids[h] << 32 | ids[i])):
                heappush(heap, found[0] | h)
        return count

    def text_count(self, text: str) -> int:
        """Tokens of a text; a special token's string in it is one token."""
        count, at = 0, 0
        for found in self.special.finditer(text) if self.special else ():
            count += 1 + sum(self.word_count(w.encode()) for w in self.words.findall(text, at, found.start()))
            at = found.end()
        return count + sum(self.word_count(w.encode()) for w in self.words.findall(text[at:]))

    def tokenize(self, units: list[str], begins_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts for :class:`UnitTokenizer`, which gets no ids."""
        return np.zeros(0, np.int32), np.fromiter(map(self.text_count, units), np.int64, len(units))


@lru_cache(maxsize=2)
def _counter(path: str) -> UnitTokenizer:
    return UnitTokenizer(BytePairCounter(path).tokenize, marks=SENTENCE_MARKS)


def token_counts(docs: DataFrame, limit: int = 1024, tokenizer: str = "byte_bpe_50k.json",
                 folder: str | None = None) -> DataFrame:
    """For every row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    Counts equal those of the tokenizers library for the same file without added
    special tokens. A null or empty text has 0 bytes and 0 tokens. Each row gives
    one row, also where ids are null or repeat. ``folder`` holds the file (by
    default TOKENIZER_DIR, read where the task runs).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file(tokenizer, folder))
        for batch in slices(batches):
            text = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text_bytes(text)[1])), pa.array(counter.counts(text))],
                names=["doc_id", "n_bytes", "n_tokens"])

    limit_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNT_SCHEMA)
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
