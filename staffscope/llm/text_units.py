"""Tokenize a text column by its repeated units.

Most tokenizers never form a token across the point where white space begins
after a word. A text cut at these points into units ("white space and the word
after it") therefore has the tokens of its units, in order. Byte-level vocabularies
also never join a letter and the full stop or comma behind it. Natural text repeats
its units, so each distinct unit is tokenized once per worker and whole columns
are put together from those results with numpy.

A cut is left out where it might be wrong: behind a character that could itself
be white space beyond ASCII, or the marker U+2581. The unit is then longer, and
its tokens are right all the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from staffscope.llm.word_hashing import EXACT_BYTES, IS_SPACE, hash_segments, text_bytes

ONLY_BLANK = np.zeros(256, dtype=bool)
ONLY_BLANK[32] = True
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
SENTENCE_MARKS = np.zeros(256, dtype=bool)
SENTENCE_MARKS[list(b".,;:!?")] = True
_ROW_START = np.uint64(0x9E3779B97F4A7C15)


def unit_starts(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = IS_SPACE,
                marks: np.ndarray | None = None) -> np.ndarray:
    """Positions at which the units of all rows begin; ``marks`` begin one too, behind a letter A to Z."""
    blank = space[data]
    fresh = blank.copy()
    fresh[1:] &= ~blank[:-1]
    fresh[2:] &= data[:-2] != 0xC2
    fresh[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    if marks is not None:
        fresh[1:] |= marks[data[1:]] & IS_LETTER[data[:-1]]
    fresh[offsets[offsets < len(data)]] = True
    return np.flatnonzero(fresh)


class UnitTokenizer:
    """Token ids of text columns, each distinct unit tokenized once.

    ``tokenize(units, begins_row)`` gets a list of unit texts and whether they
    begin a row, and returns (all their token ids in a row, tokens per unit).
    At most ``capacity`` units are remembered; beyond that the memory restarts
    from the current batch, which costs time but changes no result.
    """

    def __init__(self, tokenize: Callable, space: np.ndarray = IS_SPACE, marks: np.ndarray | None = None,
                 capacity: int = 400_000):
        self.tokenize, self.space, self.marks, self.capacity = tokenize, space, marks, capacity
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, data, starts, keys, first_at) -> None:
        """Tokenize the units in ``keys`` (sorted) that are not known yet."""
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        if len(self.keys) + (~known).sum() > self.capacity and len(self.keys):
            self._forget()
            known[:] = False
        fresh = np.flatnonzero(~known)
        if not len(fresh):
            return
        ends = np.append(starts[1:], len(data))
        buffer = data.tobytes()
        at = first_at[fresh]
        texts = [buffer[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        ids, sizes = self.tokenize(texts, self._row_start[at])
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(merged := np.concatenate([self.keys, keys[fresh]]), kind="stable")
        self.keys = merged[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of each unit in the memory, offsets of each row's units)."""
        data, offsets = text_bytes(column)
        starts = unit_starts(data, offsets, self.space, self.marks)
        rows = np.searchsorted(starts, offsets)
        hashes = hash_segments(data, starts, EXACT_BYTES)[0]
        self._row_start = np.zeros(len(starts), dtype=bool)
        self._row_start[rows[:-1][rows[:-1] < rows[1:]]] = True
        hashes[self._row_start] ^= _ROW_START
        keys, first_at, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, starts, keys, first_at)
        return np.searchsorted(self.keys, keys)[which], rows

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each row."""
        unit, rows = self._units(column)
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[unit])])[rows])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all rows, offsets of each row's tokens)."""
        unit, rows = self._units(column)
        sizes = self.sizes[unit]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.begins[unit] - ends[:-1], sizes) + np.arange(ends[-1])], ends[rows]


def library_tokenize(tokenizer, token_bytes: np.ndarray, row_tokenizer=None) -> Callable:
    """``tokenize`` for :class:`UnitTokenizer` by a tokenizer of the tokenizers library.

    ``token_bytes`` has the length in bytes of each token. Units that begin
    with a blank and end with a letter, digit or sign of ASCII are joined into
    long texts, which the library handles far faster than as many short ones;
    the lengths of the tokens tell where each unit ends. Units that begin a row
    go to ``row_tokenizer`` if there is one.
    """
    def tokenize(units, begins_row):
        joined = [i for i, u in enumerate(units) if u[0] == " " and not begins_row[i] and u[-1].isascii() and u[-1].isprintable() and u[-1] != " "]
        alone = sorted(set(range(len(units))).difference(joined), key=lambda i: bool(begins_row[i]))
        others = len(alone) - int(np.sum(begins_row))
        blocks = [joined[i:i + 2000] for i in range(0, len(joined), 2000)]
        encoded = tokenizer.encode_batch_fast(["".join(units[i] for i in b) for b in blocks]
                                              + [units[i] for i in alone[:others]], add_special_tokens=False)
        encoded += (row_tokenizer or tokenizer).encode_batch_fast([units[i] for i in alone[others:]], add_special_tokens=False)
        found = [np.asarray(e.ids, np.int32) for e in encoded]
        sizes = np.empty(len(units), np.int64)
        for block, ids in zip(blocks, found, strict=False):
            ends = np.cumsum([len(units[i].encode()) for i in block])
            sizes[block] = np.diff(np.searchsorted(np.cumsum(token_bytes[ids]), ends, side="right"), prepend=0)
        sizes[alone] = [len(ids) for ids in found[len(blocks):]]
        order = np.array([*joined, *alone], np.int64)
        begins = np.empty(len(units), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        ids = np.concatenate([*found, np.zeros(0, np.int32)])
        return ids[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))], sizes
    return tokenize


def byte_level_lengths(tokenizer) -> np.ndarray:
    """Length in bytes of each token of a byte-level vocabulary, where one character stands for one byte."""
    lengths = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        lengths[i] = len(token)
    for i, added in tokenizer.get_added_tokens_decoder().items():
        lengths[i] = len(added.content.encode())
    return lengths
