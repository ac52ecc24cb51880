"""64-bit hashes of words and word shingles, computed on whole Arrow text columns.

A text column arrives in a Python task as one buffer of UTF-8 bytes and one of
row offsets. The functions here hash every word of every row with a handful of
numpy passes over that buffer, so no Python string is made for any word. The
buffer is taken in pieces of about one megabyte, which keeps the temporary
arrays small however long a single text is.

Words are maximal runs of bytes other than space and the controls 9 to 13.
These bytes never occur inside a multi-byte UTF-8 character, so splitting bytes
and splitting characters give the same words. Letters A to Z count as a to z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_POWER_BITS = 12
_random = np.random.default_rng(20240607)


def _random_odd(size: int) -> np.ndarray:
    return _random.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
EXACT_BYTES = _random_odd(256)
WORD_BYTES = EXACT_BYTES.copy()
WORD_BYTES[65:91] = WORD_BYTES[97:123]
WORD_BYTES[IS_SPACE] = 0
_BASE = _random_odd(1)[0]
_LOW_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full((1 << _POWER_BITS) - 1, _BASE)]))
_PLACE_FACTORS = _random_odd(64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v = v * np.uint64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string or binary column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _powers(places: np.ndarray) -> np.ndarray:
    low = _LOW_POWERS[places & ((1 << _POWER_BITS) - 1)]
    if not len(places) or places.max() < 1 << _POWER_BITS:
        return low
    step = (_LOW_POWERS[-1:] * _BASE)[0]
    high = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(places.max() >> _POWER_BITS), step)]))
    return low * high[places >> _POWER_BITS]


def hash_segments(data: np.ndarray, starts: np.ndarray, byte_values: np.ndarray,
                  prefix_bytes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hashes of the segments of ``data`` that begin at ``starts`` and end at the next start.

    ``byte_values`` holds a 64-bit value for each byte; bytes of value 0 do not
    count at a segment's end. The list holds the hashes of whole segments, then
    for each of ``prefix_bytes`` those of the segments' first so many bytes.
    """
    hashes = [np.empty(len(starts), np.uint64) for _ in range(1 + len(prefix_bytes))]
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        begin, end = starts[at], ends[to - 1]
        values = byte_values[data[begin:end]]
        places = np.arange(end - begin) - np.repeat(starts[at:to] - begin, ends[at:to] - starts[at:to])
        values *= _powers(places)
        hashes[0][at:to] = np.add.reduceat(values, starts[at:to] - begin)
        for kept, length in zip(hashes[1:], prefix_bytes, strict=True):
            kept[at:to] = np.add.reduceat(np.where(places < length, values, np.uint64(0)), starts[at:to] - begin)
        at = to
    return [mix(h) for h in hashes]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a word begins; a new row always begins a new word."""
    in_word = ~IS_SPACE[data]
    fresh = in_word.copy()
    fresh[1:] &= ~in_word[:-1]
    rows = offsets[offsets < len(data)]
    fresh[rows] = in_word[rows]
    return np.flatnonzero(fresh)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes of all rows, offsets of each row's words)."""
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets)
    return hash_segments(data, starts, WORD_BYTES)[0], np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of the ``width`` words from each place on, over row ends too."""
    combined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for place in range(width):
        combined += words[place:place + len(combined)] * _PLACE_FACTORS[place]
    return mix(combined)


def shingle_sets(column: pa.Array, width: int = 5):
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has none.
    """
    words, rows = hashed_words(column)
    combined = shingle_hashes(words, width)
    for begin, end in zip(rows[:-1], rows[1:], strict=True):
        if end - begin >= width:
            found = np.sort(combined[begin:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > begin:
            few = words[begin:end] * _PLACE_FACTORS[:end - begin]
            yield mix(few.sum(keepdims=True, dtype=np.uint64) + _PLACE_FACTORS[width + int(end - begin)])
        else:
            yield np.zeros(0, np.uint64)
