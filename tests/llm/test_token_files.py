import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import documents, odd_texts, prose, with_clashes
from staffscope.llm.token_files import pack, read_ids, token_blocks, unpack, write_and_index_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(texts):
    encoded = Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, 0], "<u4") for e in encoded]


def test_index_equals_the_library(spark):
    texts = [*odd_texts(7), *(" ".join(prose(i, 20_000)) for i in range(3))]
    ids = [3 * i - 50 for i in range(len(texts))]
    at, expected = 0, []
    for doc_id, tokens in zip(ids, library_ids(texts), strict=True):
        expected.append((doc_id, at, len(tokens), zlib.crc32(tokens.tobytes())))
        at += len(tokens)
    got = sorted(map(tuple, write_and_index_tokens(with_clashes(documents(spark, texts, ids))).collect()))
    assert got == expected


def test_any_stretch_can_be_read_alone(spark):
    texts = [" ".join(prose(i, 40_000)) for i in range(6)]
    blocks = token_blocks(documents(spark, texts).coalesce(1)).cache()
    for part in {r.part for r in blocks.select("part").collect()}:
        rows = blocks.where(f"part = {part}").orderBy("start").collect()
        whole = np.concatenate(library_ids([texts[i] for r in rows for i in r.doc_ids]))
        for start, count in ((0, 1), (5, 1_000), (len(whole) - 3, 3), (len(whole) // 3, len(whole) // 2)):
            assert np.array_equal(read_ids(blocks, part, start, count), whole[start:start + count])


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 15, 16, 17, 20, 31, 32])
def test_packing_keeps_every_id(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1_001).astype(np.uint32)
    payload = pack(ids, bits)
    assert len(payload) == -(-len(ids) * bits // 8)
    for first, count in ((0, 1_001), (1, 7), (500, 501), (1_000, 1), (3, 0)):
        assert np.array_equal(unpack(payload, bits, first, count), ids[first:first + count])


def test_missing_and_repeated_ids_and_no_rows(spark):
    got = write_and_index_tokens(documents(spark, ["b", None, "a", ""], [2, None, 2, 1])).collect()
    assert sorted((r.start, -1 if r.doc_id is None else r.doc_id, r.n_tokens) for r in got) == [(0, -1, 1), (1, 1, 1), (2, 2, 2), (4, 2, 2)]
    assert write_and_index_tokens(documents(spark, [])).collect() == []
