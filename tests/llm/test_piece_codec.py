import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from corpus_rows import documents, odd_texts, prose, with_clashes
from staffscope.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces, read_model, rebuild

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_sentencepiece_and_decode_to_the_text(spark):
    texts = [*odd_texts(11), " ".join(prose(4, 30_000))]
    coded = encode_pieces(with_clashes(documents(spark, texts))).cache()
    expected = SentencePieceProcessor(model_file=FILE).encode([t or "" for t in texts])
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == expected[row.doc_id], text[:80]
        assert row.n_tokens == len(row.token_ids)
        assert row.round_trip == ("▁" not in text), text[:80]
    back = {r.doc_id: r.text for r in decode_pieces(coded).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_rebuilt_model_encodes_prose_like_sentencepiece():
    texts = [" ".join(prose(i, 200)) + ", Ünïcode 漢字 42." for i in range(20)]
    library = rebuild(read_model(FILE))
    assert [e.ids for e in library.encode_batch(texts)] == SentencePieceProcessor(model_file=FILE).encode(texts)
    assert [library.decode(e.ids) for e in library.encode_batch(texts)] == texts


def test_unigram_models_keep_scores_and_byte_fallback():
    model = read_model(FILE)
    # A small unigram vocabulary made up for the test.
    kinds = {p.piece: p.type for p in model.pieces}
    wanted = {"▁": -4.0, "▁a": -1.0, "b": -2.0, "ab": -2.5, "▁ab": -4.5, "a": -3.0}
    pieces = [p for p in model.pieces if kinds[p.piece] != 1]
    del model.pieces[:]
    model.pieces.extend(pieces)
    for piece, score in wanted.items():
        model.pieces.add(piece=piece, score=score)
    model.trainer_spec.model_type = 1
    library, own = SentencePieceProcessor(model_proto=model.SerializeToString()), rebuild(model)
    for text in ("ab", "a b", "abab b", "ba ab aab", "aé b"):
        assert own.encode(text).ids == library.encode(text), text


def test_models_that_change_texts_are_refused(tmp_path):
    model = read_model(FILE)
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "changed.model"
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalizes"):
        PieceCodec(str(path))


def test_rows_without_id_and_no_rows(spark):
    assert [r.n_tokens for r in encode_pieces(documents(spark, [None, ""], [None, None])).collect()] == [0, 0]
    assert encode_pieces(documents(spark, [])).collect() == []


def test_only_units_that_differ_are_mended():
    codec = PieceCodec(FILE)
    library = SentencePieceProcessor(model_file=FILE)
    for texts, differ in (([" ".join(prose(3, 500))], False), ([" ".join(prose(5, 500)), *["a" + " " * n + "b" for n in range(3, 40)]], True)):
        ids, offsets = codec.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == library.encode(texts)
        assert (0 < codec.mended < 40) if differ else codec.mended == 0
