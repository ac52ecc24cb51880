"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and rebuilt as a tokenizers-library model: its
normalizer, the marker U+2581 for blanks, its unigram scores or, for BPE models,
merges in the order of the scores, and the byte tokens that stand for characters
outside the vocabulary. Batches are encoded by the library's own threads.

The rebuilt model is verified against the sentencepiece library on every
distinct unit of text (see ``text_units``) before its ids are used. The two
differ only where a piece overlaps itself, as in long runs of blanks; such a
unit, and no other, takes the ids of the sentencepiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from staffscope.llm.tasks import limit_batches, slices, tokenizer_file
from staffscope.llm.text_units import ONLY_BLANK, UnitTokenizer, library_tokenize
from staffscope.llm.word_hashing import text_bytes

MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
CODE_SCHEMA = "doc_id bigint, n_tokens int, token_ids array<int>, round_trip boolean"


def read_model(path: str) -> model_format.ModelProto:
    """The parsed model file."""
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def _merges(pieces) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, best piece first."""
    score = {p.piece: p.score for p in pieces if p.type in (_NORMAL, _USER)}
    place = {p.piece: i for i, p in enumerate(pieces)}
    found = [(-s, place[piece[:i]], place[piece[i:]], piece[:i], piece[i:]) for piece, s in score.items()
             for i in range(1, len(piece)) if piece[:i] in score and piece[i:] in score]
    return [(left, right) for *_, left, right in sorted(found)]


def rebuild(model: model_format.ModelProto, begins_text: bool = True) -> Tokenizer:
    """A tokenizers-library tokenizer with the same pieces, normalizer and byte fallback.

    ``begins_text=False`` leaves out the blank put before a text, for pieces of
    text that continue another.
    """
    spec, pieces = model.normalizer_spec, model.pieces
    fallback = any(p.type == _BYTE for p in pieces)
    unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
    if model.trainer_spec.model_type == 1:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=fallback)
    else:
        core = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(pieces), unk_token=pieces[unknown].piece,
                          fuse_unk=True, byte_fallback=fallback, cache_capacity=0)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix and begins_text:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *[decoders.Strip(" ", 1, 0)] * spec.add_dummy_prefix])
    return tokenizer


def piece_bytes(model: model_format.ModelProto) -> list[bytes]:
    """The text that each id stands for; control pieces stand for none."""
    return [b"" if p.type == _CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else p.piece.replace(MARK, " ").encode() for p in model.pieces]


class PieceCodec:
    """Encodes and decodes text columns with a SentencePiece model."""

    def __init__(self, path: str):
        model = read_model(path)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or any(
                MARK in p.piece.lstrip(MARK) for p in model.pieces):
            raise ValueError(f"{path} normalizes texts or has pieces of several words; use rebuild() on whole texts")
        texts = piece_bytes(model)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.of_texts = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.library = library_tokenize(rebuild(model, begins_text=False), self.sizes, rebuild(model))
        model.normalizer_spec.add_dummy_prefix = False
        self.of_parts = SentencePieceProcessor(model_proto=model.SerializeToString())
        # Distinct units so far whose ids the rebuilt model got wrong.
        self.mended = 0
        self.units = UnitTokenizer(self._verified, space=ONLY_BLANK)

    def _verified(self, units: list[str], begins_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.library(units, begins_row)
        expected: list[list[int]] = [[]] * len(units)
        for processor, which in ((self.of_texts, np.flatnonzero(begins_row)), (self.of_parts, np.flatnonzero(~begins_row))):
            for i, found in zip(which.tolist(), processor.encode([units[i] for i in which], num_threads=1), strict=True):
                expected[i] = found
        wanted = np.fromiter((i for found in expected for i in found), np.int32)
        if len(wanted) == len(ids) and (wanted == ids).all():
            return ids, sizes
        ends = np.cumsum(sizes)
        own = [ids[end - size:end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
        mended = [mine if np.array_equal(mine, right) else np.array(right, np.int32) for mine, right in zip(own, expected, strict=True)]
        self.mended += sum(a is not b for a, b in zip(own, mended, strict=True))
        return np.concatenate(mended), np.fromiter(map(len, mended), np.int64, len(units))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all rows, offsets of each row's tokens)."""
        return self.units.encode(column)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(UTF-8 bytes of all rows, offsets of each row's bytes), without the blank put before each text."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.texts[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        rows = ends[offsets]
        filled = rows[:-1] < rows[1:]
        return np.delete(data, rows[:-1][filled]), rows - np.concatenate([[0], np.cumsum(filled)])


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """For every row of ``docs``: doc_id, n_tokens, token_ids, round_trip.

    ``round_trip`` says whether decoding the ids gives the text back byte for
    byte; it does unless the text itself holds the marker U+2581. A null text
    counts as empty and has no tokens. Each row gives one row, also where ids are
    null or repeat; other columns play no part. ``folder`` holds the model file
    (by default TOKENIZER_DIR, read where the task runs).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file(model, folder))
        for batch in slices(batches, 1 << 20):
            ids, offsets = codec.encode(batch.column("text"))
            data, rows = text_bytes(batch.column("text"))
            back, back_rows = codec.decode(ids, offsets)
            if np.array_equal(rows, back_rows) and np.array_equal(data, back):
                same = np.ones(batch.num_rows, dtype=bool)
            else:
                same = np.array([np.array_equal(data[a:b], back[c:d]) for a, b, c, d in
                                 zip(rows[:-1], rows[1:], back_rows[:-1], back_rows[1:], strict=True)], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), pa.array(same)],
                names=["doc_id", "n_tokens", "token_ids", "round_trip"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, CODE_SCHEMA)


def decode_pieces(coded: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """(doc_id, text) of rows with ``token_ids``; null ids count as none and give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file(model, folder))
        for batch in slices(batches, 4 << 20):
            column = batch.column("token_ids").fill_null([])
            lengths = np.array([len(x) for x in column], np.int64)
            data, rows = codec.decode(column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]))
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return coded.select("doc_id", F.col("token_ids").cast("array<int>")).mapInArrow(decode, "doc_id bigint, text string")
