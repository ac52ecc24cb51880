"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of two rows, one for the hash of the word and one
for the hash of its first bytes, so inflected forms share what their stem has
learnt. Filters over one, two and three words slide along the whole text, each
filter keeps its largest response, and a logistic layer weighs these.

The threshold is calibrated by language, which is guessed from a text's own
function words: each language's best threshold on rows kept apart from training is
moved to a score of 0.7. Labels, ids, sources and language tags are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tasks import limit_batches, slices
from staffscope.llm.word_hashing import WORD_BYTES, hash_segments, text_bytes, word_starts

PREFIX_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS, DIMENSIONS = 8, 8
THRESHOLD = 0.7
# Frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the and of to in is that it for was with as be on are this by at from or",
    "de": "der die das und ist nicht ein eine zu den mit von sich auf für im dem des auch als",
    "fr": "le la les et des est une du que dans qui pour pas sur au ce il plus par avec",
    "es": "el los las y del que en un una por con para es se no lo su al más como",
}


def hashed_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all words, hashes of their first bytes, offsets of each row's words)."""
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets)
    words, stems = hash_segments(data, starts, WORD_BYTES, (PREFIX_BYTES,))
    return words, ~stems, np.searchsorted(starts, offsets)


def _language_hashes() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, i) for i, known in enumerate(FUNCTION_WORDS.values()) for w in known.split()]
    hashes = hashed_text(pa.array([w for w, _ in words]))[0]
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in words])[order]


def _places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in sorted ``keys`` plus one; 0 for values that are not there."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at + 1, 0)


def guess_language(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Index in FUNCTION_WORDS of the language with most hits in each row; len(FUNCTION_WORDS) if none has any."""
    keys, language = _language_hashes()
    place = _places(keys, words)
    hit = np.flatnonzero(place)
    row = np.searchsorted(rows, hit, side="right") - 1
    count = len(FUNCTION_WORDS)
    hits = np.bincount(row * count + language[place[hit] - 1], minlength=(len(rows) - 1) * count).reshape(-1, count)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), count)


@dataclass
class ToxicityModel:
    """Word and stem hashes with their embeddings, filters, and one threshold for each language."""

    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    @cached_property
    def tables(self) -> list[list[np.ndarray]]:
        """What each embedding adds to the filters at each of their places."""
        return [[self.embeddings @ one for one in filters] for filters in self.filters]

    def padded(self, words: np.ndarray, stems: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedding rows of words and stems with blank rows behind every text, and where each text begins."""
        gap = max(WIDTHS)
        begins = rows[:-1] + gap * np.arange(len(rows) - 1)
        at = np.arange(len(words)) + gap * np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        out = np.zeros((2, len(words) + gap * (len(rows) - 1)), np.int64)
        out[0, at], out[1, at] = _places(self.keys, words), _places(self.keys, stems)
        return out[0], out[1], begins

    def logits(self, words: np.ndarray, stems: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Raw scores of all rows."""
        word, stem, begins = self.padded(words, stems, rows)
        out = np.full(len(begins), self.weights[-1], np.float32)
        if not len(begins):
            return out
        for k, tables in enumerate(self.tables):
            reach = len(word) - len(tables) + 1
            response = np.zeros((reach, FILTERS), np.float32)
            for j, table in enumerate(tables):
                response += table.take(word[j:j + reach], axis=0)
                response += table.take(stem[j:j + reach], axis=0)
            best = np.maximum(np.maximum.reduceat(response, begins, axis=0) + self.biases[k], 0)
            out += best @ self.weights[k * FILTERS:(k + 1) * FILTERS]
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of each row in [0, 1], THRESHOLD at the calibrated threshold of its language."""
        words, stems, rows = hashed_text(column)
        margin = self.logits(words, stems, rows) - self.thresholds[guess_language(words, rows)]
        return 1 / (1 + np.exp(-np.clip(margin + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30).astype(np.float64)))


def train(texts: pa.Array, toxic: np.ndarray, least_texts: int = 4, epochs: int = 5, rate: float = 0.02,
          batch_words: int = 30_000, seed: int = 3) -> ToxicityModel:
    """Fit the network with Adam on three quarters of the rows and the thresholds on the rest.

    Words and stems found in fewer than ``least_texts`` texts get no embedding.
    """
    words, stems, rows = hashed_text(texts)
    seen = [np.unique(h[a:b]) for h in (words, stems) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    keys, texts_with = np.unique(np.concatenate(seen), return_counts=True)
    keys = keys[texts_with >= least_texts] if (texts_with >= least_texts).any() else np.zeros(1, np.uint64)
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = ToxicityModel(keys, normal(len(keys) + 1, DIMENSIONS) * np.float32(0.3), [normal(w, DIMENSIONS, FILTERS) for w in WIDTHS],
                          np.zeros((len(WIDTHS), FILTERS), np.float32), np.append(np.abs(normal(len(WIDTHS) * FILTERS)), np.float32(-1)))
    model.embeddings[0] = 0
    apart = np.arange(len(texts)) % 4 == 3
    weights = [model.embeddings, *model.filters, model.biases, model.weights]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(np.flatnonzero(~apart))
        cuts = np.flatnonzero(np.diff(np.cumsum(np.diff(rows)[order]) // batch_words)) + 1
        for batch in np.split(order, cuts):
            if not len(batch):
                continue
            step += 1
            at = np.concatenate([np.arange(rows[i], rows[i + 1]) for i in batch])
            local = np.concatenate([[0], np.cumsum(np.diff(rows)[batch])])
            for w, g, (mean, square) in zip(weights, _gradients(model, words[at], stems[at], local, toxic[batch]), moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            model.embeddings[0] = 0
    pick = np.flatnonzero(apart)
    if len(pick):
        part = texts.take(pa.array(pick))
        words, stems, rows = hashed_text(part)
        model.thresholds = _thresholds(model.logits(words, stems, rows), toxic[pick], guess_language(words, rows))
    return model


def _gradients(model: ToxicityModel, words, stems, rows, toxic) -> list[np.ndarray]:
    """Gradients of the mean logistic loss; only the winning window of each filter passes any on."""
    word, stem, begins = model.padded(words, stems, rows)
    inputs = model.embeddings[word] + model.embeddings[stem]
    text = np.searchsorted(begins, np.arange(len(word)), side="right") - 1
    pooled, winners = [], []
    for k, filters in enumerate(model.filters):
        reach = len(word) - len(filters) + 1
        response = sum(inputs[j:j + reach] @ one for j, one in enumerate(filters)) + model.biases[k]
        best = np.maximum.reduceat(response, begins, axis=0)
        place, column = np.nonzero(response == best[text[:reach]])
        _, first = np.unique(text[place] * FILTERS + column, return_index=True)
        winners.append(place[first].reshape(-1, FILTERS))
        pooled.append(np.maximum(best, 0))
    features = np.concatenate([*pooled, np.ones((len(begins), 1), np.float32)], axis=1)
    error = (1 / (1 + np.exp(-np.clip(features @ model.weights, -30, 30))) - toxic).astype(np.float32) / np.float32(len(toxic))
    to_embeddings, to_biases, to_filters = np.zeros_like(model.embeddings), np.zeros_like(model.biases), []
    for k, filters in enumerate(model.filters):
        back = error[:, None] * model.weights[k * FILTERS:(k + 1) * FILTERS] * (pooled[k] > 0)
        to_biases[k] = back.sum(axis=0)
        to_filter = np.zeros_like(filters)
        for j, one in enumerate(filters):
            at = winners[k] + j
            to_filter[j] = np.einsum("tfd,tf->df", inputs[at], back)
            flow = (back[:, :, None] * one.T[None]).reshape(-1, DIMENSIONS)
            for source in (word, stem):
                np.add.at(to_embeddings, source[at].ravel(), flow)
        to_filters.append(to_filter)
    return [to_embeddings, *to_filters, to_biases, features.T @ error]


def _thresholds(logits: np.ndarray, toxic: np.ndarray, language: np.ndarray) -> np.ndarray:
    """For each language, the middle of the cut that gets most rows right; the common one where a class is missing."""
    def best(of: np.ndarray) -> float:
        order = np.argsort(logits[of])
        values, labels = logits[of][order], toxic[of][order]
        right = np.concatenate([[0], np.cumsum(1 - labels)]) + labels.sum() - np.concatenate([[0], np.cumsum(labels)])
        cuts = np.flatnonzero(right == right.max())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        return float((edges[cuts[0]] + edges[cuts[-1] + 1]) / 2)

    everywhere = np.ones(len(logits), dtype=bool)
    if toxic.min() == toxic.max():
        return np.zeros(len(FUNCTION_WORDS) + 1)
    common = best(everywhere)
    return np.array([best(of) if (of := language == i).sum() >= 50 and 0 < toxic[of].sum() < of.sum() else common
                     for i in range(len(FUNCTION_WORDS) + 1)])


def is_held_out(doc_id: Column) -> Column:
    """Whether a row is kept for evaluation: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = 7_000) -> ToxicityModel:
    """Train on labelled rows that are not held out, ``most_texts`` at most, picked by a hash of their ids."""
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").where(~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    # The broadcast side has most_texts rows of two numbers at most.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return train(pa.array([""]), np.zeros(1))
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.float32))


def toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 7_000) -> DataFrame:
    """For every row of ``docs``: doc_id, held_out, score, predicted.

    Null and empty texts get the score of a text without words. Rows that repeat
    a text get the same score. Without any labelled row every text scores alike.
    """
    limit_batches(docs.sparkSession)
    model = fit(docs, labels, most_texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"])

    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame, most_texts: int = 7_000) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    limit_batches(docs.sparkSession)
    model = fit(docs, labels, most_texts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            yield batch.filter(pa.array(model.scores(batch.column("text")) < THRESHOLD))

    return docs.mapInArrow(clean, docs.schema)
