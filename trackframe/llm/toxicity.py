"""Toxicity of texts by averaged subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams, so a
misspelling lies near the word. A few words in a row are averaged and go through
a linear softmax; the most toxic passage speaks for the document, which may be
long and otherwise harmless. Embeddings and softmax are trained jointly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from trackframe.llm.arrays import text_bytes, words
from trackframe.llm.rows import without
from trackframe.llm.subwords import Vocabulary, all_words, labelled_sample

SIZES, BUCKETS, DIMENSIONS, PASSAGE, COMMON = (3, 5, 7), 1 << 18, 8, 5, 8


class ToxicityModel(NamedTuple):
    """What the softmax makes of each n-gram's embedding, and how document
    scores follow from the most toxic passage: logit = slope * score + bias."""

    values: np.ndarray
    slope: float
    bias: float


def _passages(values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The average over each word and the ones after it in its text, up to
    ``PASSAGE``, and how many these are."""
    ends = np.cumsum(np.bincount(row, minlength=rows))[row]
    stop = np.minimum(np.arange(len(row)) + PASSAGE, ends)
    sums = np.append(0.0, np.cumsum(values))
    count = stop - np.arange(len(row))
    return (sums[stop] - sums[:-1]) / PASSAGE, count


def _most(values: np.ndarray, row: np.ndarray, rows: int, empty: float) -> np.ndarray:
    out = np.full(rows, empty)
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    if len(heads):
        out[row[heads]] = np.maximum.reduceat(values, heads)
    return out


def train_toxicity_model(sample: pa.Table, steps: int = 60, rate: float = 0.2, seed: int = 3) -> ToxicityModel:
    """Fits the model to texts labelled 0 or 1; both labels weigh the same."""
    y = np.array(sample.column("label").to_pylist(), dtype=float)
    data, found = all_words(sample.column("text").combine_chunks())
    if not len(y) or found is None or not len(found.hash) or len(set(y)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 1.0, -1.0 if not len(y) or y.mean() < 0.5 else 1.0)
    vocabulary = Vocabulary(data, found, SIZES, BUCKETS)
    rows, row = len(y), found.row
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    # N-grams of a few documents only would be learned by heart.
    _, pair = np.unique(row * vocabulary.size + vocabulary.token, return_index=True)
    documents = np.bincount(vocabulary.token[pair], minlength=vocabulary.size)
    common = vocabulary.spread(documents, BUCKETS) >= COMMON
    random = np.random.default_rng(seed)
    aside = random.random(rows) < 0.25  # to set the cut on, not to learn from
    embeddings, softmax = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * common[:, None], random.normal(0, 1, (DIMENSIONS, 2))
    seen, seen_softmax, bias, seen_bias = np.full((BUCKETS, DIMENSIONS), 1e-8), np.full((DIMENSIONS, 2), 1e-8), 0.0, 1e-8
    for step in range(steps):
        direction = softmax[:, 1] - softmax[:, 0]
        per_word = vocabulary.total(embeddings @ direction) / vocabulary.grams_of
        passage, count = _passages(per_word[vocabulary.token], row, rows)
        # Attention moves from the whole text to its most toxic passage.
        sharp = 40.0 * (step + 1) / steps
        weight = np.exp(np.minimum(0, sharp * (passage - _most(passage, row, rows, 0.0)[row])))
        weight /= np.bincount(row, weights=weight, minlength=rows)[row]
        logit = np.bincount(row, weights=weight * passage, minlength=rows) + bias
        error = np.where(aside, 0.0, balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / rows)
        by_passage = np.append(error[row] * weight / PASSAGE, 0.0)
        # A word is in the passages that begin at it and at the ones before.
        by_word = np.zeros(len(row) + 1)
        by_word[:-1] = by_passage[:-1]
        np.subtract.at(by_word, np.arange(len(row)) + count, by_passage[:-1])
        by_word = np.cumsum(by_word)[:-1]
        each = np.bincount(vocabulary.token, weights=by_word, minlength=vocabulary.size) / vocabulary.grams_of
        by_gram = vocabulary.spread(each, BUCKETS) * common
        to_direction = by_gram @ embeddings
        gradient = by_gram[:, None] * direction
        seen += gradient**2
        embeddings -= rate * gradient / np.sqrt(seen)
        both = np.stack([-to_direction, to_direction], axis=1)
        seen_softmax += both**2
        softmax -= 0.5 * rate * both / np.sqrt(seen_softmax)
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    values = embeddings @ (softmax[:, 1] - softmax[:, 0])
    passage, _ = _passages((vocabulary.total(values) / vocabulary.grams_of)[vocabulary.token], row, rows)
    top = _most(passage, row, rows, float(passage.min()))
    # The cut that errs least on what was set aside, between two neighbouring scores.
    if len(set(y[aside])) == 2:
        y, top, balance = y[aside], top[aside], balance[aside]
    order = np.argsort(top)
    wrong = np.append(0, np.cumsum(np.where(y[order] == 1, balance[order], -balance[order])))
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([[top.min() - 1], top[order], [top.max() + 1]])
    cut = float(np.mean([(edges[i] + edges[i + 1]) / 2 for i in best]))
    spread = max(1e-9, float(np.abs(top - cut).mean()))
    return ToxicityModel(values.astype(np.float32), 3 / spread, -3 * cut / spread)


def fit_toxicity(docs: DataFrame, label: Column, each: int = 1000, id_column: str = "doc_id", text_column: str = "text", texts: DataFrame | None = None) -> ToxicityModel:
    """Learns from at most ``each`` documents for either value of ``label`` (null: none).

    ``texts``, if given, has the documents' texts by id; ``docs`` then needs none.
    """
    return train_toxicity_model(labelled_sample(docs, label, text_column, id_column, each, texts=texts))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Adds ``score`` (double, 0 to 1) and ``predicted`` (int, 1 from 0.5 on).

    A null text, or one without words, scores as one with neutral words only.
    Only the text is looked at. Input columns called like the new ones are
    replaced.
    """
    docs = without(docs, ["score", "predicted"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, slope, bias = shared.value
        for batch in batches:
            data, _ = text_bytes(batch.column(text_column))
            top = np.zeros(batch.num_rows)
            for found in words(batch.column(text_column), lower=True, rows_size=1 << 20):
                if len(found.hash):
                    vocabulary = Vocabulary(data, found, SIZES, BUCKETS)
                    passage, _ = _passages((vocabulary.total(values) / vocabulary.grams_of)[vocabulary.token], found.row - found.low, found.high - found.low)
                    top[found.low : found.high] = _most(passage, found.row - found.low, found.high - found.low, 0.0)
            result = 1 / (1 + np.exp(-np.clip(slope * top + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result), pa.array((result >= 0.5).astype(np.int32))], names=[*batch.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, predicted int")
