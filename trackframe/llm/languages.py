"""Languages of words and documents by a linear-chain conditional random field.

Each word of a text has a language; text may switch between them. A word speaks
for a language by the weights of its prefixes, suffixes, inner n-grams and of
itself as an entry of a learned lexicon. Learned transitions tie neighbours
together, and forward-backward gives every word its probabilities in the light
of the whole text. A document has the language with the most words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.arrays import text_bytes, words
from trackframe.llm.rows import without
from trackframe.llm.subwords import Vocabulary, all_words, labelled_sample

SIZES, BUCKETS, STRETCH = (2, 3, 4), 1 << 17, 64


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # languages x buckets
    transitions: np.ndarray  # from x to, as probabilities up to a factor


def _scaled(x: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return x / x.sum(axis=axis, keepdims=True)


def word_probabilities(potentials: np.ndarray, row: np.ndarray, transitions: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over texts of any length: each word's language probabilities.

    ``potentials`` has a row for each word and a column for each language;
    ``row`` numbers the words' texts, in order. Texts are cut into stretches
    that are run side by side: first each stretch's own product of factors, then
    the messages between the stretches of a text, then the words within. The
    expected transitions are added to ``expected`` if it is given.
    """
    n, k = potentials.shape
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    lengths = np.diff(np.append(heads, n))
    parts = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(heads)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = heads[text] + nth * STRETCH
    size = np.minimum(STRETCH, heads[text] + lengths[text] - start)
    order = np.argsort(-size, kind="stable")  # the first stretches are the longest
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    start = start[order]
    on = np.searchsorted(-size[order], -np.arange(STRETCH), side="left")  # how many have a word at each step
    factors = [potentials[start[: on[t]] + t] for t in range(STRETCH)]
    ahead, behind = np.full((len(text), k), 1.0 / k), np.ones((len(text), k))
    if nth.any():
        product = np.broadcast_to(np.eye(k), (len(text), k, k)).copy()
        for t in range(STRETCH):
            m = on[t]
            product[:m] = (product[:m].reshape(-1, k) @ transitions).reshape(-1, k, k) * factors[t][:, None, :]
            if t % 8 == 7:
                product[:m] = _scaled(product[:m], (1, 2))
        by_nth = np.argsort(nth, kind="stable")
        cuts = np.searchsorted(nth[by_nth], np.arange(int(nth.max()) + 2))
        rounds = [(place[s], place[s - 1]) for s in (by_nth[cuts[i] : cuts[i + 1]] for i in range(1, len(cuts) - 1))]
        for now, before in rounds:
            ahead[now] = _scaled(np.einsum("si,sij->sj", ahead[before], product[before]), 1)
        for now, before in reversed(rounds):
            behind[before] = _scaled(np.einsum("sij,sj->si", product[now], behind[now]), 1)
    forward, state = [], ahead.copy()
    for t in range(STRETCH):
        state[: on[t]] = _scaled((state[: on[t]] @ transitions) * factors[t], 1)
        forward.append(state[: on[t]].copy())
    probabilities = np.empty((n, k))
    for t in range(STRETCH - 1, -1, -1):
        m = on[t]
        probabilities[start[:m] + t] = forward[t] * behind[:m]
        after = factors[t] * behind[:m]
        if expected is not None:
            pair = ((forward[t - 1] if t else ahead)[:m, :, None] * transitions) * after[:, None, :]
            expected += _scaled(pair, (1, 2)).sum(axis=0)
        behind[:m] = _scaled(after @ transitions.T, 1)
    return _scaled(probabilities, 1)


def _potentials(vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    scores = np.stack([vocabulary.total(w) for w in weights], axis=1)
    return np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -20, 0))


def train_language_model(sample: pa.Table, steps: int = 25, rate: float = 0.15) -> LanguageModel:
    """Fits weights and transitions to texts whose words all have the text's label.

    The likelihood's gradient is what the labels show less what the model
    expects, over the whole sample at each step.
    """
    labels = sample.column("label").to_pylist()
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((0, 0)))
    data, found = all_words(sample.column("text").combine_chunks())
    vocabulary = Vocabulary(data, found, SIZES, BUCKETS)
    k = len(languages)
    gold = np.array([languages.index(x) for x in labels])[found.row]
    shown = np.stack([np.bincount(vocabulary.token, weights=gold == i, minlength=vocabulary.size) for i in range(k)])
    moves = np.full((k, k), 1.0)  # a few switches, which whole-text labels can't show
    np.add.at(moves, (gold, gold), 1.0)
    weights, seen = np.zeros((k, BUCKETS)), np.full((k, BUCKETS), 1e-6)
    links, seen_links = np.zeros((k, k)), np.full((k, k), 1e-6)
    for _ in range(steps):
        transitions = np.exp(links)
        expected = np.zeros((k, k))
        probabilities = word_probabilities(_potentials(vocabulary, weights)[vocabulary.token], found.row, transitions, expected)
        for i in range(k):
            g = vocabulary.spread(shown[i] - np.bincount(vocabulary.token, weights=probabilities[:, i], minlength=vocabulary.size), BUCKETS) - 0.01 * weights[i]
            seen[i] += g * g
            weights[i] += rate * g / np.sqrt(seen[i])
        g = moves * expected.sum() / moves.sum() - expected
        seen_links += g * g
        links += rate * g / np.sqrt(seen_links)
    return LanguageModel(languages, weights.astype(np.float32), np.exp(links))


def fit_languages(docs: DataFrame, label: Column, each: int = 200, id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """Learns from at most ``each`` documents for each value of ``label`` (null: none)."""
    return train_language_model(labelled_sample(docs, label, text_column, id_column, each))


def label_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred`` (string), ``score`` and ``sureness`` (double, 0 to 1).

    The score is the share of the document's words in that language, each word
    counted by its probability; the sureness is the mean probability of each
    word's likeliest language, whichever that is. A text that is null or has no
    letter gets ``und`` and 0. Only the text is looked at. Input columns called
    like the new ones are replaced.
    """
    docs = without(docs, ["lang_pred", "score", "sureness", "_letters"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, transitions = shared.value
        for batch in batches:
            data, _ = text_bytes(batch.column(text_column))
            totals, sure = np.zeros((batch.num_rows, max(1, len(languages)))), np.zeros(batch.num_rows)
            for found in words(batch.column(text_column), lower=True, rows_size=1 << 18):
                if len(found.hash) and languages:
                    vocabulary = Vocabulary(data, found, SIZES, BUCKETS)
                    probabilities = word_probabilities(_potentials(vocabulary, weights)[vocabulary.token], found.row, transitions)
                    for i in range(len(languages)):
                        totals[:, i] += np.bincount(found.row, weights=probabilities[:, i], minlength=batch.num_rows)
                    sure += np.bincount(found.row, weights=probabilities.max(axis=1), minlength=batch.num_rows)
            best, count = totals.argmax(axis=1), totals.sum(axis=1)
            known = (count > 0) & batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            names = np.array([*languages, "und"], dtype=object)[np.where(known, best, len(languages))]
            share, sure = (np.minimum(np.where(known, x / np.maximum(count, 1e-300), 0.0), 1.0) for x in (totals.max(axis=1), sure))
            kept = [c for c in batch.schema.names if c != "_letters"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(names, pa.string()), pa.array(share), pa.array(sure)], names=[*kept, "lang_pred", "score", "sureness"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    lettered = docs.withColumn("_letters", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    return lettered.mapInArrow(label, f"{schema}, lang_pred string, score double, sureness double")
