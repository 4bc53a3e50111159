"""Character n-grams of words, and bounded labelled samples to train on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.llm.arrays import LOWER, Rolling, text_bytes, words


class Vocabulary:
    """The distinct words of some rows with the hashed n-grams of each.

    Words are taken in lower case (A-Z) between boundary marks, so n-grams at
    either end are prefixes and suffixes. ``owner`` and ``gram`` hold a pair for
    each n-gram, by word; the whole word is one of its own n-grams. ``token``
    gives the word of every running word.
    """

    def __init__(self, data: np.ndarray, found, sizes: tuple[int, ...], buckets: int):
        _, first, self.token = np.unique(found.hash, return_index=True, return_inverse=True)
        start, length = found.start[first], (found.stop - found.start)[first]
        ends = np.cumsum(length + 2)
        marked = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
        inside = np.ones(len(marked), bool)
        inside[ends - length - 2] = inside[ends - 1] = False
        marked[ends - length - 2], marked[ends - 1] = 2, 3
        copied = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        marked[inside] = LOWER[data[np.repeat(start, length) + copied]]
        rolling = Rolling(marked)
        owner = np.repeat(np.arange(len(length)), length + 2)
        owners, grams = [np.arange(len(length))], [rolling(ends - length - 2, ends)]
        for n in sizes:
            hashes = rolling.grams(n)
            whole = np.arange(len(hashes)) + n <= ends[owner[: len(hashes)]]
            owners.append(owner[: len(hashes)][whole])
            grams.append(hashes[whole])
        self.owner, self.gram = np.concatenate(owners), (np.concatenate(grams) % np.uint64(buckets)).astype(np.int64)
        self.size = len(length)
        self.grams_of = np.bincount(self.owner, minlength=self.size)

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum over each word's n-grams of a value for each bucket."""
        return np.bincount(self.owner, weights=values[self.gram], minlength=self.size)

    def spread(self, values: np.ndarray, buckets: int) -> np.ndarray:
        """The sum over each bucket's n-grams of a value for each word."""
        return np.bincount(self.gram, weights=values[self.owner], minlength=buckets)


def all_words(texts: pa.Array):
    """The words of a whole column at once, for samples of bounded size."""
    data, offsets = text_bytes(texts)
    return data, next(words(texts, lower=True, rows_size=int(offsets[-1]) + 1), None)


def labelled_sample(docs: DataFrame, label: Column, text_column: str, id_column: str, each: int, seed: int = 5, texts: DataFrame | None = None) -> pa.Table:
    """Texts and labels of at most ``each`` documents for each non-null label.

    The documents with the smallest seeded hashes of their ids are taken whole.
    Their texts come from ``texts``, if that is given, so ``docs`` may be a join
    of ids and labels alone.
    """
    order = F.xxhash64(F.lit(seed), id_column)
    ranked = docs.select(F.col(id_column).alias("_id"), label.alias("label"), order.alias("_order")).where("label is not null")
    chosen = ranked.withColumn("_n", F.row_number().over(Window.partitionBy("label").orderBy("_order", "_id"))).where(F.col("_n") <= each)
    # The sample has a bounded number of rows.
    texts = (docs if texts is None else texts).select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen.select("_id", "label")), "_id").select("text", "label").orderBy("label", F.xxhash64("text")).toArrow()
