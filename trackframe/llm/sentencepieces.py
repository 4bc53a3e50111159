"""Encoding and decoding with a SentencePiece vocabulary.

No piece of such a vocabulary goes on past a word into the next word's white
space, so a text can be cut before every run of spaces and the parts segmented
one by one. A task keeps a table of the parts that it has met: each distinct one
is segmented once, and its ids are joined back at every place where it stands.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.llm.arrays import text_bytes

MARKER, SPACE = "▁", 32


class PieceTable:
    """The ids of the distinct parts of texts, made out when a part is first met.

    With more than ``limit`` parts the table starts anew, so its size is bounded.
    The vocabulary must take texts as they are, but for the marker that stands
    for a space and is put before each text; others are refused.
    """

    def __init__(self, model_path: str, limit: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.limit, self.ids = limit, {}
        probe = "ﬁ  　Á "
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if self.model.normalize(probe) != (MARKER + probe).replace(" ", MARKER) or any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            raise ValueError("the vocabulary changes texts or has pieces that cross words")
        # A lone marker is what a single space at the end of a text leaves.
        self.lone = np.array([self.model.piece_to_id(MARKER)], "<i4").tobytes()

    def look_up(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as little-endian 32-bit numbers."""
        if len(self.ids) > self.limit:
            self.ids = {}
        if "" not in self.ids:
            self.ids[""] = self.lone
        new = [p for p in parts if p not in self.ids]
        for part, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.ids[part] = np.array(ids, "<i4").tobytes()
        return [self.ids[p] for p in parts]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text of a column; null is empty."""
        data, offsets = text_bytes(pc.replace_substring(texts, MARKER, " "))
        space = data == SPACE
        first = np.zeros(len(data) + 1, bool)
        first[offsets[:-1]] = True
        first = first[:-1]
        # A part begins with a text, or after the first of a run of spaces within it.
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut &= ~first
        kept = np.append(0, np.cumsum(~cut))
        starts = np.flatnonzero(cut | first)
        bounds = np.append(kept[starts], kept[-1]).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~cut])).dictionary_encode()
        ids = pa.array(self.look_up(parts.dictionary.to_pylist()), pa.binary()).take(parts.indices)
        values, ends = text_bytes(ids)
        lists = ends[np.searchsorted(starts, offsets)] // 4
        return pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(values.view("<i4")))


@lru_cache(1)
def _table(model_path: str) -> PieceTable:
    return PieceTable(model_path)


def _by_size(column: pa.Array, sizes: np.ndarray, most: int):
    """``column`` in runs of rows whose ``sizes`` add up to about ``most``."""
    ends, low = np.append(0, np.cumsum(sizes)), 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + most, side="right")) - 1)
        yield column.slice(low, high - low)
        low = high


def encode_text(model_path: str):
    """A function from a text column to its ids (array of int), as the
    vocabulary's own library gives them, without begin or end ids.

    ``model_path`` names the vocabulary at the same place on every machine. Null
    and empty texts have no ids.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(text: pa.Array) -> pa.Array:
        sizes = np.diff(text_bytes(text)[1])
        parts = [_table(model_path).encode(part) for part in _by_size(text, sizes, 4 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decode_ids(model_path: str):
    """A function from a column of ids to their text; null and no ids give an empty one.

    A null among the ids counts as 0, the unknown piece.
    """

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        model, texts = _table(model_path).model, []
        for part in _by_size(ids, sizes, 1 << 20):
            flat = pc.fill_null(part.flatten(), 0).to_numpy().tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)).tolist()
            texts += model.decode([flat[a:b] for a, b in zip([0, *ends], ends)])
        return pa.array(texts, pa.string())

    return decode
