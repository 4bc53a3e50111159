"""Fingerprints of texts by winnowing.

Every run of ``GRAM`` bytes has a rolling hash. In every window of ``WINDOW``
bytes the smallest hash is chosen, the rightmost of equal ones. So texts that
share a passage of ``WINDOW`` bytes share a hash, and a text keeps about one in
twenty-four of its positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.llm.arrays import Rolling, text_bytes, window_minima

GRAM, WINDOW = 16, 63
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def chosen_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position in its text and 32-bit hash of every chosen gram, in order.

    A text shorter than a window keeps every gram, and one shorter than a gram a
    hash of the whole. An empty text keeps nothing.
    """
    data, offsets = text_bytes(column)
    parts = [(s.row, s.at - offsets[s.row], s.hash) for s in window_minima(data, offsets, GRAM, WINDOW)]
    for row in np.flatnonzero((np.diff(offsets) < WINDOW) & (np.diff(offsets) > 0)):
        text = data[offsets[row] : offsets[row + 1]]
        hashes = Rolling(text).grams(min(GRAM, len(text)))
        parts.append((np.full(len(hashes), row), np.arange(len(hashes)), hashes))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    row, at, hashes = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((at, row))
    return row[order], at[order], (hashes[order] >> np.uint64(32)).astype(np.uint32)


def _offsets(row: np.ndarray, rows: int, width: int) -> np.ndarray:
    return (np.append(0, np.cumsum(np.bincount(row, minlength=rows))) * width).astype(np.int32)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The chosen hashes in order of position, eight hexadecimal digits each.

    Null texts count as empty, whose fingerprint is the empty string.
    """
    row, _, hashes = chosen_grams(text)
    digits = _HEX[(hashes[:, None] >> np.arange(28, -4, -4, dtype=np.uint32)) & np.uint32(15)]
    return pa.StringArray.from_buffers(len(text), pa.py_buffer(_offsets(row, len(text), 8)), pa.py_buffer(digits.tobytes()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def fingerprint_positions(text: pa.Array) -> pa.Array:
    """The byte positions of the hashes in ``fingerprint``."""
    row, at, _ = chosen_grams(text)
    return pa.ListArray.from_arrays(pa.array(_offsets(row, len(text), 1)), pa.array(at.astype(np.int32)))


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Shared hashes of two fingerprints over all their hashes, from 0 to 1.

    Two empty fingerprints are equal (1). Null if either is null.
    """
    result = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        if a is None or b is None:
            result.append(None)
        elif a == b:
            result.append(1.0)
        else:
            x, y = (set(np.frombuffer(v.encode(), np.uint64).tolist()) for v in (a, b))
            shared = len(x & y)
            result.append(shared / (len(x) + len(y) - shared))
    return pa.array(result, pa.float64())
