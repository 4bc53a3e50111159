"""Words, bytes and rolling hashes of Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes. A word is a longest run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A fixed random number for each byte value.
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 18), _BASE if which == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any ranges of ``data`` (uint8), after one pass over it."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _BYTE):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.down[start]
        return mix(h + (stop - start).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """The hash of every range of ``k`` bytes."""
        n = max(0, len(self.sums) - k)
        return mix((self.sums[k:] - self.sums[:n]) * self.down[:n] + np.uint64(k))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at.astype(np.int64) - int(at[0])


class Words(NamedTuple):
    """The words of rows ``low`` to ``high``: row and byte range of each."""

    low: int
    high: int
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Byte ranges of about ``size``, none of which cuts a word, each with the
    ends of rows that lie in it."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(end, start + size)
        if stop < end:
            row = int(np.searchsorted(offsets, stop, side="right")) - 1
            if offsets[row] > start:
                stop = int(offsets[row])
            else:  # inside a long row: go on to its next separator or its end
                row_end, step = int(offsets[row + 1]), 4096
                while stop < row_end and not len(found := np.flatnonzero(SEPARATOR[data[stop : min(stop + step, row_end)]])):
                    stop, step = min(stop + step, row_end), step * 2
                stop = stop if stop >= row_end else stop + int(found[0])
        inner = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, stop, "left")]
        yield start, stop, inner
        start = stop


def words(column: pa.Array, lower: bool = False, size: int = 1 << 18, rows_size: int = 1 << 20) -> Iterator[Words]:
    """The words of a text column, some whole rows at a time.

    ``lower`` hashes the letters A-Z as a-z. A row longer than ``rows_size``
    bytes comes alone. Only the positions and hashes of its words are held at
    once, not the working arrays for all its bytes.
    """
    data, offsets = text_bytes(column)
    low, rows = 0, len(offsets) - 1
    table = _BYTE[LOWER] if lower else _BYTE
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + rows_size, side="right")) - 1)
        parts = []
        for a, b, inner in _pieces(data, offsets[low : high + 1], size):
            inside = ~SEPARATOR[data[a:b]]
            begins, ends = inside.copy(), inside.copy()
            begins[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            begins[inner - a] = inside[inner - a]
            ends[inner - a - 1] = inside[inner - a - 1]
            start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            parts.append((start + a, stop + a, Rolling(data[a:b], table)(start, stop)))
        start, stop, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        row = np.repeat(np.arange(low, high), np.diff(np.searchsorted(start, offsets[low : high + 1])))
        yield Words(low, high, row, start, stop, hashes)
        low = high


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes in ``column``."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


class Selected(NamedTuple):
    """Grams chosen in rows of a text column: row, position in its data, hash.

    ``rolling`` hashes ranges of the data after ``base`` is taken off them.
    """

    row: np.ndarray
    at: np.ndarray
    hash: np.ndarray
    rolling: Rolling
    base: int


_PLACE = np.uint64((1 << 24) - 1)


def window_minima(data: np.ndarray, offsets: np.ndarray, gram: int, window: int, size: int = 1 << 18) -> Iterator[Selected]:
    """Winnowing: the smallest of the gram hashes in every window of bytes.

    Of equal hashes in a window the rightmost is chosen. Equal windows choose
    the same gram, wherever they are. Windows do not cross rows, so rows shorter
    than ``window`` get none. Rows longer than ``size`` are handled in
    overlapping pieces of four times that; a gram that windows of two pieces
    choose comes once.
    """
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        first, last, latest = int(offsets[low]), int(offsets[high]), -1
        for a in range(first, last, 4 * size):
            b = min(last, a + 4 * size)
            base, end = max(first, a - window), min(last, b + 2 * window)
            if end - base < window:
                continue
            rolling = Rolling(data[base:end])
            hashes = rolling.grams(gram)
            least = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
            span, width = window - gram + 1, 1
            while 2 * width <= span:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < span:
                least = np.minimum(least[: len(least) - span + width], least[span - width :])
            # A window may start anywhere but in the last bytes of a row.
            crossing = np.zeros(end - base + 1, np.int32)
            row_ends = offsets[low + 1 : high + 1]
            np.add.at(crossing, np.clip(np.maximum(offsets[low:high], row_ends - window + 1) - base, 0, end - base), 1)
            np.add.at(crossing, np.clip(row_ends - base, 0, end - base), -1)
            starts = np.cumsum(crossing[: len(least)]) == 0
            starts[: a - base] = False
            starts[b - base :] = False
            chosen = least[starts]
            if not len(chosen):
                continue
            chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
            at = (_PLACE - (chosen & _PLACE)).astype(np.int64)
            at = at[int(at[0] + base == latest) :]
            if not len(at):
                continue
            latest = int(at[-1]) + base
            yield Selected(np.searchsorted(offsets, at + base, side="right") - 1, at + base, hashes[at], rolling, base)
        low = high
