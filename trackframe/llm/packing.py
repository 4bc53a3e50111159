"""Documents cut into token pieces and packed into sequences of one length.

Rows of equal length are interchangeable, so the packing is planned on the
count of rows for each length: a table no longer than the sequence, whatever
the size of the corpus. The plan first fixes sets that dominate every
alternative (Martello and Toth's reduction), then places the rest best-fit, the
longest first. Spark numbers the rows of each length and looks up their places.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.llm.arrays import slices
from trackframe.llm.rows import running_offsets, stored, without

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each piece of each document's token ids, ``end_id`` last.

    ``ranks_path`` names a byte-level BPE vocabulary in the ranks format, at the
    same place on every machine. Only a document of more than ``capacity`` ids
    is cut, into full pieces after a first one that may be shorter. Returns the
    id column, ``piece`` (int), ``start`` and ``length`` (long) and ``ids``
    (binary, little-endian 32-bit). Null and empty texts give one piece that
    holds ``end_id``. Other columns are left out.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks_path).encode_ordinary
        for batch in (part for whole in batches for part in slices(whole, text_column, 4 << 20)):
            source, columns = [], ([], [], [], [])
            for row, text in enumerate(batch.column(text_column).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                n, start = len(ids), 0
                stop = n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    source.append(row)
                    for values, value in zip(columns, (piece, start, stop - start, ids[start:stop].tobytes())):
                        values.append(value)
                    start, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays([batch.column(id_column).take(pa.array(source, pa.int32())), *(pa.array(v, t) for v, (_, t) in zip(columns, fields))], names=[id_column, *(name for name, _ in fields)])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


class _Sizes:
    """A multiset of lengths, as counts with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {s: n for s, n in counts.items() if n}
        self.order = sorted(self.counts)

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            self.order.remove(size)

    def largest(self, room: int, besides: tuple[int, ...] = ()) -> int:
        """The largest length of at most ``room`` that is left ``besides`` those named; 0 if none."""
        at = bisect_right(self.order, room)
        while at:
            size = self.order[at - 1]
            if self.counts[size] > besides.count(size):
                return size
            at -= 1
        return 0

    def smallest_sum(self, n: int, besides: int) -> float:
        """The sum of the ``n`` smallest without one of ``besides``; infinite if fewer are left."""
        total = 0
        for size in self.order:
            k = min(n, self.counts[size] - (size == besides))
            total, n = total + k * size, n - k
            if not n:
                return total
        return float("inf")


def _dominant(sizes: _Sizes, size: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``size`` that dominates every other feasible set with it.

    A set dominates another if the other's members can be grouped so that each
    group is no longer than a member of its own in the first.
    """
    room = capacity - size
    first = sizes.largest(room, (size,))
    if not first:
        return (size,)
    if first == room or sizes.smallest_sum(2, size) > room:
        return (size, first)
    if sizes.smallest_sum(3, size) <= room:
        return None
    second = sizes.largest(room - first, (size, first))
    # The smaller one of any pair that fits is at most half the room.
    if second and sizes.largest(room // 2, (size,)) <= second:
        return (size, first, second)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and how many sequences get each, covering ``counts``."""
    sizes, plan, changed = _Sizes(counts), [], True
    while changed:
        changed = False
        for size in sorted(sizes.counts, reverse=True):
            while size in sizes.counts and (members := _dominant(sizes, size, capacity)):
                times = min(sizes.counts[m] // members.count(m) for m in members)
                if len(members) > 1 and capacity != sum(members):
                    times = 1 if len(members) == 3 else times
                for m in members:
                    sizes.take(m, times)
                plan.append((members, times))
                changed = True
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # open sequences by the room left
    order: list[int] = []

    def put(left: int, members: tuple[int, ...], times: int) -> None:
        if left not in room:
            room[left] = []
            insort(order, left)
        room[left].append((members, times))

    for size in reversed(sizes.order):
        n = sizes.counts[size]
        while n:
            at = bisect_left(order, size)
            if at == len(order):  # none has room: new sequences take as many as they hold
                each = min(n, capacity // size)
                times = n // each
                put(capacity - each * size, (size,) * each, times)
                n -= times * each
                continue
            left = order[at]
            members, times = room[left].pop()
            used = min(times, n)
            if times > used:
                room[left].append((members, times - used))
            if not room[left]:
                del room[left]
                order.pop(at)
            put(left - size, (*members, size), used)
            n -= used
    return plan + [x for groups in room.values() for x in groups]


def pack(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (long): where each row goes.

    Every sequence holds at most ``capacity`` and is filled gaplessly from 0. A
    length beyond ``capacity`` is an error. Rows with a null or non-positive
    length need no room and get nulls. Input columns called like the new ones
    are replaced.
    """
    pieces = without(pieces, ["sequence_id", "offset", "_row", "_part", "_rank"])
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces").withColumn("_part", F.shiftright("_row", 33))
    length = F.col(length_column)
    used = rows.where(length > 0)
    per_part = stored(used.groupBy(length.alias("_length"), "_part").agg(F.count("*").alias("_rows")), "length-counts")
    over = per_part.where(F.col("_length") > capacity).first()
    if over:
        raise ValueError(f"a piece of {over['_length']} does not fit a sequence of {capacity}")
    counts = {int(r[0]): r[1] for r in per_part.groupBy("_length").agg(F.sum("_rows")).collect()}  # at most `capacity` rows
    places, given, sequence = [], dict.fromkeys(counts, 0), 0
    for members, times in plan_sequences(counts, capacity):
        offset = 0
        for size in members:
            places.append((size, given[size], given[size] + times, sequence - given[size], offset))
            given[size] += times
            offset += size
        sequence += times
    plan = rows.sparkSession.createDataFrame(places, "_length long, _first long, _stop long, _shift long, offset long")
    ranked = (
        used.withColumn("_length", length.cast("long"))
        .withColumn("_at", F.row_number().over(Window.partitionBy("_length", "_part").orderBy("_row")) - 1)
        .join(running_offsets(per_part.withColumn("_length", F.col("_length").cast("long")), ["_length"], "_part", "_rows", "_before").drop("_rows"), ["_length", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_at"))
    )
    # The plan has a few rows for each length up to the capacity.
    fits = (ranked["_length"] == plan["_length"]) & (ranked["_rank"] >= plan["_first"]) & (ranked["_rank"] < plan["_stop"])
    packed = ranked.join(F.broadcast(plan), fits).select(*pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")
    idle = rows.where(length.isNull() | (length <= 0)).select(*pieces.columns, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return packed.unionByName(idle)


def pack_in_order(pieces: DataFrame, capacity: int = 1024, band: int = 8192) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (long) so that sequences follow the rows' order.

    The order is that of the partitions and of the rows in them. Each ``band`` of
    rows is packed by itself, and its sequences are numbered by their first rows:
    no row leaves its band, whatever the size of the corpus. Lengths go from 1 to
    ``capacity``. Input columns called like the new ones are replaced.
    """
    pieces = without(pieces, ["sequence_id", "offset", "_part"])
    columns = pieces.columns

    def placed(table: pa.Table, before: int) -> tuple[pa.Table, int]:
        lengths = table.column("length").to_numpy()
        if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        sizes, first, count = np.unique(np.sort(lengths), return_index=True, return_counts=True)
        order, given = np.argsort(lengths, kind="stable"), dict(zip(sizes.tolist(), first.tolist()))
        sequence, offset, n = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
        for members, times in plan_sequences(dict(zip(sizes.tolist(), count.tolist())), capacity):
            at = 0
            for size in members:
                rows = order[given[size] : given[size] + times]
                sequence[rows], offset[rows] = n + np.arange(times), at
                given[size] += times
                at += size
            n += times
        _, heads = np.unique(sequence, return_index=True)
        number = np.empty(n, np.int64)
        number[np.argsort(heads)] = before + np.arange(n)
        return table.append_column("sequence_id", pa.array(number[sequence])).append_column("offset", pa.array(offset)), before + n

    def in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, before = [], 0, 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, band - rows)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                rows += part.num_rows
                if rows == band:
                    table, before = placed(pa.Table.from_batches(waiting), before)
                    yield from table.to_batches()
                    waiting, rows = [], 0
        if waiting:
            yield from placed(pa.Table.from_batches(waiting), before)[0].to_batches()

    numbered = pieces.withColumn("_part", F.spark_partition_id().cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    packed = stored(numbered.mapInArrow(in_bands, f"{schema}, sequence_id long, offset long"), "packed-bands")
    counts = packed.groupBy("_part").agg((F.max("sequence_id") + 1).alias("_rows"))
    before = stored(running_offsets(counts, [], "_part", "_rows", "_before").drop("_rows"), "sequence-offsets")  # a row for each partition
    return packed.join(before, "_part").select(*columns, (F.col("sequence_id") + F.col("_before")).alias("sequence_id"), "offset")
