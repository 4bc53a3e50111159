"""Passages that occur earlier in the corpus, found exactly and removed.

Winnowing chooses an anchor in every window of the minimum length; equal windows
choose equal anchors. So only the surroundings of equal anchors are compared.
Where the whole surroundings are equal, all but the first are repeats. The few
different surroundings of one anchor go to a task together, which sorts their
suffixes and derives the common prefixes of neighbours by breadth-first backward
extension on the Burrows-Wheeler order: a boundary of length l between suffixes
becomes one of length l + 1 between the suffixes that start one byte earlier.
The expansion stops at the minimum length; suffixes that no boundary separates
by then start with the same window.

A common line may give an anchor more different surroundings than a task holds.
Their windows are hashed instead and dealt out by hash, so that no task needs
all surroundings of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.llm.arrays import Rolling, mix, slices, text_bytes, window_minima
from trackframe.llm.rows import stored, with_row_key, without

ANCHOR, MANY = 32, 32


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes, sorted by their first ``depth`` symbols or more.

    Four symbols make the first key. Then the order by n symbols gives that by 2n.
    """
    n, step = len(symbols), 4
    bits = int(symbols.max() + 1).bit_length()
    key = symbols + 1
    if 4 * bits > 63:
        _, key = np.unique(symbols, return_inverse=True)
        key, bits, step = key + 1, 0, 1
    for shift in (1, 2) if bits else ():
        wider = key << (shift * bits)
        wider[:-shift] |= key[shift:]
        key = wider
    while True:
        order = np.argsort(key)
        ordered = key[order]
        place = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if step >= depth or place[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = place + 1
        key = rank << 32
        key[:-step] |= rank[step:]
        step *= 2


def equal_windows(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first ``length`` symbols others share: positions and group numbers.

    The last symbol must be unique.
    """
    order = suffix_order(symbols, length)
    n = len(order)
    row = np.empty(n + 1, np.int32)
    row[order] = np.arange(n, dtype=np.int32)
    row[n] = row[0]
    after = row[order + 1]  # the row of each suffix without its first symbol
    first = symbols[order]
    boundary = np.append(True, first[1:] != first[:-1])
    together = np.flatnonzero(~boundary)
    low, high = np.minimum(after[together - 1], after[together]), np.maximum(after[together - 1], after[together])
    for _ in range(1, length):
        passed = np.cumsum(boundary, dtype=np.int32)
        apart = passed[low] != passed[high]
        if not apart.any():
            break
        boundary[together[apart]] = True
        if 4 * np.count_nonzero(apart) > len(apart) or _ % 8 == 0:  # those already apart do no harm meanwhile
            together, low, high = together[~apart], low[~apart], high[~apart]
    group = np.cumsum(boundary)
    shared = ~boundary | np.append(~boundary[1:], False)
    return order[shared], group[shared]


def _later_windows(table: pa.Table, length: int) -> pa.Table:
    """Ranges covered by windows that occur earlier within the same task."""
    keys, starts = table.column("_key").to_numpy(), table.column("_start").to_numpy()
    data, offsets = text_bytes(table.column("_bytes").combine_chunks().view(pa.string()))
    sizes = np.diff(offsets)
    ends = offsets[1:] + np.arange(len(sizes))
    symbols = np.empty(len(data) + len(sizes), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside], symbols[ends] = data, 256 + np.arange(len(sizes))
    at, group = equal_windows(symbols, length)
    piece = np.searchsorted(ends, at)
    key, start = keys[piece], starts[piece] + at - (ends[piece] - sizes[piece])
    order = np.lexsort((start, key, group))
    key, start, group = key[order], start[order], group[order]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    head = np.repeat(heads, np.diff(np.append(heads, len(group))))
    later = (key != key[head]) | (start != start[head])
    key, start = key[later], start[later]
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.append(True, (key[1:] != key[:-1]) | (start[1:] > start[:-1] + length)) if len(key) else np.zeros(0, bool)
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(key)) - 1 if len(opens) else opens
    return pa.table({"_key": key[opens], "_start": start[opens], "_stop": start[closes] + length})


def _window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in surroundings.

    ``_again`` marks those that occur earlier in the batch. They get hashes of
    their own, so that a hash comes from each batch once.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column("_bytes").view(pa.string()))
        count = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        window = Rolling(data).grams(length)[offsets[row] + inner]
        key, start = batch.column("_key").to_numpy()[row], batch.column("_start").to_numpy()[row] + inner
        order = np.lexsort((start, key, window))
        window, key, start = window[order], key[order], start[order]
        head = np.maximum.accumulate(np.where(np.append(True, window[1:] != window[:-1]), np.arange(len(window)), 0))
        again = (key != key[head]) | (start != start[head])  # surroundings may overlap and have the same window
        window[again] = mix(np.arange(int(again.sum()), dtype=np.uint64) + window[again])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (window.view(np.int64), key, start, again)], names=["_window", "_key", "_start", "_again"])


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_bytes: int = 1 << 20,
    piece_bytes: int = 1 << 18,
) -> DataFrame:
    """Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (long).

    Texts are UTF-8 bytes. A byte is removed if a run of ``length`` bytes that
    covers it also starts earlier: in a document with a smaller id, or earlier
    in its own. Runs are judged on the input, may overlap, and never cross
    documents. ``n_spans`` counts the longest removed ranges. ``kept`` may end or
    begin within a character; ``kept_text`` makes text of it. Null texts count
    as empty. Null and repeated ids are replaced by row numbers in order of id
    and text (see ``with_row_key``). Input columns called like the new ones are
    replaced. Texts longer than ``piece_bytes`` are searched in pieces of four
    times that, which makes no difference to the result.
    """
    docs = with_row_key(without(docs, ["kept", "n_bytes", "n_removed", "n_spans", "_key", "_ranges"]), id_column, text_column, "_key")
    reach = length - ANCHOR

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            data, offsets = text_bytes(batch.column(text_column))
            parts = []
            for s in window_minima(data, offsets, ANCHOR, length, piece_bytes):
                start, stop = np.maximum(offsets[s.row], s.at - reach), np.minimum(offsets[s.row + 1], s.at + length)
                around = mix(s.rolling(start - s.base, stop - s.base) + (s.at - start).astype(np.uint64))
                parts.append((s.hash.view(np.int64), around.view(np.int64), keys[s.row], start - offsets[s.row], stop - start))
            if parts:
                anchor, around, key, start, size = (np.concatenate(x) for x in zip(*parts))
                order = np.lexsort((start, key, around, anchor))
                anchor, around = anchor[order], around[order]
                again = np.append(False, (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1]))
                # Repeats within the batch are settled: they need no company.
                anchor[again] = mix(np.arange(int(again.sum()), dtype=np.uint64) + anchor[again].view(np.uint64)).view(np.int64)
                # Of an anchor with many surroundings in the batch, two show that they differ. The others need not meet them.
                new = np.flatnonzero(~again)
                heads = np.flatnonzero(np.append(True, anchor[new[1:]] != anchor[new[:-1]]))
                count = np.diff(np.append(heads, len(new)))
                many = np.repeat(count > MANY, count)
                many[heads] = many[heads + count - 1] = False
                others = new[many]
                apart = np.zeros(len(anchor), np.int64)
                apart[others] = around[others]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, apart, around, key[order], start[order], size[order], again)], names=["_anchor", "_apart", "_around", "_key", "_start", "_size", "_again"])

    found = docs.select("_key", text_column).mapInArrow(anchors, "_anchor long, _apart long, _around long, _key long, _start long, _size long, _again boolean")
    same = Window.partitionBy("_anchor", "_apart", "_around").orderBy("_again", "_key", "_start")
    near = Window.partitionBy("_anchor", "_apart")
    judged = (
        found.repartition("_anchor", "_apart")
        .withColumn("_nth", F.row_number().over(same))
        .withColumn("_differ", (F.col("_apart") != 0) | (F.min("_around").over(near) != F.max("_around").over(near)))
        .withColumn("_again", F.col("_again") | (F.col("_nth") > 1))
        .where("_again or _differ")
        .select("_anchor", "_key", "_start", (F.col("_start") + F.col("_size")).alias("_stop"), "_again")
    )
    judged = stored(judged, "anchors")

    asked = judged.where("not _again")
    crowded = asked.groupBy("_anchor").count().where(F.col("count") > task_bytes // (length + reach))
    crowded = stored(crowded.select("_anchor", F.lit(True).alias("_crowded")), "crowded-anchors")
    asked = asked.join(crowded, "_anchor", "left").withColumn("_crowded", F.col("_crowded").isNotNull())
    places = asked.groupBy("_key").agg(F.collect_list(F.struct("_start", "_stop", "_anchor", "_crowded")).alias("_places"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_column))
            lists = batch.column("_places")
            flat = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            start, stop, anchor = (flat.field(i).to_numpy() for i in range(3))
            raw, base = data.tobytes(), offsets[row]
            pieces = [raw[a:b] for a, b in zip(base + start, base + stop)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(batch.column("_key").to_numpy()[row]), pa.array(start), pa.array(pieces, pa.binary()), flat.field(3)], names=["_anchor", "_key", "_start", "_bytes", "_crowded"])

    tasks = 1 + asked.where("not _crowded").count() * (length + reach) // task_bytes
    around = docs.select("_key", text_column).join(places, "_key").mapInArrow(surroundings, "_anchor long, _key long, _start long, _bytes binary, _crowded boolean")
    compared = (
        around.where("not _crowded")
        .drop("_crowded")
        .groupBy(F.pmod(F.xxhash64("_anchor"), F.lit(tasks)).alias("_task"))
        .applyInArrow(lambda table: _later_windows(table, length), "_key long, _start long, _stop long")
    )
    ranges = judged.where("_again").select("_key", "_start", "_stop").union(compared)
    if not crowded.isEmpty():
        windows = around.where("_crowded").mapInArrow(lambda batches: _window_hashes(batches, length), "_window long, _key long, _start long, _again boolean")
        # Rank 1 is the first place, also where it comes from two surroundings.
        ranked = windows.withColumn("_rank", F.rank().over(Window.partitionBy("_window").orderBy("_again", "_key", "_start")))
        ranges = ranges.union(ranked.where("_again or _rank > 1").select("_key", "_start", F.col("_start") + length))
    by_doc = ranges.groupBy("_key").agg(F.collect_list(F.struct("_start", "_stop")).alias("_ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_column, 4 << 20)):
            data, offsets = text_bytes(batch.column(text_column))
            lists = batch.column("_ranges")
            flat = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            depth = np.zeros(len(data) + 1, np.int32)
            if len(flat):
                np.add.at(depth, offsets[row] + flat.field(0).to_numpy(), 1)
                np.add.at(depth, offsets[row] + flat.field(1).to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone & np.append(True, ~gone[:-1]) if len(gone) else gone
            heads = offsets[:-1][np.diff(offsets) > 0]
            opens[heads] = gone[heads]  # a range never goes on into the next document
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, opens))
            sizes = np.diff(offsets)
            ends = np.append(0, np.cumsum(sizes - removed)).astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone].tobytes())])
            made = {"kept": kept.cast(pa.binary()), "n_bytes": pa.array(sizes), "n_removed": pa.array(removed.astype(np.int64)), "n_spans": pa.array(spans.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "_ranges"), *made.values()], names=[*(c for c in batch.schema.names if c != "_ranges"), *made])

    joined = docs.join(by_doc, "_key", "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "_ranges")
    return joined.mapInArrow(cut, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long").drop("_key")


@F.arrow_udf(T.StringType())
def kept_text(kept: pa.Array) -> pa.Array:
    """Kept bytes as text, without the parts of characters that were cut through."""
    return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in kept.to_pylist()], pa.string())
