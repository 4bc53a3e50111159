"""Sources interleaved at target weights by proportionate-fair scheduling.

Time runs in slots, one block of documents each. A source of weight w gets its
j-th block (from 1) released at slot floor((j - 1) / w) and due by ceil(j / w).
Earliest deadline first meets every deadline, so after any number of slots no
source is a whole block ahead of or behind its share.

Tasks schedule stretches of slots on their own. No window is longer than a
stretch, so a source has at most one block whose window holds a given border
between two of them. ``finished`` says which of these blocks come before the
border; both tasks beside it work that out alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.llm.rows import running_offsets, stored, without

#: Weights are whole parts of WHOLE. The least is one block in RAREST, or in four for each source.
WHOLE, RAREST = 1 << 40, 1 << 22


def whole_parts(weights: np.ndarray) -> np.ndarray:
    """``weights`` as whole parts that add up to ``WHOLE``."""
    if not len(weights):
        return np.zeros(0, np.int64)
    least = WHOLE // max(RAREST, 4 * len(weights))
    edges = np.round(np.cumsum(weights) / weights.sum() * WHOLE).astype(np.int64)
    parts = np.maximum(np.diff(edges, prepend=0), least)
    above = (parts - least).astype(float)
    parts -= (above / max(1.0, above.sum()) * max(0, int(parts.sum()) - WHOLE)).astype(np.int64)
    parts[parts.argmax()] += WHOLE - int(parts.sum())
    return parts


def stretch_slots(parts: np.ndarray) -> int:
    """Slots of a stretch: more than the longest window has."""
    return max(4096, 4 * len(parts), WHOLE // int(parts.min()) + 2)


def _at(parts: np.ndarray, slot: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole blocks of each source's share before ``slot``, and the rest in parts of ``WHOLE``."""
    shares = [divmod(int(k) * slot, WHOLE) for k in parts]
    return tuple(np.array(shares, np.int64).reshape(-1, 2).T)


def finished(parts: np.ndarray, slot: int, length: int) -> np.ndarray:
    """Blocks of each source that come before ``slot``.

    These are the whole blocks of its share, and one more for some sources. So many
    blocks must be done that all due by any later slot still find room; of those that
    may be done, the ones released first are.
    """
    whole, rest = _at(parts, slot)
    open_ = np.flatnonzero(rest)
    extra = slot - int(whole.sum())
    if not extra:
        return whole
    times = (length * parts + rest) // WHOLE  # blocks due within the next stretch
    source = np.repeat(np.arange(len(parts)), times)
    turn = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
    due_by = np.sort(-((rest[source] - (turn + 1) * WHOLE) // parts[source]))
    due = -((rest[open_] - WHOLE) // parts[open_])
    release = -rest[open_] // parts[open_]
    # More blocks are due by some later slot than there are slots until then.
    moments, moment = np.unique(due, return_inverse=True)
    over = np.searchsorted(due_by, due_by, side="right") - due_by
    needed = np.maximum.reduceat(over, np.searchsorted(due_by, moments))[moment]
    waiting: list[tuple[int, int]] = []
    chosen = 0
    order = np.lexsort((release, due))
    for i, at in enumerate(order):
        heapq.heappush(waiting, (int(release[at]), int(open_[at])))
        if i + 1 == len(order) or due[order[i + 1]] != due[at]:
            while chosen < min(extra, int(needed[at])):
                whole[heapq.heappop(waiting)[1]] += 1
                chosen += 1
    for _, source_at in heapq.nsmallest(extra - chosen, waiting):
        whole[source_at] += 1
    return whole


def schedule(parts: np.ndarray, stretch: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Source and block of every slot in a stretch, earliest deadline first."""
    start = stretch * length
    whole, rest = _at(parts, start)
    first, last = finished(parts, start, length), finished(parts, start + length, length)
    times = last - first
    source = np.repeat(np.arange(len(parts)), times)
    block = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times) + first[source]
    turn = block - whole[source]
    release = np.maximum((turn * WHOLE - rest[source]) // parts[source], 0)
    due = np.minimum(-((rest[source] - (turn + 1) * WHOLE) // parts[source]), length)
    order = np.lexsort((due, release))
    arrivals = np.searchsorted(release[order], np.arange(length), side="right").tolist()
    jobs = list(zip(due[order].tolist(), order.tolist()))
    ready: list[tuple[int, int]] = []
    slots, known = np.empty(length, np.int64), 0
    for slot in range(length):
        for job in jobs[known : arrivals[slot]]:
            heapq.heappush(ready, job)
        known = arrivals[slot]
        slots[slot] = heapq.heappop(ready)[1]
    return source[slots], block[slots]


def tempered_weights(docs: DataFrame, source_column: str, exponent: float = 0.7) -> DataFrame:
    """(source, weight) for every source: its row count to the power ``exponent``.

    Documents without a source count as one with the empty name.
    """
    name = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    return docs.groupBy(name.alias("source")).agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, block_rows: int = 16, seed: int = 23, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Adds ``mix_source``, ``mix_block``, ``mix_slot`` and ``mix_row`` to every document.

    ``weights`` has a row (source, weight) for each source, above 0. Reading the
    documents by ``mix_slot`` and ``mix_row`` gives the mix. Each source is
    shuffled and cut into blocks of ``block_rows``; its last one may be shorter.
    A source that has run out leaves its slots empty, and the others keep their
    proportions. Documents whose source is null or has no weight belong to the
    source with the empty name, which then gets the smallest weight if none is
    given. Rows are never dropped or repeated. Input columns called like the new
    ones are replaced. A task holds 32 bytes for every source.
    """
    docs = without(docs, ["mix_source", "mix_block", "mix_slot", "mix_row", "_part", "_order"])
    weights = stored(weights.where("weight > 0").select(F.col("source").alias("_known"), F.col("weight").cast("double").alias("_weight")), "source-weights")
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    named = (
        docs.join(weights.select("_known"), source == F.col("_known"), "left")
        .withColumn("mix_source", F.coalesce("_known", F.lit("")))
        .drop("_known")
        .withColumn("_order", F.xxhash64(F.lit(seed), id_column))
        .withColumn("_part", F.shiftright(F.col("_order"), 52) + 2048)
    )
    counts = stored(named.groupBy("mix_source", "_part").agg(F.count("*").alias("_rows")), "source-counts")
    before = running_offsets(counts, ["mix_source"], "_part", "_rows", "_before").drop("_rows")

    # Sources without documents keep their share, so all weights count.
    present = counts.groupBy("mix_source").agg(F.sum("_rows").alias("_rows"))
    every = weights.join(present, F.col("_known") == F.col("mix_source"), "full").select(F.coalesce("_known", "mix_source").alias("mix_source"), "_weight", F.coalesce("_rows", F.lit(0)).alias("_rows"))
    sources = stored(every.withColumn("_number", F.monotonically_increasing_id()), "sources")
    table = sources.select("_number", "_weight", "_rows").orderBy("_number").toArrow()
    number, weight, rows = (table.column(c).to_numpy() for c in ("_number", "_weight", "_rows"))
    weight = np.where(np.isnan(weight), np.nanmin(weight, initial=np.inf), weight)
    parts = whole_parts(np.where(np.isinf(weight), 1.0, weight))
    blocks = -(-rows // block_rows)
    length = stretch_slots(parts) if len(parts) else 1
    stretches = int(max((int(b) * WHOLE // int(k) for b, k in zip(blocks, parts)), default=-1)) // length + 1
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((number, parts, blocks))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, blocks = shared.value
        for batch in batches:
            for stretch in batch.column("id").to_pylist():
                source, block = schedule(parts, stretch, length)
                used = np.flatnonzero(block < blocks[source])
                columns = number[source[used]], block[used], used + stretch * length
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_number", "mix_block", "mix_slot"])

    turns = spark.range(0, stretches, 1, max(1, min(stretches, 10_000))).mapInArrow(slots, "_number long, mix_block long, mix_slot long")
    turns = turns.join(sources.select("_number", "mix_source"), "_number").drop("_number")
    rank = F.row_number().over(Window.partitionBy("mix_source", "_part").orderBy("_order", id_column)) - 1
    return (
        named.withColumn("_rank", rank)
        .join(before, ["mix_source", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .withColumn("mix_block", F.expr(f"_rank div {block_rows}"))
        .withColumn("mix_row", (F.col("_rank") % block_rows).cast("int"))
        .join(turns, ["mix_source", "mix_block"])
        .select(*docs.columns, "mix_source", "mix_block", "mix_slot", "mix_row")
    )
