"""Documents joined by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets are one class from the start, so copies cost a
count. Banded MinHash values find classes that may be similar; their connected
groups are compared inside tasks. There, MinHash values are compared a few at a
time, and a pair is dropped as soon as the posterior probability that it reaches
the threshold falls below a tolerance. The pairs left are verified on the n-gram
sets themselves. No table of pairs is ever made: a task returns how many links
each document has and one chain of links for each connected group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.arrays import mix, words
from trackframe.llm.graphs import connected_components
from trackframe.llm.rows import stored, with_row_key, without

BANDS, BAND_ROWS = 36, 6
HASHES = BANDS * BAND_ROWS
_random = np.random.default_rng(31)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def word_grams(hashes: np.ndarray, row: np.ndarray, low: int, high: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of rows ``low`` to ``high`` and where each row's start.

    A row of fewer than ``n`` words has them all as its only n-gram; a row
    without words has the n-gram 0.
    """
    counts = np.bincount(row - low, minlength=high - low)
    ends = np.cumsum(counts)
    starts = ends - counts
    grams = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        shifted = hashes[i:] * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) & (1 << 64) - 1)
        grams[: len(shifted)] += shifted
    keep = np.arange(len(hashes)) < np.repeat(ends - n + 1, counts)
    short = np.flatnonzero(counts < n)
    own = [mix(np.array([sum(int(h) * (2 * i + 3) for i, h in enumerate(hashes[starts[s] : ends[s]])) & (1 << 64) - 1], np.uint64))[0] if counts[s] else np.uint64(0) for s in short]
    grams = np.concatenate([mix(grams[keep]), np.array(own, np.uint64)])
    owner = np.concatenate([row[keep] - low, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[first], owner[first]
    return grams, np.searchsorted(owner, np.arange(high - low))


def min_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The MinHash values of each row's n-grams, as 32-bit numbers."""
    out = np.empty((len(starts), HASHES), np.uint32)
    for i in range(HASHES):
        values = (((grams ^ _MASKS[i]) * _FACTORS[i]) >> np.uint64(32)).astype(np.uint32)
        out[:, i] = np.minimum.reduceat(values, starts)
    return out


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` MinHash values that keep a pair.

    With a uniform prior, the posterior probability that the similarity reaches
    the threshold after m of n matches is P(Binomial(n + 1, threshold) <= m).
    """
    below, n = 0.0, compared + 1
    for m in range(n + 1):
        below += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= tolerance:
            return m
    return compared


def compare(signatures: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: float, tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """Yields each document with the later ones it is linked to.

    ``side`` is 0 throughout to compare all; otherwise only documents of
    different sides are compared.
    """
    steps = [(a, a + BAND_ROWS * 4) for a in range(0, HASHES, BAND_ROWS * 4)]
    least = [least_matches(b, threshold, tolerance) for _, b in steps]
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    mark = np.zeros(int(ids.max()) + 1, bool)
    crossed = side.any()
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        if crossed:
            others = others[side[others] != side[i]]
        # Sets whose sizes differ too much can't reach the threshold.
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-9]
        matches = np.zeros(len(others), np.int64)
        for (a, b), need in zip(steps, least):
            matches += (signatures[others, a:b] == signatures[i, a:b]).sum(axis=1)
            others, matches = others[matches >= need], matches[matches >= need]
            if not len(others):
                break
        if not len(others):
            continue
        own = ids[ends[i] - sizes[i] : ends[i]]
        mark[own] = True
        theirs = np.concatenate([ids[ends[j] - sizes[j] : ends[j]] for j in others])
        common = np.add.reduceat(mark[theirs].astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        mark[own] = False
        linked = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        if len(linked):
            yield i, linked


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    gram_words: int = 5,
    tolerance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    block: int = 2048,
) -> DataFrame:
    """Adds ``class_id``, ``links`` and ``is_first`` to every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``gram_words`` words in a row is at least ``threshold``. ``links`` (long)
    counts the documents linked to this one. ``class_id`` (long) is shared by
    documents that links connect, and ``is_first`` marks one document of each
    class: the one with the smallest id, which gives the class its id.

    A text of fewer words than an n-gram is compared as a whole; texts without
    words, null and empty ones among them, are equal. Null or repeated ids are
    replaced by row numbers (see ``with_row_key``) in ``class_id``. Input
    columns called like the new ones are replaced. Connected groups of more
    than ``block`` documents are compared by pairs of blocks in separate tasks.
    """
    docs = with_row_key(without(docs, ["class_id", "links", "is_first", "_key"]), id_column, text_column, "_key")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(text_column)):
                grams, starts = word_grams(w.hash, w.row, w.low, w.high, gram_words)
                one = np.add.reduceat(grams, starts).view(np.int64)
                two = np.add.reduceat(mix(grams + np.uint64(1)), starts).view(np.int64)
                signatures = min_hashes(grams, starts)
                banded = signatures.reshape(len(starts), BANDS, BAND_ROWS).astype(np.uint64)
                factors = _FACTORS[:BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None] * np.uint64(2)
                bands = mix((banded * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_key").slice(w.low, w.high - w.low), pa.array(one), pa.array(two),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    ],
                    names=["_key", "_one", "_two", "_bands"],
                )

    sketches = stored(docs.select("_key", text_column).mapInArrow(sketch, "_key long, _one long, _two long, _bands array<long>"), "sketches")
    # The smallest document stands for all with the same set of n-grams.
    classes = stored(sketches.groupBy("_one", "_two").agg(F.min("_key").alias("_first"), F.count("*").alias("_copies")), "equal-classes")
    copies = classes.select(F.col("_first").alias("_key"), "_copies")
    bands = sketches.join(copies, "_key", "left_semi").select("_key", F.explode("_bands").alias("_band"))
    shared = bands.groupBy("_band").agg(F.min("_key").alias("_least"), F.count("*").alias("_n")).where("_n > 1")
    may_link = bands.join(shared, "_band").select(F.col("_key").alias("a"), F.col("_least").alias("b"))
    groups = stored(connected_components(may_link), "candidate-groups")

    # Small groups share tasks; a large one is spread over pairs of its blocks.
    sizes = groups.groupBy("component").agg(F.count("*").alias("_size"))
    members = groups.join(sizes, "component").withColumn("_blocks", F.ceil(F.col("_size") / block).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    n_groups = max(1, sizes.agg(F.sum("_size")).first()[0] or 0) // 1024 + 1
    together = F.pmod(F.xxhash64("component"), F.lit(n_groups))
    placed = members.select(F.col("node").alias("_key"), "component", own.alias("_own"), F.explode(pairs).alias("_pair"), "_blocks", together.alias("_together"))
    placed = placed.withColumn("_task", F.when(F.col("_blocks") == 1, F.col("_together")).otherwise(F.xxhash64("component", "_pair")))
    tasks = placed.withColumn("_side", F.when(F.col("_pair.x") == F.col("_pair.y"), 0).when(F.col("_own") == F.col("_pair.x"), 1).otherwise(2))
    texts = docs.select("_key", text_column).join(groups.select(F.col("node").alias("_key")), "_key")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(text_column)):
                grams, starts = word_grams(w.hash, w.row, w.low, w.high, gram_words)
                raw, ends = grams.tobytes(), [*starts[1:], len(grams)]
                sets = [raw[8 * a : 8 * b] for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column("_key").slice(w.low, w.high - w.low), pa.array(sets, pa.binary())], names=["_key", "_grams"])

    def link(table: pa.Table) -> pa.Table:
        order = np.lexsort((table.column("_key").to_numpy(), table.column("component").to_numpy()))
        keys, groups_, side, copies_ = (table.column(c).to_numpy()[order] for c in ("_key", "component", "_side", "_copies"))
        raw = table.column("_grams").to_pylist()
        found_links, edges = np.zeros(len(keys), np.int64), []
        cuts = np.flatnonzero(np.diff(groups_)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            if b - a < 2:
                continue
            sets = [np.frombuffer(raw[i], np.uint64) for i in order[a:b]]
            starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
            signatures = min_hashes(np.concatenate(sets), starts)
            root = np.arange(b - a)  # the smallest document each is known to be connected to
            for i, linked in compare(signatures, sets, side[a:b], threshold, tolerance):
                found_links[a + i] += copies_[a + linked].sum()
                found_links[a + linked] += copies_[a + i]
                new = linked[root[linked] != root[i]]
                for r in np.unique(root[new]):
                    edges.append((keys[a + r], keys[a + root[i]]))
                    root[root == r] = root[i]
        linked_to = pa.array([None] * len(keys) + [int(e[1]) for e in edges], pa.int64())
        return pa.table({"_key": np.concatenate([keys, np.array([e[0] for e in edges], np.int64)]), "_linked": np.concatenate([found_links, np.zeros(len(edges), np.int64)]), "_to": linked_to})

    compared = (
        tasks.select("_key", "component", "_task", "_side")
        .join(copies, "_key")
        .join(texts.mapInArrow(gather, "_key long, _grams binary"), "_key")
        .groupBy("_task")
        .applyInArrow(link, "_key long, _linked long, _to long")
    )
    found = stored(compared, "links")
    links = found.groupBy("_key").agg(F.sum("_linked").alias("_linked"))
    connected = connected_components(found.where("_to is not null").select(F.col("_key").alias("a"), F.col("_to").alias("b")))
    by_class = (
        classes.join(links.withColumnRenamed("_key", "_first"), "_first", "left")
        .join(connected.withColumnRenamed("node", "_first"), "_first", "left")
        .select("_one", "_two", F.coalesce("component", "_first").alias("class_id"), (F.coalesce("_linked", F.lit(0)) + F.col("_copies") - 1).alias("links"))
    )
    verdicts = sketches.select("_key", "_one", "_two").join(by_class, ["_one", "_two"]).drop("_one", "_two")
    return docs.join(verdicts, "_key").withColumn("is_first", F.col("_key") == F.col("class_id")).drop("_key")
