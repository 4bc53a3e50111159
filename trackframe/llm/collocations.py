"""Phrases whose words stand together more often than their parts would lead to expect.

Toivonen's way of mining: a sample proposes the words and phrases that may be common.
One pass over all texts counts the proposed ones and their border, which is every
word, and every phrase that is not proposed though both shorter phrases in it are.
A common phrase of the border makes longer ones possible that nobody has counted, so
further passes count those, until none is left.

These passes work on hashes. What is common by its hash includes all that is common,
so a last pass counts these phrases, and no others, by their words.

A set of phrases is a table of bits of fixed size, set at their hashes. Chance hits
cost some needless counting and change no result; ``bits`` can grow with the memory
of the machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.llm.arrays import LOWER, Rolling, mix, text_bytes
from trackframe.llm.rows import stored

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
APART = BREAK.copy()
APART[[9, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a stretch of texts.

    ``number`` points into ``known``, the distinct words. Words of one ``piece``
    may form phrases. ``seen`` words are in the stretch before as well.
    """

    number: np.ndarray
    known: pa.Array
    piece: np.ndarray
    row: np.ndarray
    seen: np.ndarray

    def whole(self, length: int) -> np.ndarray:
        """Whether a phrase of so many words begins at each word and is not counted yet."""
        last = len(self.number) - length + 1
        return (self.piece[:last] == self.piece[length - 1 :]) & ~self.seen[length - 1 :]

    def hashes(self, group: np.ndarray, longest: int) -> list[np.ndarray]:
        """The hashes of all phrases of one word, of two, and so on; ``group`` has one for each row."""
        data, offsets = text_bytes(self.known)
        word = Rolling(data)(offsets[:-1], offsets[1:])[self.number]
        levels = [mix(word ^ group[self.row])]
        for length in range(2, longest + 1):
            levels.append(mix(levels[-1][:-1] * _STEP + word[length - 1 :]) if len(levels[-1]) else levels[-1])
        return levels


def _stretches(data: np.ndarray, offsets: np.ndarray, overlap: int, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Rows ``low`` to ``high`` with the bytes to read and where new ones begin.

    A row of more than ``size`` bytes is cut between words. Each of its later parts
    begins ``overlap`` words early.
    """
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        start, end = int(offsets[low]), int(offsets[high])
        begin, fresh = start, start
        while end - fresh > size:
            stop, width = fresh + size, 4096
            while stop < end and not APART[data[stop]]:
                stop += 1
            yield low, high, begin, fresh, stop
            while True:
                begin = max(start, stop - width)
                inside = ~APART[data[begin:stop]]
                words = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
                if len(words) >= overlap or begin == start:
                    break
                width *= 2
            begin = begin + int(words[-overlap]) if len(words) >= overlap else begin
            fresh = stop
        yield low, high, begin, fresh, end
        low = high


def words_of(texts: pa.Array, longest: int, size: int = 1 << 20) -> Iterator[Words]:
    """The words of a column, with the letters A-Z in lower case, stretch by stretch."""
    data, offsets = text_bytes(texts)
    for low, high, begin, fresh, stop in _stretches(data, offsets, longest - 1, size):
        part = LOWER[data[begin:stop]]
        inside = ~APART[part]
        edges = np.clip(offsets[low + 1 : high] - begin, 0, len(part))
        edges = edges[edges < len(part)]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        start = np.flatnonzero(begins)
        lengths = np.flatnonzero(ends) + 1 - start
        bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
        coded = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(part[inside])]).dictionary_encode()
        row = np.searchsorted(offsets[low + 1 : high], start + begin, side="right") + low
        piece = np.searchsorted(np.flatnonzero(BREAK[part]), start) + row
        yield Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary, piece, row, start + begin < fresh)


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (len(table).bit_length() + 2))
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def _group_hashes(groups: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(groups)
    return Rolling(data)(offsets[:-1], offsets[1:])


def _common(texts: DataFrame, least: int, longest: int, bits: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None, held: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the phrases that occur ``least`` times: those of fewer than ``longest`` words, and all.

    Without ``proposed``, the phrases of fewer than ``longest`` words are counted. Else
    all words, and the phrases whose first and last words but one are ``proposed``; of
    these only the ones that were not so ``before``, if that is given.

    Each shuffle partition adds up a range of hashes. Tasks send it one row with all its
    counts at a time, and the driver gets at most one for every 64 bits of a table. The
    first 48 bits of a hash are counted. As they come in order, a row holds the last 32
    of each, and how many hashes share each value of the first 16 (``heads``).
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(i << 16) // parts for i in range(parts + 1)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def summed() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(found), return_counts=True)
            found.clear()
            heads = np.bincount((hashes >> np.uint64(32)).astype(np.int64), minlength=1 << 16)
            bounds = np.append(0, np.cumsum(heads))[edges]
            full = np.flatnonzero(np.diff(bounds))
            cut = lambda values, kind, at: pa.array([values[at[i] : at[i + 1]].astype(kind).tobytes() for i in full], pa.binary())
            columns = [pa.array(full, pa.int32()), cut(heads, np.uint32, edges), cut(hashes, np.uint32, bounds), cut(times, np.uint32, bounds)]
            return pa.RecordBatch.from_arrays(columns, names=["part", "heads", "hashes", "times"])

        for batch in batches:
            group = _group_hashes(batch.column("group"))
            for words in words_of(batch.column("text"), longest):
                levels = words.hashes(group, longest)
                for length in range(1, longest + (proposed is not None)):
                    if length == 1 and before is not None or len(words.number) < length:
                        continue
                    chosen = words.whole(length)
                    if length > 1 and proposed is not None:
                        shorter = levels[length - 2]
                        for table, wanted in ((proposed, True), (before, False)):
                            if table is not None:
                                holds = _holds(table, shorter)
                                chosen &= (holds[:-1] & holds[1:]) == wanted
                    # The last bit tells the longest phrases from the others.
                    hashes = levels[length - 1][chosen] >> np.uint64(16) & ~np.uint64(1)
                    found.append(hashes | np.uint64(length == longest))
                    size += len(hashes)
                if size >= held:
                    yield summed()
                    size = 0
        if found:
            yield summed()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, times, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([hashes, *(h for h, _ in waiting)])
            counts = np.concatenate([times, *(t for _, t in waiting)])
            waiting.clear()
            order = np.argsort(every, kind="stable")
            every = every[order]
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))[: len(every)]
            return every[first], np.add.reduceat(counts[order], first) if len(first) else counts

        for batch in batches:
            for part, *row in zip(*(batch.column(c) for c in ("part", "heads", "hashes", "times"))):
                heads, last, of = (np.frombuffer(x.as_buffer(), np.uint32) for x in row)
                first = np.repeat(np.arange(len(heads), dtype=np.uint64) + np.uint64(edges[part.as_py()]), heads)
                waiting.append((first << np.uint64(32) | last, of))
                size += len(waiting[-1][0])
                if size > max(held, len(hashes)):
                    (hashes, times), size = merged(), 0
        hashes, times = merged()
        hashes = hashes[times >= least]
        if len(hashes):
            place = hashes >> np.uint64(48 - bits)
            bit = np.uint64(1) << (place & np.uint64(63))
            at, first = np.unique(place >> np.uint64(6), return_index=True)
            shorter = np.where(hashes & np.uint64(1) == 0, bit, np.uint64(0))
            columns = at, np.bitwise_or.reduceat(shorter, first), np.bitwise_or.reduceat(bit, first)
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["at", "shorter", "every"])

    counts = texts.mapInArrow(count, "part int, heads binary, hashes binary, times binary")
    rows = counts.repartitionById(parts, "part").mapInArrow(add, "at long, shorter long, every long").toArrow()
    tables = np.zeros((2, 1 << (bits - 6)), np.int64)
    for table, column in zip(tables, rows.columns[1:]):
        np.bitwise_or.at(table, rows.column(0).to_numpy(), column.to_numpy())
    return tables[0].view(np.uint8), tables[1].view(np.uint8)


def common_phrases(texts: DataFrame, least: int, longest: int, sample: float, bits: int) -> np.ndarray:
    """A bit table that holds every word and phrase with ``least`` occurrences in its group."""
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20)))
    proposed, _ = _common(chosen, max(2, int(least * sample / 2)), longest, bits)
    before, common = None, np.zeros_like(proposed)
    while True:
        shorter, every = _common(texts, least, longest, bits, proposed, before)
        common |= every
        if not (shorter & ~proposed).any():
            return common
        proposed, before = proposed | shorter, proposed


def _added_up(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    return pa.concat_tables(tables).group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"])


def exact_counts(texts: DataFrame, common: np.ndarray, longest: int, held: int = 1 << 20) -> DataFrame:
    """(group, phrase, size, times) for the phrases that ``common`` holds.

    A row of size 0 without a phrase counts all words of its group.

    Tasks add up about ``held`` phrases at a time and send each shuffle partition one
    row with its share, sorted and compressed: neighbours have their first words in
    common. A phrase is written as its group, a line end, which no phrase has, and its
    words.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def keep(group: pa.Array, phrase: pa.Array, hashes: np.ndarray, times: np.ndarray) -> None:
            key = pc.binary_join_element_wise(group.cast(pa.binary()), phrase, b"\n")
            found.append(pa.table({"part": (hashes % np.uint64(parts)).astype(np.int32), "key": key, "times": times}))

        def summed() -> pa.RecordBatch:
            table = _added_up(found, ["part", "key"]).sort_by([("part", "ascending"), ("key", "ascending")])
            found.clear()
            full, first = np.unique(table.column("part").to_numpy(), return_index=True)
            payloads, packed = [], pa.ipc.IpcWriteOptions(compression="zstd")
            for start, stop in zip(first, [*first[1:], len(table)]):
                sink = pa.BufferOutputStream()
                share = table.select(["key", "times"]).slice(start, stop - start)
                with pa.ipc.new_stream(sink, share.schema, options=packed) as writer:
                    writer.write_table(share)
                payloads.append(sink.getvalue().to_pybytes())
            return pa.RecordBatch.from_arrays([pa.array(full), pa.array(payloads, pa.binary())], names=["part", "phrases"])

        for batch in batches:
            coded = batch.column("group").dictionary_encode()
            of_row, groups = coded.indices.to_numpy(), coded.dictionary
            hashes = _group_hashes(batch.column("group"))
            for words in words_of(batch.column("text"), longest):
                group = of_row[words.row].astype(np.int64)
                fresh = np.bincount(group[~words.seen], minlength=len(groups))
                keep(groups, pa.array([b""] * len(groups), pa.binary()), _group_hashes(groups), fresh)
                for length, level in enumerate(words.hashes(hashes, longest), 1):
                    if len(words.number) < length:
                        continue
                    at = np.flatnonzero(words.whole(length) & _holds(common, level))
                    key, first, times = group[at], np.zeros(0, np.int64), np.zeros(0, np.int64)
                    for ahead in range(length):
                        _, first, key, times = np.unique(key * len(words.known) + words.number[at + ahead], return_index=True, return_inverse=True, return_counts=True)
                    chosen = at[first]
                    phrase = [words.known.take(pa.array(words.number[chosen + ahead])) for ahead in range(length)]
                    phrase = pc.binary_join_element_wise(*phrase, b" ") if length > 1 else phrase[0]
                    keep(groups.take(pa.array(group[chosen])), phrase, level[chosen], times)
                    size += len(chosen)
                if size >= held:
                    yield summed()
                    size = 0
        if found:
            yield summed()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = None, [], 0
        for batch in batches:
            for payload in batch.column("phrases"):
                waiting.append(pa.ipc.open_stream(payload.as_buffer()).read_all())
                size += len(waiting[-1])
                if size > max(held, len(total or ())):
                    total = _added_up([*([total] if total else []), *waiting], ["key"])
                    waiting, size = [], 0
        if total or waiting:
            yield from _added_up([*([total] if total else []), *waiting], ["key"]).to_batches(max_chunksize=1 << 16)

    counts = texts.mapInArrow(count, "part int, phrases binary").repartitionById(parts, "part")
    key = F.col("key").cast("string")
    counts = counts.mapInArrow(add, "key binary, times long").select(key.alias("key"), F.substring_index(key, "\n", -1).alias("phrase"), "times")
    group = F.substring("key", F.lit(1), F.char_length("key") - F.char_length("phrase") - 1)
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.select(group.alias("group"), F.nullif("phrase", F.lit("")).alias("phrase"), size.alias("size"), "times")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50, text_column: str = "text", group_column: str = "lang", sample: float = 0.25, bits: int = 27) -> DataFrame:
    """Phrases of two to ``longest`` words with ``least`` occurrences or more, each group by itself.

    Texts are cut at ``.,;:!?`` and line ends, and the pieces into words at spaces and
    tabs; A-Z count as a-z. Returns ``group``, ``phrase`` (its words with a space
    between), ``a`` (its occurrences), ``l`` and ``r`` (those of its parts where it is
    cut), ``n`` (all words of the group) and ``score``, floor(1000000 a a / (l r)). It is
    cut where that is lowest, at the first such place. Phrases within a longer one that
    has at least ``covered`` percent of their occurrences are left out. ``sample``, the
    share of texts that propose phrases, changes no result.

    Null groups count as ``und``, null texts as empty; repeated rows count each time.
    Tables without such a phrase give no rows.
    """
    group = F.coalesce(F.col(group_column).cast("string"), F.lit("und"))
    texts = docs.select(group.alias("group"), F.col(text_column).alias("text")).where("text != ''")
    common = common_phrases(texts, least, longest, sample, bits)
    counts = stored(exact_counts(texts, common, longest), "phrase-counts")
    words = F.split("phrase", " ")
    found = counts.where((F.col("size") > 1) & (F.col("times") >= least)).select("group", "phrase", "size", F.col("times").alias("a"), words.alias("words"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("k")), "rest": _part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(part), F.col("times").alias(name)), ["group", part])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"_above": (wide["a"] * wide["a"] * 1_000_000).cast("decimal(38,0)"), "_below": (wide["l"] * wide["r"]).cast("decimal(38,0)")})
    cut = F.min(F.struct(F.expr("_above div _below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("group", "phrase", "a").agg(cut)
    inner = found.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = inner.groupBy("group", _part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(around, ["group", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    total = counts.where("size = 0").select("group", F.col("times").alias("n"))
    return left.join(total, "group").select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(found: DataFrame, each: int) -> DataFrame:
    """The first ``each`` phrases of every group by score, occurrences and bytes, with their ``rank`` from 1."""
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= each)
