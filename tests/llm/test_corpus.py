"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trackframe.llm import arrays, fingerprints, host_quality, languages, mixing, near_duplicates, packing, repeated_passages, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, SLOT int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n, syllables="ba ce di fo gu la me ni po ru sa te".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd texts and one very long one."""
    rng = random.Random(4)
    base = [_prose(rng, rng.randint(20, 200)) for _ in range(25)]
    passage = _prose(rng, 40)
    made = [*base, *base[:6], *[base[7]] * 9]
    made += [b + " " + _prose(rng, 2) for b in base[:12]] + [f"{_prose(rng, 30)}\n{passage}\n{_prose(rng, 30)}" for _ in range(6)]
    made += [None, "", "", " \n\t ", "one", "one two three", "é" * 120, "é" * 120, "ab" * 300, "x\x0by z", _prose(rng, 30_000)]
    rng.shuffle(made)
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else f"s{min(i % 9, 3)}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def untidy(spark):
    """Null and repeated ids, repeated rows and texts, clashing column names."""
    rows = [(None, "a b c d e f", "x", "s", 1), (None, None, "x", None, 1), (1, "a b c d e f", None, "s", 1), (1, "a b c d e f", None, "s", 1), (1, "other words", None, "s", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Score int").withColumns({"links": F.lit(1), "kept": F.lit("k"), "_key": F.lit(7)})


def test_words_match_a_regular_expression(texts):
    import pyarrow as pa

    column = pa.array(texts)
    data, _ = arrays.text_bytes(column)
    for size in (50, 1 << 18):
        found = [(int(r), bytes(data[a:b]).decode()) for w in arrays.words(column, size=size, rows_size=5000) for r, a, b in zip(w.row, w.start, w.stop)]
        assert found == [(i, w) for i, t in enumerate(texts) for w in WORD.findall(t or "")]


def test_shards_are_gapless_equal_and_repeatable(spark, docs):
    place = lambda df: {r.doc_id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(df, shards=7, bucket_bytes=20_000).collect()}
    found = place(docs)
    sizes = Counter(s for s, _ in found.values())
    assert len(found) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(found.values()) == [(s, i) for s in range(7) for i in range(sizes[s])]
    assert found == place(docs.repartition(5))


def test_packing_plan_is_close_to_the_bound():
    rng = random.Random(2)
    for _ in range(60):
        capacity = rng.choice([10, 40])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 80)))
        plan, packed = packing.plan_sequences(dict(counts), capacity), Counter()
        for members, times in plan:
            assert sum(members) <= capacity and times > 0
            for m in members:
                packed[m] += times
        assert packed == counts
        bound = max(-(-sum(s * n for s, n in counts.items()) // capacity), sum(n for s, n in counts.items() if 2 * s > capacity))
        assert sum(t for _, t in plan) <= bound + 1 + bound // 9


def test_pieces_are_the_tokens_and_fill_sequences(docs, texts):
    from tokenizers import Tokenizer

    folder, capacity = os.environ["TOKENIZER_DIR"], 64
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity), capacity).collect()
    whole, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(ids)
        assert r.piece == 0 or r.length == capacity
        whole[r.doc_id] += ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {3 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for members in places.values():
        ends = 0
        for offset, length in sorted(members):
            assert offset == ends
            ends += length
        assert ends <= capacity


def test_sequences_follow_the_mix(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, 450 if i % 2 else 40), None, "long" if i % 2 else "short", 0) for i in range(400)]
    mixed = corpus_pipeline.order_by_mix(spark, spark.createDataFrame(rows, SCHEMA.replace("SLOT", "n")), "").localCheckpoint()
    place = {r.doc_id: i for i, r in enumerate(mixed.orderBy("mix_slot", "mix_row").collect())}
    first = {}
    for r in corpus_pipeline.pack_sequences(spark, mixed.orderBy("doc_id"), "").collect():
        first[r.sequence_id] = min(first.get(r.sequence_id, len(rows)), place[r.doc_id])
    assert sorted(first) == list(range(len(first)))
    assert [first[i] for i in range(len(first))] == sorted(first.values())


def test_sequences_can_be_built_from_the_result(spark):
    rng = random.Random(7)
    rows = [(i, _prose(rng, rng.choice([5, 50, 900])), None, "s", 0) for i in range(40)]
    mixed = corpus_pipeline.order_by_mix(spark, spark.createDataFrame(rows, SCHEMA.replace("SLOT", "n")), "")
    sequences = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, mixed, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        tokens = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(tokens)
        tokens += np.frombuffer(r.ids, "<u4").tolist()
    encode = packing._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    assert max(map(len, sequences.values())) <= 1024
    assert Counter(t for s in sequences.values() for t in s) == Counter(t for r in rows for t in [*encode(r[1]), 2])


def test_rows_stay_in_their_band(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 40)) for i in range(1000)]
    packed = packing.pack_in_order(spark.createDataFrame(rows, "i long, length long").coalesce(1), capacity=40, band=100).orderBy("i").collect()
    bands = [[r.sequence_id for r in packed[i : i + 100]] for i in range(0, 1000, 100)]
    assert all(max(a) + 1 == min(b) for a, b in zip(bands, bands[1:]))
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 40


@pytest.mark.parametrize("kind", ["one", "equal", "rare", "many", "uneven"])
def test_schedule_stays_within_a_block_of_every_share(kind):
    rng = np.random.default_rng(3)
    weights = {"one": np.ones(1), "equal": np.ones(20), "rare": np.array([5, 3, 1, 0.001]), "many": rng.random(1000) + 0.05, "uneven": np.append(1000.0, rng.random(50) ** 3 + 0.01)}[kind]
    parts, exact = mixing.whole_parts(weights), weights / weights.sum()
    length = mixing.stretch_slots(parts)
    done, following = np.zeros(len(parts)), np.zeros(len(parts), int)
    for stretch in range(20):
        source, block = mixing.schedule(parts, stretch, length)
        took = np.zeros((length, len(parts)), np.int16)
        took[np.arange(length), source] = 1
        so_far = done + np.cumsum(took, axis=0)
        slots = stretch * length + np.arange(1, length + 1)
        assert np.abs(so_far - slots[:, None] * exact).max() < 1 + 1e-6  # weights are whole parts of 2 ** 40
        for s in np.unique(source):
            assert (block[source == s] == following[s] + np.arange((source == s).sum())).all()
            following[s] += (source == s).sum()
        done = so_far[-1]


def test_weights_of_very_many_sources_add_up():
    for weights in (np.append(1e12, np.ones(5000)), np.ones(7), np.zeros(0)):
        parts = mixing.whole_parts(weights)
        assert parts.sum() == mixing.WHOLE * (len(parts) > 0) and (parts >= mixing.WHOLE // mixing.RAREST).all()


def test_mix_places_every_document_once(docs):
    rows = mixing.mix_sources(docs, mixing.tempered_weights(docs, "source"), block_rows=2).collect()
    assert len(rows) == docs.count() == len({(r.mix_slot, r.mix_row) for r in rows})
    assert {r.mix_source for r in rows} == {r.source or "" for r in rows}
    given = docs.sparkSession.createDataFrame([("s1", 2.0), ("s2", 1.0), ("unused", 5.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, given, block_rows=2).collect()
    assert {(r.source, r.mix_source) for r in rows} == {(r.source, r.source if r.source in ("s1", "s2") else "") for r in rows}
    assert len(rows) == docs.count() == len({(r.mix_slot, r.mix_row) for r in rows})


def test_links_and_classes_match_all_pairs(docs, texts):
    grams = []
    for t in texts:
        w = WORD.findall(t or "")
        grams.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)})
    links, root = [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(grams[i] & grams[j])
            if both >= 0.8 * len(grams[i] | grams[j]) - 1e-9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    for block in (4, 2048):
        found = {r.doc_id: (r.class_id, r.links, r.is_first) for r in near_duplicates.near_duplicates(docs, block=block).collect()}
        assert found == {3 * i: (3 * root[i], links[i], root[i] == i) for i in range(len(texts))}


def _scan(texts):
    """What a scan of all windows of 100 bytes removes: kept bytes, size, removed bytes and spans by id."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            window = data[s : s + 100]
            if window in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(window)
        expected[3 * i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    return expected


def _removed(docs, **sizes):
    return {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_passages.remove_repeated_passages(docs, **sizes).collect()}


def test_removed_bytes_match_a_scan_of_all_windows(docs, texts):
    assert _removed(docs, task_bytes=5000) == _scan(texts)


def test_texts_of_several_pieces_lose_repeats_only(docs, texts):
    assert _removed(docs, piece_bytes=1000) == _scan(texts)


def test_lines_common_to_many_texts_are_compared_in_small_groups(spark, monkeypatch):
    rng = random.Random(12)
    line, longer = _prose(rng, 12)[:70], _prose(rng, 30)[:98]
    texts = [f"{_prose(rng, 20)} {rng.choice('abc')}{rng.choice([line, longer])}{rng.choice('abc')}{rng.choice('de')} {_prose(rng, 20)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id * 3 as doc_id", "text")
    compare = repeated_passages._later_windows

    def small(table, length):
        assert table.num_rows < 100
        return compare(table, length)

    monkeypatch.setattr(repeated_passages, "_later_windows", small)
    for many in (2, 32):
        monkeypatch.setattr(repeated_passages, "MANY", many)
        assert _removed(docs, task_bytes=5000) == _scan(texts)


def test_fingerprints_share_long_passages(spark):
    rng = random.Random(8)
    one = _prose(rng, 80)
    rows = [(one, one), (one, "Zz " + one[40:140] + " and more"), (one, _prose(rng, 80).upper()), ("", None), ("short", "short"), ("short", "")]
    df = spark.createDataFrame(rows, "a string, b string").withColumns({"x": fingerprints.fingerprint("a"), "y": fingerprints.fingerprint("b")})
    got = [r[0] for r in df.select(fingerprints.likeness("x", "y")).collect()]
    assert got[0] == got[3] == got[4] == 1 and 0 < got[1] < 1 and got[2] == got[5] == 0
    near = spark.createDataFrame([(one[i : i + 73], one[i : i + 62]) for i in range(0, 200, 10)], "a string, b string")
    shared = near.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()
    assert np.mean([r[0] > 0 for r in shared]) > 0.8  # they share less than a window, so a few may miss
    first = df.select("x", fingerprints.fingerprint_positions("a")).first()
    assert len(first[0]) == 8 * len(first[1]) and first[1] == sorted(first[1])
    assert max(np.diff(first[1])) <= fingerprints.WINDOW - fingerprints.GRAM + 1


def test_measures_match_plain_python(docs, texts):
    found = {r.doc_id: r for r in host_quality.judge_hosts(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if count[w] > 1 for k in range(j, j + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[3 * i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_forward_backward_matches_enumeration():
    from itertools import product

    rng = np.random.default_rng(1)
    potentials, move = rng.random((6, 2)) + 0.1, rng.random((2, 2)) + 0.1
    row = np.array([0, 0, 0, 0, 1, 1])
    expected = np.zeros((6, 2))
    for a, b in ((0, 4), (4, 6)):
        total = np.zeros((b - a, 2))
        for path in product((0, 1), repeat=b - a):
            weight = move[:, path[0]].sum() * np.prod([potentials[a + i, s] for i, s in enumerate(path)]) * np.prod([move[x, y] for x, y in zip(path, path[1:])])
            for i, s in enumerate(path):
                total[i, s] += weight
        expected[a:b] = total / total.sum(axis=1, keepdims=True)
    assert np.allclose(languages.word_probabilities(potentials, row, move), expected)
    stretch, languages.STRETCH = languages.STRETCH, 2
    try:
        assert np.allclose(languages.word_probabilities(potentials, row, move), expected)
    finally:
        languages.STRETCH = stretch


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    kinds = {"aa": ["ka", "lo", "mi", "po"], "bb": ["ru", "se", "ty", "va"]}
    rows = []
    for i in range(400):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 5 == 0)
        words = _prose(rng, 60, kinds[lang]).split()
        if toxic:  # an invented insult in changing spellings
            words[rng.randrange(60)] = "zgrumbl" + rng.choice(["e", "ing", "er", "oo"])
        rows.append((i, " ".join(words), lang, toxic, i % 4 == 1 or i % 20 == 0))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, held boolean")
    odd = spark.createDataFrame([(-1, None, None, None, True), (-2, "", None, None, True), (-3, "12 34 !", None, None, True)], df.schema)
    model = languages.fit_languages(df, F.when(~F.col("held"), F.col("lang")))
    found = {r.doc_id: r for r in languages.label_languages(df.union(odd), model).collect()}
    assert all(found[i].lang_pred == "und" for i in (-1, -2, -3))
    assert np.mean([r.lang == r.lang_pred for r in found.values() if r.held and r.doc_id >= 0]) > 0.98
    model = toxicity.fit_toxicity(df, F.when(~F.col("held"), F.col("toxic")))
    found = [r for r in toxicity.score_toxicity(df.union(odd), model).collect() if r.held]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert np.mean([r.toxic == r.predicted for r in found if r.doc_id >= 0]) > 0.95


def test_unlabelled_and_mixed_texts_stay_in_the_corpus(spark):
    rng = random.Random(11)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["ru", "se", "ty"], "cc": ["ge", "wu", "xo"]}
    rows = [(i, _prose(rng, 40, kinds[k]), k, "s", 0) for i, k in enumerate([*kinds] * 40)]
    rows += [(900, " ".join(_prose(rng, 40, k) for k in kinds.values()), None, "s", 0), (901, "12 34 !", None, "s", 0), (902, None, "aa", "s", 0)]
    df = spark.createDataFrame(rows, SCHEMA.replace("SLOT", "n"))
    expected = {*range(120), 900}
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, df, "").collect()} == expected
    unlabelled = df.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == expected
