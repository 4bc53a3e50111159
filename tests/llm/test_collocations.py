"""Phrases compared with plain counting. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackframe.llm import collocations as C


def plain(rows, least, longest, covered):
    times, total = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    times[lang or "und", *words[i : i + k]] += 1
    found = {p: a for p, a in times.items() if len(p) > 2 and a >= least}
    result = {}
    for p, a in found.items():
        lang, *w = p
        cuts = [(1_000_000 * a * a // (times[lang, *w[:k]] * times[lang, *w[k:]]), k) for k in range(1, len(w))]
        inside = any(q[0] == lang and len(q) > len(p) and 100 * b >= covered * a and any(list(q[i : i + len(w)]) == w for i in range(1, len(q) - len(w) + 1)) for q, b in found.items())
        if not inside:
            score, k = min(cuts)
            result[lang, " ".join(w)] = (a, times[lang, *w[:k]], times[lang, *w[k:]], total[lang], score)
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "New", "york", "city", "é", "x", "state", "un", "it", "a\x00b", *(f"w{i}" for i in range(60))]
    weights = [9, 3, 8, 5, 5, 3, 2, 2, 2, 2, 2, 2, *([1] * 60)]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", " ! "]
    made = [(rng.choice(["en", "en", "de", None]), "".join(w + rng.choice(gaps) for w in rng.choices(words, weights, k=rng.randint(1, 60)))) for _ in range(250)]
    return made + [("en", None), ("en", ""), ("de", " \n "), ("en", "new york city "), ("fr", "seul")] + [("en", "same text here")] * 12 + [("de", "of the " * 800)]


@pytest.mark.parametrize("longest, sample, bits", [(3, 0.25, 20), (3, 0.0, 12), (4, 1.0, 20)])
def test_phrases_match_plain_counting(spark, rows, longest, sample, bits):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "group": F.lit("g")}).repartition(3)
    found = {(r.group, r.phrase): tuple(r)[2:] for r in C.collocations(docs, least=5, longest=longest, sample=sample, bits=bits).collect()}
    assert found == plain(rows, 5, longest, 50)


def test_long_texts_are_cut_without_loss():
    import pyarrow as pa

    text = pa.array(["one two. three four  five, six " * 40, "short text", None])
    whole = Counter()
    for size in (1 << 20, 64, 7):
        found = Counter()
        for words in C.words_of(text, 3, size):
            names = words.known.to_pylist()
            for length in (1, 2, 3):
                if len(words.number) >= length:
                    for i in words.whole(length).nonzero()[0]:
                        found[tuple(names[n] for n in words.number[i : i + length])] += 1
        whole = whole or found
        assert found == whole
    assert whole[b"one", b"two"] == 40 and whole[b"five", b"six"] == 0 and whole[b"three", b"four", b"five"] == 40 and not whole[b"text", b"short"]


def test_scores_of_huge_counts_are_exact(spark, monkeypatch):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_003
    counts = spark.createDataFrame([("en", None, 0, 10 * r), ("en", "a", 1, l), ("en", "b", 1, r), ("en", "a b", 2, a)], "group string, phrase string, size int, times long")
    monkeypatch.setattr(C, "common_phrases", lambda *args: None)
    monkeypatch.setattr(C, "exact_counts", lambda *args: counts)
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert [tuple(r) for r in C.collocations(docs).collect()] == [("en", "a b", a, l, r, 10 * r, 1_000_000 * a * a // (l * r))]


def test_best_phrases_and_empty_tables(spark, rows):
    found = spark.createDataFrame([("en", p, a, s) for p, a, s in [("b", 5, 9), ("a", 5, 9), ("c", 6, 9), ("d", 9, 8)]], "group string, phrase string, a long, score long")
    assert [(r.rank, r.phrase) for r in C.best_collocations(found, 3).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
