"""Versions of songs, and the estimates that keep them apart, against plain computations."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.operators import features
from trackframe.operators import songs as S
from trackframe.plans import ml
from trackframe.plans import songs as P
from trackframe.sources.tables import read_tracks


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain_songs(rows):
    """track_id to the smallest id of its song, by merging sets one by one."""
    parent = {r.track_id: r.track_id for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for r in rows:
        title = re.sub(r"( |\(remix\)|\(lofi\))+\Z", "", (r.track_name or "").lower().lstrip(" "))
        for artist in (r.names or []) if title else []:
            a, b = sorted((top(first.setdefault((title, artist), r.track_id)), top(r.track_id)), key=str.encode)
            parent[b] = a
    return {x: top(x) for x in parent}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_song_versions(spark, name):
    want = plain_songs(read_tracks(spark, _folder(name)).select("track_id", "track_name", parse_list_text("artists").alias("names")).collect())
    size = Counter(want.values())
    got = P.song_versions(spark, _folder(name)).collect()
    assert sorted((r.track_id, r.song_id, r.versions) for r in got) == sorted((t, s, size[s]) for t, s in want.items())


def test_titles_and_long_chains(spark):
    # Made-up tracks: each shares an artist with the next, so all are one song.
    chain = [(f"t{i:03d}", [" Neon (Lofi) (Remix) ", "NEON", "neon  (remix)"][i % 3], f"['a{i}', 'a{i + 1}']") for i in range(70)]
    alone = [("x1", None, "['a1']"), ("x2", " (Remix)", "['a1']"), ("x3", "neon", None), ("x4", "neon (live)", "['a1']")]
    df = spark.createDataFrame(chain[::-1] + alone + chain[:3], "track_id string, track_name string, artists string")
    got = {r.track_id: (r.song_id, r.versions) for r in S.song_versions(df).collect()}
    assert got == {t: ("t000", 70) for t, *_ in chain} | {t: (t, 1) for t, *_ in alone}
    assert S.song_versions(df.limit(0)).collect() == []


def test_predictions_come_from_other_songs(spark, small):
    rows = P.cross_validate_by_song(spark, small).collect()
    songs = {r.track_id: r.song_id for r in P.song_versions(spark, small).collect()}
    fold = {r.song_id: r.fold for r in rows}
    assert all(songs[r.track_id] == r.song_id and fold[r.song_id] == r.fold for r in rows) and set(fold.values()) == {0, 1, 2}

    numeric = ["acousticness", "energy", "instrumentalness", "liveness", "loudness", "mode", "speechiness", "tempo", "valence"]
    tracks = [r for r in read_tracks(spark, small).collect() if all(r[c] is not None and r[c] == r[c] for c in ["popularity", *numeric])]
    assert len(tracks) == len(rows)
    want = []
    for f in range(3):
        seen = [r for r in tracks if fold[songs[r.track_id]] != f]
        columns = []
        for c in ("artists", "genres"):
            count = Counter(r[c] for r in seen if r[c] is not None)
            index = {x: i for i, x in enumerate(sorted(count, key=lambda x: (-count[x], x.encode())))}
            columns.append(lambda r, c=c, index=index: index.get(r[c], len(index)))
        matrix = lambda rs: np.array([[1.0, *(g(r) for g in columns), *(r[c] for c in numeric)] for r in rs])
        weights = np.linalg.lstsq(matrix(seen), np.array([int(r.popularity) for r in seen], float), rcond=None)[0]
        held = [r for r in tracks if fold[songs[r.track_id]] == f]
        want += [(r.track_id, int(r.popularity), p) for r, p in zip(held, matrix(held) @ weights)]
    got = sorted((r.track_id, r.popularity, r.prediction) for r in rows)
    for g, w in zip(got, sorted(want)):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2], rel=1e-6)


@pytest.mark.parametrize("job", [P.cross_validate_by_song, ml.fit_linear_popularity, ml.predict_popularity])
def test_linear_jobs_look_up_each_text_once(spark, small, monkeypatch, job):
    looked_up, apply = [], features.apply_dictionary
    monkeypatch.setattr(features, "apply_dictionary", lambda df, col, *args, **kw: looked_up.append(col) or apply(df, col, *args, **kw))
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert looked_up == ["artists", "genres"] and "Join" not in plan


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recommendations_against_all_pairs(spark, name):
    genres = {}
    for r in read_tracks(spark, _folder(name)).select("track_id", parse_list_text("genres").alias("g")).collect():
        genres.setdefault(r.track_id, set()).update(r.g or ())
    ids = [r.track_id for r in ml.candidates(spark, _folder(name)).select("track_id").collect()]
    seed = {r.request_id: r.track_id for r in ml.unique_requests(spark, _folder(name)).collect()}
    alike = lambda a, b: bool(genres[a] & genres[b])
    ranks, chance = {}, {}
    for r in ml.similar_tracks_batch(spark, _folder(name)).collect():
        s = seed[r.request_id]
        if s != r.track_id:
            if s not in chance:
                chance[s] = np.mean([alike(s, t) for t in ids if t != s])
            ranks.setdefault(r["rank"], []).append((alike(s, r.track_id), chance[s]))
    got = {r["rank"]: r for r in P.evaluate_recommendations(spark, _folder(name)).collect()}
    assert got.keys() == ranks.keys()
    for rank, found in ranks.items():
        match, by_chance = np.mean(found, axis=0)
        assert (got[rank].recommendations, got[rank].match_rate) == (len(found), pytest.approx(match))
        assert got[rank].chance_rate == pytest.approx(by_chance)
        assert got[rank].lift == (pytest.approx(match / by_chance) if by_chance else None)


def test_rows_alike_match_plain_comparison(spark):
    rng = random.Random(3)
    sets = sorted({tuple(sorted(rng.sample("abcdefghijklmnop", rng.choice([1, 2, 3, 4, 6])))) for _ in range(150)})
    kinds = [(list(s), rng.randrange(1, 9)) for s in sets]
    asked = sets[::2] + [("q", "z")]
    found = S.rows_alike(spark.createDataFrame([(list(s),) for s in asked], "genres array<string>"), spark.createDataFrame(kinds, "genres array<string>, rows long"), "genres", most=3)
    want = {s: sum(n for k, n in kinds if set(k) & set(s)) for s in asked if s != ("q", "z")}
    assert {tuple(r.genres): r.alike for r in found.collect()} == want


def test_chance_needs_no_pairs_of_genre_sets(spark):
    """Many different sets that all share a genre, made up for the test, are not paired."""
    sets = spark.range(3000).select(F.array(F.lit("a"), F.concat(F.lit("g"), F.lpad("id", 5, "0"))).alias("genres"))
    found = S.rows_alike(sets, sets.withColumn("rows", F.lit(1).cast("long")), "genres")
    assert found.agg(F.min("alike"), F.max("alike"), F.count("*")).first()[:] == (3000, 3000, 3000)
