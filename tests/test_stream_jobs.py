"""Stream jobs equal their batch jobs, also when files land between two runs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from trackframe.operators import cleaning as C
from trackframe.operators.analytics import artist_popularity, genre_popularity
from trackframe.plans import ingest_json, ml, streams
from trackframe.sources import json_files as J
from trackframe.sources.tables import read_table, read_tracks
from trackframe.streaming import jobs as S
from trackframe.streaming.common import  read_batches


def _rows(df, cols=None):
    plain = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(map(plain, r)) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def _in_two_drops(df, folder, run):
    """Half of the rows land and the stream runs; then the rest, and it runs again."""
    landing, out, checkpoint = (os.path.join(folder, p) for p in ("landing", "out", "checkpoint"))
    half = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    for part in (0, 1):
        df.filter(half == part).write.mode("append").parquet(landing)
        run(landing, out, checkpoint)
    run(landing, out, checkpoint)  # nothing new: no change
    return out


def _track_rows(spark, folder):
    return ingest_json.typed_records(spark, folder).drop("file_name", "position")


def test_artist_means(spark, small, tmp_path):
    tracks = read_tracks(spark, small)
    want = _rows(artist_popularity(C.clean_tracks(tracks)))
    cols = ["artist", "average_popularity"]
    assert _rows(streams.artist_popularity_stream(spark, small), cols) == want
    mean = tracks.select(C.mean_scalar(tracks)).first()[0]
    out = _in_two_drops(tracks, str(tmp_path), lambda *folders: S.artist_means(spark, folders[0], tracks.schema, *folders[1:], mean))
    assert _rows(S.current_artist_means(spark, out), cols) == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_genre_popularity(spark, tmp_path, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    files = read_table(spark, folder, "track_files")
    want = _rows(genre_popularity(C.clean_tracks(_track_rows(spark, folder))))
    assert _rows(streams.genre_popularity_stream(spark, folder)) == want
    out = _in_two_drops(files, str(tmp_path), lambda *folders: S.genre_popularity_sums(spark, folders[0], files.schema, *folders[1:]))
    assert _rows(S.current_genre_popularity(spark, out)) == want


def test_merged_files(spark, small, tmp_path):
    files = read_table(spark, small, "track_files")
    cols = ["file_name", "position", "record_json"]
    want = _rows(ingest_json.merge_json_files(spark, small), cols)
    got = streams.merge_json_files_stream(spark, small)
    assert _rows(got, cols) == want and got.filter("landed_at IS NULL").isEmpty()
    out = _in_two_drops(files, str(tmp_path), lambda *folders: S.merge_landed_files(spark, folders[0], files.schema, *folders[1:]))
    assert _rows(read_batches(spark, f"{out}/records", S.MERGED_SCHEMA), cols) == want


@pytest.mark.parametrize("run", [S.genre_popularity_sums, S.merge_landed_files])
def test_many_small_files_are_parsed_together_and_once(spark, small, tmp_path, monkeypatch, run):
    files, calls, parse = read_table(spark, small, "track_files"), [], J.with_parsed
    files.repartition(20).write.parquet(str(tmp_path / "landing"))
    monkeypatch.setattr(J, "with_parsed", lambda *a: calls.append(a) or parse(*a))
    run(spark, str(tmp_path / "landing"), files.schema, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert len(calls) == 1


def test_answers(spark, small, tmp_path):
    requests = read_table(spark, small, "recommend_requests")
    cols = ["request_id", "rank", "track_id"]
    want = _rows(ml.similar_tracks_batch(spark, small), cols)
    assert _rows(streams.similar_tracks_stream(spark, small), cols) == want
    cands = ml.candidates(spark, small)
    out = _in_two_drops(requests, str(tmp_path), lambda *folders: S.answer_stream(spark, folders[0], requests.schema, *folders[1:], cands))
    assert _rows(read_batches(spark, out, S.ANSWER_SCHEMA), cols) == want
