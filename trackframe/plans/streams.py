"""Stream jobs over the tables of a folder.

Each job reads its table as a stream, works through what has landed and returns
the figures from the stream's output table. The streams themselves, with
folders and checkpoints of the caller's choice, are in ``trackframe.streaming``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators.cleaning import mean_scalar
from trackframe.plans import ml
from trackframe.sources.storage import job_folder
from trackframe.sources.tables import read_countries, read_table, read_tracks, table_path
from trackframe.streaming import jobs as S
from trackframe.streaming.common import latest_batch, read_batches
from trackframe.streaming.live_map import current_genre_map, follow_genre_map


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """The output table and the checkpoint of one run."""
    root = job_folder(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def genre_market_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "genre_market_counts_stream")
    S.genre_market_totals(spark, table_path(data_dir, "tracks"), read_tracks(spark, data_dir).schema, out, checkpoint)
    return latest_batch(spark, out).select("genre", "market", "count")


def artist_popularity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = read_tracks(spark, data_dir)
    mean = tracks.select(mean_scalar(tracks)).first()
    out, checkpoint = _folders(spark, "artist_popularity_stream")
    S.artist_means(spark, table_path(data_dir, "tracks"), tracks.schema, out, checkpoint, mean[0] if mean else None)
    return S.current_artist_means(spark, out)


def genre_popularity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "track_files")
    out, checkpoint = _folders(spark, "genre_popularity_stream")
    S.genre_popularity_sums(spark, table_path(data_dir, "track_files"), files.schema, out, checkpoint)
    return S.current_genre_popularity(spark, out)


def merge_json_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "track_files")
    out, checkpoint = _folders(spark, "merge_json_files_stream")
    S.merge_landed_files(spark, table_path(data_dir, "track_files"), files.schema, out, checkpoint)
    return read_batches(spark, os.path.join(out, "records"), S.MERGED_SCHEMA).select("file_name", "position", "record_json", "landed_at")


def similar_tracks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "recommend_requests")
    cands = ml.candidates(spark, data_dir)
    out, checkpoint = _folders(spark, "similar_tracks_stream")
    S.answer_stream(spark, table_path(data_dir, "recommend_requests"), requests.schema, out, checkpoint, cands)
    return read_batches(spark, out, S.ANSWER_SCHEMA).select("request_id", "rank", "track_id", "distance")


def live_genre_map(spark: SparkSession, data_dir: str) -> DataFrame:
    files, countries = read_table(spark, data_dir, "track_files"), read_countries(spark, data_dir)
    out, checkpoint = _folders(spark, "live_genre_map")
    follow_genre_map(spark, table_path(data_dir, "track_files"), files.schema, out, checkpoint, countries)
    return current_genre_map(spark, out, countries)
