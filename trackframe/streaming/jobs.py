"""The stream jobs: running genre-market totals, artist and genre means, merged
JSON records and request answering.

Each takes a folder where Parquet files land, an output folder and a checkpoint.
Run again with the same folders, it goes on with what has landed since.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions import clean_double, parse_list_text, round_half_away
from trackframe.operators import cleaning as C
from trackframe.operators.recommend import answer_requests, partitioned
from trackframe.sources import json_files as J
from trackframe.sources.storage import stored_table
from trackframe.streaming.common import batch_writer, landing_stream, read_batches, run_available

MERGED_SCHEMA = "file_name string, position long, record_json string, landed_at timestamp"
ANSWER_SCHEMA = "request_id long, rank int, track_id string, distance double"
ARTIST_SCHEMA = "artist string, popularity_sum double, track_count long"
GENRE_SCHEMA = "genre string, known_sum double, known long, missing long"


def _start(stream: DataFrame, checkpoint: str, writer, mode: str = "append"):
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )


def genre_market_totals(spark: SparkSession, landing: str, schema, out: str, checkpoint: str) -> None:
    """Running (genre, market) pair counts. The aggregate state lives in the
    checkpoint; each batch writes the complete totals (one row per pair, a
    bounded set) to its own folder, so the newest folder is the table."""
    tracks = landing_stream(spark, landing, schema)
    pairs = tracks.select(
        F.explode(parse_list_text("genres")).alias("genre"),
        parse_list_text("available_markets").alias("_m"),
    ).select("genre", F.explode("_m").alias("market"))
    totals = pairs.groupBy("genre", "market").agg(F.count(F.lit(1)).alias("count"))
    run_available(_start(totals, checkpoint, batch_writer(out, lambda b, _: b), mode="complete"))


def artist_means(spark: SparkSession, landing: str, schema, out: str, checkpoint: str, mean: float | None) -> None:
    """Running sum and count of popularity per artist over cleaned rows
    (imputing with the fixed ``mean``). Update mode: each batch writes only
    the artists it changed; the newest row per artist is current."""
    tracks = landing_stream(spark, landing, schema)
    cleaned = C.clean_tracks(tracks, mean=F.lit(mean).cast("double"))
    pairs = cleaned.select(F.explode(parse_list_text("artists")).alias("artist"), "popularity")
    sums = pairs.groupBy("artist").agg(
        F.sum(F.col("popularity").cast("double")).alias("popularity_sum"), F.count(F.lit(1)).alias("track_count")
    )
    run_available(_start(sums, checkpoint, batch_writer(out, lambda b, _: b), mode="update"))


def current_artist_means(spark: SparkSession, out: str) -> DataFrame:
    """Each artist's newest mean and row count from the table of :func:`artist_means`."""
    newest = read_batches(spark, out, ARTIST_SCHEMA).groupBy("artist").agg(
        F.max_by(F.struct("popularity_sum", "track_count"), "batch").alias("s")
    )
    return newest.select("artist", (F.col("s.popularity_sum") / F.col("s.track_count")).alias("average_popularity"), F.col("s.track_count").alias("track_count"))


def genre_popularity_sums(spark: SparkSession, landing: str, schema, out: str, checkpoint: str) -> None:
    """Sums for the mean popularity of each genre over landed JSON track files.

    A missing popularity counts as the mean of all values received in the end,
    which no batch knows. So each batch writes, for every genre, the sum and
    number of the known values and the number of missing ones, and under a null
    genre the same for all rows before cleaning. A repeated batch replaces its
    own folder. Names of malformed files go to ``malformed``.
    """
    files = landing_stream(spark, landing, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = J.parsed_files(batch)
        J.malformed_files(parsed).write.mode("overwrite").parquet(os.path.join(out, "malformed", f"batch={batch_id:012d}"))
        rows = J.track_rows(stored_table(J.merged_records(parsed), "landed_records")).withColumn("_value", clean_double("popularity"))
        valid = C.filter_unit_features(rows).withColumn("_value", round_half_away("_value")).filter("_value IS NULL OR _value BETWEEN 0 AND 100")
        by_genre = valid.select(F.explode(parse_list_text("genres")).alias("genre"), "_value")
        sums = [F.coalesce(F.sum("_value"), F.lit(0.0)).alias("known_sum"), F.count("_value").alias("known"), F.count_if(F.col("_value").isNull()).alias("missing")]
        total = rows.agg(*sums).select(F.lit(None).cast("string").alias("genre"), "*")
        by_genre.groupBy("genre").agg(*sums).unionByName(total).write.mode("overwrite").parquet(os.path.join(out, "sums", f"batch={batch_id:012d}"))

    run_available(_start(files, checkpoint, handle))


def current_genre_popularity(spark: SparkSession, out: str) -> DataFrame:
    """Mean popularity and row count of each genre over all files received so far."""
    sums = read_batches(spark, os.path.join(out, "sums"), GENRE_SCHEMA)
    sums = sums.groupBy("genre").agg(*[F.sum(c).alias(c) for c in ("known_sum", "known", "missing")])
    total = sums.filter("genre IS NULL").agg(F.sum("known_sum").alias("s"), F.sum("known").alias("n")).select(F.expr("s / nullif(n, 0)").alias("fill"))
    # The mean of values beyond 0..100 may itself be out of range; such rows are dropped in cleaning.
    fill = total.select(round_half_away("fill").alias("fill")).filter("fill BETWEEN 0 AND 100").scalar()
    filled = sums.filter("genre IS NOT NULL").withColumn("_fill", fill)
    filled = filled.withColumn("track_count", F.col("known") + F.when(F.col("_fill").isNotNull(), F.col("missing")).otherwise(0))
    mean = (F.col("known_sum") + F.coalesce(F.col("_fill") * F.col("missing"), F.lit(0.0))) / F.col("track_count")
    return filled.filter("track_count > 0").select("genre", mean.alias("average_popularity"), "track_count")


def merge_landed_files(spark: SparkSession, landing: str, schema, out: str, checkpoint: str) -> None:
    """Merged JSON records per batch of landed files, in order of arrival, with
    a malformed-file report per batch."""
    files = landing_stream(spark, landing, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = J.parsed_files(batch, keep=("landed_at",))
        J.malformed_files(parsed).write.mode("overwrite").parquet(
            os.path.join(out, "malformed", f"batch={batch_id:012d}")
        )
        recs = J.merged_records(parsed, keep=("landed_at",)).select(
            "file_name", "position", F.to_json("record").alias("record_json"), "landed_at"
        ).orderBy("landed_at", "file_name", "position")
        recs.write.mode("overwrite").parquet(os.path.join(out, "records", f"batch={batch_id:012d}"))

    run_available(_start(files, checkpoint, handle))


def answer_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str, cands: DataFrame) -> None:
    """Answer each request id once: repeated ids are dropped by streaming
    de-duplication state (no watermark, so late requests are still answered).

    Each batch reads all candidates, however few its requests, so it takes up to
    1,000 files. The candidates are partitioned once for all batches.
    """
    requests = landing_stream(spark, landing, schema, files_per_batch=1000).dropDuplicates(["request_id"])
    catalogue = cache(lambda: partitioned(cands))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        answers = answer_requests(batch, cands, catalogue=catalogue())
        answers.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))
        batch.unpersist()

    run_available(_start(requests, checkpoint, handle))
