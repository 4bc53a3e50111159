"""A published genre map that follows the newest export of every track.

For each batch of landed files the output folder gets

* ``tracks``: the newest record of each track that the batch changed,
* ``totals``: the number of tracks for every genre and market since the start,
* ``changes``: bulk files that put or remove the documents of changed pairs,
* ``malformed``: the names of files that failed to parse.

Each has a folder for every batch and depends on earlier batches only, so a batch
that is repeated after a failure replaces its own folders and counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.operators.geo import genre_market_map
from trackframe.operators.trends import EXPORT_ORDER, exported_tracks
from trackframe.sources import json_files as J
from trackframe.sources.sinks import write_index_changes
from trackframe.sources.storage import stored_table
from trackframe.streaming.common import batch_ids, landing_stream, read_batches, run_available

_STATE = "struct<exported_at: timestamp, landed_at: timestamp, file_name: string, position: long, genres: string, available_markets: string>"
TRACK_SCHEMA = f"track_id string, newest {_STATE}"
TOTAL_SCHEMA = "genre string, market string, count long"


def _pairs(changed: DataFrame, state: str, change: int) -> DataFrame:
    genres = changed.select(F.explode(parse_list_text(f"{state}.genres")).alias("genre"), parse_list_text(f"{state}.available_markets").alias("_m"))
    return genres.select("genre", F.explode("_m").alias("market")).groupBy("genre", "market").agg((F.count(F.lit(1)) * change).alias("count"))


def follow_genre_map(spark: SparkSession, landing: str, schema, out: str, checkpoint: str, countries: DataFrame, index: str = "geo_genre") -> None:
    """Works through the JSON track files that have landed since the last run."""
    folder = lambda kind, batch_id: os.path.join(out, kind, f"batch={batch_id:012d}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = J.parsed_files(batch, keep=("exported_at", "landed_at"))
        J.malformed_files(parsed).write.mode("overwrite").parquet(folder("malformed", batch_id))
        newest = F.max(F.struct(*EXPORT_ORDER, "genres", "available_markets")).cast(_STATE).alias("newest")
        incoming = stored_table(exported_tracks(parsed).groupBy("track_id").agg(newest), "incoming_tracks")
        known = read_batches(spark, os.path.join(out, "tracks"), TRACK_SCHEMA).where(F.col("batch") < batch_id)
        known = known.join(incoming.select("track_id"), "track_id", "left_semi").groupBy("track_id").agg(F.max("newest").alias("earlier"))
        changed = incoming.join(known, "track_id", "left").where("earlier IS NULL OR newest > earlier")
        changed = stored_table(changed, "changed_tracks")
        changed.select("track_id", "newest").write.mode("overwrite").parquet(folder("tracks", batch_id))

        before = [i for i in batch_ids(spark, os.path.join(out, "totals")) if i < batch_id]
        totals = spark.read.schema(TOTAL_SCHEMA).parquet(folder("totals", max(before))) if before else spark.createDataFrame([], TOTAL_SCHEMA)
        steps = _pairs(changed, "newest", 1).unionByName(_pairs(changed, "earlier", -1)).withColumn("_changed", F.lit(True))
        totals = totals.withColumn("_changed", F.lit(False)).unionByName(steps).groupBy("genre", "market")
        totals = stored_table(totals.agg(F.sum("count").alias("count"), F.bool_or("_changed").alias("_changed")), "map_totals")
        action = F.when(F.col("count") == 0, "delete").otherwise("put").alias("action")
        documents = genre_market_map(totals.where("_changed"), countries).select("*", action)
        write_index_changes(documents, index, folder("changes", batch_id), ("genre", "market"))
        totals.where("count > 0").drop("_changed").write.mode("overwrite").parquet(folder("totals", batch_id))

    files = landing_stream(spark, landing, schema)
    run_available(files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start())


def current_genre_map(spark: SparkSession, out: str, countries: DataFrame) -> DataFrame:
    """The map as the newest batch left it; empty before the first one."""
    ids = batch_ids(spark, os.path.join(out, "totals"))
    newest = os.path.join(out, "totals", f"batch={max(ids, default=0):012d}")
    totals = spark.read.schema(TOTAL_SCHEMA).parquet(newest) if ids else spark.createDataFrame([], TOTAL_SCHEMA)
    return genre_market_map(totals, countries)
