"""Jobs on the versions of songs, and honest estimates of the models' worth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.operators import cleaning as C
from trackframe.operators import features as X
from trackframe.operators import regression as R
from trackframe.operators import songs as S
from trackframe.plans import ml
from trackframe.sources.storage import job_folder, stored_table
from trackframe.sources.tables import read_tracks


def song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song of every track id: re-releases, remixes and lofi copies belong together."""
    return S.song_versions(read_tracks(spark, data_dir))


def cross_validate_by_song(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Popularity of every complete track, predicted by a linear model that saw no version of its song.

    A song lies whole in one fold, chosen by its id and the seed. The errors of each
    fold and of all together (null fold) are written to the run's folder.
    """
    numeric = [c for c in X.LINEAR11 if not c.endswith("_index")]
    tracks = read_tracks(spark, data_dir)
    rows = tracks.where(X.complete(["popularity", *numeric])).join(S.song_versions(tracks).select("track_id", "song_id"), "track_id")
    rows = rows.select(
        "track_id", "song_id", F.pmod(F.xxhash64("song_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold"),
        C.to_int_col("popularity", "truncate").alias("popularity"), "artists", "genres", *numeric,
    )
    rows = stored_table(X.index_category_folds(stored_table(rows, "song_folds"), "fold", folds).drop("artists", "genres"), "fold_features")
    out = job_folder(spark, "cross_validate_by_song")
    for fold in range(folds):
        indexed = X.assemble(rows.withColumns({c: F.col(c)[fold] for c in ("artists_index", "genres_index")}), X.LINEAR11)
        learnt = indexed.where(F.col("fold") != fold)
        if learnt.isEmpty():  # all rows are of one fold: nothing to learn from
            predicted = indexed.withColumn("prediction", F.lit(None).cast("double"))
        else:
            predicted = R.predict(R.fit_least_squares(learnt, "features", "popularity"), indexed, "features")
        predicted.where(F.col("fold") == fold).select("track_id", "song_id", "fold", "popularity", "prediction").write.mode("append").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    errors = [R.regression_metrics(predictions.where(F.col("fold") == f)).withColumn("fold", F.lit(f)) for f in range(folds)]
    errors.append(R.regression_metrics(predictions).withColumn("fold", F.lit(None).cast("int")))
    reduce(DataFrame.unionByName, errors).write.json(f"{out}/errors")
    return predictions


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often recommended tracks share a genre with the requested one, by rank, against chance.

    Chance is the share of all candidates that share one. It is counted once for each
    different set of genres, not for each pair of tracks.
    """
    requests = ml.unique_requests(spark, data_dir).select("request_id", F.col("track_id").alias("seed_id"))
    answers = ml.similar_tracks_batch(spark, data_dir).join(requests, "request_id").where("track_id != seed_id")
    answers = answers.groupBy("seed_id", "rank", "track_id").agg(F.count(F.lit(1)).alias("n"))

    genres = read_tracks(spark, data_dir).select("track_id", "genres").distinct().select("track_id", F.explode(parse_list_text("genres")).alias("genre"))
    sets = stored_table(genres.groupBy("track_id").agg(F.array_sort(F.collect_set("genre")).alias("genres")), "track_genres")
    candidates = ml.candidates(spark, data_dir).groupBy("track_id").agg(F.count(F.lit(1)).alias("rows"))
    total = candidates.agg(F.sum("rows")).scalar()

    kinds = candidates.join(sets, "track_id").groupBy("genres").agg(F.sum("rows").alias("rows"))
    seeds = answers.select(F.col("seed_id").alias("track_id")).distinct().join(sets, "track_id", "left")
    asked = seeds.select("genres").where("genres is not null").distinct()
    alike = S.rows_alike(asked, kinds, "genres")
    chance = seeds.join(candidates, "track_id").join(alike, "genres", "left").select(
        F.col("track_id").alias("seed_id"), F.col("genres").alias("seed_genres"),
        # The track's own rows are no candidates; they are among the matches if it has genres.
        (F.coalesce(F.col("alike") - F.col("rows"), F.lit(0)) / F.nullif(total - F.col("rows"), F.lit(0))).alias("chance"),
    )
    judged = answers.join(chance, "seed_id").join(sets, "track_id", "left")
    match = F.coalesce(F.arrays_overlap("genres", "seed_genres"), F.lit(False)).cast("long")
    ranks = judged.groupBy("rank").agg(
        F.sum("n").alias("recommendations"),
        (F.sum(match * F.col("n")) / F.sum("n")).alias("match_rate"),
        (F.sum(F.col("chance") * F.col("n")) / F.sum("n")).alias("chance_rate"),
    )
    return ranks.withColumn("lift", F.col("match_rate") / F.nullif("chance_rate", F.lit(0.0)))
