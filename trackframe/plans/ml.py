"""Feature, model and recommendation jobs over the track table."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from trackframe.operators import boosting as B
from trackframe.operators import cleaning as C
from trackframe.operators import clustering as K
from trackframe.operators import features as X
from trackframe.operators import recommend as N
from trackframe.operators import regression as R


from trackframe.sources.storage import job_folder, stored_table, table_of_session
from trackframe.sources.tables import read_table, read_tracks, table_path

MEASURES = ["acousticness", "energy", "instrumentalness", "liveness", "loudness", "mode",
            "speechiness", "tempo", "time_signature", "valence"]


# ---------------------------------------------------------------- features


def recommender_rows(spark: SparkSession, data_dir: str, tracks: DataFrame | None = None) -> DataFrame:
    """drop_missing rows (of ``tracks`` if given) with the explicit label indexed by frequency."""
    df = C.drop_missing(read_tracks(spark, data_dir) if tracks is None else tracks)
    df = df.withColumns({c: F.col(c).cast("double") for c in X.AUDIO6[:-1]})
    return X.index_category(df, "explicit", "explicit_index")


def audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.assemble(recommender_rows(spark, data_dir), X.AUDIO6, "features")


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommender_rows(spark, data_dir).select("track_id", "explicit", "explicit_index")


_PRESENT = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("acousticness", "energy", "liveness", "loudness", "tempo", "popularity")]
    + ["explicit IS NOT NULL"]
)
_AUDIO_CTE = f"""
dm AS (SELECT * FROM tracks WHERE {_PRESENT}),
lab AS (SELECT explicit, CAST(row_number() OVER (ORDER BY count(*) DESC, explicit) - 1 AS DOUBLE) AS explicit_index
        FROM dm GROUP BY explicit),
af AS (SELECT dm.*, lab.explicit_index,
              [acousticness, energy, liveness, loudness, tempo, lab.explicit_index] AS features
       FROM dm JOIN lab USING (explicit))"""

INDEX_CATEGORY_SQL = f"WITH {_AUDIO_CTE} SELECT track_id, explicit, explicit_index FROM af"
ASSEMBLE_FEATURES_SQL = f"WITH {_AUDIO_CTE} SELECT track_id, features FROM af"


def _unit_sql(src: str, out: str = "scaled") -> str:
    stds = ", ".join(f"stddev_samp(features[{i + 1}]) AS s{i}" for i in range(6))
    comps = ", ".join(f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE features[{i + 1}] / s{i} END" for i in range(6))
    return f"SELECT {src}.*, [{comps}] AS {out} FROM {src}, (SELECT {stds} FROM {src})"


def _minmax_sql(src: str, out: str = "scaled") -> str:
    stats = ", ".join(f"min(features[{i + 1}]) AS lo{i}, max(features[{i + 1}]) AS hi{i}" for i in range(6))
    comps = ", ".join(
        f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (features[{i + 1}] - lo{i}) / (hi{i} - lo{i}) END" for i in range(6)
    )
    return f"SELECT {src}.*, [{comps}] AS {out} FROM {src}, (SELECT {stats} FROM {src})"


def _l2_sql(src: str, col: str, out: str) -> str:
    norm = "sqrt(" + " + ".join(f"{col}[{i + 1}] * {col}[{i + 1}]" for i in range(6)) + ")"
    comps = ", ".join(f"CASE WHEN {norm} = 0 THEN 0.0 ELSE {col}[{i + 1}] / {norm} END" for i in range(6))
    return f"SELECT {src}.*, [{comps}] AS {out} FROM {src}"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return audio_features(spark, data_dir).select("track_id", "features")


def unit_variance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.scale_unit_variance(audio_features(spark, data_dir), "features", 6, "scaled")


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_variance_rows(spark, data_dir).select("track_id", "scaled")


SCALE_UNIT_VARIANCE_SQL = f"WITH {_AUDIO_CTE}, uv AS ({_unit_sql('af')}) SELECT track_id, scaled FROM uv"


def min_max_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.scale_min_max(audio_features(spark, data_dir), "features", 6, "scaled")


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_max_rows(spark, data_dir).select("track_id", "scaled")


SCALE_MIN_MAX_SQL = f"WITH {_AUDIO_CTE}, mm AS ({_minmax_sql('af')}) SELECT track_id, scaled FROM mm"


def normalize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.normalize_l2(unit_variance_rows(spark, data_dir), "scaled", 6, "unit").select("track_id", "unit")


NORMALIZE_L2_SQL = f"WITH {_AUDIO_CTE}, uv AS ({_unit_sql('af')}), u AS ({_l2_sql('uv', 'scaled', 'unit')}) SELECT track_id, unit FROM u"


def _default_seed(df: DataFrame):
    return df.select(F.min("track_id")).scalar()


def attach_seed_vector(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Every min-max vector paired with the seed's; the seed defaults to the
    smallest candidate id."""
    rows = min_max_rows(spark, data_dir).select("track_id", "track_name", "scaled")
    seed_id = F.lit(seed) if seed is not None else _default_seed(rows)
    sv = rows.filter(F.col("track_id") == seed_id).select("scaled").limit(1).scalar()
    return rows.withColumn("seed", sv).filter(F.col("seed").isNotNull()).select("track_id", "scaled", "seed")


_SEED_PICK = "(SELECT min(track_id) FROM af)"
ATTACH_SEED_VECTOR_SQL = f"""WITH {_AUDIO_CTE}, mm AS ({_minmax_sql('af')})
SELECT track_id, scaled, (SELECT scaled FROM mm WHERE track_id = {_SEED_PICK} LIMIT 1) AS seed FROM mm"""


def track_distances(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Distance on min-max vectors and cosine on unit vectors to one seed."""
    from trackframe.functions.vectors import dot, euclidean

    base = audio_features(spark, data_dir)
    mm = X.scale_min_max(base, "features", 6, "scaled")
    uv = X.scale_unit_variance(mm, "features", 6, "uv")
    rows = X.normalize_l2(uv, "uv", 6, "unit").select("track_id", "scaled", "unit")
    # Both seed vectors come from one aggregation: the row with the smallest
    # id, or any row of the named seed.
    vecs = F.struct("scaled", "unit")
    if seed is None:
        pick = rows.agg(F.min_by(vecs, "track_id").alias("v"))
    else:
        pick = rows.filter(F.col("track_id") == F.lit(seed)).agg(F.first(vecs).alias("v"))
    out = rows.withColumn("_seed", pick.select("v").scalar()).filter(F.col("_seed.scaled").isNotNull())
    return out.select(
        "track_id",
        euclidean("scaled", "_seed.scaled", 6).alias("distance"),
        dot("unit", "_seed.unit", 6).alias("similarity"),
    )


def _dist_sql(a: str, b: str) -> str:
    return "sqrt(" + " + ".join(f"({a}[{i + 1}] - {b}[{i + 1}]) * ({a}[{i + 1}] - {b}[{i + 1}])" for i in range(6)) + ")"


def _dot_sql(a: str, b: str) -> str:
    return "(" + " + ".join(f"{a}[{i + 1}] * {b}[{i + 1}]" for i in range(6)) + ")"


TRACK_DISTANCES_SQL = f"""WITH {_AUDIO_CTE}, mm AS ({_minmax_sql('af')}), uv AS ({_unit_sql('mm', 'uvec')}),
u AS ({_l2_sql('uv', 'uvec', 'unit')}),
s AS (SELECT scaled AS s_mm, unit AS s_unit FROM u WHERE track_id = {_SEED_PICK} LIMIT 1)
SELECT track_id, {_dist_sql('scaled', 's_mm')} AS distance, {_dot_sql('unit', 's_unit')} AS similarity FROM u, s"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return X.train_test_split(read_tracks(spark, data_dir), (0.8, 0.2), seed).select("track_id", "split")


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return X.sample_rows(read_tracks(spark, data_dir), 0.1, seed, 1000).select("track_id", "track_name", "popularity")


def assign_user_bucket(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return X.assign_user_bucket(read_tracks(spark, data_dir), 10, seed).select("track_id", "bucket")


def keep_indexed(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Tracks with their split and the artists/genres text indices fitted on train."""
    df = X.train_test_split(read_tracks(spark, data_dir), (0.8, 0.2), seed)
    return X.index_category_keep(df.filter(F.col("split") == "train"), df, ("artists", "genres"))


def index_category_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_indexed(spark, data_dir).select("track_id", "artists_index", "genres_index")


def zscore_rows(spark: SparkSession, data_dir: str, fit_on_train: bool = False) -> DataFrame:
    df = keep_indexed(spark, data_dir).withColumn("popularity", F.col("popularity").cast("double"))
    df = df.filter(C.clean_double("popularity").isNotNull())
    df = X.assemble(df, X.BOOST12, "features")
    fit = df.filter(F.col("split") == "train") if fit_on_train else None
    return X.scale_zscore(df, "features", 12, "scaled", fit_on=fit)


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscore_rows(spark, data_dir).select("track_id", "scaled")


# ---------------------------------------------------------------- clustering


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete tracks with unit-variance AUDIO6 vectors, written once so that
    repeated fits read a materialised table (and survive lost executors)."""
    df = C.drop_incomplete(read_tracks(spark, data_dir))
    df = df.withColumns({c: F.col(c).cast("double") for c in X.AUDIO6[:-1]})
    df = X.index_category(df, "explicit", "explicit_index")
    df = X.assemble(df, X.AUDIO6, "features")
    df = X.scale_unit_variance(df, "features", 6, "scaled")
    df = df.select("track_id", "track_name", "popularity", "scaled").withColumn("_row", F.monotonically_increasing_id())
    out = job_folder(spark, "clustered_rows")
    df.write.parquet(out)
    return spark.read.parquet(out)


def cluster_tracks(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    rows = complete_rows(spark, data_dir)
    return K.cluster(rows, "scaled", k, seed).select("track_id", "cluster")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the popularity levels."""
    df = C.clean_tracks(read_tracks(spark, data_dir))
    df = C.drop_missing(df, ("acousticness", "energy", "liveness", "loudness", "tempo", "explicit"))
    df = X.index_category(df, "explicit", "explicit_index")
    df = X.assemble(df, X.AUDIO6, "features")
    df = X.scale_unit_variance(df, "features", 6, "scaled")
    df = df.withColumn("_level", F.when(F.col("popularity_level") == "High", 2).when(
        F.col("popularity_level") == "Medium", 1).otherwise(0))
    score = K.silhouette_score(df, "scaled", "_level")
    return spark.createDataFrame([(score,)], "silhouette double")


def _sweep(spark: SparkSession, data_dir: str, seed: int = 42):
    rows = complete_rows(spark, data_dir)
    return rows, K.silhouette_sweep(rows, "scaled", range(2, 12), seed)


def silhouette_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    _, results = _sweep(spark, data_dir, seed)
    return spark.createDataFrame([(k, s) for k, s, _ in results], "k int, silhouette double")


def cluster_best_k(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows, results = _sweep(spark, data_dir, seed)
    k, _, centres = K.best_k(results)
    return K.assign_clusters(centres, rows, "scaled").select("track_id", "cluster", F.lit(k).cast("int").alias("chosen_k"))


def point_silhouettes(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Exact per-row plain-Euclidean silhouette of the three-cluster result."""
    rows = complete_rows(spark, data_dir)
    clustered = K.cluster(rows, "scaled", k, seed)
    out = job_folder(spark, "cluster_assignments")
    clustered.write.parquet(out)
    clustered = spark.read.parquet(out)
    sil = K.point_silhouettes(clustered, "scaled", "cluster", "_row")
    return clustered.select("_row", "track_id").join(sil, "_row").select("track_id", "cluster", "silhouette")


def cluster_points(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    rows = complete_rows(spark, data_dir)
    c = K.cluster(rows, "scaled", k, seed)
    return c.select("track_id", F.col("scaled")[0].alias("x"), F.col("scaled")[1].alias("y"),
                    F.col("scaled")[2].alias("z"), "cluster")


# ---------------------------------------------------------------- regression


def _linear_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that have the eleven features, with or without popularity. They are stored,
    so that indexing their texts moves them once for both fitting and scoring."""
    df = X.train_test_split(read_tracks(spark, data_dir), (0.8, 0.2), 42)
    df = X.index_category_keep(df.filter(C.clean_double("popularity").isNotNull() & (F.col("split") == "train")), df, ("artists", "genres"))
    df = X.assemble(df.withColumn("label", C.to_int_col("popularity")), X.LINEAR11, "features")
    return stored_table(df.select("track_id", "track_name", "artists", "genres", "popularity", "label", "split", "features"), "linear_rows")


def fit_linear(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """The model, and the rows of known popularity (of ``rows`` if given)."""
    rows = (_linear_rows(spark, data_dir) if rows is None else rows).filter(C.clean_double("popularity").isNotNull())
    return R.fit_least_squares(rows.filter(F.col("split") == "train"), "features", "label"), rows


def fit_linear_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = fit_linear(spark, data_dir)
    test = R.predict(model, rows.filter(F.col("split") == "test"), "features")
    return test.select("track_name", "artists", "genres", F.col("label").alias("popularity"),
                       C.to_int_col("prediction", "truncate").alias("prediction"))


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every track having the eleven features with the fitted model."""
    rows = _linear_rows(spark, data_dir)
    model, _ = fit_linear(spark, data_dir, rows)
    scored = R.predict(model, rows, "features")
    return scored.select("track_id", "track_name", C.to_int_col("popularity", "truncate").alias("popularity"),
                         "prediction")


def fit_audio_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    split = X.train_test_split(read_tracks(spark, data_dir), (0.8, 0.2), 42)
    rows = X.assemble(recommender_rows(spark, data_dir, split), X.AUDIO6, "features")
    rows = rows.withColumn("label", F.col("popularity").cast("double"))
    train = rows.filter(F.col("split") == "train")
    scaled = X.scale_unit_variance(rows, "features", 6, "scaled", fit_on=train)
    model = R.fit_least_squares(scaled.filter(F.col("split") == "train"), "scaled", "label")
    test = R.predict(model, scaled.filter(F.col("split") == "test"), "scaled")
    m = R.regression_metrics(test, "label", "prediction")
    n_train = rows.select(F.count_if(F.col("split") == "train")).scalar()
    n_test = rows.select(F.count_if(F.col("split") == "test")).scalar()
    return m.select("rmse", n_train.alias("train_rows"), n_test.alias("test_rows"))


def _boost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that have the twelve features and popularity. They are stored without their
    other columns, so that indexing their texts moves little, and once for scaling and fitting."""
    df = read_tracks(spark, data_dir).filter(C.clean_double("popularity").isNotNull())
    df = X.train_test_split(df, (0.8, 0.2), 42)
    df = X.index_category_keep(df.filter(F.col("split") == "train"), df, ("artists", "genres"))
    df = df.withColumn("label", C.to_int_col("popularity", "truncate"))
    df = X.assemble(df, X.BOOST12, "features")
    df = stored_table(df.select("track_id", "track_name", "artists", "genres", "label", "split", "features"), "boost_rows")
    return X.scale_zscore(df, "features", 12, "scaled", fit_on=df.filter(F.col("split") == "train"))


def fit_boosted_popularity(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    rows = _boost_rows(spark, data_dir)
    model = R.fit_boosted(rows.filter(F.col("split") == "train"), "scaled", "label", max_iter=max_iter)
    test = R.predict(model, rows.filter(F.col("split") == "test"), "scaled")
    return test.select("track_name", "artists", "genres", F.col("label").alias("popularity"), "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regression_metrics(fit_boosted_popularity(spark, data_dir), "popularity", "prediction")


#: Depth, learning rate and L2 penalty of the leaves, searched in all combinations.
TUNING_GRID = tuple(itertools.product((3, 6, 10), (0.1, 0.01, 0.001), (1.0, 10.0)))


def tune_popularity_model(spark: SparkSession, data_dir: str, folds: int = 3, rounds: int = 10) -> DataFrame:
    """Cross-validated mean absolute error of boosted trees for every depth,
    learning rate and L2 penalty; the best setting is fitted again on all
    training rows and scored on the test rows."""
    rows = stored_table(_boost_rows(spark, data_dir).select("track_id", "split", "label", "scaled"), "tune_rows")
    train = rows.filter(F.col("split") == "train")
    settings = [B.Setting(*s, held_out=f) for s in TUNING_GRID for f in range(folds)]
    # All rows of a track fall into one fold.
    fold = F.pmod(F.xxhash64("track_id", F.lit(42)), F.lit(folds))
    _, errors = B.fit_boosted_trees(train, "scaled", "label", settings, fold, rounds)
    errors = [sum(errors[i : i + folds]) / folds for i in range(0, len(errors), folds)]
    best = min(range(len(errors)), key=errors.__getitem__)
    (model,), _ = B.fit_boosted_trees(train, "scaled", "label", [B.Setting(*TUNING_GRID[best])], rounds=rounds)
    test = B.predict_boosted(model, rows.filter(F.col("split") == "test"), "scaled")
    test_error = R.regression_metrics(test, "label").first()["mae"]
    found = [(*s, e, i == best, test_error if i == best else None) for i, (s, e) in enumerate(zip(TUNING_GRID, errors))]
    return spark.createDataFrame(found, "max_depth int, step_size double, l2_penalty double, cv_mae double, best boolean, test_mae double")


# ---------------------------------------------------------------- recommendation


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's candidates with min-max vectors, loaded once per session."""
    rows = min_max_rows(spark, data_dir).select("track_id", "track_name", "scaled")
    return table_of_session(rows, "recommender_catalogue", table_path(data_dir, "tracks"))


def similar_tracks(spark: SparkSession, data_dir: str, seed: str | None = None, k: int = 10) -> DataFrame:
    """The k nearest candidates to the seed (default: the smallest candidate id)."""
    cands = candidates(spark, data_dir)
    seed_id = F.lit(seed) if seed is not None else _default_seed(cands)
    sv = cands.filter(F.col("track_id") == seed_id).select("scaled").limit(1).scalar()
    return N.top_nearest(cands, sv, k, "scaled").select("track_id", "track_name", "distance")


SIMILAR_TRACKS_SQL = f"""WITH {_AUDIO_CTE}, mm AS ({_minmax_sql('af')}),
s AS (SELECT scaled AS sv FROM mm WHERE track_id = {_SEED_PICK} LIMIT 1)
SELECT track_id, track_name, {_dist_sql('scaled', 'sv')} AS distance FROM mm, s
ORDER BY distance, track_id, track_name NULLS FIRST LIMIT 10"""


def similar_tracks_cosine(spark: SparkSession, data_dir: str, seed: str | None = None, k: int = 10) -> DataFrame:
    rows = X.normalize_l2(unit_variance_rows(spark, data_dir), "scaled", 6, "unit").select("track_id", "track_name", "unit")
    seed_id = F.lit(seed) if seed is not None else _default_seed(rows)
    sv = rows.filter(F.col("track_id") == seed_id).select("unit").limit(1).scalar()
    return N.top_similar(rows, sv, k, "unit").select("track_id", "track_name", "similarity")


SIMILAR_TRACKS_COSINE_SQL = f"""WITH {_AUDIO_CTE}, uv AS ({_unit_sql('af')}), u AS ({_l2_sql('uv', 'scaled', 'unit')}),
s AS (SELECT unit AS sv FROM u WHERE track_id = {_SEED_PICK} LIMIT 1)
SELECT track_id, track_name, {_dot_sql('unit', 'sv')} AS similarity FROM u, s
ORDER BY similarity DESC, track_id, track_name NULLS FIRST LIMIT 10"""


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommend_requests").dropDuplicates(["request_id"])


def similar_tracks_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest tracks for every request, written to a table."""
    answers = N.answer_requests(unique_requests(spark, data_dir), candidates(spark, data_dir))
    out = job_folder(spark, "similar_tracks_batch")
    answers.write.parquet(out)
    return spark.read.parquet(out)


SIMILAR_TRACKS_BATCH_SQL = f"""WITH {_AUDIO_CTE}, mm AS ({_minmax_sql('af')}),
rq AS (SELECT DISTINCT request_id, track_id AS seed_id, coalesce(k, 10) AS k FROM recommend_requests),
sv AS (SELECT track_id AS seed_id, min(scaled) AS sv FROM mm GROUP BY track_id),
p AS (SELECT rq.request_id, rq.k, mm.track_id, {_dist_sql('mm.scaled', 'sv.sv')} AS distance,
             row_number() OVER (PARTITION BY rq.request_id ORDER BY {_dist_sql('mm.scaled', 'sv.sv')}, mm.track_id,
                                mm.track_name NULLS FIRST) AS rank
      FROM rq JOIN sv USING (seed_id), mm WHERE rq.k > 0)
SELECT request_id, CAST(rank AS INTEGER) AS rank, track_id, distance FROM p WHERE rank <= k"""


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest tracks per request, looked for only in the nearest parts of the space."""
    return N.answer_requests(unique_requests(spark, data_dir), candidates(spark, data_dir), approximate=True)


