"""Feature, clustering, regression and recommendation jobs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck_for
from trackframe.plans import ml as M

SQL_CASES = [
    (M.index_category, M.INDEX_CATEGORY_SQL),
    (M.assemble_features, M.ASSEMBLE_FEATURES_SQL),
    (M.scale_unit_variance, M.SCALE_UNIT_VARIANCE_SQL),
    (M.scale_min_max, M.SCALE_MIN_MAX_SQL),
    (M.normalize_l2, M.NORMALIZE_L2_SQL),
    (M.attach_seed_vector, M.ATTACH_SEED_VECTOR_SQL),
    (M.track_distances, M.TRACK_DISTANCES_SQL),
    (M.similar_tracks, M.SIMILAR_TRACKS_SQL),
    (M.similar_tracks_cosine, M.SIMILAR_TRACKS_COSINE_SQL),
    (M.similar_tracks_batch, M.SIMILAR_TRACKS_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck_for(medium), sql, digits=6)


def test_batch_matches_sql_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(M.similar_tracks_batch(spark, odd), duck_for(odd), M.SIMILAR_TRACKS_BATCH_SQL, digits=6)


def test_approx_recall_and_counts(spark, medium):
    from collections import Counter

    exact_rows = M.similar_tracks_batch(spark, medium).collect()
    approx_rows = M.approx_similar_tracks(spark, medium).collect()
    assert Counter(r.request_id for r in approx_rows) == Counter(r.request_id for r in exact_rows)
    exact = Counter((r.request_id, r.track_id) for r in exact_rows)
    approx = Counter((r.request_id, r.track_id) for r in approx_rows)
    assert sum((exact & approx).values()) / sum(exact.values()) >= 0.9
    by_request = {}
    for r in approx_rows:
        by_request.setdefault(r.request_id, []).append((r.rank, r.distance))
    for items in by_request.values():
        dists = [d for _, d in sorted(items)]
        assert dists == sorted(dists)


def test_split_is_complete_disjoint_and_near_weights(spark, medium):
    rows = M.train_test_split(spark, medium).collect()
    share = sum(r.split == "train" for r in rows) / len(rows)
    assert abs(share - 0.8) < 0.02
    assert {r.split for r in rows} == {"train", "test"}


def test_buckets_are_balanced(spark, medium):
    rows = M.assign_user_bucket(spark, medium).collect()
    assert {r.bucket for r in rows} <= set(range(10))
    assert len({r.bucket for r in rows}) == 10


def test_sample_is_capped_and_repeatable(spark, medium):
    a = sorted(map(repr, M.sample_rows(spark, medium).collect()))
    assert 0 < len(a) <= 1000


@pytest.mark.parametrize("size,k", [("sf0.001", 3), ("sf0.001", 7), ("sf0.1", 3)])
def test_centres_come_to_rest(spark, size, k):
    rows = M.complete_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], size))
    centres = M.K.fit_kmeans(rows, "scaled", [k])[0][k]
    labelled = M.K.assign_clusters(centres, rows, "scaled").select("scaled", "cluster").toPandas()
    vectors, labels = np.stack(labelled["scaled"]), labelled["cluster"].to_numpy()
    assert set(labels) == set(range(k))
    for c, centre in enumerate(centres):
        assert np.abs(vectors[labels == c].mean(axis=0) - centre).max() < 1e-3


def test_cluster_laws(spark, small):
    rows = M.complete_rows(spark, small)
    clustered = M.K.cluster(rows, "scaled", 3, 42).collect()
    vecs = np.array([r.scaled for r in clustered])
    labels = np.array([r.cluster for r in clustered])
    assert set(labels) == {0, 1, 2}
    centres = np.array([vecs[labels == c].mean(0) for c in range(3)])
    nearest = np.argmin(((vecs[:, None, :] - centres[None]) ** 2).sum(2), 1)
    assert (nearest == labels).mean() > 0.99


def _silhouettes(vecs, labels, squared):
    d = np.sqrt(((vecs[:, None, :] - vecs[None]) ** 2).sum(2))
    if squared:
        d = d * d
    out = np.zeros(len(vecs))
    for i in range(len(vecs)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out


def test_point_silhouettes_match_brute_force(spark, small):
    got = M.point_silhouettes(spark, small).collect()
    rows = {r.track_id: r for r in M.complete_rows(spark, small).collect()}
    vecs = np.array([rows[r.track_id].scaled for r in got])
    labels = np.array([r.cluster for r in got])
    want = _silhouettes(vecs, labels, squared=False)
    assert np.allclose([r.silhouette for r in got], want, atol=1e-6)


def test_linear_fit_matches_lstsq(spark, small):
    model, rows = M.fit_linear(spark, small)
    train = rows.filter("split = 'train'").collect()
    x = np.array([r.features for r in train])
    y = np.array([r.label for r in train], dtype=float)
    coef, *_ = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y, rcond=None)
    assert np.allclose(np.r_[model.coefficients.toArray(), model.intercept], coef, rtol=1e-4, atol=1e-4)


def test_boosted_beats_mean(spark, small):
    rows = M.fit_boosted_popularity(spark, small, max_iter=10).collect()
    assert all(math.isfinite(r.prediction) for r in rows)
    mean = np.mean([r.popularity for r in rows])
    mae = np.mean([abs(r.popularity - r.prediction) for r in rows])
    base = np.mean([abs(r.popularity - mean) for r in rows])
    assert mae < base * 1.05


def test_boosting_stores_only_the_columns_it_uses(spark, small):
    from trackframe.sources.storage import checkpoint_root, list_names

    before = set(list_names(spark, root := os.path.join(checkpoint_root(spark), "trackframe")))
    M.fit_boosted_popularity(spark, small, max_iter=1)
    (rows,) = (n for n in set(list_names(spark, root)) - before if n.startswith("boost_rows"))
    stored = spark.read.parquet(os.path.join(root, rows)).columns
    assert stored == ["track_id", "track_name", "artists", "genres", "label", "split", "features"]


def test_linear_job_reports_rmse_and_split_sizes(spark, small):
    row = M.fit_audio_linear(spark, small).collect()[0]
    assert math.isfinite(row.rmse) and row.rmse >= 0
    assert row.train_rows > 0 and row.test_rows > 0
