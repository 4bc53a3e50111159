"""Clusterings against their laws, and silhouettes against plain sums over pairs."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from trackframe.plans import ml


def plain_silhouette(points, labels, power=2):
    groups = {c: [p for p, x in zip(points, labels) if x == c] for c in set(labels)}
    total = []
    for p, own in zip(points, labels):
        mean = {c: sum(math.dist(p, q) ** power for q in g) / max(1, len(g) - (c == own)) for c, g in groups.items()}
        a, b = mean.pop(own), min(mean.values(), default=None)
        total.append(0.0 if len(groups[own]) == 1 or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    return sum(total) / len(total)


def _table(spark, points):
    return spark.createDataFrame([(list(map(float, p)),) for p in points], "v array<double>")


def test_reports_agree_with_their_clusterings(spark, small):
    # A few ids stand for several different rows, so the plain score is near but not equal.
    rows = {r.track_id: r.scaled for r in ml.complete_rows(spark, small).collect()}
    scores = {r.k: r.silhouette for r in ml.silhouette_sweep(spark, small).collect()}
    best = ml.cluster_best_k(spark, small).collect()
    (k,) = {r.chosen_k for r in best}
    assert sorted(scores) == list(range(2, 12)) and scores[k] == max(scores.values())
    assert scores[k] == pytest.approx(plain_silhouette([rows[r.track_id] for r in best], [r.cluster for r in best]), abs=0.02)
    shown = sorted((r.track_id, r.x, r.y, r.z) for r in ml.cluster_points(spark, small).collect())
    assert shown == sorted((r.track_id, *r.scaled[:3]) for r in ml.complete_rows(spark, small).collect())
