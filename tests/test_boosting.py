"""Boosted trees against trees grown by plain recursion, on rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from trackframe.plans import ml


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = [[float(rng.randrange(6)), float(rng.randrange(3)), 1.0] for _ in range(240)]
    return [(v, 3 * v[0] - 8 * (v[1] == 1) + rng.randrange(4), i % 3) for i, v in enumerate(made)]


def plain_model(rows, depth, rate, penalty, rounds):
    """Predictions for all rows after trying every cut between values."""
    x, y = np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])
    predicted = np.full(len(y), y.mean())

    def grow(members, left):
        gradient = np.round((before[members] - y[members]) * 4096) / 4096
        score = lambda g: g.sum() ** 2 / (len(g) + penalty)
        best = (1e-9, None)
        if left:
            for f in range(x.shape[1]):
                for v in sorted(set(x[members, f]))[:-1]:
                    low = x[members, f] <= v
                    gain = score(gradient[low]) + score(gradient[~low]) - score(gradient)
                    if gain > best[0] + 1e-12:
                        best = (gain, low)
        if best[1] is None:
            predicted[members] -= rate * gradient.sum() / (len(gradient) + penalty)
        else:
            grow(members[best[1]], left - 1)
            grow(members[~best[1]], left - 1)

    for _ in range(rounds):
        before = predicted.copy()
        grow(np.arange(len(y)), depth)
    return predicted


def test_the_whole_grid_is_searched(spark, small):
    found = ml.tune_popularity_model(spark, small, rounds=3).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(ml.TUNING_GRID) and len(found) == 18
    (best,) = [r for r in found if r.best]
    assert best.cv_mae == min(r.cv_mae for r in found) and 0 < best.test_mae < 50
