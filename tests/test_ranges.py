"""Positions and capped samples of tables with many equal rows."""

from __future__ import annotations

import random

import pytest

from trackframe.operators.analytics import row_at
from trackframe.operators.features import sample_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [(rng.choice(["a", "b", "b", "b", None, f"c{i}"]), rng.choice([1.5, None, float(i)])) for i in range(3000)]


def test_every_position_matches_a_sorted_list(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0.0))
    for position in (0, 1, 700, 1499, 2100, 2998, 2999):
        assert [tuple(r) for r in row_at(df, position, ["k", "v"], sorted_rows=50).collect()] == [ordered[position]]
    assert row_at(df, 3000, ["k", "v"], sorted_rows=50).collect() == []
    assert row_at(df.limit(0), 0, ["k", "v"]).collect() == []


def test_capped_samples_do_not_depend_on_partitions(spark):
    df = spark.range(20_000)
    drawn = [{r.id for r in sample_rows(d, 0.2, 5, 300).collect()} for d in (df, df.repartition(7), df.coalesce(1))]
    assert drawn[0] == drawn[1] == drawn[2] and len(drawn[0]) == 300
    assert 8_500 < sum(drawn[0]) / 300 < 11_500
