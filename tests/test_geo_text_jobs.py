"""Geo, export and text jobs compared with their DuckDB statements."""

from __future__ import annotations

import os

import pytest
from trackframe.plans import text as X
from trackframe.plans import tracks as P


def test_search_index_appends_on_rerun(spark, small):
    once = P.write_search_index_job(spark, small, runs=1)
    twice = P.write_search_index_job(spark, small, runs=2)
    assert twice.count() == 2 * once.count()
    assert once.count() == P.top_artists_per_genre(spark, small).count()
