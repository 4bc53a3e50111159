"""Track-table jobs compared with their DuckDB statements at two scales."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from trackframe.plans import tracks as P

CASES = [
    (P.clean_tracks, P.CLEAN_TRACKS_SQL, False),
    (P.column_mean, P.COLUMN_MEAN_SQL, False),
    (P.impute_mean, P.IMPUTE_MEAN_SQL, False),
    (P.filter_range, P.FILTER_RANGE_SQL, False),
    (P.filter_unit_features, P.FILTER_UNIT_FEATURES_SQL, False),
    (P.popularity_level, P.POPULARITY_LEVEL_SQL, False),
    (P.hit_tracks, P.HIT_TRACKS_SQL, False),
    (P.drop_incomplete, P.DROP_INCOMPLETE_SQL, False),
    (P.drop_missing, P.DROP_MISSING_SQL, False),
    (P.filter_non_blank, P.FILTER_NON_BLANK_SQL, False),
    (P.filter_non_empty, P.FILTER_NON_EMPTY_SQL, False),
    (P.dedupe_tracks, P.DEDUPE_TRACKS_SQL, False),
    (P.parse_list_columns, P.PARSE_LIST_COLUMNS_SQL, False),
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL, False),
    (P.missing_counts, P.MISSING_COUNTS_SQL, False),
    (P.genre_list_counts, P.GENRE_LIST_COUNTS_SQL, False),
    (P.artist_list_counts, P.ARTIST_LIST_COUNTS_SQL, False),
    (P.genre_counts, P.GENRE_COUNTS_SQL, False),
    (P.genre_popularity, P.GENRE_POPULARITY_SQL, False),
    (P.artist_popularity, P.ARTIST_POPULARITY_SQL, False),
    (P.artist_genre_popularity, P.ARTIST_GENRE_POPULARITY_SQL, False),
    (P.genre_artist_popularity, P.GENRE_ARTIST_POPULARITY_SQL, True),
    (P.top_genres, P.TOP_GENRES_SQL, False),
    (P.popularity_by_bin, P.POPULARITY_BY_BIN_SQL, False),
    (P.artist_top_genres, P.ARTIST_TOP_GENRES_SQL, True),
    (P.most_popular_tracks, P.MOST_POPULAR_TRACKS_SQL, True),
    (P.track_at_position, P.TRACK_AT_POSITION_SQL, False),
    (P.scatter_points, P.SCATTER_POINTS_SQL, True),
    (P.popularity_level_counts, P.POPULARITY_LEVEL_COUNTS_SQL, False),
    (P.genre_energy_profile, P.GENRE_ENERGY_PROFILE_SQL, False),
    (P.top_artists_per_genre, P.TOP_ARTISTS_PER_GENRE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql, ordered):
    con = duck_for(medium)
    assert_same_rows(job(spark, medium), con, sql, ordered=ordered, digits=6)


@pytest.mark.parametrize("job,sql,ordered", CASES[:6] + CASES[-3:], ids=[c[0].__name__ for c in CASES[:6] + CASES[-3:]])
def test_job_matches_sql_odd_rows(spark, job, sql, ordered):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_for(odd)
    assert_same_rows(job(spark, odd), con, sql, ordered=ordered, digits=6)
