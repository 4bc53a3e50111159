"""Artist and market reports, popularity periods and the ranking from files."""

from __future__ import annotations

import os
from itertools import groupby

import numpy as np
import pytest

from tests.conftest import  normalise, spark_rows
from trackframe.functions import parse_list_text
from trackframe.operators.analytics import artist_genre_popularity, top_artists_per_genre
from trackframe.operators.cleaning import clean_tracks
from trackframe.plans import ingest_json


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_popularity_periods(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    newest = {}
    for r in ingest_json.popularity_exports(ingest_json.landed_files(spark, folder)).collect():
        if r.track_id:
            at = (r.landed_at, r.file_name, r.position)
            if at >= newest.get((r.track_id, r.exported_at), (at,))[0]:
                newest[r.track_id, r.exported_at] = (at, r.popularity)
    want = []
    for track, keys in groupby(sorted(newest), key=lambda k: k[0]):
        periods = [(p, [k[1] for k in ks]) for p, ks in groupby(keys, key=lambda k: newest[k][1])]
        ends = [times[0] for _, times in periods[1:]] + [None]
        want += [(track, times[0], end, p, len(times)) for (p, times), end in zip(periods, ends)]
    got = spark_rows(ingest_json.track_popularity_history(spark, folder))
    assert sorted(normalise(got), key=repr) == sorted(normalise(want), key=repr)


def test_ranking_from_files(spark, small):
    tracks = clean_tracks(ingest_json.typed_records(spark, small))
    want = top_artists_per_genre(artist_genre_popularity(tracks))
    got = ingest_json.publish_ranking_from_files(spark, small)
    assert got.columns == want.columns
    assert sorted(normalise(spark_rows(got)), key=repr) == sorted(normalise(spark_rows(want)), key=repr)
