"""Missing hits and map changes against SQL; trends and the live map against plain replays."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, normalise, spark_rows
from trackframe.functions import parse_list_text
from trackframe.operators import trends
from trackframe.plans import ingest_json, markets
from trackframe.sources import json_files as J
from trackframe.sources.tables import read_countries, read_table
from trackframe.streaming import live_map


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["missing_hits_per_market", "migrate_genre_map_index"])
def test_jobs_match_sql(spark, name, folder):
    assert_same_rows(getattr(markets, name)(spark, _folder(folder)), duck_for(_folder(folder)), getattr(markets, f"{name.upper()}_SQL"))


def test_only_markets_of_hits_are_parsed(spark):
    plan = markets.missing_hits_per_market(spark, _folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan


def _newest(rows):
    best = {}
    for r in rows:
        key = tuple(r[c] for c in trends.EXPORT_ORDER)
        if r.track_id not in best or key > best[r.track_id][0]:
            best[r.track_id] = key, r
    return [r for _, r in best.values()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_trend_against_a_replay_of_each_month(spark, name):
    rows = trends.exported_tracks(ingest_json.landed_files(spark, _folder(name)))
    rows = rows.select("track_id", *trends.EXPORT_ORDER, "popularity", parse_list_text("genres").alias("g"), F.unix_micros("exported_at").alias("t")).collect()
    month = lambda r: datetime.fromtimestamp(r.t // 10**6, timezone.utc).date().replace(day=1)
    months = sorted({month(r) for r in rows})
    want, at = [], months[0]
    while at <= months[-1]:
        genres = {}
        for r in _newest([r for r in rows if month(r) <= at]):
            for g in set(r.g or ()) if r.popularity is not None else ():
                genres.setdefault(g, []).append(r.popularity)
        want += [(at, g, sum(p) / len(p), len(p)) for g, p in genres.items()]
        at = date(at.year + at.month // 12, at.month % 12 + 1, 1)
    got = spark_rows(ingest_json.genre_popularity_trend(spark, _folder(name)))
    assert len({r[0] for r in got}) > 1
    assert sorted(normalise(got, 6), key=repr) == sorted(normalise(want, 6), key=repr)


def test_live_map_parses_many_small_files_together_and_once(spark, tmp_path, monkeypatch):
    files, countries = read_table(spark, _folder("sf0.001"), "track_files"), read_countries(spark, _folder("sf0.001"))
    calls, parse = [], J.with_parsed
    files.repartition(20).write.parquet(str(tmp_path / "landing"))
    monkeypatch.setattr(J, "with_parsed", lambda *a: calls.append(a) or parse(*a))
    live_map.follow_genre_map(spark, str(tmp_path / "landing"), files.schema, str(tmp_path / "out"), str(tmp_path / "checkpoint"), countries)
    assert len(calls) == 1
