"""JSON file jobs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb
import pytest

from tests import json_reference as R
from trackframe.plans import ingest_json as J
from trackframe.plans import tracks as P


def files_of(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, content FROM read_parquet('{folder}/track_files.parquet')"
    ).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_merge_json_files(spark, folder):
    got = J.merge_json_files(spark, folder).collect()
    want = R.merged(files_of(folder))
    assert Counter((r.file_name, r.position) for r in got) == Counter((n, p) for n, p, _ in want)
    by_key = {(n, p): rec for n, p, rec in want}
    for r in got:
        assert json.loads(r.record_json) == by_key[(r.file_name, r.position)]


def test_merge_skips_malformed_and_foreign_names(spark, folder):
    names = {r.file_name for r in J.merge_json_files(spark, folder).collect()}
    assert all(n.endswith("json") for n in names)
    for name, content in files_of(folder):
        ok, _ = R.single_value(content)
        if not ok:
            assert name not in names


def test_read_json_array(spark, folder):
    got = J.read_json_array(spark, folder).collect()
    want = [(n, r) for n, _, r in R.records(files_of(folder), ".json") if isinstance(r, dict)]
    assert len(got) == len(want)
    assert Counter(r.track_id for r in got) == Counter(
        (r.get("Track ID") if isinstance(r.get("Track ID"), str) else None) for _, r in want
    )


def test_flatten_records(spark, folder):
    got = {r.path: r.records for r in J.flatten_records(spark, folder).collect()}
    want = Counter()
    for _, _, rec in R.merged(files_of(folder)):
        want.update(R.leaf_paths(rec))
    assert got == dict(want)


def test_drop_records_with_key(spark, folder):
    got = {r.file_name: (r.kept, r.dropped) for r in J.drop_records_with_key(spark, folder).collect()}
    want = {}
    for name, content in files_of(folder):
        if not name.endswith("json"):
            continue
        ok, value = R.single_value(content)
        if not ok:
            continue
        items = value if isinstance(value, list) else [value]
        dropped = sum(1 for r in items if isinstance(r, dict) and "name" in r)
        want[name] = (len(items) - dropped, dropped)
    assert got == want


def _nan_safe(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        f = float(v)
        return f if math.isfinite(f) else None
    except (TypeError, ValueError):
        return None


def test_json_to_csv_export(spark, folder):
    got = J.json_to_csv_export(spark, folder).collect()
    want = R.merged(files_of(folder))
    assert len(got) == len(want)
    want_ids = Counter(r.get("Track ID") if isinstance(r, dict) else None for _, _, r in want)
    assert Counter(r.track_id for r in got) == want_ids
    pops = Counter(_num(r.get("Popularity")) if isinstance(r, dict) else None for _, _, r in want)
    assert Counter(r.popularity for r in got) == pops
    albums = Counter()
    for _, _, r in want:
        if not isinstance(r, dict):
            albums[None] += 1
            continue
        a = r.get("Album Name")
        if a is None and isinstance(r.get("Album"), dict):
            a = r["Album"].get("Name")
        albums[a] += 1
    assert Counter(r.album_name for r in got) == albums
    for r in got:
        if r.artists is not None:
            assert r.artists.startswith("[")


def test_upsert_is_order_and_batch_independent(spark, folder):
    two = {r.track_id: tuple(r) for r in J.upsert_track_catalog(spark, folder, batches=2).collect()}
    one = {r.track_id: tuple(r) for r in J.upsert_track_catalog(spark, folder, batches=1).collect()}
    assert two == one


def test_augment_counts_and_ids(spark, folder):
    df = J.augment_tracks(spark, folder)
    rows = df.collect()
    originals = [r for r in rows if r.variant == "original"]
    remixes = [r for r in rows if r.variant == "remix"]
    lofis = [r for r in rows if r.variant == "lofi"]
    assert len(remixes) == len(originals)
    assert len(lofis) == sum(1 for r in originals if r.track_name is not None and "(Remix)" not in r.track_name)
    ids = [r.track_id for r in remixes + lofis]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 for i in ids)
    for r in remixes + lofis:
        if r.popularity is not None and not math.isnan(r.popularity):
            assert 0 <= r.popularity <= 100
        if r.energy is not None and not math.isnan(r.energy):
            assert 0 <= r.energy <= 1
        if r.tempo is not None and not math.isnan(r.tempo):
            assert r.tempo >= 0
    again = J.augment_tracks(spark, folder).collect()
    assert Counter(map(_nan_safe, again)) == Counter(map(_nan_safe, rows))


def test_double_tracks(spark, folder):
    rows = J.double_tracks(spark, folder).collect()
    n = len(R.merged(files_of(folder)))
    assert len(rows) == 2 * n


def test_remix_variants_unique_ids_over_repeats(spark, folder):
    rows = P.remix_variants(spark, folder).collect()
    ids = [r.track_id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(r.track_name is None or r.track_name.endswith(" (Remix)") for r in rows)


def test_variants_do_not_depend_on_partitioning(spark, folder):
    from trackframe.operators.augment import remix_variants
    from trackframe.sources.tables import read_tracks

    base = read_tracks(spark, folder)
    a = remix_variants(base.repartition(3)).collect()
    b = remix_variants(base.repartition(7, "track_name")).collect()
    assert Counter(map(_nan_safe, a)) == Counter(map(_nan_safe, b))
