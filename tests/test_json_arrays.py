"""Merging of real JSON files into array files. All files are made up for the test."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trackframe.plans.ingest_json import compact_landed_folders
from trackframe.sources import json_files as J
from trackframe.sources.json_arrays import write_json_arrays

FILES = {
    "drop/one day/a.json": [{"Track ID": "é1", "n": [1, {"x": None}]}, {"name": None}, 7],
    "drop/one day/b+c%20.json": {"Track ID": "日本", "Popularity": "57"},
    "drop/two/c.ndjson": [],
    "top.json": [{"Track ID": 5}] * 3,
    "drop/two/d.JSON": [{"Track ID": "not merged"}],
}


def _records(df):
    return sorted(((r.folder, r.track_id, json.dumps(json.loads(r.record_json), sort_keys=True)) for r in df.collect()), key=repr)


def test_folders_are_merged_without_loss(spark, tmp_path):
    for name, value in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(value, ensure_ascii=False, indent=1), encoding="utf-8")
    (tmp_path / "landing/drop/two/broken.json").write_text('[{"Track ID": "x"}')
    want = []
    for name, value in FILES.items():
        if name.endswith("json"):
            for r in value if isinstance(value, list) else [value]:
                key = r.get("Track ID") if isinstance(r, dict) else None
                want.append((name.rpartition("/")[0], None if key is None else str(key), json.dumps(r, sort_keys=True)))
    once = compact_landed_folders(spark, str(tmp_path / "landing"), str(tmp_path / "once"))
    assert _records(once) == sorted(want, key=repr)
    bad = spark.read.json(str(tmp_path / "once/malformed")).collect()
    assert [r.file_name for r in bad] == ["drop/two/broken.json"]
    written = [p for p in (tmp_path / "once/records").rglob("*") if p.is_file() and not p.name.startswith(".")]
    assert written and all(isinstance(json.loads(p.read_text(encoding="utf-8")), list) for p in written)
    assert any("é1" in p.read_text(encoding="utf-8") for p in written)
    again = compact_landed_folders(spark, str(tmp_path / "once/records"), str(tmp_path / "again"), file_bytes=1)
    assert _records(again) == sorted(want, key=repr)
    assert len(list(Path(tmp_path / "again/records").rglob("*.json"))) == len(want)


def test_a_failed_write_leaves_no_files(spark, tmp_path):
    broken = spark.range(100).select(F.lit("f").alias("folder"), F.when(F.col("id") < 99, "1").otherwise(F.raise_error(F.lit("stop"))).alias("record"))
    with pytest.raises(Exception, match="stop"):
        write_json_arrays(broken, str(tmp_path / "out"), "folder", "record")
    assert [p for p in tmp_path.rglob("*") if p.is_file()] == []


def test_only_numbers_and_their_texts_are_numbers(spark):
    texts = {"57": 57.0, '"57"': 57.0, '" 5.5 "': 5.5, "true": None, '"57d"': None, '"NaN"': None, '"1e400"': None, "null": None, "1e2": 100.0, "0.25": 0.25}
    rows = spark.createDataFrame([(t, '{"Popularity": %s}' % t) for t in texts], "t string, content string")
    found = J.flatten_records(rows.select("t", F.parse_json("content").alias("record")), [["Popularity"]])
    assert {r.t: r.popularity for r in found.collect()} == texts
