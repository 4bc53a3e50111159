"""Readers, parsers and stores on awkward inputs, all made up for the tests."""

from __future__ import annotations

import ast
import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from trackframe.functions.lists import parse_list_text
from trackframe.operators.catalog import apply_records, current_catalog
from trackframe.operators.features import frequency_dictionary
from trackframe.plans import ml, tracks
from trackframe.sources import json_files as J
from trackframe.sources.storage import job_folder


def test_list_text_follows_python_rules(spark):
    texts = [r"['a\nb', 'caf\xe9', 'tab\t']", r"""['it\'s', "say \"x\"", 'b\\x41', 'é']""", "['" + "z" * 50_000 + "', \"Rock N' Owls\"]", "[]", "['q\"uote', 'back\\\\slash']"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in rows.select("i", parse_list_text("t").alias("v")).collect()}
    assert got == {i: ast.literal_eval(t) for i, t in enumerate(texts)}


def test_only_single_json_values_are_valid(spark):
    contents = {'[{"a":1}]': True, '{"a":1}': True, "[]": True, '[{"a":1}]]': False, '{"a":1}] junk': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":': False, '{"a":1},"b":2': False, "": False}
    rows = spark.createDataFrame([(k,) for k in contents], "content string")
    assert {r.content: not r.malformed for r in J.with_parsed(rows).collect()} == contents


def test_flattening_keeps_deep_dotted_and_clashing_keys(spark):
    deep = value = {}
    for _ in range(39):
        value["k"] = value = {}
    value["k"] = "end"
    record = {"Track ID": "t", "Album.Name": "dotted", "file_name": "inner", "deep": deep}
    files = spark.createDataFrame([("a.json", json.dumps([record]))], "file_name string, content string")
    records = J.merged_records(files)
    flat = J.flatten_records(records, [r["keys"] for r in J.leaf_paths(records).distinct().collect()]).first().asDict()
    assert (flat["track_id"], flat["album_name"], flat["file_name"], flat["record_file_name"]) == ("t", "dotted", "a.json", "inner")
    assert "end" in flat.values()


def test_catalogue_survives_a_broken_attempt(spark):
    day = lambda n: dt.datetime(2024, 3, n)
    rows = [("x", 1.0, day(1), day(2), "f1", 0), ("x", 2.0, day(3), day(4), "f2", 0), ("y", 5.0, day(1), day(9), "f1", 1), (None, 1.0, day(1), day(1), "f1", 2)]
    records = spark.createDataFrame(rows, "track_id string, popularity double, exported_at timestamp, landed_at timestamp, file_name string, position long")
    root = job_folder(spark, "test-catalogue")
    apply_records(spark, root, records.where("file_name = 'f2'"))
    records.write.parquet(f"{root}/v00000002/state")  # an attempt that never finished
    for _ in range(2):
        apply_records(spark, root, records)
    assert {r.track_id: r.popularity for r in current_catalog(spark, root).collect()} == {"x": 2.0, "y": 5.0}


def test_dictionary_numbers_labels_by_frequency(spark):
    df = spark.createDataFrame([(x,) for x in ["b"] * 3 + ["a"] * 3 + ["c"] * 5 + [None]], "t string")
    assert {r.label: r["index"] for r in frequency_dictionary(df.repartition(3), "t").collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_levels_are_set_before_the_cast(spark, small, tmp_path):
    source = spark.read.parquet(f"{small}/tracks.parquet").limit(1)
    source.withColumn("popularity", F.lit(3e9)).write.parquet(str(tmp_path / "tracks.parquet"))
    assert tracks.popularity_level(spark, str(tmp_path)).first().popularity_level == "High"


def test_audio_regression_uses_the_split_of_the_table(spark, small):
    result = ml.fit_audio_linear(spark, small).first()
    table = ml.X.train_test_split(ml.read_tracks(spark, small), (0.8, 0.2), 42)
    parts = {r.split: r["count"] for r in ml.recommender_rows(spark, small, table).groupBy("split").count().collect()}
    assert (result.train_rows, result.test_rows) == (parts["train"], parts["test"])
