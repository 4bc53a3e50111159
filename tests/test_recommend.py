"""The search for many seeds against plain comparison, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from trackframe.plans import ml


def test_catalogue_is_loaded_once_for_each_version(spark, small, tmp_path):
    tracks = spark.read.parquet(f"{small}/tracks.parquet")
    tracks.limit(200).write.parquet(str(tmp_path / "tracks.parquet"))
    first = ml.candidates(spark, str(tmp_path))
    assert ml.candidates(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    tracks.limit(5).withColumn("track_id", F.concat(F.lit("new"), "track_id")).write.mode("append").parquet(str(tmp_path / "tracks.parquet"))
    again = ml.candidates(spark, str(tmp_path))
    assert not set(again.inputFiles()) & set(first.inputFiles()) and not again.where("track_id like 'new%'").isEmpty()
