"""Typed readers for the catalogue's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackframe.schema import TRACK_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The track fact table with its twenty columns in export order."""
    return read_table(spark, folder, "tracks").select(*TRACK_COLUMNS)


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "countries").select(
        "country_code", "latitude", "longitude", "country_name"
    )
