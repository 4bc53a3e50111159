"""Shared fixtures: one local Spark session, DuckDB views over the tables, and
a multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "tracks",
    "countries",
    "track_files",
    "track_csv_lines",
    "recommend_requests",
    "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trackframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackframe-test-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def small():
    return scale_dir("0.001")


@pytest.fixture(scope="session")
def medium():
    return scale_dir("0.01")


def _norm(v, digits):
    if v is None:
        return (0, None)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, str(v))
        return (1, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return (1, v)


def normalise(rows, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False, digits=9):
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(con, sql), digits)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
