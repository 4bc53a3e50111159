"""An idempotent, order-independent catalogue of current track records.

State is one row per track id: the winning record's fields, the ordering
struct that made it win, and ``versions``. A ledger of applied files makes a
replayed file a no-op, and because the winner is a maximum and the version
count a sum over disjoint files, applying files in any batches and any order
gives the same table. Each apply writes a new snapshot folder; readers take
the newest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.sources.storage import list_names, path_exists

STATE_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField(
            "win",
            T.StructType(
                [
                    T.StructField("exported_at", T.TimestampType()),
                    T.StructField("landed_at", T.TimestampType()),
                    T.StructField("file_name", T.StringType()),
                    T.StructField("position", T.LongType()),
                    T.StructField("popularity", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("versions", T.LongType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _snapshots(spark: SparkSession, root: str) -> list[str]:
    return [
        d for d in list_names(spark, root)
        if d.startswith("v") and path_exists(spark, os.path.join(root, d, "_DONE"))
    ]


def read_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    snaps = _snapshots(spark, root)
    if not snaps:
        empty_state = spark.createDataFrame([], STATE_SCHEMA)
        empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
        return empty_state, empty_ledger, 0
    last = os.path.join(root, snaps[-1])
    state = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(last, "state"))
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(last, "ledger"))
    return state, ledger, int(snaps[-1][1:9])


def apply_records(spark: SparkSession, root: str, records: DataFrame) -> str:
    """Merge ``records`` (track_id, popularity, exported_at, landed_at,
    file_name, position) into the catalogue under ``root``; returns the new
    snapshot folder. Files already applied are skipped."""
    state, ledger, version = read_state(spark, root)
    fresh = records.join(ledger, "file_name", "left_anti")
    incoming = fresh.filter(F.col("track_id").isNotNull() & (F.col("track_id") != "")).select(
        "track_id",
        F.struct(
            F.col("exported_at").cast("timestamp").alias("exported_at"),
            F.col("landed_at").cast("timestamp").alias("landed_at"),
            "file_name",
            F.col("position").cast("bigint").alias("position"),
            F.col("popularity").cast("double").alias("popularity"),
        ).alias("win"),
        F.lit(1).cast("bigint").alias("versions"),
    )
    merged = (
        state.unionByName(incoming)
        .groupBy("track_id")
        .agg(F.max("win").alias("win"), F.sum("versions").cast("bigint").alias("versions"))
    )
    new_ledger = ledger.unionByName(fresh.select("file_name").distinct()).distinct()
    # Each attempt has a folder of its own, so one that broke off is in nobody's way.
    target = os.path.join(root, f"v{version + 1:08d}-{uuid.uuid4().hex[:8]}")
    merged.write.parquet(os.path.join(target, "state"))
    new_ledger.write.parquet(os.path.join(target, "ledger"))
    spark.createDataFrame([("done",)], "marker string").coalesce(1).write.text(os.path.join(target, "_DONE"))
    return target


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest catalogue: one row per track id with its winning record."""
    state, _, _ = read_state(spark, root)
    return state.select(
        "track_id",
        F.col("win.popularity").alias("popularity"),
        F.col("win.exported_at").alias("exported_at"),
        F.col("win.file_name").alias("file_name"),
        "versions",
    )
