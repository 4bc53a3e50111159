"""Landing folders, micro-batch sinks and runners shared by the stream jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackframe.sources.storage import list_names


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A file-source stream over the Parquet files at or below ``folder``.

    Every batch starts several jobs and reads what earlier ones have left, however few
    its rows are, so a batch takes many files.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def batch_writer(folder: str, make: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``make(batch, id)`` to
    ``folder/batch=<id>``, overwriting that batch only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = make(batch, batch_id)
        out.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id:012d}"))

    return write


def run_available(query) -> None:
    """Run a started ``availableNow`` query to completion and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in list_names(spark, folder) if n.startswith("batch=")]


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch folders as one table with a ``batch`` column; empty before the first batch."""
    if not batch_ids(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(folder)


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    ids = batch_ids(spark, folder)
    return spark.read.parquet(os.path.join(folder, f"batch={max(ids):012d}"))
