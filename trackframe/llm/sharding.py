"""A corpus shuffled into shards by a two-pass external shuffle.

The first pass scatters the documents over buckets that fit in memory, by a
seeded hash. The second shuffles each bucket with the Fisher-Yates algorithm
and writes it. The written buckets, one after another, are a uniform shuffle of
the corpus, which is cut into shards of equal row counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.llm.rows import running_offsets, stored, without


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 8,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in a shard).

    Shard sizes differ by at most one row. The result depends on the ids, the
    texts and ``seed``, not on how the input is partitioned; equal rows are
    interchangeable. Null ids and texts are values like any other, an empty
    table gives an empty result, and input columns called ``shard`` or ``slot``
    are replaced.
    """
    docs = without(docs, ["shard", "slot", "_bucket", "_key", "_at"])
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 64
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = docs.withColumn("_key", F.xxhash64(F.lit(seed), id_column, text_column)).withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "_key"), F.lit(buckets)).cast("long"))
    schema = T.StructType([*scattered.schema.fields, T.StructField("_at", T.LongType())])

    def shuffle(table: pa.Table) -> pa.Table:
        """One bucket in a canonical order, then shuffled by its own generator."""
        order = pc.sort_indices(table, [("_key", "ascending")]).to_numpy().copy()
        bucket = table.column("_bucket")[0].as_py()
        np.random.default_rng([seed, bucket]).shuffle(order)  # numpy's shuffle is Fisher-Yates
        return table.take(pa.array(order)).append_column("_at", pa.array(np.arange(len(order), dtype=np.int64)))

    written = stored(scattered.groupBy("_bucket").applyInArrow(shuffle, schema), "shuffled-buckets")
    counts = written.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    place = running_offsets(counts, [], "_bucket", "_rows", "_offset").drop("_rows")
    n = max(1, rows)
    return (
        written.join(place, "_bucket")
        .withColumn("_place", F.col("_offset") + F.col("_at"))
        .withColumn("shard", F.expr(f"int(_place * {shards} div {n})"))
        .withColumn("slot", F.expr(f"_place - (shard * {n}L + {shards - 1}) div {shards}"))
        .drop("_bucket", "_key", "_at", "_offset", "_place")
    )
