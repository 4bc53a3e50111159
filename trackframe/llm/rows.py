"""Row keys, gapless numbering and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.sources.storage import job_folder


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back.

    This cuts the lineage: a lost executor costs its own tasks only, and what
    has been computed is read as often as needed.
    """
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without columns called like ``names`` in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken))


def with_row_key(docs: DataFrame, id_column: str, text_column: str, key: str) -> DataFrame:
    """Adds ``key``, a long that no two rows share and that sorts as the ids do.

    It is the id itself where that is a unique integer. Otherwise (null or
    repeated ids, ids of another type) the rows are numbered in order of id,
    nulls first, and text.
    """
    kind = docs.schema[id_column].dataType.typeName()
    if kind in ("byte", "short", "integer", "long"):
        clash = docs.groupBy(id_column).count().where((F.col("count") > 1) | F.col(id_column).isNull())
        if clash.isEmpty():
            return docs.withColumn(key, F.col(id_column).cast("long"))
    order = [F.col(id_column).asc_nulls_first(), F.xxhash64(text_column)]
    ranged = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn(key, F.monotonically_increasing_id()), "row-keys")


def running_offsets(counts: DataFrame, group: list[str], part: str, count: str, offset: str) -> DataFrame:
    """Adds to each part the sum of ``count`` over the earlier parts of its group.

    Parts are numbered by longs. They are summed in spans of 4096, so that no
    task holds more than a span or one total for each span.
    """
    span = counts.withColumn("_span", F.shiftright(F.col(part), 12))
    before = Window.orderBy("_span") if not group else Window.partitionBy(*group).orderBy("_span")
    totals = span.groupBy(*group, "_span").agg(F.sum(count).alias("_span_total"))
    totals = totals.withColumn("_span_before", F.coalesce(F.sum("_span_total").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(*group, "_span").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return (
        span.withColumn("_span_inner", F.coalesce(F.sum(count).over(inner), F.lit(0)))
        .join(totals.drop("_span_total"), [*group, "_span"])
        .withColumn(offset, F.col("_span_before") + F.col("_span_inner"))
        .drop("_span", "_span_before", "_span_inner")
    )
