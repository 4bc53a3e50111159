"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long).

    The component is its smallest node. Two steps alternate: each node links its
    larger neighbours, then its smaller ones and itself, to the smallest node it
    knows of. Edges only ever move towards smaller nodes, and once a round
    changes none, every component is a star around its smallest node. No step
    gathers the neighbours of a node.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    while (now := tuple(current.agg(*digest).first())) != state:
        state = now
        both = current.select("a", "b").union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a != b").distinct()
        current = stored(small, "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
