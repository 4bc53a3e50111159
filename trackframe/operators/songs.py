"""Tracks that are versions of one song."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions import parse_list_text
from trackframe.sources.storage import stored_table


def song_title(name: Column | str) -> Column:
    """The title in lower case, without spaces around it and ``(remix)`` or ``(lofi)`` after it."""
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    return F.regexp_replace(lowered, r"^ ++|(?: ++|\(remix\)|\(lofi\))++\z", "")


def connected_groups(edges: DataFrame) -> DataFrame:
    """The least member of the group of every node that has an edge.

    ``edges`` has two columns of one type, ``a`` and ``b``. Returns ``node`` and
    ``least``. In each step every node hands its smallest neighbour to its other ones,
    first to the larger and then to the smaller, until all groups are stars. That
    takes about as many steps as the logarithm of the longest chain, and no task
    holds the neighbours of a node together.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("m"))

    def stored(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = stored_table(links.where("a > b").distinct(), "group-links")
        return links, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        larger, _ = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = smallest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, after = stored(smaller.unionByName(low.select("a", F.col("m").alias("b"))))
        if after == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("least")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct()
            )
        state = after


def song_versions(tracks: DataFrame) -> DataFrame:
    """The song of every track id, and how many track ids are versions of it.

    Two ids are versions of one song if they share a title and an artist, or are
    joined by a chain of such pairs. ``song_id`` is the smallest id of the song. A
    row without a name, a title or an artist joins nothing; its id still has a row.
    """
    credits = tracks.select("track_id", song_title("track_name").alias("title"), F.explode(parse_list_text("artists")).alias("artist"))
    credits = stored_table(credits.where("title != ''").distinct(), "song-credits")
    first = credits.groupBy("title", "artist").agg(F.min("track_id").alias("b"), F.max("track_id").alias("_last")).where("b < _last")
    edges = credits.join(first, ["title", "artist"]).select(F.col("track_id").alias("a"), "b")
    grouped = connected_groups(edges)
    sizes = grouped.groupBy("least").agg(F.count(F.lit(1)).alias("versions"))
    songs = grouped.join(sizes, "least").withColumnRenamed("node", "track_id")
    return tracks.select("track_id").distinct().join(songs, "track_id", "left").select(
        "track_id", F.coalesce("least", "track_id").alias("song_id"), F.coalesce("versions", F.lit(1)).cast("long").alias("versions")
    )


def _subsets(items: Column) -> Column:
    """Every subset of an array, the empty one included, each in the array's order."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, none, lambda made, item: F.concat(made, F.transform(made, lambda s: F.concat(s, F.array(item)))))


def rows_alike(asked: DataFrame, kinds: DataFrame, col: str, most: int = 8) -> DataFrame:
    """For every set in ``asked``, the sum of ``rows`` over the ``kinds`` that share an item with it.

    ``col`` holds sorted arrays of different strings, no array twice. Returns ``col``
    and ``alike``; a set that shares nothing has no row. How many kinds have all of
    some items is counted once; adding these counts for the subsets of a set with an
    odd number of items, less those with an even one, counts each kind once. So sets
    need not be compared with each other, save those of more than ``most`` items.
    """
    small = F.size(col) <= most
    having = kinds.where(small).select(F.explode(_subsets(F.col(col))).alias("part"), "rows").where(F.size("part") > 0)
    having = having.groupBy("part").agg(F.sum("rows").alias("rows"))
    parts = asked.where(small).select(col, F.explode(_subsets(F.col(col))).alias("part"))
    signed = parts.join(having, "part").select(col, F.when(F.size("part") % 2 == 1, F.col("rows")).otherwise(-F.col("rows")).alias("rows"))

    other, least = kinds.withColumnRenamed(col, "_other"), F.array_intersect(col, "_other")[0]
    items = asked.withColumn("_item", F.explode(col)), other.withColumn("_item", F.explode("_other"))
    sides = [(items[0].where(~small), items[1]), (items[0].where(small), items[1].where(F.size("_other") > most))]
    for left, right in sides:  # each pair counts at the first item that it shares
        signed = signed.unionByName(left.join(right, "_item").where(least == F.col("_item")).select(col, "rows"))
    return signed.groupBy(col).agg(F.sum("rows").alias("alike")).where("alike > 0")
