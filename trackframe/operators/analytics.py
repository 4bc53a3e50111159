"""Aggregations and rankings over tracks: counts, means and top-n reports.

Multi-valued attributes (artists, genres) are parsed from list text once and
exploded; every aggregation is a ``groupBy`` whose partial (map-side) stage
collapses a hot key - such as an artist holding a tenth of all rows - before
the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions import clean_double, fixed_bin, parse_list_text

DESCRIBED_MEASURES = ("popularity", "acousticness", "energy", "liveness", "tempo", "valence")


def with_parsed_lists(df: DataFrame, cols: Sequence[str] = ("artists", "genres")) -> DataFrame:
    """Replace list-text columns by parsed ``array<string>`` columns."""
    return df.withColumns({c: parse_list_text(c) for c in cols})


def explode_lists(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row per element combination of the listed array columns; a null or
    empty array yields no rows."""
    names = list(names or cols)
    out = df
    for c, n in zip(cols, names):
        out = out.withColumn(n, F.explode(c))
    return out


def parse_list_columns(df: DataFrame) -> DataFrame:
    """artists, genres and available_markets parsed into arrays."""
    return df.select(
        "track_id",
        parse_list_text("artists").alias("artists"),
        parse_list_text("genres").alias("genres"),
        parse_list_text("available_markets").alias("markets"),
    )


def genre_list_counts(df: DataFrame) -> DataFrame:
    """Rows per unparsed genres text; null is its own group."""
    return df.groupBy("genres").agg(F.count(F.lit(1)).alias("count"))


def artist_list_counts(df: DataFrame) -> DataFrame:
    """Rows per unparsed artists text; null is its own group."""
    return df.groupBy("artists").agg(F.count(F.lit(1)).alias("count"))


def _genre_items(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode(parse_list_text("genres")).alias("genre"))


def genre_counts(df: DataFrame) -> DataFrame:
    """Rows per single genre; an item twice in one list counts twice."""
    return _genre_items(df).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))


def genre_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity and pair count per single genre."""
    return (
        _genre_items(df)
        .groupBy("genre")
        .agg(F.avg("popularity").alias("average_popularity"), F.count(F.lit(1)).alias("track_count"))
    )


def artist_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity per artist; every collaborator gets the full value."""
    return (
        df.select(F.explode(parse_list_text("artists")).alias("artist"), "popularity")
        .groupBy("artist")
        .agg(F.avg("popularity").alias("average_popularity"))
    )


def artist_genre_pairs(df: DataFrame) -> DataFrame:
    """One row per (row, artist item, genre item) with the row's popularity."""
    return df.select(
        F.explode(parse_list_text("artists")).alias("artist"),
        parse_list_text("genres").alias("_genres"),
        "popularity",
    ).select("artist", F.explode("_genres").alias("genre"), "popularity")


def artist_genre_popularity(df: DataFrame) -> DataFrame:
    """Mean popularity and pair count per (artist, genre)."""
    return (
        artist_genre_pairs(df)
        .groupBy("artist", "genre")
        .agg(F.avg("popularity").alias("average_popularity"), F.count(F.lit(1)).alias("track_count"))
    )


def genre_artist_popularity(df: DataFrame) -> DataFrame:
    """artist_genre_popularity ordered by genre, then mean descending, then artist."""
    return artist_genre_popularity(df).select(
        "genre", "artist", "average_popularity", "track_count"
    ).orderBy("genre", F.desc("average_popularity"), "artist")


def top_artists_per_genre(pairs: DataFrame, n: int = 3) -> DataFrame:
    """Number each genre's artists by mean popularity descending, then name,
    and keep the first ``n``.

    ``pairs`` is the unsorted output of :func:`artist_genre_popularity`. The
    ``row_number() <= n`` filter plans as a partial group limit before the
    shuffle by genre and a final one after it, so each genre ships at most
    ``n`` rows per partition however many artists it has.
    """
    w = Window.partitionBy("genre").orderBy(F.desc("average_popularity"), F.asc("artist"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("genre", "artist", "average_popularity", "track_count", "rank")
    )


def top_genres(pairs: DataFrame) -> DataFrame:
    """Per genre, the unweighted mean of its artists' means and the artist count."""
    return pairs.groupBy("genre").agg(
        F.avg("average_popularity").alias("overall_average_popularity"),
        F.count(F.lit(1)).alias("artist_count"),
    )


def popularity_by_bin(df: DataFrame, col: str = "energy", per_unit: int = 10) -> DataFrame:
    """Mean popularity and row count per fixed-width bin of ``col``."""
    return (
        df.withColumn(f"{col}_bin", fixed_bin(col, per_unit))
        .groupBy(f"{col}_bin")
        .agg(F.avg("popularity").alias("avg_popularity"), F.count(F.lit(1)).alias("tracks"))
    )


def artist_top_genres(pairs: DataFrame, artist: str, n: int = 20) -> DataFrame:
    """One artist's ``n`` best genres by mean popularity, ties by genre."""
    return (
        pairs.filter(F.col("artist") == F.lit(artist))
        .orderBy(F.desc("average_popularity"), F.asc("genre"))
        .limit(n)
        .select("genre", "average_popularity", "track_count")
    )


def top_k(df: DataFrame, keys: Sequence, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a total order; plans as a per-partition top-k
    (TakeOrderedAndProject), not a global sort."""
    return df.orderBy(*keys).limit(k)


def row_at(df: DataFrame, position: int, keys: Sequence[str], sorted_rows: int = 100_000) -> DataFrame:
    """The row at a zero-based position of the ascending order of ``keys``,
    nulls first; none if the table is shorter.

    Two keys of a sample, just before and after the position, bound a range.
    Counting the rows before and in it tells where the position is. This is
    repeated until ``sorted_rows`` are left, so no other rows are sorted or moved.
    """
    key, span, rows = F.struct(*keys), df, df.count()
    while sorted_rows < rows and position < rows:
        drawn = span.select(*keys).sample(min(1.0, 10_000 / rows), seed=rows).orderBy(*keys).collect()
        at, margin = position * len(drawn) // rows, 3 * math.isqrt(len(drawn)) + 1
        ends = drawn[max(0, at - margin)], drawn[min(len(drawn) - 1, at + margin)]
        low, high = (F.struct(*(F.lit(end[k]).cast(df.schema[k].dataType).alias(k) for k in keys)) for end in ends)
        parts = [key < low, key == low, (key > low) & (key < high), (key == high) & (low < high), key > high]
        for part, (i, n) in zip(parts, enumerate(span.agg(*map(F.count_if, parts)).first())):
            if position < n:
                if i in (1, 3):  # all rows here have the same key
                    return span.where(part).limit(1)
                span, rows = span.where(part), n
                break
            position -= n
    return span.orderBy(*keys).limit(position + 1).offset(position)


def popularity_level_counts(df: DataFrame) -> DataFrame:
    """(row, genre item) pairs per genre and popularity level."""
    return _genre_items(df).groupBy("genre", "popularity_level").agg(F.count(F.lit(1)).alias("tracks"))


def genre_energy_profile(df: DataFrame) -> DataFrame:
    """Mean energy, valence and tempo (NaN ignored) and pair count per genre."""
    return (
        _genre_items(df)
        .groupBy("genre")
        .agg(
            F.avg(clean_double("energy")).alias("mean_energy"),
            F.avg(clean_double("valence")).alias("mean_valence"),
            F.avg(clean_double("tempo")).alias("mean_tempo"),
            F.count(F.lit(1)).alias("tracks"),
        )
    )


def describe_columns(df: DataFrame, cols: Sequence[str] = DESCRIBED_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min and max per measure, in one pass."""
    aggs = []
    for c in cols:
        v = clean_double(c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Nulls and NaNs per column, in one pass."""
    types = dict(df.dtypes)
    rows = []
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if types[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            nans = F.col(f"x{i}")
        else:
            nans = F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), nans.alias("nans")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_distinct_artists_per_genre(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct artists per genre from mergeable HLL sketches (DataSketches).

    Sketches are built per partition and merged, so no (genre, artist) set is
    shuffled. With 2^14 buckets the standard error is under 1%, and small sets
    are held as exact coupon lists.
    """
    pairs = df.select(
        F.explode(parse_list_text("genres")).alias("genre"), parse_list_text("artists").alias("_a")
    ).select("genre", F.explode("_a").alias("artist"))
    return pairs.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("artist", lg_config_k)).alias("artists")
    )


def approx_popularity_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """q25, q50 and q75 of popularity per genre from a mergeable quantile summary."""
    q = F.percentile_approx(F.col("popularity").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        _genre_items(df)
        .groupBy("genre")
        .agg(q.alias("_q"))
        .select("genre", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
