"""Validation and cleaning of track rows.

The cleaning pipeline, in order: impute missing popularity with the table-wide
mean (taken before any filter), round it half away from zero, keep 0..100,
label its level, and keep rows whose unit measures lie in 0..1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.functions import clean_double, round_half_away

UNIT_FEATURES = ("energy", "acousticness", "valence")
# Columns the recommender needs present.
RECOMMENDER_COLUMNS = ("acousticness", "energy", "liveness", "loudness", "tempo", "popularity", "explicit")


def column_mean(df: DataFrame, col: str = "popularity") -> DataFrame:
    """One row: mean over non-null, non-NaN values and how many were used."""
    v = clean_double(col)
    return df.agg(F.avg(v).alias(f"mean_{col}"), F.count(v).alias("n"))


def mean_scalar(df: DataFrame, col: str = "popularity") -> Column:
    """The NaN-ignoring mean of ``col`` as a lazy scalar subquery."""
    return df.select(F.avg(clean_double(col))).scalar()


def impute_mean(df: DataFrame, col: str = "popularity", mean: Column | None = None) -> DataFrame:
    """Replace null and NaN in ``col`` by the mean of the whole input (or by
    ``mean`` when given). The mean is evaluated once, as a scalar subquery."""
    fill = mean if mean is not None else mean_scalar(df, col)
    return df.withColumn(col, F.coalesce(clean_double(col), fill))


def round_popularity(df: DataFrame, col: str = "popularity") -> DataFrame:
    """Round half away from zero; the value stays a double so that nothing
    overflows before the range filter."""
    return df.withColumn(col, round_half_away(col))


def filter_range(df: DataFrame, col: str = "popularity", lo: float = 0, hi: float = 100) -> DataFrame:
    """Keep rows whose value lies in lo..hi inclusive; null and NaN fail."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c) & c.between(lo, hi))


def level_of(c: Column, high: int = 80, medium: int = 50) -> Column:
    return F.when(c >= high, "High").when(c >= medium, "Medium").otherwise("Low")


def popularity_level(df: DataFrame, col: str = "popularity", high: int = 80, medium: int = 50) -> DataFrame:
    """Add ``popularity_level``: High from ``high``, Medium from ``medium``, else Low."""
    return df.withColumn("popularity_level", level_of(F.col(col), high, medium))


def filter_unit_features(df: DataFrame, cols: Sequence[str] = UNIT_FEATURES) -> DataFrame:
    """Keep rows whose listed measures are all present, not NaN and in 0..1."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x) & x.between(0.0, 1.0)
    return df.filter(cond)


def clean_tracks(df: DataFrame, mean: Column | None = None) -> DataFrame:
    """Impute, round and range-check popularity (as int), label its level and
    keep valid unit measures. Other columns pass unchanged."""
    return (
        df.transform(impute_mean, mean=mean)
        .transform(round_popularity)
        .transform(filter_range)
        .withColumn("popularity", F.col("popularity").cast(T.IntegerType()))
        .transform(popularity_level)
        .transform(filter_unit_features)
    )


def hit_tracks(df: DataFrame, above: int = 80, col: str = "popularity") -> DataFrame:
    """Rows with popularity strictly above ``above``."""
    return df.filter(F.col(col) > above)


def _missing_condition(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    types = dict(df.dtypes)
    for c in cols:
        x = F.col(c)
        miss = x.isNull()
        if types[c] in ("double", "float"):
            miss = miss | F.isnan(x)
        cond = cond | miss
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or a NaN in any floating column."""
    return df.filter(~_missing_condition(df, df.columns))


def drop_missing(df: DataFrame, cols: Sequence[str] = RECOMMENDER_COLUMNS) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, among ``cols``."""
    return df.filter(~_missing_condition(df, cols))


def filter_non_blank(df: DataFrame, cols: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Keep rows whose listed text columns are non-null and not empty (untrimmed)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return df.filter(cond)


def filter_non_empty(df: DataFrame, col: str = "genres") -> DataFrame:
    """Keep rows whose array column has at least one element."""
    return df.filter(F.col(col).isNotNull() & (F.size(col) > 0))


def lookup_track(df: DataFrame, track_id: str, col: str = "track_id") -> DataFrame:
    """At most one row with that id (exact match)."""
    return df.filter(F.col(col) == F.lit(track_id)).limit(1)


def dedupe_tracks(df: DataFrame, key: str = "track_id", by: str = "popularity") -> DataFrame:
    """One row per key: the greatest ``by`` (null and NaN lowest), then the
    smallest track_name (null names last); ``copies`` counts the key's rows.

    One aggregation picks the winner as the minimum of an ordering struct, so
    each key's rows are combined map-side before the shuffle and a key holding
    a large share of the rows never gathers into one list.
    """
    value = clean_double(by)
    other = [c for c in df.columns if c != key]
    order = F.struct(
        value.isNull().alias("_no_value"),
        (-F.coalesce(value, F.lit(0.0))).alias("_neg_value"),
        F.col("track_name").isNull().alias("_no_name"),
        F.col("track_name").alias("_name"),
        F.struct(*[F.col(c) for c in other]).alias("_row"),
    )
    picked = df.groupBy(key).agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("copies"))
    return picked.select(key, *[F.col(f"_best._row.{c}").alias(c) for c in other], "copies")


def to_int_col(col: str, mode: str = "truncate") -> Column:
    """``col`` as int: truncated toward zero (or rounded), null when missing."""
    from trackframe.functions import to_int

    return to_int(col, mode)
