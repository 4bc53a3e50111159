"""Catalogue augmentation: Remix and Lofi copies with repeatable noise.

A copy gets a fresh UUID-layout id, a tagged name and relative noise
``v + u * v`` (u uniform in +-scale) on popularity, energy and tempo, rounded
to 6 places. Every draw is keyed on the source row, so the output does not
depend on partitioning. Originals and copies come from one scan: each row
expands into an array of variants that is filtered and inlined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions import keyed_uniform, uuid_from_key


@dataclass(frozen=True)
class Variant:
    tag: str
    popularity: float
    energy: float
    tempo: float


# Noise scales of the two copy kinds.
REMIX = Variant("Remix", 10.0, 0.05, 2.0)
LOFI = Variant("Lofi", 5.0, 0.03, 1.5)

# Clamps per column: popularity 0..100, energy 0..1, tempo at least 0.
CLAMPS = {"popularity": (0.0, 100.0), "energy": (0.0, 1.0), "tempo": (0.0, None)}
NOISY = ("popularity", "energy", "tempo")


def tag_name(c: Column, tag: str) -> Column:
    """Append `` (tag)``."""
    return F.concat(c, F.lit(f" ({tag})"))


def jitter(c: Column, scale: float, key: Column, seed: int, purpose: str) -> Column:
    """``v + u * v`` with u uniform in +-scale, to 6 places; null and NaN pass."""
    u = (keyed_uniform(key, seed, purpose) * 2.0 - 1.0) * scale
    v = F.round(c + u * c, 6)
    return F.when(c.isNull() | F.isnan(c), c).otherwise(v)


def jitter_clamped(c: Column, scale: float, key: Column, seed: int, purpose: str,
                   lo: float | None, hi: float | None) -> Column:
    v = jitter(c, scale, key, seed, purpose)
    if hi is not None:
        v = F.least(v, F.lit(hi))
    if lo is not None:
        v = F.greatest(v, F.lit(lo))
    return F.when(c.isNull() | F.isnan(c), c).otherwise(v)


def row_key(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Add ``_key``, a partition-independent identity of each row.

    With ``key_cols`` (unique columns such as file and position) the key is
    their text. Otherwise it is a hash of the row's content plus the ordinal
    among its exact repeats; numbering repeats needs one shuffle by content,
    and any numbering of identical rows gives the same multiset.
    """
    if key_cols:
        return df.withColumn("_key", F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols]))
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    w = Window.partitionBy("_content").orderBy(F.lit(1))
    return (
        df.withColumn("_content", content)
        .withColumn("_dup", F.row_number().over(w))
        .withColumn("_key", F.concat_ws(":", "_content", "_dup"))
        .drop("_content", "_dup")
    )


def _copy(df: DataFrame, v: Variant, seed: int, clamp: bool) -> dict[str, Column]:
    key = F.col("_key")
    cols: dict[str, Column] = {}
    for c in df.columns:
        if c == "_key":
            continue
        if c == "track_id":
            cols[c] = uuid_from_key(key, seed, v.tag)
        elif c == "track_name":
            cols[c] = tag_name(F.col(c), v.tag)
        elif c in NOISY:
            scale = getattr(v, c)
            x = F.col(c).cast("double")
            purpose = f"{v.tag}:{c}"
            if clamp:
                lo, hi = CLAMPS[c]
                cols[c] = jitter_clamped(x, scale, key, seed, purpose, lo, hi)
            else:
                cols[c] = jitter(x, scale, key, seed, purpose)
        else:
            cols[c] = F.col(c)
    return cols


def _as_struct(cols: dict[str, Column], variant: str, source: Column, keep: Column) -> Column:
    return F.struct(
        *[c.alias(n) for n, c in cols.items()],
        F.lit(variant).alias("variant"),
        source.alias("source_id"),
        keep.alias("_keep"),
    )


def expand_variants(df: DataFrame, seed: int = 42, remix: bool = True, lofi: bool = True,
                    original: bool = True, clamp: bool = True,
                    key_cols: list[str] | None = None) -> DataFrame:
    """Originals and/or copies from one scan, with a ``variant`` column
    ('original', 'remix' or 'lofi') and the ``source_id`` of each copy.

    A Lofi copy is made only for names not containing ``(Remix)``
    (case-sensitive); a null name gets none.
    """
    base = df
    for c in NOISY:
        if c in base.columns:
            base = base.withColumn(c, F.col(c).cast("double"))
    keyed = row_key(base, key_cols)
    plain = {c: F.col(c) for c in keyed.columns if c != "_key"}
    items = []
    src = F.col("track_id")
    if original:
        items.append(_as_struct(plain, "original", F.lit(None).cast("string"), F.lit(True)))
    if remix:
        items.append(_as_struct(_copy(keyed, REMIX, seed, clamp), "remix", src, F.lit(True)))
    if lofi:
        ok = F.coalesce(~F.col("track_name").contains("(Remix)"), F.lit(False))
        items.append(_as_struct(_copy(keyed, LOFI, seed, clamp), "lofi", src, ok))
    out = keyed.select(F.inline(F.filter(F.array(*items), lambda x: x["_keep"])))
    return out.drop("_keep")


def remix_variants(df: DataFrame, seed: int = 42, clamp: bool = True) -> DataFrame:
    """One Remix copy per row."""
    return expand_variants(df, seed, remix=True, lofi=False, original=False, clamp=clamp)


def lofi_variants(df: DataFrame, seed: int = 42) -> DataFrame:
    """One Lofi copy per row whose name does not contain ``(Remix)``."""
    return expand_variants(df, seed, remix=False, lofi=True, original=False, clamp=True)


def double_tracks(df: DataFrame, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Exactly 2N rows: each original and one unclamped Remix copy."""
    return expand_variants(df, seed, remix=True, lofi=False, original=True, clamp=False, key_cols=key_cols)


def augment_tracks(df: DataFrame, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Originals, a clamped Remix copy of each and a Lofi copy of each non-remix."""
    return expand_variants(df, seed, remix=True, lofi=True, original=True, clamp=True, key_cols=key_cols)
