"""Numeric helpers: NaN-aware missing tests, rounding, safe casts, binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions._util import as_col

# Text spellings of a finite decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(c: Column | str) -> Column:
    """True for null or NaN."""
    c = as_col(c)
    return c.isNull() | F.isnan(c)


def clean_double(c: Column | str) -> Column:
    """The value as a double, with NaN turned into null."""
    c = as_col(c).cast("double")
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero (-0.5 -> -1, 0.5 -> 1)."""
    return F.round(as_col(c), 0)


def to_int(c: Column | str, mode: str = "round") -> Column:
    """Whole number as int: ``round`` halves away from zero, ``truncate``
    toward zero. Null, NaN and values beyond the int range give null."""
    c = clean_double(c)
    whole = round_half_away(c) if mode == "round" else F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    return whole.try_cast("int")


def text_to_double(c: Column | str) -> Column:
    """Trimmed text to double. Anything that is not a finite decimal number
    (``n/a``, ``-``, ``NaN``, ``1e400``, empty) becomes null instead of failing."""
    t = F.trim(as_col(c))
    d = F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def text_to_int(c: Column | str) -> Column:
    """Trimmed text to int through double, truncating toward zero:
    ``4.0`` and ``4.7`` give 4, ``x`` gives null."""
    return to_int(text_to_double(c), mode="truncate")


def fixed_bin(c: Column | str, per_unit: int = 10) -> Column:
    """Lower edge of a fixed-width bin: ``floor(c * per_unit) / per_unit``.
    With ``per_unit=10``: 0.99 -> 0.9, 1.0 -> 1.0 (a bin of its own)."""
    return F.floor(as_col(c) * F.lit(per_unit)) / F.lit(float(per_unit))


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """The text ``lat,lon`` used as a map location."""
    return F.concat_ws(",", as_col(lat), as_col(lon))
