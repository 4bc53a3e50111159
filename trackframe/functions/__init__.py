"""Column-level building blocks. Every function returns a ``Column``."""

from trackframe.functions.lists import parse_list_text, split_raw
from trackframe.functions.numeric import (
    clean_double,
    fixed_bin,
    geo_point,
    is_missing,
    round_half_away,
    text_to_double,
    text_to_int,
    to_int,
)
from trackframe.functions.vectors import dot, euclidean, l2_norm

__all__ = [
    "clean_double",
    "dot",
    "euclidean",
    "fixed_bin",
    "geo_point",
    "is_missing",
    "l2_norm",
    "parse_list_text",
    "round_half_away",
    "split_raw",
    "text_to_double",
    "text_to_int",
    "to_int",
]
