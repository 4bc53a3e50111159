"""Vector arithmetic on ``array<double>`` columns.

With a known dimension the expressions are unrolled into plain arithmetic,
which stays inside whole-stage code generation; without one they fall back to
higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions._util import as_col


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_distance(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    a, b = as_col(a), as_col(b)
    if dim:
        return _sum([(a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)


def euclidean(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Euclidean distance; +infinity if either vector is null."""
    a, b = as_col(a), as_col(b)
    d = F.sqrt(squared_distance(a, b, dim))
    return F.when(a.isNull() | b.isNull(), F.lit(float("inf"))).otherwise(d)


def dot(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Dot product (the cosine for unit vectors); 0.0 if either is null."""
    a, b = as_col(a), as_col(b)
    if dim:
        d = _sum([a[i] * b[i] for i in range(dim)])
    else:
        d = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.coalesce(d, F.lit(0.0))


def l2_norm(a: Column | str, dim: int | None = None) -> Column:
    a = as_col(a)
    if dim:
        return F.sqrt(_sum([a[i] * a[i] for i in range(dim)]))
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))
