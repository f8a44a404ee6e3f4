"""Vector arithmetic on ``ARRAY<FLOAT>`` columns with higher-order functions.

Elements are widened to double before any product.  A vector is usable for
search when it is non-null, non-empty, holds no NaN or null element and is not
all zeros; its norm is computed once, before any join, so a similarity join
only computes dot products.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def norm(v: Column) -> Column:
    """Euclidean norm; null when the vector or an element is null, NaN with a NaN."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable(v: Column, dims: int | None = None) -> Column:
    """True when ``v`` can be scored: a finite, non-zero vector (of ``dims`` if given)."""
    n = norm(v)
    ok = v.isNotNull() & (F.size(v) > 0) & n.isNotNull() & ~F.isnan(n) & (n > 0)
    if dims is not None:
        ok = ok & (F.size(v) == dims)
    return F.coalesce(ok, F.lit(False))


def dot(a: Column, b: Column) -> Column:
    """Dot product in double; callers check that the lengths agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, x: acc + x)


def similarity(a: Column, a_norm: Column, b: Column, b_norm: Column) -> Column:
    """round((1 + cosine) / 2, 6), null when the pair cannot be scored.

    1 means the same direction, 0.5 orthogonal, 0 opposite.
    """
    cosine = F.try_divide(dot(a, b), a_norm * b_norm)
    score = F.round((F.lit(1.0) + cosine) / 2, 6)
    return F.when((F.size(a) == F.size(b)) & ~F.isnan(score), score)
