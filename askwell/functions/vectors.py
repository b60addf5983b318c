"""Dense-vector arithmetic on ``array<double>`` columns, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v))


def is_zero(a: Column) -> Column:
    return F.forall(a, lambda v: v == 0.0)


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda v: v * factor)


def cosine_from(dot_value: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine from a dot product and two norms; NULL when the dot product is 0."""
    return F.when(dot_value != 0.0, dot_value / (norm_a * norm_b))


def cosine(a: Column, b: Column) -> Column:
    return cosine_from(dot(a, b), norm(a), norm(b))
