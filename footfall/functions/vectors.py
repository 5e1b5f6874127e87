"""Vector arithmetic on array columns, computed in double precision regardless of the element type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.settings import VECTOR_SIZE

# Cosine similarities equal to this many decimal places are ties, so summation order cannot affect rankings.
COSINE_DECIMALS = 9


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product. Returns null if either vector is null."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def l2_normalize(vector: Column) -> Column:
    """Scale `vector` to unit length. The elements of a zero vector become null."""
    # array_repeat keeps the norm outside the lambda, where it would be recomputed for every element.
    return F.zip_with(
        vector,
        F.array_repeat(l2_norm(vector), F.size(vector)),
        lambda x, norm: F.try_divide(x, norm),
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity. Returns null if either vector is null or zero."""
    return F.try_divide(dot(left, right), l2_norm(left) * l2_norm(right))


def vector_status(vector: Column, size: int = VECTOR_SIZE) -> Column:
    """Validate a vector, returning the first match of 'missing', 'wrong_length', 'not_finite', 'zero' or 'usable'."""
    # Spark sorts NaN above infinity, so checking the maximum absolute value detects both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != size, "wrong_length")
        .when(
            (max_abs >= float("inf")) | F.exists(vector, lambda x: x.isNull()),
            "not_finite",
        )
        .when(max_abs == 0, "zero")
        .otherwise("usable")
    )
