"""Numeric and vector column expressions. A value is finite if it is not null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, and both predicates push down to Parquet."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def is_vector(vector: Column | str, length: Column | int) -> Column:
    """Check whether an array consists of exactly ``length`` finite numbers. Never returns null."""
    # array_contains returns null when there is no match and the array contains a null.
    all_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce((F.size(vector) == length) & all_finite, F.lit(False))


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def unit_vector(vector: Column | str) -> Column:
    """Normalise an array to unit L2 norm, leaving zero vectors unchanged."""
    # Dividing in the aggregate's finish function computes the norm once rather than once per element.
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, x: F.hypot(norm, x),
        lambda norm: F.transform(
            vector, lambda x: F.when(norm > 0, x / norm).otherwise(0.0)
        ),
    )


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply every element of an array by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def uniform(key: Column | str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic value in [0, 1), so a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)
