"""Correlation and regression aggregates that return null instead of failing on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)


def has_multiple_values(column: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Checking for zero variance would be unreliable because of floating-point rounding errors.
    """
    return F.min(column) < F.max(column)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), r)


def pearson_from_sums(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute Pearson's r from six exact decimal sums; null if x or y is constant."""
    scaled_var_x = _scaled_covariance(n, sum_xx, sum_x, sum_x)
    scaled_var_y = _scaled_covariance(n, sum_yy, sum_y, sum_y)
    return try_divide(
        _scaled_covariance(n, sum_xy, sum_x, sum_y), sqrt(scaled_var_x * scaled_var_y)
    )


def _scaled_covariance(
    n: Column, sum_ab: Column, sum_a: Column, sum_b: Column
) -> Column:
    """Compute `n * sum_ab - sum_a * sum_b`.

    Uses exact arithmetic to avoid catastrophic cancellation, falling back to doubles on overflow.
    """
    exact = try_subtract(try_multiply(n, sum_ab), try_multiply(sum_a, sum_b))
    approximate = n.cast("double") * sum_ab - sum_a.cast("double") * sum_b
    return coalesce(exact.cast("double"), approximate)
