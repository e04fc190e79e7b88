"""Exact sufficient statistics for Pearson's r, which allow points to be both added and removed.

The sums are arbitrary-precision integers. With floating point, removing a large point would leave
a permanent rounding error.
"""

import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lpad

# Squares overflow Spark's decimals, so numbers are multiplied as limbs (fixed-width digit groups).
LIMB_DIGITS = 10
NUM_LIMBS = 4


class Moments(NamedTuple):
    """The number of points (x, y) and the sums of x, y, x^2, y^2 and xy."""

    n: int
    x: int
    y: int
    xx: int
    yy: int
    xy: int

    @staticmethod
    def of(points: DataFrame, x_col: str, y_col: str, sign: Column) -> "Moments":
        """Compute the moments of two integer columns in [0, 10^38). A `sign` of -1 subtracts a row."""
        limbs_df = points.select(
            sign.alias("sign"),
            _split_into_limbs(x_col).alias("x"),
            _split_into_limbs(y_col).alias("y"),
        )
        sums = limbs_df.agg(
            array(F.sum("sign")), *map(_sum_limb_products, Moments._fields[1:])
        ).first()
        return Moments(*map(_combine_limbs, sums))

    def plus(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of points."""
        return Moments(*map(sum, zip(self, other)))

    def pearson(self) -> float | None:
        """Return Pearson's r, or None if x or y is constant."""
        denominator_squared = (self.n * self.xx - self.x**2) * (
            self.n * self.yy - self.y**2
        )
        return (
            (self.n * self.xy - self.x * self.y) / math.sqrt(denominator_squared)
            if denominator_squared
            else None
        )


def _split_into_limbs(col_name: str) -> Column:
    """Split an integer column into an array of limbs, least significant first."""
    digits = lpad(
        col(col_name).cast("decimal(38)").cast("string"), NUM_LIMBS * LIMB_DIGITS, "0"
    )
    limbs = (
        digits.substr(-LIMB_DIGITS * (position + 1), LIMB_DIGITS)
        for position in range(NUM_LIMBS)
    )
    return array(*limbs).cast(f"array<decimal({LIMB_DIGITS})>")


def _sum_limb_products(factors: str) -> Column:
    """Build an aggregate that sums a product such as `xy`, with one array element per limb position."""
    terms: dict[int, Column] = {}
    for positions in product(range(NUM_LIMBS), repeat=len(factors)):
        term = math.prod(
            col(factor)[position] for factor, position in zip(factors, positions)
        )
        terms[sum(positions)] = terms.get(sum(positions), 0) + term
    return array(*(F.sum(col("sign") * terms[position]) for position in sorted(terms)))


def _combine_limbs(sums: list) -> int:
    return sum(
        int(limb_sum or 0) * 10 ** (LIMB_DIGITS * position)
        for position, limb_sum in enumerate(sums)
    )
