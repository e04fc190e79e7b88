"""Strict integer parsing, and arithmetic without overflow or precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

WIDE_INTEGER_TYPE = "decimal(38,0)"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; return null if malformed or out of range.

    A plain cast would also accept surrounding whitespace.
    """
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_wide_integer(column: Column | str) -> Column:
    """Cast to a 38-digit integer, for sums and products that exceed 64 bits."""
    return (col(column) if isinstance(column, str) else column).cast(WIDE_INTEGER_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return two integer sort keys holding the first 36 decimals of a fraction between 0 and 1.

    The ordering is exact: distinct fractions with denominators up to 10^18 differ within those
    digits, whereas as doubles they can compare equal once the denominators exceed about 10^8.
    """
    scale = to_wide_integer(lit(10**18))
    scaled = to_wide_integer(numerator) * scale
    return [
        integer_divide(scaled, denominator),
        integer_divide(scaled % denominator * scale, denominator),
    ]
