"""Ratios and means with exact half-up rounding (ties round away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, factor: int = 1
) -> Column:
    """Round ``numerator * factor / denominator`` for integer inputs; null on division by zero.

    Integer arithmetic resolves ties such as 1.005, which a double cannot represent exactly. It
    falls back to floating-point division only for operands that would overflow 64 bits.
    """
    scale = 10**decimals
    max_operand = 2**61 // (scale * factor)
    dividend = numerator.cast("bigint")
    divisor = denominator.cast("bigint")
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    exact = (
        integer_divide(dividend * (2 * scale * factor) + rounding_offset, divisor * 2)
        / scale
    )
    return (
        when(denominator == 0, None)
        .when(
            numerator.between(-max_operand, max_operand)
            & denominator.between(-max_operand, max_operand),
            exact,
        )
        .otherwise(F.round(numerator.cast("double") * factor / denominator, decimals))
    )


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to a whole number of hundredths, stored as a double.

    Doubles add integers exactly up to 2**53, so a sum of these values does not depend on
    how the rows were partitioned, and it cannot overflow.
    """
    return rint(value.cast("double") * 100)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` values to two decimals, given their ``total`` in hundredths."""
    return rounded_ratio(total, count, 0) / 100
