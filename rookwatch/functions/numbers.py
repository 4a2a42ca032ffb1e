"""Column expressions for safe integer parsing and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_or_null(text: Column) -> Column:
    """Parse an optionally signed integer of 1 to 9 digits; null for other input, such as `?`."""
    return F.when(text.rlike(r"\A[+-]?\d{1,9}\z"), text.try_cast("int"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of integers rounded half up to two decimals; null if `denominator` is 0.

    Rounding uses integer arithmetic, so 23/40 gives 0.58 even though 0.575 is not exactly
    representable as a double.
    """
    hundredths = integer_divide(200 * F.abs(numerator) + denominator, 2 * denominator)
    return F.when(
        denominator > 0, F.when(numerator < 0, -hundredths).otherwise(hundredths) / 100
    )


def to_hundredths(value: Column) -> Column:
    """Convert a value with at most two decimals to an exact integer number of hundredths."""
    return F.rint(value * 100).cast("bigint")
