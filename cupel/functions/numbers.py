"""Integer arithmetic for monetary amounts, which the sources store in whole units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating toward zero, and return a 64-bit result."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)
