"""Arithmetic with Python rounding semantics. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    nullif,
    signum,
    stddev_pop,
    try_divide,
    try_mod,
    when,
)

from tabmill.functions.columns import ColumnLike, col


def divide(dividend: ColumnLike, divisor: Column | float) -> Column:
    """Perform true division, returning null when the divisor is 0."""
    return try_divide(col(dividend), lit(divisor))


def floor_mod(dividend: ColumnLike, divisor: Column | float) -> Column:
    """Return the remainder with the sign of the divisor."""
    remainder = try_mod(col(dividend), lit(divisor))
    signs_differ = signum(remainder) == -signum(lit(divisor))
    return when(signs_differ, remainder + divisor).otherwise(remainder)


def floor_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Divide two integers, rounding towards negative infinity. Exact over the full ``bigint`` range."""
    multiple = col(dividend) - floor_mod(dividend, divisor)
    return call_function("div", multiple, nullif(lit(divisor), lit(0)))


def round_half_even(value: ColumnLike, decimals: int = 0) -> Column:
    """Round to ``decimals`` places with ties to even (banker's rounding)."""
    return bround(col(value), decimals)


def present_value(amount: ColumnLike, period: ColumnLike, rate: float) -> Column:
    """Discount an amount due after ``period`` periods. Large periods underflow to 0 instead of overflowing."""
    return col(amount) * F.pow(lit(1.0 + rate), -col(period))


def population_stddev(value: ColumnLike, if_constant: float = 0.0) -> Column:
    """Aggregate to the population standard deviation. Constant input returns ``if_constant``, not rounding noise."""
    return when(
        F.min(col(value)) < F.max(col(value)), stddev_pop(col(value))
    ).otherwise(if_constant)
