"""Exact integer arithmetic on times and distances.

Spark's `/` uses doubles, which cannot represent every 64-bit time, and 32-bit subtraction
overflows on corrupt positions. These helpers use 64-bit integers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.road import HOUR

Operand = Column | str | int


def as_column(operand: Operand) -> Column:
    """Convert a column, column name or integer literal to a `Column`."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def truncated_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def floor_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    has_negative_remainder = as_column(dividend) % as_column(divisor) < 0
    return truncated_div(dividend, divisor) - has_negative_remainder.cast("long")


def safe_subtract(left: Operand, right: Operand) -> Column:
    """Compute `left - right` as a 64-bit integer, returning null on overflow."""
    return F.try_subtract(as_column(left).cast("long"), as_column(right).cast("long"))


def as_decimal(operand: Operand) -> Column:
    """Cast an integer to decimal, for products and sums that could overflow 64 bits."""
    return as_column(operand).cast("decimal(20,0)")


def hour_no(time: Operand = "time") -> Column:
    """Return the index of the hour containing `time`, counted from time 0."""
    return floor_div(time, HOUR).alias("hour_no")


def window_start(seconds: Operand, time: Operand = "time") -> Column:
    """Return the start of the tumbling window containing `time`, aligned to time 0.

    The result is null for the one window whose start is below the minimum 64-bit integer.
    """
    return safe_subtract(time, F.pmod(as_column(time), as_column(seconds))).alias(
        "window_start"
    )
