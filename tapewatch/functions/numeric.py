"""Null-preserving arithmetic that behaves the same with ANSI mode on or off."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from tapewatch.functions.columns import ColumnOrName, as_column

# Match decimal notation only. Spark's cast also accepts "NaN", "1d" and hexadecimal strings.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def truncating_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return call_function("div", as_column(value), lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    return truncating_div(value, divisor) - (as_column(value) % divisor < 0).cast(
        "bigint"
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) <= sys.float_info.max, as_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round half up to two decimal places.

    Floating-point error is rounded away first, so a sum that should equal 0.495 doesn't
    vary between 0.49 and 0.50 depending on summation order.
    """
    return F.round(F.round(value, 10), 2).cast("double")
