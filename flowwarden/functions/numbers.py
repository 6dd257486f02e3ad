"""Null-safe arithmetic for reports, where empty input yields 0 rather than null or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, try_divide


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding down even for negative values."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def try_cast_integral(column: str, data_type: str = "long") -> Column:
    """Truncate a number or numeric string such as ``80.0`` to an integer. Return null if invalid or out of range."""
    return col(column).try_cast("double").try_cast(data_type)


def sum_directions(forward_col: str, backward_col: str) -> Column:
    """Add a flow's forward and backward counters as 64-bit integers, treating null as 0."""
    return zero_if_null(try_cast_integral(forward_col)) + zero_if_null(
        try_cast_integral(backward_col)
    )


def is_infinite(value: Column) -> Column:
    """Check whether a double is positive or negative infinity."""
    return F.abs(value) == float("inf")
