"""Arithmetic that behaves the same with ANSI mode on or off. Undefined results are null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Spark orders NaN above every number, so a NaN left in place would pass `rsi >= 70`.
    """
    return when(F.abs(value) < math.inf, as_column(value))


def to_double(value: Column | str) -> Column:
    """Cast a string or number to double, returning null if invalid or non-finite."""
    return finite_or_null(as_column(value).try_cast("double"))


def round_scaled(value: Column | str, decimals: int) -> Column:
    """Round `value * 10**decimals` half to even and scale back, as NumPy does.

    Spark's `round` and `bround` convert via a decimal string, so their results differ near ties.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two values, returning 0 for a zero divisor and null for a null divisor."""
    return when(as_column(divisor) == 0, 0.0).otherwise(try_divide(dividend, divisor))


def pct_change(value: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous` to `value`, or null if `previous` is 0."""
    return (try_divide(value, previous) - 1) * 100


def price_return(price: Column | str, previous: Column | str) -> Column:
    """Compute the percentage return between two prices; null unless both are positive."""
    return when(
        (as_column(price) > 0) & (as_column(previous) > 0), pct_change(price, previous)
    )


def price_index(
    price: Column | str, base_price: Column | str, base: float = 100.0
) -> Column:
    """Rebase `price` so `base_price` equals `base`, to 2 decimals; null if `base_price` is 0."""
    return round_scaled(try_divide(price, base_price) * base, 2)
