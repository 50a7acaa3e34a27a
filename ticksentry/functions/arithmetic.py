"""Exact integer arithmetic with floor rounding.

Spark's ``/`` casts to double, which loses precision on nanosecond timestamps and large turnovers, and its
``div`` truncates towards zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LONG = 2**63 - 1


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_decimal(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that its products and sums don't overflow."""
    return as_column(value).cast("decimal(19,0)")


def floor_div(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the quotient rounded towards negative infinity, or null if a column divisor is 0.

    A constant divisor must be positive.
    """
    dividend = as_column(dividend)
    if isinstance(divisor, int):
        return F.call_function("div", dividend, F.lit(divisor)) - (
            dividend % divisor < 0
        ).cast("long")
    divisor = F.when(as_column(divisor) != 0, as_column(divisor))
    was_rounded_up = F.signum(dividend % divisor) * F.signum(divisor) < 0
    return F.call_function("div", dividend, divisor) - was_rounded_up.cast("long")


def weighted_price(turnover: Column | str, qty: Column | str) -> Column:
    """Return a decimal turnover divided by its quantity and rounded down, or null if the quantity is 0.

    Decimal division is slow, so it is only used for turnovers that don't fit in 64 bits.
    """
    turnover = as_column(turnover)
    fits_in_long = turnover.between(-_MAX_LONG, _MAX_LONG)
    return F.when(fits_in_long, floor_div(turnover.cast("long"), qty)).otherwise(
        floor_div(turnover, qty)
    )


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return the change from ``old`` to ``new`` as a fraction of ``old``."""
    return F.try_divide(as_column(new) - as_column(old), old)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none do."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def magnitude_band(value: Column | str) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``; each bucket spans about 1.5 percent."""
    value = as_column(value).cast("double")
    steps_above_smallest_double = F.floor((F.log(F.abs(value)) + 750) * 64)
    return zero_if_null(F.signum(value).cast("long") * steps_above_smallest_double)


def count_below(
    sorted_array: Column | str, value: Column | str, max_length: int
) -> Column:
    """Count the elements below ``value`` by binary search in an ascending array of at most ``max_length`` elements."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < as_column(value), count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(max_length.bit_length()))]),
        F.lit(0),
        advance,
    )
