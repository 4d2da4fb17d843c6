"""Helpers for rounding and overflow-safe sums."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide

from tablemill.functions.columns import as_column


def round_half_even(column: Column | str, decimals: int = 2) -> Column:
    """Round by scaling, rounding half to even and scaling back. For example, 0.125 becomes 0.12."""
    scale = 10**decimals
    return rint(as_column(column) * scale) / scale


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if ``denominator`` is 0.

    The numerator is scaled before dividing so that floating-point error does not affect exact ties.
    """
    scale = 10**decimals
    return (
        rint(try_divide(as_column(numerator) * scale, as_column(denominator))) / scale
    )


def to_wide_decimal(column: Column | str) -> Column:
    """Cast to ``decimal(38,0)`` so that sums and products of counts stay exact."""
    return as_column(column).cast("decimal(38,0)")
