"""Numeric expressions with consistent missing-value handling across jobs.

Missing values are represented as null, and NaN is treated as missing. Division by zero returns infinity
because a null would be treated as a gap, and interpolation would silently mask the invalid value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, as_column

# Values within this distance of a rounding midpoint count as ties, to allow for floating-point error.
TIE_TOLERANCE = 1e-9


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(as_column(value), F.lit(None))


def null_to_nan(value: ColumnOrName) -> Column:
    return F.nvl(as_column(value), F.lit(math.nan))


def is_present(value: ColumnOrName) -> Column:
    """Return true unless the value is null or NaN."""
    return F.isnotnull(nan_to_null(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(as_column(value)) < math.inf


def is_positive_finite(value: ColumnOrName) -> Column:
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform IEEE-style division, even in ANSI mode: x / 0 is infinite, and 0 / 0 is null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    zero_divisor_result = dividend * F.pow(divisor, F.lit(-1.0))
    return nan_to_null(F.nvl(F.try_divide(dividend, divisor), zero_divisor_result))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimal places, using half-even rounding for ties and near-ties."""
    scale = 10.0**digits
    scaled = as_column(value) * scale
    nearest = F.rint(scaled)
    is_tie = F.abs(F.abs(scaled - nearest) - 0.5) <= TIE_TOLERANCE * scale
    return F.when(is_tie, F.rint(scaled / 2) * 2).otherwise(nearest) / scale


def complete_mean(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return an aggregate expression for the unweighted mean, which is null if any value is missing.

    ``avg`` would skip missing values and report the mean of a subset of vehicles as the overall
    mean. If ``where`` is given, only matching rows are aggregated.
    """
    value_or_nan = null_to_nan(value)
    return nan_to_null(
        F.avg(value_or_nan if where is None else F.when(where, value_or_nan))
    )
