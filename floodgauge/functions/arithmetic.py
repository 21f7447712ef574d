"""Safe division, overflow-safe aggregates and Gaussian fitting expressions."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. False for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def clamp_to_finite(value: Column) -> Column:
    """Clamp infinity to the largest double. A rate over a tiny duration can overflow."""
    return least(value, lit(sys.float_info.max))


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), treating negative values as 0. The result is always finite."""
    return log1p(greatest(clamp_to_finite(value), lit(0.0)))


def quantize(value: Column) -> Column:
    """Round a double to nine significant bits. The rounding is monotonic.

    Uses Veltkamp splitting, which is several times cheaper than a logarithm. Splitting overflows
    near the limits of the double range, so magnitudes above 10^289 are left unchanged.
    """
    scaled = value * (2.0 ** (sys.float_info.mant_dig - 9) + 1)
    return when(F.abs(value) < 2.0**960, scaled - (scaled - value)).otherwise(value)


def per_second(amount: Column, duration: Column) -> Column:
    """Return `amount / duration` if the duration is positive, otherwise 0."""
    return when(duration > 0, amount / duration).otherwise(0.0)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part, total) * 100


def kilobytes(byte_count: Column) -> Column:
    return byte_count / 1024


def sum_as_double(value: Column) -> Column:
    """Sum as a double to avoid overflow on extreme counter values. Exact up to 2^53."""
    return F.sum(value.cast("double"))


def to_wide_integer(column: str) -> Column:
    """Cast an integer column to decimal so extreme counter values sum exactly without overflow."""
    return col(column).cast("decimal(38, 0)")


def try_cast_bigint(total: Column) -> Column:
    """Cast a sum of `to_wide_integer` values to bigint, returning null on overflow."""
    return total.try_cast("bigint")


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def gaussian_fit(column: str) -> dict[str, Column]:
    """Return the `mean` and `stddev` (population standard deviation) aggregates.

    A constant column gets a stddev of exactly 0, despite rounding errors from merging partial sums.
    """
    stddev = when(F.min(column) == F.max(column), 0.0).otherwise(stddev_pop(column))
    return {"mean": avg(column), "stddev": stddev}


def gaussian_density(x: Column, mean: Column, stddev: Column) -> Column:
    return exp(-0.5 * F.pow((x - mean) / stddev, 2)) / (stddev * math.sqrt(2 * math.pi))
