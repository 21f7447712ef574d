"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Epoch milliseconds of 0001-01-01 and 10000-01-01.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_END_EPOCH_MILLIS = 253_402_300_800_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, _microsecond())


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + _microsecond() * micros


def is_calendar_time(seconds: Column) -> Column:
    """Return whether epoch seconds, truncated to milliseconds, fall within years 1 to 9999."""
    return (seconds * 1000 > _MIN_EPOCH_MILLIS - 1) & (
        seconds * 1000 < _END_EPOCH_MILLIS
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to milliseconds; null if out of range."""
    millis = when(is_calendar_time(seconds), (seconds * 1000).cast("bigint"))
    return from_epoch_micros(millis * 1000)


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the index since the epoch of the `seconds`-long time bucket containing `timestamp`."""
    micros = epoch_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp for a bucket index computed by `period_number`."""
    return from_epoch_micros(period_index * (seconds * MICROS_PER_SECOND))


def floor_time(timestamp: Column, seconds: int) -> Column:
    return period_start(period_number(timestamp, seconds), seconds)


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, which watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    return from_epoch_micros(unix_micros(instant))
