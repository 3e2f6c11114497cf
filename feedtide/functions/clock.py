"""Epoch-based time arithmetic, so that results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def from_epoch_seconds(epoch_seconds: Column | str | int) -> Column:
    """Convert epoch seconds, given as an integer or a column, to a timestamp."""
    return F.timestamp_seconds(
        F.lit(epoch_seconds) if isinstance(epoch_seconds, int) else epoch_seconds
    )


def period_start_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``, in epoch seconds."""
    epoch_seconds = F.unix_seconds(timestamp)
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds))


def period_end_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` strictly after ``timestamp``, in epoch seconds."""
    return period_start_epoch(timestamp, seconds) + seconds


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_start_epoch(timestamp, seconds))


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` strictly after ``timestamp``, as a timestamp."""
    return F.timestamp_seconds(period_end_epoch(timestamp, seconds))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return F.unix_millis(F.timestamp_micros(micros_between(start, end)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date((period_start_epoch(timestamp, DAY) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")
