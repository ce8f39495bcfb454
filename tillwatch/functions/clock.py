"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from tillwatch.functions.columns import ColumnOrName

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def from_epoch_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal, or ``None`` to a null timestamp."""
    return timestamp_micros(
        lit(timestamp and to_micros(timestamp - _EPOCH)).cast("long")
    )


def shift(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an offset, which may be negative."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def window_start(timestamp: ColumnOrName, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) - pmod(unix_micros(timestamp), to_micros(size))
    )


def window_end(timestamp: ColumnOrName, size: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing the timestamp."""
    return shift(window_start(timestamp, size), size)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = unix_seconds(window_start(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)
