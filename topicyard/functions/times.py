"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = date(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to_multiple(value: Column, width: Column | int) -> Column:
    """Return the largest multiple of ``width`` less than or equal to ``value``."""
    return value - pmod(value, lit(width))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour or other ``interval``."""
    return timestamp_micros(floor_to_multiple(unix_micros(ts), to_micros(interval)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    epoch_days = floor_to_multiple(unix_micros(ts), to_micros(DAY)) / to_micros(DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def within_days(ts: Column, first_day: date | None, last_day: date | None) -> Column:
    """Check whether the UTC date of ``ts`` is between ``first_day`` and ``last_day``, inclusive.

    ``None`` leaves that end unbounded. The column is compared directly, so the predicate can be
    pushed down to the Parquet scan to skip row groups.
    """
    in_range = lit(True)
    if first_day is not None:
        in_range &= ts >= _timestamp_literal(first_day - _EPOCH)
    if last_day is not None:
        in_range &= ts < _timestamp_literal(last_day - _EPOCH + DAY)
    return in_range


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def per_second(amount: Column, start: Column | str, end: Column | str) -> Column:
    """Return ``amount`` per second from ``start`` to ``end``, or null if ``end <= start``."""
    elapsed_micros = micros_between(start, end)
    return when(elapsed_micros > 0, amount / (elapsed_micros / to_micros(SECOND)))


def _timestamp_literal(since_epoch: timedelta) -> Column:
    return timestamp_micros(lit(to_micros(since_epoch)))
