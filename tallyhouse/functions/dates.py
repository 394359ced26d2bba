"""Date and time helpers. The ledger uses UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of a UTC day. Filters against it are pushed down to the Parquet scan."""
    return datetime.combine(day, time(), timezone.utc)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start``'s month to ``end``'s, inclusive."""
    return [day for day in date_range(start.replace(day=1), end) if day.day == 1]


def next_month(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return (day.replace(day=1) + 31 * DAY).replace(day=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers without converting to floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket of size ``width`` containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), to_micros(width))


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return timestamp_micros(time_bucket(ts, HOUR) * to_micros(HOUR))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))


def in_date_range(ts: str, start: date, end: date) -> Column:
    """Check whether the UTC date of ``ts`` is between ``start`` and ``end``, inclusive."""
    return (col(ts) >= lit(utc_midnight(start))) & (
        col(ts) < lit(utc_midnight(end + DAY))
    )


def date_array(days: Sequence[date]) -> Column:
    return array(*map(lit, days)).cast("array<date>")
