"""Date arithmetic in UTC, independent of the session time zone and the system clock."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_date(seconds: Column) -> Column:
    """Convert raw epoch seconds to a UTC date. NaN and values outside the signed 32-bit range become null."""
    return F.when(
        seconds.between(-(2**31), 2**31 - 1), _epoch_seconds_to_date(F.floor(seconds))
    )


def utc_date(timestamp: Column | str) -> Column:
    return _epoch_seconds_to_date(F.unix_seconds(timestamp))


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return month_start(utc_date(timestamp))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the tumbling window of length `seconds` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would depend on DST in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // timedelta(microseconds=1)
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_start_from(day: Column | str) -> Column:
    """Return the earliest month start on or after `day`."""
    return F.date_add(F.last_day(F.date_sub(day, 1)), 1)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices counts the month boundaries between their dates."""
    return F.year(day) * 12 + F.month(day)


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month from the month of `start` through that of `end`, or null if there are none."""
    span = month_index(end) - month_index(start)
    return F.when(
        span >= 0,
        F.transform(
            F.sequence(F.lit(0), span), lambda n: F.add_months(month_start(start), n)
        ),
    )


def days(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null if the range is empty."""
    return F.when(start <= end, F.sequence(start, end))


def is_weekday(day: Column | str) -> Column:
    return F.weekday(day) < 5


def weekday_number(day: Column | str) -> Column:
    """Return a sequential weekday index that skips weekends, so a Friday and the next Monday are consecutive."""
    return F.floor((F.unix_date(day) - F.weekday(day)) / 7) * 5 + F.weekday(day)


def year_start(day: date) -> date:
    return date(day.year, 1, 1)


def year_end(day: date) -> date:
    return date(day.year, 12, 31)


def _epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
