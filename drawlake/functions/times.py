"""Date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lpad,
    month,
    regexp_extract,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

from drawlake.functions.text import matches

DATE_PARTS = ("year", "month", "day")
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def from_epoch_millis(text: Column) -> Column:
    """Parse 1 to 14 digits of epoch milliseconds as a timestamp; return null for other input."""
    return when(matches(text, "[0-9]{1,14}"), timestamp_millis(text.try_cast("bigint")))


def from_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 11 digits of epoch seconds as a timestamp; return null for other input."""
    return when(
        matches(text, "[0-9]{1,11}"), timestamp_seconds(text.try_cast("bigint"))
    )


def from_iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or a UTC offset as a timestamp; return null if invalid."""
    return when(matches(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def written_date(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` as a date, ignoring any UTC offset; return null if invalid."""
    return regexp_extract(text, "^" + _DATE_PATTERN, 0).try_cast("date")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length ``seconds`` that contains a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def to_local_date(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to a date in a time zone, given as a region name or an offset such as +08:00."""
    local_timestamp = (
        timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    )
    return date_from_unix_date(
        time_bucket(local_timestamp, SECONDS_PER_DAY).cast("int")
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))


def zero_pad(number: Column, width: int) -> Column:
    """Format a number as a fixed-width string with leading zeros."""
    return lpad(number.cast("string"), width, "0")


def date_parts(date: Column) -> list[Column]:
    """Return the year, month and day partition columns for a date, zero-padded to 4, 2 and 2 digits."""
    return [
        zero_pad(year(date), 4).alias("year"),
        zero_pad(month(date), 2).alias("month"),
        zero_pad(dayofmonth(date), 2).alias("day"),
    ]
