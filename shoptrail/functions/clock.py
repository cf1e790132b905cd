"""Calendar keys and time arithmetic for ``timestamp_ntz`` values interpreted as UTC."""

from datetime import MAXYEAR, MINYEAR, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_trunc,
    dayofmonth,
    floor,
    hour,
    lit,
    lpad,
    minute,
    month,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)

MICROS_PER_SECOND = 1_000_000


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def instant(dt: datetime) -> Column:
    """Build a timestamp literal independent of the system time zone. Naive datetimes are UTC."""
    return lit(dt.isoformat()).cast("timestamp").cast("timestamp_ntz")


def is_in_supported_year_range(timestamp: Column | str) -> Column:
    """Check that a date or timestamp falls in years 1 to 9999, so it fits a four-digit year key."""
    return year(timestamp).between(MINYEAR, MAXYEAR)


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return unix_micros(as_column(timestamp).cast("timestamp"))


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_micros(micros).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (to_micros(end) - to_micros(start)) / MICROS_PER_SECOND


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp`` since the epoch. ``width`` must be whole seconds."""
    return floor(
        unix_seconds(as_column(timestamp).cast("timestamp")) / width.total_seconds()
    )


def time_bucket_start(bucket: Column | str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return from_micros(as_column(bucket) * (width // timedelta(microseconds=1)))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return date_trunc("hour", timestamp).cast("timestamp_ntz")


def _zero_pad(number: Column, digits: int) -> Column:
    return lpad(number.cast("string"), digits, "0")


def hour_keys(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, day and hour as zero-padded strings that sort chronologically."""
    return {
        "year": _zero_pad(year(timestamp), 4),
        "month": _zero_pad(month(timestamp), 2),
        "day": _zero_pad(dayofmonth(timestamp), 2),
        "hour": _zero_pad(hour(timestamp), 2),
    }


def minute_keys(timestamp: Column | str) -> dict[str, Column]:
    """Return ``hour_keys`` plus the zero-padded minute."""
    return {**hour_keys(timestamp), "minute": _zero_pad(minute(timestamp), 2)}
