"""Parsers for string columns. Malformed input returns null instead of raising an error.

Spark's casts accept more than the feed's formats allow (a bare year is a timestamp, ``NaN``
and ``1d`` are numbers), so each cast is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, overlay, substring, trim, when

from shoptrail.functions.clock import is_in_supported_year_range

ISO_DATE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
DECIMAL_NUMBER = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
# Fast path: most events use this format, which needs no trimming or time zone conversion.
_COMMON_DATE_TIME = r"^2\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d++\+00:00\z"
_BOUNDARY_YEARS = ["0000", "0001", "9999"]
_AFTER_MINUTES = len("yyyy-MM-ddTHH:mm") + 1


def _parse_iso_timestamp(text: Column) -> Column:
    text = trim(text)
    has_seconds = substring(text, _AFTER_MINUTES, 1) == ":"
    normalized = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _AFTER_MINUTES, 0)
    )
    timestamp = normalized.try_cast("timestamp").cast("timestamp_ntz")
    # Short-circuit for non-boundary years, because the range check parses the text again.
    has_valid_year = ~substring(text, 1, 4).isin(
        _BOUNDARY_YEARS
    ) | is_in_supported_year_range(timestamp)
    return when(text.rlike(ISO_DATE_TIME) & has_valid_year, timestamp)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Assume UTC if there is no offset."""
    fast_path = text.try_cast("timestamp_ntz")
    return when(text.rlike(_COMMON_DATE_TIME), fast_path).otherwise(
        _parse_iso_timestamp(text)
    )


def _parse_double(text: Column) -> Column:
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number as a double, using ``.`` as the decimal separator."""
    return nullif(nullif(_parse_double(text), lit(math.inf)), lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero; return null on 32-bit overflow."""
    return _parse_double(text).try_cast("int")


def null_if_negative(number: Column) -> Column:
    """Replace negative numbers with null. Zero is preserved."""
    return when(number >= 0, number)
