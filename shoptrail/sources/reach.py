"""Pruning filters that limit a scan of a day-partitioned table to the rows a batch can affect.

Files in these tables are sorted by time or by a per-day hash bucket (``slot``). Range predicates
on that column enable Parquet data skipping, so one late row does not force a full-day scan.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from shoptrail.functions.clock import (
    time_bucket_start,
    is_in_supported_year_range,
    time_bucket,
)

SLOTS_PER_DAY = 256
# More ranges than this would make the filter cost more than it saves.
MAX_RANGES = 16
_HOUR = timedelta(hours=1)
_NULL_DAY_NUMBER = -(10**6)


@dataclass(frozen=True)
class PruningFilter:
    """The ``days`` to read, and the ``condition`` that rows within them must meet."""

    days: list[date | None]
    condition: Column


def _covering_ranges(values: list[int]) -> list[tuple[int, int]]:
    """Cover ``values`` with at most ``MAX_RANGES`` half-open ranges, split at the widest gaps."""
    values = sorted(set(values))
    gaps = [(low + 1, high) for low, high in zip(values, values[1:]) if high > low + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = values[:1] + [gap_end for _, gap_end in widest_gaps]
    ends = [gap_start for gap_start, _ in widest_gaps] + [
        last + 1 for last in values[-1:]
    ]
    return list(zip(starts, ends))


def _in_ranges_or_null(column: Column, ranges: list[tuple]) -> Column:
    predicates = [(column >= start) & (column < end) for start, end in ranges]
    return reduce(lambda acc, predicate: acc | predicate, predicates, column.isNull())


def hash_slot(day: Column, *keys: Column | str) -> Column:
    """Return the hash bucket of ``keys`` within ``day`` as ``slot``. Days never share a slot."""
    day_number = coalesce(unix_date(day), lit(_NULL_DAY_NUMBER)).cast("long")
    return (day_number * SLOTS_PER_DAY + pmod(xxhash64(*keys), SLOTS_PER_DAY)).alias(
        "slot"
    )


def build_slot_filter(df: DataFrame) -> PruningFilter:
    """Build a filter covering every ``event_day`` and ``slot`` in ``df``."""
    day_slots = df.select("event_day", "slot").distinct().collect()
    slot_ranges = _covering_ranges([slot for _, slot in day_slots])
    return PruningFilter(
        list({day for day, _ in day_slots}),
        _in_ranges_or_null(col("slot"), slot_ranges),
    )


def build_hour_filter(df: DataFrame, horizon: timedelta) -> PruningFilter:
    """Build a filter covering the hours within ``horizon`` of any ``event_ts`` in ``df``."""
    event_ts = col("event_ts")
    hour_buckets = sequence(
        time_bucket(event_ts - horizon, _HOUR), time_bucket(event_ts + horizon, _HOUR)
    )
    hours = df.select(explode(hour_buckets).alias("hour")).distinct()
    hours_with_day = hours.select(
        time_bucket_start("hour", _HOUR).cast("date").alias("day"), "hour"
    )
    day_hours = hours_with_day.filter(is_in_supported_year_range("day")).collect()
    hour_ranges = _covering_ranges([hour for _, hour in day_hours])
    time_ranges = [
        [time_bucket_start(lit(hour).cast("long"), _HOUR) for hour in bounds]
        for bounds in hour_ranges
    ]
    return PruningFilter(
        list({day for day, _ in day_hours}), _in_ranges_or_null(event_ts, time_ranges)
    )
