"""Skew-tolerant window functions for groups of any size.

A scan is computed within each slice of a group. For sliced groups, one summary row per slice
then propagates state across slice boundaries. If no group was sliced, Catalyst optimizes that
second step away, leaving an ordinary window::

    sliced_df = slice_large_groups(events, ["user_id"], along="event_ts")
    scan_groups(sliced_df, ["user_id"], ["event_ts"], previous_type=lag_value("event_type"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from shoptrail.functions.clock import as_column
from shoptrail.operators.slicing import SLICE, is_sliced, repartition_by_slice

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's partial result from its own slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into one value, given the sort key of its rows."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the state carried into a slice from the slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Combines ``within`` and ``carry`` into the row's final result."""


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # Wrap in a struct to distinguish an adjacent row with a null value from a missing row.
    wrapped = struct(as_column(value).alias("value"))
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda within, carry: coalesce(within, carry)["value"],
    )


def lag_value(value: Column | str) -> Scan:
    """Build a scan for the previous row's ``value``, which is null on the first row."""
    return _offset_scan(value, lag, max_by)


def lead_value(value: Column | str) -> Scan:
    """Build a scan for the next row's ``value``, which is null on the last row."""
    return _offset_scan(value, lead, min_by)


def running_minimum(value: Column | str) -> Scan:
    """Build a scan for the minimum non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.min(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda order: F.min(value),
        carry=lambda summary, window: F.min(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=least,
    )


def running_total(value: Column | str) -> Scan:
    """Build a scan for the sum of the non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda order: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda within, carry: within + coalesce(carry, lit(0)),
    )


def group_total(value: Column | str) -> Scan:
    """Build a scan for the sum of ``value`` over the entire group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda order: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, carry: coalesce(carry, within),
    )


def scan_groups(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each group of ``keys`` in ascending ``order``.

    ``sliced_df`` must have a ``SLICE`` column ordered consistently with the first entry of
    ``order``. Keys must not be null; wrap a nullable key in a struct.
    """
    slice_keys = [*keys, SLICE]
    row_window = Window.partitionBy(*slice_keys).orderBy(*order)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    carry_df = (
        sliced_df.filter(is_sliced())
        .groupBy(*slice_keys)
        .agg(
            *[scan.summary(struct(*order)).alias(name) for name, scan in scans.items()]
        )
        .select(
            *slice_keys,
            struct(
                *[
                    scan.carry(col(name), slice_window).alias(name)
                    for name, scan in scans.items()
                ]
            ).alias("_carry"),
        )
    )
    return (
        repartition_by_slice(sliced_df, keys)
        .withColumns({name: scan.within(row_window) for name, scan in scans.items()})
        .join(carry_df, slice_keys, "left")
        .withColumns(
            {
                name: scan.combine(col(name), col("_carry")[name])
                for name, scan in scans.items()
            }
        )
        .drop("_carry")
    )
