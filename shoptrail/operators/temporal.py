"""Temporal joins and sessionization that avoid a Cartesian product per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from shoptrail.functions.clock import time_bucket, to_micros
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.scans import running_minimum, scan_groups
from shoptrail.operators.slicing import slice_and_collapse_duplicates


def is_followed_within(
    df: DataFrame,
    follow_ups_df: DataFrame,
    keys: Sequence[str],
    horizon: timedelta,
    *,
    same_instant: bool,
    name: str,
) -> DataFrame:
    """Add a boolean column ``name`` flagging rows with a same-key follow-up within ``horizon``.

    Both inputs must have a non-null ``event_ts``. Time is divided into buckets of width
    ``horizon``. Only the last follow-up in a row's own bucket and the first in the next bucket
    matter, so follow-ups are aggregated to one row per key and bucket before the join.
    """
    event_ts = col("event_ts")
    bucket = time_bucket(event_ts, horizon)
    exploded_buckets = posexplode(array(bucket, bucket - 1)).alias("_ahead", "_cell")
    bounds_df = (
        follow_ups_df.select(*keys, event_ts, exploded_buckets)
        .groupBy(*keys, "_cell")
        .agg(
            F.max(when(col("_ahead") == 0, event_ts)).alias("_last_here"),
            F.min(when(col("_ahead") == 1, event_ts)).alias("_first_ahead"),
        )
    )
    in_bucket = (
        col("_last_here") >= event_ts if same_instant else col("_last_here") > event_ts
    )
    is_followed = coalesce(
        in_bucket | (col("_first_ahead") <= event_ts + horizon), lit(False)
    )
    joined_df = lookup_join(
        df.withColumn("_cell", bucket), bounds_df, [*keys, "_cell"], "left"
    )
    return joined_df.select(*df.columns, is_followed.alias(name))


def join_within_horizon(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    horizon: timedelta,
) -> DataFrame:
    """Join on ``keys`` where the second of ``time_cols`` is zero to ``horizon`` after the first.

    The join key includes a time bucket, limiting candidates to a row's own and the next bucket.
    """
    start, end = map(col, time_cols)
    bucket = time_bucket(end, horizon)
    return (
        earlier_df.withColumn("_cell", time_bucket(start, horizon))
        .join(
            later_df.withColumn("_cell", explode(array(bucket, bucket - 1))),
            [*keys, "_cell"],
        )
        .filter(end.between(start, start + horizon))
        .drop("_cell")
    )


def fill_as_of(
    timeline_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: timedelta,
    *,
    forward: bool = False,
    same_instant: bool = True,
) -> DataFrame:
    """Return the rows with a null ``value_col``, filling it with an as-of self-join.

    Each row gets the latest preceding value with the same keys (the earliest following value if
    ``forward``), or null if there is none within ``tolerance``. Timestamp ties resolve to the
    smallest value. Keys and ``event_ts`` must not be null. Duplicate rows may be collapsed, with
    their count in ``copies``. This uses a single sort rather than a range join.
    """
    position = col("_position_in_time")
    value = col(value_col)
    micros = to_micros("event_ts")
    positioned_df = timeline_df.withColumn(
        "_position_in_time", -micros if forward else micros
    )
    latest_first = when(value.isNotNull(), struct((-position).alias("ago"), value))
    scanned_df = scan_groups(
        slice_and_collapse_duplicates(positioned_df, keys, along="_position_in_time"),
        keys,
        [position, value.isNull() if same_instant else value.isNotNull()],
        _nearest=running_minimum(latest_first),
    )
    within_tolerance = position + col("_nearest.ago") <= tolerance // timedelta(
        microseconds=1
    )
    return (
        scanned_df.filter(value.isNull())
        .withColumn(value_col, when(within_tolerance, col("_nearest")[value_col]))
        .select(*timeline_df.columns, "copies")
    )


def session_number(keys: Sequence[str], max_gap: timedelta) -> Column:
    """Number sessions from 1, grouping ``started_at``..``ended_at`` intervals within ``max_gap``.

    This uses an unsliced window, so first merge intervals that start in the same ``time_bucket``
    of width ``max_gap``. Each key then has at most one row per bucket, whatever its event count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(col("started_at") <= previous_end + max_gap, lit(False))
    return count_if(~is_same_session).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
