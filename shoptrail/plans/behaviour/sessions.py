"""Session summaries, inactivity-based sessionization and bot detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shoptrail.functions.clock import time_bucket
from shoptrail.functions.events import (
    is_event_type,
    all_not_null,
    revenue,
    sum_or_zero,
    type_counts,
)
from shoptrail.operators.scans import running_total, scan_groups
from shoptrail.operators.slicing import slice_and_collapse_duplicates
from shoptrail.operators.temporal import session_number
from shoptrail.schema import PURCHASE, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

VISIT_TIMEOUT = timedelta(minutes=30)
BURST_WINDOW = timedelta(seconds=60)
BURST_EVENTS = 20


def session_summary(events: DataFrame) -> DataFrame:
    """Return the time range, event counts by type and revenue for each user and session ID."""
    return events.groupBy(*SESSION_KEYS).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("total_events"),
        *type_counts(),
        count_distinct("product_id").alias("products"),
        sum_or_zero(revenue()).alias("revenue"),
    )


def user_visits(events: DataFrame, timeout: timedelta = VISIT_TIMEOUT) -> DataFrame:
    """Sessionize each user's events into numbered visits, splitting on gaps over ``timeout``.

    Events in the same time bucket of width ``timeout`` always share a visit, so only buckets are
    sorted. Even the most active user contributes at most one row per bucket to the window.
    """
    bucket_keys = ["user_id", "cell"]
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    session_buckets_df = materialize(
        events.filter(all_not_null("event_ts"))
        .groupBy(*SESSION_KEYS, time_bucket("event_ts", timeout).alias("cell"))
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    visit_numbers_df = (
        session_buckets_df.groupBy(*bucket_keys)
        .agg(*time_range_aggs)
        .select(*bucket_keys, session_number(["user_id"], timeout).alias("visit_no"))
    )
    return (
        session_buckets_df.join(visit_numbers_df, bucket_keys)
        .groupBy("user_id", "visit_no")
        .agg(
            *time_range_aggs,
            F.sum("events").alias("total_events"),
            count_distinct("session_id").alias("session_ids"),
            F.sum("purchases").alias("purchases"),
        )
    )


def burst_users(
    events: DataFrame, span: timedelta = BURST_WINDOW, min_events: int = BURST_EVENTS
) -> DataFrame:
    """Find users with at least ``min_events`` in any sliding window of length ``span``.

    Returns each user's peak count and when it was first reached. Each event emits +1 at its
    timestamp and -1 one ``span`` later. The running total is then the sliding window count, at a
    cost that does not grow with the number of events per window.
    """
    event_ts = col("event_ts")
    delta = col("change")
    deltas_df = (
        events.filter(all_not_null("event_ts"))
        .select("user_id", event_ts, explode(lit([1, -1])).alias("change"))
        .withColumn("event_ts", when(delta > 0, event_ts).otherwise(event_ts + span))
    )
    sliced_df = slice_and_collapse_duplicates(deltas_df, ["user_id"], along="event_ts")
    sliding_counts_df = scan_groups(
        sliced_df,
        ["user_id"],
        ["event_ts", "change"],
        burst=running_total(delta * col("copies")),
    )
    peak = F.min(struct((-col("burst")).alias("calm"), event_ts))
    return (
        sliding_counts_df.filter(delta > 0)
        .groupBy("user_id")
        .agg(
            (-peak["calm"]).alias("peak_events"),
            peak["event_ts"].alias("peak_at"),
            F.sum("copies").alias("total_events"),
        )
        .filter(col("peak_events") >= min_events)
    )


def run_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for each session."""
    return session_summary(read_events(spark, data_dir))


def run_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits using a 30-minute inactivity timeout, as source session IDs are unreliable."""
    return user_visits(read_events(spark, data_dir))


def run_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely crawlers, whose events inflate view counts."""
    return burst_users(read_events(spark, data_dir))
