"""Arrival-time audits: late-arriving data, the partitions it affects, and stalled uploads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from shoptrail.functions.clock import (
    time_bucket_start,
    hour_keys,
    hour_start,
    seconds_between,
    time_bucket,
)
from shoptrail.functions.events import sum_or_zero
from shoptrail.operators.ranking import cumulative_distribution, quantile
from shoptrail.operators.scans import lag_value, scan_groups
from shoptrail.operators.slicing import SLICE
from shoptrail.plans.etl.cleaning import drop_incomplete_records, parse_event_time
from shoptrail.schema import HOUR_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_raw_records

HOUR = timedelta(hours=1)
LATE_AFTER = timedelta(hours=1)
UPLOAD_INTERVAL = timedelta(minutes=5)
LAG_PERCENTS = (50, 95, 99)
# One week of five-minute slots.
_SLOTS_PER_SLICE = 2016


def late_event_routing(records: DataFrame) -> DataFrame:
    """Count the rows each landing hour adds to each event-hour partition, with their lateness."""
    return (
        parse_event_time(drop_incomplete_records(records))
        .groupBy(
            time_bucket("landed_at", HOUR).alias("landed"),
            time_bucket("event_ts", HOUR).alias("happened"),
        )
        .agg(count("*").alias("row_count"))
        .withColumns(hour_keys(time_bucket_start("happened", HOUR)))
        .select(
            time_bucket_start("landed", HOUR).alias("landing_hour"),
            *HOUR_KEYS,
            (col("landed") - col("happened")).alias("hours_late"),
            "row_count",
        )
    )


def arrival_lag_profile(
    records: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute exact percentiles of arrival lag, in seconds, for each landing hour."""
    lags = parse_event_time(records).select(
        hour_start("landed_at").alias("landing_hour"),
        seconds_between("event_ts", "landed_at").alias("lag"),
    )
    lag, frequency = col("lag"), col("frequency")
    return (
        cumulative_distribution(lags, ["landing_hour"], "lag")
        .groupBy("landing_hour")
        .agg(
            F.sum(frequency).alias("event_count"),
            sum_or_zero(when(lag < 0, frequency)).alias("early_events"),
            sum_or_zero(when(lag > late_after.total_seconds(), frequency)).alias(
                "late_events"
            ),
            *[
                quantile("lag", percent).alias(f"p{percent}_lag")
                for percent in LAG_PERCENTS
            ],
            F.max(lag).alias("max_lag"),
        )
    )


def landing_gaps(
    records: DataFrame, interval: timedelta = UPLOAD_INTERVAL
) -> DataFrame:
    """Find runs of empty upload slots, with the row count of the slot after each gap."""
    slots = materialize(
        records.groupBy(time_bucket("landed_at", interval).alias("slot"))
        .agg(count("*").alias("rows_after"))
        .withColumn(SLICE, floor(col("slot") / _SLOTS_PER_SLICE))
    )
    gap_start_slot = col("slot_before") + 1
    return (
        scan_groups(slots, [], ["slot"], slot_before=lag_value("slot"))
        .filter(col("slot") > gap_start_slot)
        .select(
            time_bucket_start(gap_start_slot, interval).alias("gap_start"),
            time_bucket_start("slot", interval).alias("gap_end"),
            (col("slot") - gap_start_slot).alias("missed_slots"),
            "rows_after",
        )
    )


def run_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hourly partitions were changed by late-arriving events."""
    return late_event_routing(read_raw_records(spark, data_dir))


def run_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag to show how long to wait before treating a report as final."""
    return arrival_lag_profile(read_raw_records(spark, data_dir))


def run_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the five-minute uploads and the backlog that followed each one."""
    return landing_gaps(read_raw_records(spark, data_dir))
