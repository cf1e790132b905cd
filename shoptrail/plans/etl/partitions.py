"""Partition statistics and partition-pruned reads for the Silver table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.functions.clock import instant
from shoptrail.plans.etl.cleaning import derive_columns
from shoptrail.schema import HOUR_KEYS
from shoptrail.sources.catalog import Namespace, register_analytics_table
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.silver import append_silver, read_time_range
from shoptrail.sources.tables import read_events

SECOND_WRITE_FROM = datetime(2025, 12, 29)
RANGE_START = datetime(2025, 11, 28, 18, 30)
RANGE_END = datetime(2025, 12, 2, 6, 15)


def partition_inventory(silver: DataFrame) -> DataFrame:
    """Return the row count and event time range of each hourly partition."""
    return silver.groupBy(*HOUR_KEYS).agg(
        count("*").alias("row_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def run_analytics_table_partitions(
    spark: SparkSession, data_dir: str, second_write_from: datetime = SECOND_WRITE_FROM
) -> DataFrame:
    """Append events in two writes, run partition discovery after each, and list the partitions."""
    events = derive_columns(read_events(spark, data_dir))
    scratch_dir = scratch_folder(spark)
    silver_path = f"{scratch_dir}/silver"
    namespace = Namespace.temporary(scratch_dir)
    in_first_write = col("event_ts") < instant(second_write_from)
    for predicate in (in_first_write, ~in_first_write | col("event_ts").isNull()):
        append_silver(events.filter(predicate), silver_path)
        register_analytics_table(spark, namespace, silver_path)
    return partition_inventory(spark.table(namespace.analytics_table))


def run_silver_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Write all events partitioned by hour, then read those from ``start`` up to ``end``."""
    silver_path = f"{scratch_folder(spark)}/silver"
    append_silver(derive_columns(read_events(spark, data_dir)), silver_path)
    return read_time_range(spark, silver_path, start, end)
