"""Backfill one event date of the Silver table from the raw records."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.functions.clock import instant
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.schema import HOUR_KEYS
from shoptrail.session import configure
from shoptrail.sources.catalog import (
    Namespace,
    publish_change,
    register_analytics_table,
)
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.scratch import materialize, scratch_folder
from shoptrail.sources.silver import (
    append_silver,
    day_folder,
    partition_folder,
    require_no_data_loss,
    stage_silver,
)
from shoptrail.sources.tables import read_raw_records

BACKFILL_DAY = date(2025, 12, 30)
LOADED_UNTIL = datetime(2025, 12, 31, 6)


def backfill_day(
    events: DataFrame,
    path: str,
    day: date,
    namespace: Namespace | str | None = None,
    force: bool = False,
) -> None:
    """Overwrite the partitions for ``day`` with its cleaned events, regardless of landing time.

    Unless ``force`` is set, the backfill fails if existing rows are missing from ``events``. Other
    partitions are untouched, the previous version of the day is kept under ``_replaced``, and the
    table in ``namespace`` reflects the new data immediately.
    """
    change = StagedChange.begin(configure(events.sparkSession), path, f"backfill-{day}")
    day_partition = day_folder(day)
    stage_silver(events.filter(col("event_date") == day), change)
    if not force:
        require_no_data_loss(change, [day_partition])
    hours = (change.table / day_partition).names() + (
        change.folder / day_partition
    ).names()
    change.replace([day_partition])
    publish_change(change, namespace, [f"{day_partition}/{hour}" for hour in hours])


def run_silver_day_backfill(
    spark: SparkSession,
    data_dir: str,
    day: date = BACKFILL_DAY,
    loaded_until: datetime = LOADED_UNTIL,
) -> DataFrame:
    """Load records landed before ``loaded_until``, backfill ``day``, and compare the partitions."""
    records = read_raw_records(spark, data_dir)
    scratch_dir = scratch_folder(spark)
    silver_path = f"{scratch_dir}/silver"
    namespace = Namespace.temporary(scratch_dir)
    append_silver(
        to_silver(records.filter(col("landed_at") < instant(loaded_until))), silver_path
    )
    table = register_analytics_table(spark, namespace, silver_path)
    counts = spark.table(table).groupBy(*HOUR_KEYS).agg(count("*").alias("rows_before"))
    counts_before = materialize(
        counts.select(partition_folder().alias("partition"), "rows_before")
    )
    backfill_day(to_silver(records), silver_path, day, namespace)
    return (
        spark.table(table)
        .groupBy(*HOUR_KEYS)
        .agg(count("*").alias("rows_after"), F.sum("revenue").alias("revenue_after"))
        .join(counts_before, partition_folder() == col("partition"), "left")
        .select(*HOUR_KEYS, "rows_before", "rows_after", "revenue_after")
        .fillna(0, ["rows_before"])
    )
