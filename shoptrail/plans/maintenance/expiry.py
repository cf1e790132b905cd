"""Bronze retention: expire old raw files while Silver keeps its full history."""

import logging
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shoptrail.functions.clock import instant
from shoptrail.functions.events import landing_day, sum_or_zero
from shoptrail.plans.etl.incremental import load_new_files
from shoptrail.schema import MINUTE_KEYS
from shoptrail.session import configure
from shoptrail.sources.bronze import land_lines, landing_minute
from shoptrail.sources.catalog import (
    Namespace,
    register_staging_table,
    update_staging_partitions,
)
from shoptrail.sources.folders import Folder, parallel_map
from shoptrail.sources.scratch import materialize, scratch_folder
from shoptrail.sources.tables import read_table

log = logging.getLogger(__name__)

RETENTION = timedelta(days=30)
RECOVERY_PERIOD = timedelta(days=7)
FIRST_LOAD_UNTIL = datetime(2026, 1, 1)
EXPIRY_TIME = datetime(2026, 1, 31)
_MINUTE_FOLDER_FORMAT = "year=%Y/month=%m/day=%d/hour=%H/minute=%M"


def expire_bronze(
    spark: SparkSession,
    path: str,
    namespace: Namespace | str,
    now: datetime,
    retention: timedelta = RETENTION,
    recovery_period: timedelta = RECOVERY_PERIOD,
) -> list[str]:
    """Expire and return the Bronze minute partitions that ended at least ``retention`` ago.

    The partitions are dropped from the staging table and their files are moved to
    ``<path>-expired/keep_until=<date>``. Move them back to restore them. Deletion is left to a
    retention rule on that folder. A rerun or retry moves only the remaining files.
    """
    bronze = Folder(configure(spark), path)
    now = now.astimezone(timezone.utc) if now.tzinfo else now
    cut_off_folder = (now - retention).strftime(_MINUTE_FOLDER_FORMAT)
    # Zero-padded folder names sort chronologically, so later days are pruned without listing them.
    days = [
        day
        for day in bronze.names(3)
        if day.startswith("year=") and day < cut_off_folder
    ]
    minutes_by_day = parallel_map(
        lambda day: (bronze / day).names(len(MINUTE_KEYS) - 3), days
    )
    partitions = [
        f"{day}/{minute}"
        for day, names in zip(days, minutes_by_day)
        for minute in names
    ]
    expired = [folder for folder in partitions if folder < cut_off_folder]

    update_staging_partitions(spark, namespace, path, dropped=expired)
    keep_until = (now + recovery_period).date()
    target = Folder(spark, f"{bronze.path}-expired") / f"keep_until={keep_until}"
    expired_days = tuple(day for day in days if not cut_off_folder.startswith(day))
    to_move = [
        *expired_days,
        *[folder for folder in expired if not folder.startswith(expired_days)],
    ]
    parallel_map(lambda folder: (bronze / folder).move_into(target / folder), to_move)
    log.info("moved %d landing minutes of %s to %s", len(expired), path, target.path)
    return expired


def run_bronze_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and expire the older lines, load the rest, and count both tables' rows by day."""
    work_dir = scratch_folder(spark)
    lines = read_table(spark, data_dir, "bronze_lines")
    bronze = f"{work_dir}/bronze"
    namespace = Namespace.temporary(work_dir)
    in_first_load = col("landed_at") < instant(FIRST_LOAD_UNTIL)

    def load_silver() -> None:
        load_new_files(
            spark, bronze, f"{work_dir}/silver", namespace, f"{work_dir}/progress"
        )

    def count_by_day(df: DataFrame, day: Column, label: str) -> DataFrame:
        return df.groupBy(
            day.cast("date").alias("calendar_day"), lit(label).alias("of")
        ).count()

    def count_table_rows(stage: str) -> DataFrame:
        raw_counts = count_by_day(
            spark.table(namespace.staging_table), landing_minute(), f"raw_{stage}"
        )
        cleaned = spark.table(namespace.analytics_table)
        return raw_counts.union(
            count_by_day(cleaned, col("event_date"), f"cleaned_{stage}")
        )

    land_lines(lines.filter(in_first_load), bronze)
    load_silver()
    land_lines(lines.filter(~in_first_load), bronze)
    register_staging_table(spark, namespace, bronze)
    counts_before = materialize(count_table_rows("before"))
    expire_bronze(spark, bronze, namespace, EXPIRY_TIME)
    load_silver()
    counts = [
        counts_before,
        count_table_rows("after"),
        count_by_day(lines, landing_day(), "landed"),
    ]
    names = ("raw_before", "raw_after", "cleaned_before", "cleaned_after")
    label_col, count_col = col("of"), col("count")
    totals = [
        sum_or_zero(when(label_col == name, count_col)).alias(name) for name in names
    ]
    return reduce(DataFrame.union, counts).groupBy("calendar_day").agg(*totals)
