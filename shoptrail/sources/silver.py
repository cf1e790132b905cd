"""The Silver layer: cleaned events stored as Parquet, partitioned by event hour.

The layout is plain ``year=/month=/day=/hour=``, so any engine can read it. All writes go
through a ``StagedChange``.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from shoptrail.functions.clock import hour_keys, instant
from shoptrail.schema import HOUR_KEYS, SILVER_SCHEMA, require_schema
from shoptrail.session import configure
from shoptrail.sources.added_columns import (
    ADDED_STRUCT,
    read_added_columns,
    added_value,
)
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.erased_users import exclude_erased_users
from shoptrail.sources.folders import NULL_PARTITION, Folder

PARTITION_DEPTH = len(HOUR_KEYS)
FILE_DEPTH = PARTITION_DEPTH + 1


class DataLossError(RuntimeError):
    """Raised when a rebuild would drop existing rows. The table is left unchanged."""


def silver_schema(spark: SparkSession, path: str) -> StructType:
    """Return the table's schema: the declared columns, followed by any added since."""
    added_columns = read_added_columns(spark, path)
    fields = [
        StructField(column.name, DataType.fromDDL(column.sql_type))
        for column in added_columns
    ]
    return StructType([*SILVER_SCHEMA, *fields])


def rebalance_by_hour(events: DataFrame) -> DataFrame:
    """Rebalance so that a small hourly partition is written by one task and a large one by many."""
    return events.hint("rebalance", *HOUR_KEYS)


def stage_silver(
    events: DataFrame,
    change: StagedChange,
    placed: bool = False,
    rules_of: str | None = None,
) -> None:
    """Stage ``events``, including the table's added columns and excluding its erased users.

    Set ``placed`` if the rows already exclude those users and are partitioned for writing.
    If the change targets another folder, ``rules_of`` is the table whose added columns and erasure
    list apply. Files are sorted by event type, so filtering on it can skip Parquet pages.
    """
    spark = events.sparkSession
    path = rules_of or change.table.path
    added_columns = {
        column.name: added_value(events, column)
        for column in read_added_columns(spark, path)
    }
    require_schema(events.drop(ADDED_STRUCT, *added_columns), SILVER_SCHEMA)
    events = events.select(*SILVER_SCHEMA.names, *added_columns.values())
    if not placed:
        events = rebalance_by_hour(exclude_erased_users(events, path))
    sorted_events = events.sortWithinPartitions(*HOUR_KEYS, "event_type")
    sorted_events.write.partitionBy(*HOUR_KEYS).parquet(change.folder.path)


def append_silver(events: DataFrame, path: str) -> None:
    """Append ``events`` to their hourly partitions as new files."""
    change = StagedChange.begin(events.sparkSession, path, "append")
    stage_silver(events, change)
    change.add()


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the full table with its declared and added columns."""
    return configure(spark).read.schema(silver_schema(spark, path)).parquet(path)


def read_silver_folders(
    spark: SparkSession, path: str, folders: Iterable[str]
) -> DataFrame:
    """Read the given partition folders, which must exist, without listing any others."""
    return Folder(configure(spark), path).read_parquet(
        silver_schema(spark, path), folders
    )


def partition_folder() -> Column:
    """Return each row's partition path, relative to the table root."""
    values = {key: coalesce(key, lit(NULL_PARTITION)) for key in HOUR_KEYS}
    return concat_ws(
        "/", *[concat(lit(f"{key}="), value) for key, value in values.items()]
    )


def row_hash() -> Column:
    """Return a hash of each row's declared, non-partition columns."""
    # xxhash64 skips nulls, so include a null flag for each column.
    values = [col(name) for name in SILVER_SCHEMA.names if name not in HOUR_KEYS]
    return xxhash64(*values, *[value.isNull() for value in values])


def require_no_data_loss(change: StagedChange, folders: Iterable[str]) -> None:
    """Raise unless every row in the table's ``folders`` is staged, including duplicates."""
    existing_folders = change.table.existing(folders)
    if not existing_folders:
        return

    def read_row_hashes(root: Folder, sign: int) -> DataFrame:
        df = root.read_parquet(SILVER_SCHEMA, root.existing(existing_folders))
        return df.select(*HOUR_KEYS, row_hash().alias("hash"), lit(sign).alias("lost"))

    missing_counts = dict(
        read_row_hashes(change.table, 1)
        .union(read_row_hashes(change.folder, -1))
        .groupBy(*HOUR_KEYS, "hash")
        .agg(F.sum("lost").alias("lost"))
        .filter(col("lost") > 0)
        .groupBy(partition_folder())
        .agg(F.sum("lost"))
        .collect()
    )
    if missing_counts:
        raise DataLossError(
            f"{sum(missing_counts.values())} rows in {len(missing_counts)} partitions of {change.table.path}, from "
            f"{min(missing_counts)} on, are not in the input. Their files may have expired, or they were "
            "merged in or repaired. Nothing was changed; force the rebuild to drop them."
        )


def day_folder(day: date | None) -> str:
    """Return an event day's relative partition path; ``None`` stands for unparseable timestamps."""
    values = day.isoformat().split("-") if day else [NULL_PARTITION] * 3
    return "/".join(f"{key}={value}" for key, value in zip(HOUR_KEYS, values))


def read_silver_days(
    spark: SparkSession, path: str, days: Iterable[date | None]
) -> DataFrame:
    """Read the partitions for the given event days."""
    return read_silver_folders(
        spark, path, Folder(spark, path).existing(map(day_folder, days))
    )


def read_time_range(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the events in ``[start, end)``, scanning only the matching hourly partitions."""
    inclusive_end = end - timedelta(microseconds=1)
    first_day, last_day = (
        (ts.astimezone(timezone.utc) if ts.tzinfo else ts).date()
        for ts in (start, inclusive_end)
    )
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    first_hour, last_hour = (
        concat(*hour_keys(instant(ts)).values()) for ts in (start, inclusive_end)
    )
    return read_silver_days(spark, path, days).filter(
        concat(*HOUR_KEYS).between(first_hour, last_hour)
        & col("event_ts").between(instant(start), instant(inclusive_end))
    )
