"""Compact the small files produced by frequent loads into fewer, larger files."""

import logging
import math
from collections.abc import Mapping
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, pmod, substring_index, xxhash64

from shoptrail.functions.clock import time_bucket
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
    FILE_DEPTH,
    PARTITION_DEPTH,
    partition_folder,
    read_silver,
    read_silver_folders,
    stage_silver,
)
from shoptrail.sources.tables import read_raw_records

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Keep adjacent rows together in chunks of this size so that they still compress well.
_ROWS_PER_CHUNK = 1024
_ROWS_PER_LOAD_TASK = 500_000


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files and the original files differ."""


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return the file count and total bytes per partition without opening any files."""
    partition = substring_index(
        substring_index("path", "/", -FILE_DEPTH), "/", PARTITION_DEPTH
    )
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .groupBy(partition.alias("partition"))
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def _count_rows_by_partition(silver: DataFrame) -> dict[str, int]:
    return dict(
        silver.groupBy(*HOUR_KEYS).count().select(partition_folder(), "count").collect()
    )


def _row_chunk_id() -> Column:
    return xxhash64(
        "_metadata.file_path", floor(col("_metadata.row_index") / _ROWS_PER_CHUNK)
    )


def _repartition_by_group(
    silver: DataFrame, tasks: Mapping[str | int, int]
) -> DataFrame:
    """Repartition each ``_group`` into ``tasks[group]`` dedicated partitions, keyed by ``_run``."""
    columns = silver.drop("_group", "_run").columns
    if tasks:
        *offsets, num_partitions = accumulate(tasks.values(), initial=0)
        partition_ranges = pa.table(
            {"_group": list(tasks), "_tasks": list(tasks.values()), "_first": offsets}
        )
        partition_id = (col("_first") + pmod("_run", "_tasks")).cast("int")
        with_ranges = silver.join(
            silver.sparkSession.createDataFrame(partition_ranges), "_group"
        )
        silver = with_ranges.repartitionById(num_partitions, partition_id)
    return silver.select(*columns)


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    namespace: Namespace | str | None = None,
) -> list[str]:
    """Compact partitions that have more files than their size requires, and return their names.

    New files are staged and their row counts validated before any partition is swapped. Old files
    are kept under ``_replaced``, and each run first completes any interrupted swap, so a failure
    at any point loses no data. The table in ``namespace`` is kept up to date.
    """
    change = StagedChange.begin(configure(spark), path, "compaction")
    target_file_counts = {
        partition: target_count
        for partition, num_files, size_bytes in file_inventory(spark, path).collect()
        if num_files > (target_count := math.ceil(size_bytes / target_bytes))
    }
    if not target_file_counts:
        publish_change(change, namespace, [])
        return []
    fragmented = read_silver_folders(spark, path, target_file_counts)
    grouped = fragmented.withColumns(
        {"_group": partition_folder(), "_run": _row_chunk_id()}
    )
    stage_silver(
        _repartition_by_group(grouped, target_file_counts), change, placed=True
    )
    if _count_rows_by_partition(
        read_silver(spark, change.folder.path)
    ) != _count_rows_by_partition(fragmented):
        raise CompactionError(
            f"row counts differ after rewriting {path}; the table is unchanged"
        )
    change.replace(target_file_counts)
    publish_change(change, namespace, target_file_counts)
    log.info("compacted %d partitions of %s", len(target_file_counts), path)
    return sorted(target_file_counts)


def store_by_landing_hour(records: DataFrame, path: str) -> None:
    """Write a new Silver table with separate files per landing hour, simulating hourly loads."""
    grouped = records.withColumns(
        {
            "_group": time_bucket("landed_at", timedelta(hours=1)),
            "_run": _row_chunk_id(),
        }
    )
    tasks = {
        landing_hour: math.ceil(num_rows / _ROWS_PER_LOAD_TASK)
        for landing_hour, num_rows in grouped.groupBy("_group").count().collect()
    }
    repartitioned = _repartition_by_group(
        to_silver(grouped, keep=["_group", "_run"]), tasks
    )
    repartitioned.write.partitionBy(*HOUR_KEYS).parquet(path)


def run_silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly loads, compact the table, and compare file counts per partition."""
    scratch_dir = scratch_folder(spark)
    silver_path = f"{scratch_dir}/silver"
    namespace = Namespace.temporary(scratch_dir)
    store_by_landing_hour(read_raw_records(spark, data_dir), silver_path)
    table = register_analytics_table(spark, namespace, silver_path)

    def count_files(output_col: str) -> DataFrame:
        return file_inventory(spark, silver_path).select(
            "partition", col("files").alias(output_col)
        )

    counts_before = materialize(count_files("files_before"))
    compact(spark, silver_path, namespace=namespace)
    return (
        spark.table(table)
        .groupBy(*HOUR_KEYS)
        .agg(count("*").alias("row_count"), F.sum("revenue").alias("total_revenue"))
        .withColumn("partition", partition_folder())
        .join(counts_before, "partition")
        .join(count_files("files_after"), "partition")
        .drop("partition")
    )
