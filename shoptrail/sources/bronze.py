"""The Bronze layer: gzipped JSON Lines files partitioned by landing minute."""

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    make_timestamp_ntz,
    monotonically_increasing_id,
    row_number,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoptrail.functions.clock import instant, minute_keys
from shoptrail.operators.joins import estimated_bytes, scanned_bytes
from shoptrail.schema import MINUTE_KEYS, RAW_FIELDS, string_fields
from shoptrail.session import configure
from shoptrail.sources.json_lines import is_blank, classify_lines

# Only a line feed ends a record; a lone carriage return is whitespace within the record.
LINE_SEP_OPTIONS = {"lineSep": "\n"}
_LINE_SCHEMA = StructType(string_fields(("raw_line",)))
LANDED_SCHEMA = StructType(string_fields(("raw_line", *MINUTE_KEYS)))
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LINE_OPTIONS = {"recursiveFileLookup": "true", **LINE_SEP_OPTIONS}

# Gzip is not splittable, so large minute partitions are written as multiple files.
MAX_LINES_PER_FILE = 100_000
# For the same reason, a micro-batch needs many files to use the whole cluster.
MAX_FILES_PER_BATCH = 10_000
# Up to this input size, a single task can handle any minute partition.
_SMALL_LANDING_BYTES = 64 * 2**20


def _repartition_by_minute(lines: DataFrame) -> DataFrame:
    """Shuffle so that a small minute partition is written by one task, and a large one by many.

    Spark's size-based coalescing would reduce a small input to one or two tasks. Its write time
    is dominated by creating hundreds of files and directories, so it is spread across all cores.
    """
    if scanned_bytes(lines) > _SMALL_LANDING_BYTES:
        return lines.hint("rebalance", *MINUTE_KEYS)
    return lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, *MINUTE_KEYS
    )


def land_lines(lines: DataFrame, path: str) -> None:
    """Append each ``raw_line`` to its ``landed_at`` minute partition, keeping existing files."""
    (
        lines.withColumns(minute_keys("landed_at"))
        .select("raw_line", *MINUTE_KEYS)
        .transform(_repartition_by_minute)
        .write.mode("append")
        .partitionBy(*MINUTE_KEYS)
        .options(compression="gzip", maxRecordsPerFile=MAX_LINES_PER_FILE)
        .text(path)
    )


def land_records(records: DataFrame, path: str) -> None:
    """Append raw records to Bronze as JSON Lines, writing all nine fields including nulls."""
    json_line = to_json(struct(*RAW_FIELDS), {"ignoreNullFields": "false"})
    land_lines(records.select(json_line.alias("raw_line"), "landed_at"), path)


def _read_landed(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        configure(spark)
        .read.schema(LANDED_SCHEMA)
        .options(**LINE_SEP_OPTIONS)
        .text(path)
    )
    # With no files, Spark treats partition columns as data columns, which the text source rejects.
    return lines if estimated_bytes(lines) else lines.limit(0)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read raw fields as strings, plus partition columns. Malformed lines have all-null fields."""
    lines = _read_landed(spark, path).filter(~is_blank())
    return classify_lines(lines).select("record.*", *MINUTE_KEYS)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer partitions than cores.

    Parsing a line costs far more than shuffling it. Larger scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all files under ``path`` as ``raw_line``."""
    return (
        configure(spark).read.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS).text(path)
    )


def read_lines_of(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the lines of the given files as ``raw_line``."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    return (
        configure(spark)
        .read.schema(_LINE_SCHEMA)
        .options(**_LINE_OPTIONS)
        .text(escaped_paths)
    )


def landing_minute() -> Column:
    """Build the landing timestamp from the Bronze partition columns."""
    return make_timestamp_ntz(*[col(key).cast("int") for key in MINUTE_KEYS], lit(0))


def landing_key(file_path: Column | str) -> Column:
    """Return the file path relative to the Bronze root, starting at ``year=``."""
    return substring_index(file_path, "/", -len(MINUTE_KEYS) - 1)


def read_lines_with_lineage(
    spark: SparkSession,
    path: str,
    landing_range: Sequence[datetime] | None = None,
    shorten: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read lines for auditing, each with its source file, line number and landing minute.

    ``file_id`` is the file's ``landing_key``. If given, ``landing_range`` prunes partitions to
    [start, end). Line numbering sorts each file, so it only runs if ``line_no`` is used.
    Before the sort, ``shorten`` may blank out text that is not needed; it must keep every row.
    """
    landed_lines = _read_landed(spark, path)
    landed_at = landing_minute()
    if landing_range:
        start, end = map(instant, landing_range)
        landed_lines = landed_lines.filter((landed_at >= start) & (landed_at < end))
    file_window = Window.partitionBy("file_id").orderBy(
        "file_block_start", "read_order"
    )
    return (
        landed_lines.select(
            landing_key("_metadata.file_path").alias("file_id"),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
            landed_at.alias("landed_at"),
            "raw_line",
        )
        .transform(shorten)
        .withColumn("line_no", row_number().over(file_window).cast("long"))
        .select("file_id", "line_no", "landed_at", "raw_line")
    )


def _file_stream_reader(
    spark: SparkSession, max_files_per_batch: int
) -> DataStreamReader:
    reader = configure(spark).readStream.options(**_LINE_OPTIONS)
    # By default, Spark skips new files whose timestamp is over a week older than the latest.
    return reader.options(maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d")


def stream_lines(
    spark: SparkSession, path: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the same lines as ``read_lines``, processing each file once."""
    return (
        _file_stream_reader(spark, max_files_per_batch).schema(_LINE_SCHEMA).text(path)
    )


def stream_file_names(
    spark: SparkSession, path: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each non-empty file once, without opening the file."""
    reader = (
        _file_stream_reader(spark, max_files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    return reader.load(path).select("path")
