"""Single-pass full load of all landed files into the hour-partitioned table."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, regexp_replace, struct, to_json

from shoptrail.plans.etl.cleaning import clean_values, derive_columns
from shoptrail.schema import RAW_SCHEMA, describe_schema
from shoptrail.session import configure
from shoptrail.sources.added_columns import (
    ADDED_STRUCT,
    read_added_columns,
    with_added_values,
)
from shoptrail.sources.bronze import land_lines, read_lines, repartition_for_parsing
from shoptrail.sources.catalog import Namespace, register_tables
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.erased_users import IS_ERASED, flag_erased
from shoptrail.sources.folders import Folder
from shoptrail.sources.json_lines import BLANK, KEPT, MALFORMED, classify_lines
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.silver import (
    PARTITION_DEPTH,
    rebalance_by_hour,
    require_no_data_loss,
    stage_silver,
)
from shoptrail.sources.tables import read_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
# Table subdirectory containing the manifests of files read by full loads.
_LOADED_FILES = "_loaded"
_PREVIEW_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class LoadCounts:
    """Record counts for a load. A record is any non-blank line."""

    records_read: int = 0
    malformed: int = 0
    rows_written: int = 0
    of_erased_users: int = 0

    def __add__(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(*map(sum, zip(astuple(self), astuple(other))))


def stage_lines(lines_df: DataFrame, change: StagedChange) -> LoadCounts:
    """Clean a scan of landed lines, stage the output in ``change`` and return record counts."""
    status, path = col("verdict"), change.table.path
    should_write = (status == KEPT) & ~col(IS_ERASED)
    metrics = [
        count_if(status != BLANK).alias("records_read"),
        count_if(status == MALFORMED).alias("malformed"),
        count_if(should_write).alias("rows_written"),
        count_if((status == KEPT) & col(IS_ERASED)).alias("of_erased_users"),
    ]
    lines_df = with_added_values(
        repartition_for_parsing(lines_df),
        read_added_columns(lines_df.sparkSession, path),
    )
    classified_df = flag_erased(
        classify_lines(lines_df).select("record.*", status, ADDED_STRUCT), path
    )
    cleaned_df = derive_columns(
        clean_values(classified_df), keep=["verdict", IS_ERASED, ADDED_STRUCT]
    )
    # Drop rejected lines only in the write stage. Spark counts that stage's task metrics once,
    # whereas tasks before the shuffle are counted again if an executor is lost.
    observation = Observation()
    valid_df = (
        rebalance_by_hour(cleaned_df)
        .observe(observation, *metrics)
        .filter(should_write)
    )
    stage_silver(valid_df.drop("verdict", IS_ERASED), change, placed=True)
    if change.folder.names():
        return LoadCounts(**observation.get)
    # Spark prunes a plan that turns out to be empty, along with its observed metrics.
    return LoadCounts(*classified_df.select(*metrics).first())


def _create_paths_df(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(files, pa.string())}))


def _strip_uri_scheme(path: Column) -> Column:
    return regexp_replace(path, r"^\w+:/+", "")


def has_full_load(spark: SparkSession, path: str) -> bool:
    """Return whether a full load has written to the table and saved its input file manifest."""
    return bool((Folder(spark, path) / _LOADED_FILES).names())


def exclude_fully_loaded_files(
    spark: SparkSession, path: str, files: Sequence[str]
) -> Sequence[str]:
    """Return the landed ``files`` that no full load of the table has read."""
    if not has_full_load(spark, path):
        return files
    candidates_df = _create_paths_df(spark, files)
    loaded_df = spark.read.schema("path string").parquet(
        f"{path.rstrip('/')}/{_LOADED_FILES}/*"
    )
    is_same_path = _strip_uri_scheme(candidates_df["path"]) == _strip_uri_scheme(
        loaded_df["path"]
    )
    return [
        file
        for (file,) in candidates_df.join(
            loaded_df, is_same_path, "left_anti"
        ).collect()
    ]


def load_all_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    namespace: Namespace | str,
    force: bool = False,
) -> LoadCounts:
    """Clean all files under ``input_path`` into ``output_path`` and register both as tables.

    Hourly partitions present in the input are overwritten, so reruns are idempotent. Unless
    ``force`` is set, the load refuses to overwrite a partition with rows missing from the input.
    Input files are recorded in a manifest so that scheduled loads skip them; if interrupted, rerun
    this before any scheduled load. Logs the counts, both schemas and a few cleaned rows.
    """
    change = StagedChange.begin(configure(spark), output_path, "full-load")
    lines_df = read_lines(spark, input_path)
    counts = stage_lines(lines_df, change)
    partitions = change.folder.names(PARTITION_DEPTH)
    manifest = change.folder / _LOADED_FILES
    if not force:
        require_no_data_loss(change, partitions)
    _create_paths_df(spark, list(map(unquote, lines_df.inputFiles()))).coalesce(
        1
    ).write.parquet(manifest.path)
    change.replace(partitions)
    manifest.rename(change.table / _LOADED_FILES / change.name)
    _, analytics_table = register_tables(spark, namespace, input_path, output_path)
    cleaned_df = spark.table(analytics_table)

    log.info("loaded %s into %s: %s", input_path, output_path, counts)
    log.info("raw schema: %s", ", ".join(describe_schema(RAW_SCHEMA)))
    log.info("cleaned schema: %s", ", ".join(describe_schema(cleaned_df.schema)))
    row_json = to_json(struct("*"), _PREVIEW_FORMAT)
    for (row,) in cleaned_df.select(row_json).take(PREVIEW_ROWS):
        log.info("cleaned row: %s", row)
    return counts


def run_silver_batch_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as Bronze files, run a full load and return the registered Silver table."""
    scratch_dir = scratch_folder(spark)
    namespace = Namespace.temporary(scratch_dir)
    land_lines(read_table(spark, data_dir, "bronze_lines"), f"{scratch_dir}/bronze")
    load_all_files(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/silver", namespace)
    return spark.table(namespace.analytics_table)
