"""Incremental load that processes each file added since the last run exactly once."""

import logging
from collections.abc import Callable
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.plans.etl.batch import (
    LoadCounts,
    exclude_fully_loaded_files,
    stage_lines,
    has_full_load,
)
from shoptrail.schema import MINUTE_KEYS
from shoptrail.session import configure
from shoptrail.sources.bronze import (
    MAX_FILES_PER_BATCH,
    read_lines_of,
    stream_file_names,
)
from shoptrail.sources.catalog import (
    Namespace,
    publish_change,
    register_tables,
    update_staging_partitions,
)
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.folders import Folder
from shoptrail.sources.silver import PARTITION_DEPTH
from shoptrail.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "batch bigint, records_read bigint, malformed bigint, rows_written bigint, "
    "of_erased_users bigint"
)


def _history_folder(spark: SparkSession, checkpoint_path: str) -> Folder:
    return Folder(spark, checkpoint_path) / "history"


def _stage_files(
    spark: SparkSession, batch_df: DataFrame, change: StagedChange
) -> dict:
    """Stage a batch of files and return its counts and affected Bronze and Silver partitions."""
    files = exclude_fully_loaded_files(
        spark, change.table.path, [file for (file,) in batch_df.collect()]
    )
    counts = stage_lines(read_lines_of(spark, files), change) if files else LoadCounts()
    minutes = {"/".join(file.split("/")[-len(MINUTE_KEYS) - 1 : -1]) for file in files}
    hours = change.folder.names(PARTITION_DEPTH)
    return {
        "change": change.name,
        "minutes": sorted(minutes),
        "hours": hours,
        **asdict(counts),
    }


def load_new_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    namespace: Namespace | str,
    checkpoint_path: str,
    *,
    every: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    after_batch: Callable[[int], None] | None = None,
    force: bool = False,
) -> LoadCounts:
    """Append the files not yet recorded in ``checkpoint_path`` to the Silver table.

    The load stops once it has caught up, unless ``every`` sets a trigger interval like "5 minutes".
    Late events are written to their event-hour partition. Files already read by a full load are
    skipped. If the table has rows but no load history, the first run fails unless ``force`` is set.

    Each batch is fully staged, recorded in a history manifest and moved into the table before the
    checkpoint is committed. A retry that finds the manifest moves the remaining staged files
    instead of rereading the input, so a failure at any point neither loses nor duplicates rows.
    ``after_batch`` is called with the batch ID once its rows are queryable and before the
    checkpoint is committed, for example to notify consumers at least once.
    """
    history = _history_folder(configure(spark), checkpoint_path)
    batch_counts: list[LoadCounts] = []

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        change = StagedChange.begin(spark, output_path, f"load-{batch_id}")
        manifest_file = history / f"{batch_id}.json"
        if manifest_file.exists():
            manifest = manifest_file.read_note()
        else:
            manifest = _stage_files(spark, batch_df, change)
            manifest_file.write_note({"batch": batch_id, **manifest})
            batch_counts.append(
                LoadCounts(*[manifest[field.name] for field in fields(LoadCounts)])
            )
        StagedChange(spark, output_path, manifest["change"]).add()
        update_staging_partitions(
            spark, namespace, input_path, added=manifest["minutes"]
        )
        publish_change(change, namespace, manifest["hours"])
        if after_batch:
            after_batch(batch_id)

    has_load_history = history.exists() or has_full_load(spark, output_path)
    if not (has_load_history or force) and Folder(spark, output_path).names():
        raise RuntimeError(
            f"{output_path} has rows, but no file is recorded as loaded, so they could be doubled. "
            "Name the right progress folder, or force the load to add all files."
        )
    history.create()
    if not spark.catalog.tableExists(Namespace.of(namespace).analytics_table):
        register_tables(spark, namespace, input_path, output_path)
    file_stream = stream_file_names(spark, input_path, max_files_per_batch)
    start_foreach_batch(
        file_stream, f"{checkpoint_path}/files", load_batch, every=every
    ).awaitTermination()
    counts = sum(batch_counts, LoadCounts())
    log.info("added new files of %s to %s: %s", input_path, output_path, counts)
    return counts


def load_history(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Return the record counts of every batch loaded so far, for comparison across runs."""
    batches = spark.read.schema(_HISTORY_SCHEMA).json(
        _history_folder(spark, checkpoint_path).path
    )
    complete = col("rows_written") + coalesce("of_erased_users", lit(0))
    incomplete = col("records_read") - col("malformed") - complete
    return batches.withColumn("incomplete", incomplete).drop("of_erased_users")
