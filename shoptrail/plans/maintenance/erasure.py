"""Permanently erase users from the Silver table, e.g. for crawlers or deletion requests."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_extract, when

from shoptrail.plans.behaviour.sessions import burst_users
from shoptrail.plans.etl.cleaning import derive_columns, to_silver
from shoptrail.schema import HOUR_KEYS
from shoptrail.session import configure
from shoptrail.sources.catalog import (
    Namespace,
    publish_change,
    register_analytics_table,
)
from shoptrail.sources.changes import REPLACED, STAGED, StagedChange
from shoptrail.sources.erased_users import IS_ERASED, flag_erased, record_erased_users
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import materialize, scratch_folder
from shoptrail.sources.silver import (
    append_silver,
    partition_folder,
    silver_schema,
    stage_silver,
)
from shoptrail.sources.tables import read_events, read_raw_records

log = logging.getLogger(__name__)


def _rewrite_affected_partitions(change: StagedChange, path: str) -> list[str]:
    """Rewrite the partitions of ``change.table`` that contain users erased from ``path``."""
    table = change.table
    schema = silver_schema(table.spark, path)
    erased_rows = flag_erased(table.read_parquet(schema, table.names()), path).filter(
        IS_ERASED
    )
    partitions = erased_rows.select(*HOUR_KEYS).distinct().select(partition_folder())
    affected_partitions = sorted(folder for (folder,) in partitions.collect())
    if affected_partitions:
        stage_silver(
            table.read_parquet(schema, affected_partitions), change, rules_of=path
        )
        change.replace(affected_partitions)
    return affected_partitions


def _clean_pending_changes(table: Folder) -> list[Folder]:
    """Purge erased users from staged files a retry could commit; return folders to discard."""
    to_discard = []
    for staged in (table / STAGED / name for name in (table / STAGED).names()):
        if staged.names(len(HOUR_KEYS) + 1) or (staged / STAGED).exists():
            _rewrite_affected_partitions(
                StagedChange.begin(table.spark, staged.path, "erasure"), table.path
            )
        # Files left by a failed write may be corrupt, so discard them without reading them.
        to_discard += [staged / REPLACED, staged / STAGED, staged / "_temporary"]
    if versions := (table / REPLACED).names():
        reader = table.spark.read.schema("user_id string").option(
            "recursiveFileLookup", "true"
        )
        version = regexp_extract("_metadata.file_path", f".*/{REPLACED}/([^/]+)/", 1)
        rows = reader.parquet(*[(table / REPLACED / name).path for name in versions])
        erased_rows = flag_erased(
            rows.withColumn("version", version), table.path
        ).filter(IS_ERASED)
        affected_versions = erased_rows.select("version").distinct().collect()
        to_discard += [table / REPLACED / name for (name,) in affected_versions]
    return [folder for folder in to_discard if folder.exists()]


def erase_users(
    users: DataFrame,
    path: str,
    disposal_path: str,
    namespace: Namespace | str | None = None,
) -> list[str]:
    """Remove all events for each ``user_id`` from the table and return the rewritten partitions.

    The ids are first recorded in the table's erasure list, which every later write checks. Only
    partitions containing these users are rewritten. Superseded files containing their events,
    including files from earlier changes, are moved to ``disposal_path``. No job deletes data, so
    erasure is complete only once the caller empties that folder. Rerun if interrupted.
    """
    spark = configure(users.sparkSession)
    table = Folder(spark, path)
    disposal = Folder(spark, disposal_path)
    if f"{disposal.uri()}/".startswith(f"{table.uri()}/"):
        raise ValueError("the disposal folder must lie outside the table")
    change = StagedChange.begin(spark, path, "erasure")
    record_erased_users(users, path)
    rewritten = _rewrite_affected_partitions(change, path)
    publish_change(change, namespace, rewritten)
    for folder in _clean_pending_changes(table):
        folder.rename(disposal / uuid.uuid4().hex)
    log.info(
        "rewrote %d partitions of %s; now empty %s", len(rewritten), path, disposal.path
    )
    return rewritten


def run_silver_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, erase crawlers, append the feed, and report totals per partition."""
    work_dir = scratch_folder(spark)
    history = read_events(spark, data_dir)
    silver = f"{work_dir}/silver"
    namespace = Namespace.temporary(work_dir)
    incoming_events = to_silver(read_raw_records(spark, data_dir))
    append_silver(derive_columns(history), silver)
    register_analytics_table(spark, namespace, silver)
    erase_users(
        materialize(burst_users(history)), silver, f"{work_dir}/disposal", namespace
    )
    append_silver(incoming_events, silver)
    register_analytics_table(spark, namespace, silver)

    stages = {
        "before": flag_erased(derive_columns(history), silver),
        "offered": flag_erased(incoming_events, silver),
        "after": spark.table(namespace.analytics_table).withColumn(
            IS_ERASED, lit(False)
        ),
    }
    tagged = [df.withColumn("stage", lit(name)) for name, df in stages.items()]
    is_before, is_incoming, is_after = (col("stage") == name for name in stages)
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*HOUR_KEYS)
        .agg(
            count_if(is_before).alias("rows_before"),
            count_if(is_before & col(IS_ERASED)).alias("rows_erased"),
            count_if(is_incoming & col(IS_ERASED)).alias("rows_blocked"),
            count_if(is_after).alias("rows_after"),
            F.sum(when(is_after, col("revenue"))).alias("revenue_after"),
        )
    )
