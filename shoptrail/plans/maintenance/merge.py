"""Insert-only merge into the Silver table that deduplicates replayed and resent events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shoptrail.functions.events import event_day
from shoptrail.operators.joins import find_new_rows
from shoptrail.plans.etl.cleaning import derive_columns, to_silver
from shoptrail.schema import EVENT_SCHEMA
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
    read_silver_days,
    stage_silver,
)
from shoptrail.sources.stored import distinct_days
from shoptrail.sources.tables import read_events, read_raw_records


def merge_new_events(
    incoming_events: DataFrame, path: str, namespace: Namespace | str | None = None
) -> DataFrame:
    """Insert and return the distinct cleaned events that are not already in the table.

    Events have no id, so they are deduplicated on all event columns. Only the days present in the
    input are read. The merge is idempotent: a rerun or retry inserts only missing events. New rows
    are immediately visible in the ``namespace`` table, with nulls in any columns added through
    schema evolution.
    """
    spark = incoming_events.sparkSession
    change = StagedChange.begin(spark, path, "merge")
    days = distinct_days(incoming_events, event_day())
    existing = read_silver_days(spark, path, days)
    inserted = materialize(
        find_new_rows(incoming_events.select(*EVENT_SCHEMA.names), existing)
    )
    stage_silver(derive_columns(inserted), change)
    change.add()
    # Publish every hour partition of these days: an interrupted merge may have left some unpublished.
    folders = map(day_folder, days)
    partitions = [
        f"{day}/{hour}" for day in folders for hour in (change.table / day).names()
    ]
    publish_change(change, namespace, partitions)
    return inserted


def run_silver_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, merge the cleaned feed into it, and report row counts per day."""
    work_dir = scratch_folder(spark)
    silver = f"{work_dir}/silver"
    namespace = Namespace.temporary(work_dir)
    history = read_events(spark, data_dir)
    incoming_events = to_silver(read_raw_records(spark, data_dir))
    append_silver(derive_columns(history), silver)
    table = register_analytics_table(spark, namespace, silver)
    inserted = merge_new_events(incoming_events, silver, namespace)
    stages = {
        "rows_before": history,
        "rows_offered": incoming_events,
        "rows_inserted": inserted,
        "rows_after": spark.table(table),
    }
    tagged = [
        df.select(event_day(), lit(name).alias("stage")) for name, df in stages.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("event_day")
        .agg(*[count_if(col("stage") == name).alias(name) for name in stages])
    )
