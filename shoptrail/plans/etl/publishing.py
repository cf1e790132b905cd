"""End-to-end pipeline from Bronze files to the five published Gold reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.functions.events import sum_or_zero
from shoptrail.plans.etl.batch import LoadCounts, load_all_files
from shoptrail.plans.reports.gold import GOLD_REPORTS
from shoptrail.sources.bronze import land_lines
from shoptrail.sources.catalog import Namespace
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.tables import read_table

# Each report's event count column, used for reconciliation against the Silver table.
CONTROL_COLUMNS = {
    "conversion_funnel": "views",
    "hourly_revenue": "purchase_events",
    "top_products": "view_count",
    "category_performance": "total_events",
    "daily_user_activity": "total_events",
}


def publish_reports(events: DataFrame, gold_path: str) -> None:
    """Write each Gold report to its own folder, staging all five before replacing the old ones."""
    change = StagedChange.begin(events.sparkSession, gold_path, "edition")
    for name, build_report in GOLD_REPORTS.items():
        build_report(events).write.parquet((change.folder / name).path)
    change.replace(GOLD_REPORTS)


def load_and_publish(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    namespace: Namespace | str,
    gold_path: str,
    force: bool = False,
) -> LoadCounts:
    """Load all Bronze files, then publish the reports from the registered table."""
    counts = load_all_files(spark, input_path, output_path, namespace, force)
    publish_reports(spark.table(Namespace.of(namespace).analytics_table), gold_path)
    return counts


def control_totals(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return the row count and event total of each published report."""
    totals = [
        spark.read.schema(f"{column} bigint")
        .parquet(f"{gold_path}/{name}")
        .select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(column).alias("event_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def run_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw lines to Bronze, run the full pipeline, and return the control totals."""
    scratch_dir = scratch_folder(spark)
    bronze_path = f"{scratch_dir}/bronze"
    gold_path = f"{scratch_dir}/gold"
    land_lines(read_table(spark, data_dir, "bronze_lines"), bronze_path)
    load_and_publish(
        spark,
        bronze_path,
        f"{scratch_dir}/silver",
        Namespace.temporary(scratch_dir),
        gold_path,
    )
    return control_totals(spark, gold_path)
