"""Schema evolution for Silver: add columns for new client fields without rewriting the table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.clock import instant
from shoptrail.plans.etl.incremental import load_new_files
from shoptrail.schema import SILVER_SCHEMA, SchemaMismatchError
from shoptrail.session import configure
from shoptrail.sources.added_columns import (
    ADDED_STRUCT,
    AddedColumn,
    read_added_columns,
    record_added_columns,
)
from shoptrail.sources.bronze import land_lines
from shoptrail.sources.catalog import Namespace, declare_analytics_table
from shoptrail.sources.erased_users import IS_ERASED
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.silver import silver_schema
from shoptrail.sources.tables import read_table

CHANGED_AT = datetime(2026, 1, 1)
CLIENT_COLUMNS = (
    AddedColumn("device_kind", ("device", "kind"), "string"),
    AddedColumn("device_width", ("device", "width"), "int"),
    AddedColumn("tags", ("tags",), "array<string>"),
    AddedColumn("is_test", ("is_test",), "boolean"),
)


def add_columns(
    spark: SparkSession,
    path: str,
    namespace: Namespace | str,
    columns: Sequence[AddedColumn],
) -> list[AddedColumn]:
    """Add columns to the schema for later loads to populate, and return the newly added ones.

    Existing files are not rewritten, so their rows are null in the new columns. A column that
    already exists with the same keys and type is skipped. Any other name conflict raises
    ``SchemaMismatchError``, so no column is ever retyped or dropped.
    """
    declared = dict.fromkeys([*SILVER_SCHEMA.names, ADDED_STRUCT, IS_ERASED])
    declared |= {
        column.name: column for column in read_added_columns(configure(spark), path)
    }
    new_columns = [
        column for column in dict.fromkeys(columns) if column.name not in declared
    ]
    for column in columns:
        if declared.setdefault(column.name, column) != column:
            raise SchemaMismatchError(
                f"the column {column.name} is declared differently already"
            )
    if new_columns:
        record_added_columns(spark, path, new_columns)
    declare_analytics_table(spark, namespace, path)
    return new_columns


def run_silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older lines, add the newer clients' columns, load the rest, and return the table."""
    work_dir = scratch_folder(spark)
    lines = read_table(spark, data_dir, "bronze_lines")
    bronze = f"{work_dir}/bronze"
    silver = f"{work_dir}/silver"
    namespace = Namespace.temporary(work_dir)
    is_before_change = col("landed_at") < instant(CHANGED_AT)

    def ingest_lines(new_lines: DataFrame) -> None:
        land_lines(new_lines, bronze)
        load_new_files(spark, bronze, silver, namespace, f"{work_dir}/progress")

    ingest_lines(lines.filter(is_before_change))
    add_columns(spark, silver, namespace, CLIENT_COLUMNS)
    ingest_lines(lines.filter(~is_before_change))
    return spark.table(namespace.analytics_table).select(
        *silver_schema(spark, silver).names
    )
