"""Quarantine lines rejected during ingestion and reprocess those that can be repaired."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, when
from pyspark.sql.types import StructType

from shoptrail.functions.events import landing_day
from shoptrail.operators.joins import find_new_rows
from shoptrail.plans.etl.cleaning import derive_columns, to_silver
from shoptrail.schema import EVENT_SCHEMA, string_fields
from shoptrail.sources.folders import Folder
from shoptrail.sources.json_lines import BLANK, KEPT, classify_lines, parse_records
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.tables import read_landed_lines

# Alternative keys that producers with schema drift may use for required fields.
FIELD_ALIASES = {
    "user_id": ("userId",),
    "session_id": ("sessionId",),
    "event_type": ("eventType",),
}


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their source location and rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter(~col("verdict").isin(BLANK, KEPT))
        .select(
            "file_id",
            "line_no",
            "landed_at",
            col("verdict").alias("reason"),
            "raw_line",
        )
    )


def blank_kept_lines(lines: DataFrame) -> DataFrame:
    """Blank out valid lines so that only rejected text is sorted during line numbering."""
    text = when(col("verdict") == KEPT, "").otherwise(col("raw_line"))
    return classify_lines(lines).withColumn("raw_line", text).select(*lines.columns)


def read_quarantine(
    spark: SparkSession, path: str, file_id_type: str = "bigint"
) -> DataFrame:
    """Read the lines written by ``quarantine``. File IDs may be numeric or strings."""
    schema = (
        f"file_id {file_id_type}, line_no bigint, landed_at timestamp_ntz, "
        "reason string, raw_line string"
    )
    return spark.read.schema(schema).parquet(path).drop("landing_day")


def quarantine(lines: DataFrame, path: str) -> None:
    """Idempotently append rejected lines to the quarantine, partitioned by landing day."""
    spark = lines.sparkSession
    Folder(spark, path).create()
    existing = read_quarantine(spark, path, dict(lines.dtypes)["file_id"])
    (
        rejected_lines(lines)
        .join(existing, ["file_id", "line_no"], "left_anti")
        .select("*", landing_day())
        .hint("rebalance", "landing_day")
        .write.mode("append")
        .partitionBy("landing_day")
        .parquet(path)
    )


def repair_lines(
    rejected: DataFrame, aliases: Mapping[str, Sequence[str]] = FIELD_ALIASES
) -> DataFrame:
    """Return Silver rows for rejected lines that are complete after resolving ``aliases``.

    A declared key takes precedence over its aliases. Each row keeps its source ``file_id`` and
    ``line_no``. Use ``merge_new_events`` to add the rows to the table without creating duplicates.
    """
    alias_schema = StructType(
        string_fields([key for keys in aliases.values() for key in keys])
    )
    alias_values = from_json("raw_line", alias_schema)
    resolved_fields = {
        field: coalesce(field, *[alias_values[key] for key in keys])
        for field, keys in aliases.items()
    }
    lineage_cols = ["file_id", "line_no"]
    records = parse_records(rejected, keep=[*lineage_cols, "raw_line"])
    return to_silver(records.withColumns(resolved_fields), keep=lineage_cols)


def merge_repaired_events(events: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the cleaned ``events`` with any new events recovered from ``rejected``."""
    repaired = find_new_rows(repair_lines(rejected).select(*EVENT_SCHEMA.names), events)
    return events.unionByName(derive_columns(repaired), allowMissingColumns=True)


def run_bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine folder and return its contents."""
    path = f"{scratch_folder(spark)}/quarantine"
    quarantine(read_landed_lines(spark, data_dir), path)
    return read_quarantine(spark, path)


def run_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that were rejected only because a producer renamed a key."""
    return repair_lines(run_bronze_quarantine(spark, data_dir))
