"""Diagnostics for each cleaning step: input values, output values and record counts.

Use these to debug an unexpected metric or to preview how a new producer's data will be cleaned,
before anything is written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, count, inline, lit, struct

from shoptrail.plans.etl.cleaning import (
    drop_incomplete_records,
    normalize_text,
    parse_event_time,
    to_silver,
    type_measures,
    void_negative_measures,
)
from shoptrail.schema import HOUR_KEYS, RAW_FIELDS
from shoptrail.sources.tables import read_raw_records

PREVIEW_ROWS = 5
_MEASURES = ("quantity", "price")


def summarise_step_changes(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Count records grouped by ``input_cols`` before ``step`` and ``output_cols`` after it."""
    raw_cols = {f"raw_{name}": col(name) for name in input_cols}
    transformed = step(df.withColumns(raw_cols))
    return transformed.groupBy(*raw_cols, *output_cols).agg(count("*").alias("records"))


def profile_columns(df: DataFrame, layer: str) -> DataFrame:
    """Return one row per column with its position, data type, row count and non-null count."""
    column_stats = [
        struct(
            lit(layer).alias("layer"),
            lit(position).alias("position"),
            lit(field.name).alias("name"),
            lit(field.dataType.simpleString()).alias("type"),
            count("*").alias("row_count"),
            count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.select(array(*column_stats).alias("columns")).select(inline("columns"))


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows)


def run_filter_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have all required fields, before cleaning."""
    return drop_incomplete_records(read_raw_records(spark, data_dir))


def run_normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by raw and normalized event type and category."""
    fields = ("event_type", "category")
    return summarise_step_changes(
        run_filter_required_keys(spark, data_dir), normalize_text, fields, fields
    )


def run_parse_event_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by raw timestamp string and parsed UTC timestamp."""
    records = run_filter_required_keys(spark, data_dir)
    return summarise_step_changes(
        records, parse_event_time, ["timestamp"], ["event_ts"]
    )


def run_cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by quantity and price before and after casting to numeric types."""
    records = run_filter_required_keys(spark, data_dir)
    return summarise_step_changes(records, type_measures, _MEASURES, _MEASURES)


def run_clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by numeric quantity and price before and after nulling negative values."""
    typed_records = type_measures(run_filter_required_keys(spark, data_dir))
    return summarise_step_changes(
        typed_records, void_negative_measures, _MEASURES, _MEASURES
    )


def run_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load would write per event date and hourly partition."""
    silver = to_silver(read_raw_records(spark, data_dir))
    return silver.groupBy("event_date", *HOUR_KEYS).agg(count("*").alias("records"))


def run_derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, non-null revenue count and total revenue per event type."""
    return (
        to_silver(read_raw_records(spark, data_dir))
        .groupBy("event_type")
        .agg(
            count("*").alias("records"),
            count("revenue").alias("records_with_revenue"),
            F.sum("revenue").alias("revenue"),
        )
    )


def run_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema and column completeness before and after cleaning."""
    records = read_raw_records(spark, data_dir).select(*RAW_FIELDS)
    return profile_columns(records, "bronze").union(
        profile_columns(to_silver(records), "silver")
    )


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest Silver rows with all columns."""
    return preview(to_silver(read_raw_records(spark, data_dir)))
