"""Audit the ingestion outcome of every landed line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shoptrail.functions.events import landing_day
from shoptrail.plans.etl.cleaning import clean_values
from shoptrail.schema import REQUIRED_FIELDS
from shoptrail.sources.json_lines import BLANK, KEPT, MALFORMED, classify_lines
from shoptrail.sources.tables import read_landed_lines


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, dropped and kept lines for each landing day.

    Also counts missing required fields in parsed records, and values nulled in kept rows.
    """
    verdict = col("verdict")
    record = col("record")
    is_kept = verdict == KEPT

    def count_nulled(raw_field: str, cleaned_col: str) -> Column:
        return count_if(
            is_kept & record[raw_field].isNotNull() & col(cleaned_col).isNull()
        )

    return (
        clean_values(
            classify_lines(lines).select(landing_day(), verdict, record, "record.*")
        )
        .groupBy("landing_day")
        .agg(
            count("*").alias("total_lines"),
            count_if(verdict == BLANK).alias("blank_lines"),
            count_if(verdict == MALFORMED).alias("malformed_lines"),
            *[
                count_if(record.isNotNull() & record[field].isNull()).alias(
                    f"null_{field}"
                )
                for field in REQUIRED_FIELDS
            ],
            count_if(record.isNotNull() & ~is_kept).alias("dropped_rows"),
            count_if(is_kept).alias("kept_rows"),
            count_nulled("timestamp", "event_ts").alias("unreadable_times"),
            count_nulled("quantity", "quantity").alias("nulled_quantities"),
            count_nulled("price", "price").alias("nulled_prices"),
        )
    )


def run_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion outcomes by landing day."""
    return ingest_audit(read_landed_lines(spark, data_dir))
