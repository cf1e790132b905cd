"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schema import EVENT_SCHEMA, RAW_FIELDS, string_fields
from shoptrail.session import configure
from shoptrail.sources.bronze import repartition_for_parsing

# The pre-parsed feed has the same fields as a raw event, but the timestamp is named event_time.
FEED_FIELDS = ("event_time", *RAW_FIELDS[1:])

TABLE_SCHEMAS = {
    # The landed files, one row per line.
    "bronze_lines": "file_id bigint, line_no bigint, landed_at timestamp_ntz, raw_line string",
    # Metadata reported by the producer for each upload.
    "upload_receipts": (
        "file_id bigint, object_key string, landed_at timestamp_ntz, event_count bigint"
    ),
    # A feed of records that are parsed into fields but not cleaned.
    "bronze_events": StructType(string_fields(FEED_FIELDS)).add(
        "landed_at", "timestamp_ntz"
    ),
    # The events cleaned so far.
    "event_history": EVENT_SCHEMA,
    # The products available for sale.
    "product_catalog": "product_id string, category string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = configure(spark).read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned events."""
    return read_table(spark, data_dir, "event_history")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines, repartitioned for parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, "bronze_lines"))


def as_raw_records(feed: DataFrame) -> DataFrame:
    """Rename the feed's ``event_time`` column to ``timestamp`` to match a raw JSON event."""
    return feed.withColumnRenamed("event_time", "timestamp")


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pre-parsed feed as raw records, including ``landed_at``."""
    return as_raw_records(read_table(spark, data_dir, "bronze_events"))
