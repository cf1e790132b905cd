"""Bronze-to-Silver transformations. They need no shuffle and work in batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, trim

from shoptrail.functions.clock import hour_keys
from shoptrail.functions.events import event_day, all_not_null, revenue
from shoptrail.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    parse_integer,
    null_if_negative,
)
from shoptrail.schema import REQUIRED_FIELDS, SILVER_SCHEMA, require_schema
from shoptrail.sources.tables import read_raw_records


def drop_incomplete_records(records: DataFrame) -> DataFrame:
    """Drop records with a null timestamp, user, session or event type. Empty strings are kept."""
    return records.filter(all_not_null(*REQUIRED_FIELDS))


def normalize_text(records: DataFrame) -> DataFrame:
    """Trim ``event_type`` and ``category``, and lowercase ``event_type``."""
    return records.withColumns(
        {"event_type": lower(trim("event_type")), "category": trim("category")}
    )


def parse_event_time(records: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``event_ts`` in UTC. Unparseable values become null."""
    return records.withColumn("event_ts", parse_timestamp(col("timestamp")))


def type_measures(records: DataFrame) -> DataFrame:
    """Cast quantity and price from strings to numeric types. Unparseable values become null."""
    return records.withColumns(
        {
            "quantity": parse_integer(col("quantity")),
            "price": parse_decimal(col("price")),
        }
    )


def void_negative_measures(records: DataFrame) -> DataFrame:
    """Replace negative quantities and prices with null."""
    return records.withColumns(
        {name: null_if_negative(col(name)) for name in ("quantity", "price")}
    )


def derive_columns(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the event date, hour keys and revenue, then select the Silver and ``keep`` columns."""
    derived_cols = {
        "event_date": event_day(),
        "revenue": revenue(),
        **hour_keys("event_ts"),
    }
    return events.withColumns(derived_cols).select(*SILVER_SCHEMA.names, *keep)


def clean_values(records: DataFrame) -> DataFrame:
    """Normalize and cast raw fields without dropping rows or raising on invalid values."""
    return (
        records.transform(normalize_text)
        .transform(parse_event_time)
        .transform(type_measures)
        .transform(void_negative_measures)
    )


def to_silver(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transform raw records into Silver rows and validate the result against the Silver schema.

    Input columns listed in ``keep`` are passed through after the Silver columns.
    """
    silver = derive_columns(clean_values(drop_incomplete_records(records)), keep)
    require_schema(silver.drop(*keep), SILVER_SCHEMA)
    return silver


def run_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records and transform them into Silver rows."""
    return to_silver(read_raw_records(spark, data_dir))
