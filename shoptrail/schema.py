"""Explicit event schemas for each layer. Readers never infer a schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event types emitted by the shop.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
SEARCH = "search"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE, SEARCH)

# Fields of a raw JSON event. Records missing a required field are rejected.
REQUIRED_FIELDS = ("timestamp", "user_id", "session_id", "event_type")
OPTIONAL_FIELDS = ("product_id", "quantity", "price", "category", "search_query")
RAW_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

# Partition columns: Silver is partitioned by event hour, Bronze by landing minute.
HOUR_KEYS = ("year", "month", "day", "hour")
MINUTE_KEYS = (*HOUR_KEYS, "minute")

# Session ids are not unique across users, so a session needs a composite key.
SESSION_KEYS = ("user_id", "session_id")

# Placeholder ids shared by many users: the missing id and the signed-out visitor id.
PLACEHOLDER_USERS = ("", "u_1000000")


def string_fields(names: Iterable[str]) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


# Raw values stay strings so that quoted or malformed numbers reach the cleaning step intact.
RAW_SCHEMA = StructType(string_fields(RAW_FIELDS))

SILVER_SCHEMA = StructType(
    [
        StructField("event_ts", TimestampNTZType()),
        StructField("event_date", DateType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("event_type", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("category", StringType()),
        StructField("search_query", StringType()),
        StructField("revenue", DoubleType()),
        *string_fields(HOUR_KEYS),
    ]
)

# The Silver schema without its derived columns.
EVENT_SCHEMA = StructType(
    [
        field
        for field in SILVER_SCHEMA
        if field.name not in ("event_date", "revenue", *HOUR_KEYS)
    ]
)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the target schema."""


def describe_schema(schema: StructType) -> list[str]:
    """Return the schema's columns as ``"name type"`` strings, in order."""
    return [f"{field.name} {field.dataType.simpleString()}" for field in schema]


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df`` if its column names, types and order match ``expected_schema``, else raise."""
    actual = describe_schema(df.schema)
    expected = describe_schema(expected_schema)
    if actual != expected:
        raise SchemaMismatchError(
            f"declared columns are {expected}, but the rows have {actual}"
        )
    return df
