"""Tests for cleaning each type of raw value. The invalid values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.etl.steps import profile_columns
from shoptrail.schema import (
    HOUR_KEYS,
    RAW_SCHEMA,
    REQUIRED_FIELDS,
    SILVER_SCHEMA,
    SchemaMismatchError,
    require_schema,
)
from tests.support import assert_rows, create_dataframe, make_raw_record, collect_rows

TIMESTAMP_CASES = {
    "2026-01-02T03:04:05.123456+00:00": datetime(2026, 1, 2, 3, 4, 5, 123456),
    "2026-01-02T03:04:05+05:30": datetime(2026, 1, 1, 21, 34, 5),
    "2025-12-31T23:30:00-0100": datetime(2026, 1, 1, 0, 30),
    "2026-01-02T03:04:05Z": datetime(2026, 1, 2, 3, 4, 5),
    "2026-01-02 03:04:05": datetime(2026, 1, 2, 3, 4, 5),
    "2026-01-02T03:04+01:00": datetime(2026, 1, 2, 2, 4),
    "0001-01-01T00:00:00Z": datetime.min,
    "0000-01-01T00:00:00Z": None,
    "9999-12-31T23:00:00-05:00": None,
    "2026-02-30T00:00:00Z": None,
    "2026-02-30T00:00:00.000000+00:00": None,
    "2026-01-02T03:04:05.123456789+00:00": datetime(2026, 1, 2, 3, 4, 5, 123456),
    "2026-01-02T25:00:00Z": None,
    "2026-01-02T03:04:05 CET": None,
    "1767323045": None,
    "2026": None,
    "now": None,
    "": None,
}
QUANTITY_CASES = {
    "3": 3,
    " 3 ": 3,
    "2.7": 2,
    "0": 0,
    "-0.4": 0,
    "-1": None,
    "2147483647": 2147483647,
    "2147483648": None,
    "3e10": None,
    "two": None,
    "1d": None,
    "": None,
}
PRICE_CASES = {
    "12.5": 12.5,
    "0": 0.0,
    "1e2": 100.0,
    "-0.01": None,
    "12,99": None,
    "$24.50": None,
    "NaN": None,
    "Infinity": None,
    "1e999": None,
}
EVENT_TYPE_CASES = {
    " Purchase ": "purchase",
    "PAGE_VIEW": "page_view",
    "search\t": "search\t",
    "  ": "",
}
CATEGORY_CASES = {" Home ": "Home", " \tbath ": "\tbath", "  ": "", None: None}


@pytest.mark.parametrize(
    ("field", "column", "expected"),
    [
        ("timestamp", "event_ts", TIMESTAMP_CASES),
        ("quantity", "quantity", QUANTITY_CASES),
        ("price", "price", PRICE_CASES),
        ("event_type", "event_type", EVENT_TYPE_CASES),
        ("category", "category", CATEGORY_CASES),
        ("search_query", "search_query", {" Rake ": " Rake "}),
    ],
)
def test_cleans_values_without_dropping_rows(spark, field, column, expected):
    raw_df = create_dataframe(
        spark,
        [make_raw_record(**{field: raw_value}) for raw_value in expected],
        RAW_SCHEMA,
    )
    silver_df = to_silver(raw_df.withColumn("text", col(field)), keep=["text"])
    assert dict(collect_rows(silver_df.select("text", column))) == expected


def test_drops_record_only_when_required_field_is_null(spark):
    records = [
        make_raw_record(**{field: value})
        for field in REQUIRED_FIELDS
        for value in (None, "")
    ]
    assert to_silver(create_dataframe(spark, records, RAW_SCHEMA)).count() == len(
        REQUIRED_FIELDS
    )


def test_partition_keys_are_zero_padded_utc_and_null_for_invalid_timestamps(spark):
    records = [
        make_raw_record(timestamp="2026-01-02T13:04:05+09:00"),
        make_raw_record(timestamp="unknown"),
    ]
    assert_rows(
        to_silver(create_dataframe(spark, records, RAW_SCHEMA)).select(
            "event_date", *HOUR_KEYS
        ),
        [(date(2026, 1, 2), "2026", "01", "02", "04"), (None,) * 5],
    )


def test_revenue_requires_purchase_with_valid_quantity_and_price(spark):
    sales = [
        ("PURCHASE", "2", "10.5"),
        ("purchase", "0", "10"),
        ("purchase", "-1", "10"),
        ("purchase", "2", None),
        ("add_to_cart", "2", "10"),
    ]
    records = [
        make_raw_record(event_type=event_type, quantity=quantity, price=price)
        for event_type, quantity, price in sales
    ]
    revenue_df = to_silver(create_dataframe(spark, records, RAW_SCHEMA)).select(
        "revenue"
    )
    assert_rows(revenue_df, [(21.0,), (0.0,), (None,), (None,), (None,)], ordered=True)


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("revenue"),
        lambda df: df.withColumn("minute", lit("05")),
        lambda df: df.withColumn("month", col("month").cast("int")),
        lambda df: df.select(*reversed(df.columns)),
    ],
)
def test_require_schema_rejects_mismatched_schema(spark, change):
    silver_df = to_silver(create_dataframe(spark, [make_raw_record()], RAW_SCHEMA))
    with pytest.raises(SchemaMismatchError):
        require_schema(change(silver_df), SILVER_SCHEMA)


def test_column_profile_reports_position_type_and_non_null_count(spark):
    df = create_dataframe(spark, [("a", 1), ("b", None)], "name string, size int")
    assert_rows(
        profile_columns(df, "silver"),
        [("silver", 1, "name", "string", 2, 2), ("silver", 2, "size", "int", 2, 1)],
    )
