"""Tests comparing the five Gold reports and the schema report with hand-computed results."""

from datetime import date

from shoptrail.functions.events import line_cents
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.etl.steps import run_schema_report
from shoptrail.plans.reports import gold
from shoptrail.schema import RAW_SCHEMA
from tests.support import (
    START,
    assert_rows,
    event,
    create_dataframe,
    make_raw_record,
    write_tables,
)

FIRST_DAY = date(2025, 12, 1)
SECOND_DAY = date(2025, 12, 2)
SECONDS_TO_MIDNIGHT = 14 * 3600


def test_funnel_returns_zero_rate_for_zero_denominator_and_breaks_ties_by_id(spark):
    event_types = {
        "d": ["page_view"] * 4 + ["add_to_cart"] * 2 + ["purchase"],
        "c": ["purchase"],
        "b": ["add_to_cart", "purchase", "purchase"],
        "a": ["page_view", "purchase"],
        None: ["page_view"] * 9,
    }
    events = [
        event(0, event_type, product_id=product)
        for product in event_types
        for event_type in event_types[product]
    ]
    expected = [
        ("d", 4, 2, 1, 0.5, 0.5, 0.25),
        ("a", 1, 0, 1, 0.0, 0.0, 1.0),
        ("b", 0, 1, 2, 0.0, 2.0, 0.0),
    ]
    assert_rows(
        gold.conversion_funnel(create_dataframe(spark, events), products=3),
        expected,
        ordered=True,
    )


def test_hourly_revenue_skips_null_quantity_or_price_and_sorts_null_hours_last(spark):
    sales = [
        (None, 1, 4.0),
        (3600, None, 9.0),
        (3599, 2, 2.5),
        (0, 3, None),
        (-1, 0, 7.0),
    ]
    events = [
        event(seconds, "purchase", quantity=quantity, price=price)
        for seconds, quantity, price in sales
    ]
    expected = [
        ("2025", "12", "01", "09", 0.0, 0, 1),
        ("2025", "12", "01", "10", 5.0, 5, 2),
        ("2025", "12", "01", "11", None, None, 1),
        (None, None, None, None, 4.0, 1, 1),
    ]
    events.append(event(0, "add_to_cart", quantity=1, price=99.0))
    assert_rows(
        gold.hourly_revenue(create_dataframe(spark, events)), expected, ordered=True
    )


def test_top_products_groups_by_product_and_category_and_breaks_ties(spark):
    views = [("z", "x")] * 2 + [("b", "x"), ("a", None), ("a", "y")] + [(None, "x")] * 3
    events = [
        event(0, product_id=product, category=category) for product, category in views
    ]
    events += [event(0, "purchase", product_id="b", category="x")]
    expected = [("z", "x", 2), ("a", "y", 1), ("a", None, 1)]
    assert_rows(
        gold.top_products(create_dataframe(spark, events), products=3),
        expected,
        ordered=True,
    )


def test_category_performance_keeps_empty_category_and_counts_unknown_types_in_total(
    spark,
):
    event_types = (
        "page_view page_view add_to_cart remove_from_cart purchase search odd".split()
    )
    events = [
        event(SECONDS_TO_MIDNIGHT - 1, event_type, category="x")
        for event_type in event_types
    ]
    events += [event(None, category="a"), event(SECONDS_TO_MIDNIGHT, category="a")]
    events += [event(0, category=""), event(0, category=None)]
    expected = [
        (FIRST_DAY, "", 1, 1, 0, 0, 0, 0),
        (FIRST_DAY, "x", 7, 2, 1, 1, 1, 1),
        (SECOND_DAY, "a", 1, 1, 0, 0, 0, 0),
        (None, "a", 1, 1, 0, 0, 0, 0),
    ]
    assert_rows(
        gold.category_performance(create_dataframe(spark, events)),
        expected,
        ordered=True,
    )


def test_daily_activity_counts_shared_session_once(spark):
    events = [
        event(None),
        event(SECONDS_TO_MIDNIGHT),
        event(0),
        event(0),
        event(1, user_id=""),
    ]
    expected = [(FIRST_DAY, 2, 1, 3), (SECOND_DAY, 1, 1, 1), (None, 1, 1, 1)]
    assert_rows(
        gold.daily_user_activity(create_dataframe(spark, events)),
        expected,
        ordered=True,
    )


def test_schema_report_counts_non_null_values_before_and_after_cleaning(
    spark, tmp_path
):
    records = [
        make_raw_record(price="2.5"),
        make_raw_record(price="-1"),
        make_raw_record(user_id=None),
    ]
    bronze_records = [
        {**record, "event_time": record["timestamp"], "landed_at": START}
        for record in records
    ]
    report_df = run_schema_report(
        spark, write_tables(tmp_path, bronze_events=bronze_records)
    )
    assert report_df.count() == 9 + 15
    expected = [
        ("bronze", 7, "price", "string", 3, 2),
        ("silver", 8, "price", "double", 2, 1),
    ]
    assert_rows(report_df.filter("name = 'price'"), expected)


def test_line_cents_rounds_stored_double_half_up(spark):
    # As a double, 1.005 is stored slightly below its decimal value, whereas 1.125 is exact.
    sales_df = create_dataframe(
        spark, [event(0, quantity=1, price=price) for price in (1.005, 1.125)]
    )
    assert_rows(sales_df.select(line_cents()), [(100,), (113,)])


def test_timestamp_is_null_for_basic_iso_format_decimal_comma_or_hour_24(spark):
    timestamps = ["20251201T100000Z", "2025-12-01T10:00:00,5Z", "2025-12-01T24:00:00Z"]
    silver_df = to_silver(
        create_dataframe(
            spark, [make_raw_record(timestamp=ts) for ts in timestamps], RAW_SCHEMA
        )
    )
    assert_rows(silver_df.select("event_ts"), [(None,)] * 3)
