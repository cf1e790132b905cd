"""The five Gold reports. Each is one scan and an aggregation with map-side combining."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, count_if, desc

from shoptrail.functions.clock import hour_keys, hour_start
from shoptrail.functions.events import (
    event_day,
    is_event_type,
    line_value,
    all_not_null,
    safe_ratio,
    type_counts,
)
from shoptrail.schema import ADD_TO_CART, HOUR_KEYS, PAGE_VIEW, PURCHASE
from shoptrail.sources.tables import read_events

FUNNEL_PRODUCTS = 1000
TOP_PRODUCTS = 10


def _ascending(*col_names: str) -> list[Column]:
    return [asc_nulls_last(name) for name in col_names]


def funnel_by_product(events: DataFrame) -> DataFrame:
    """Compute views, cart adds, purchases and conversion rates per product, unordered."""
    return (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            count_if(is_event_type(PAGE_VIEW)).alias("views"),
            count_if(is_event_type(ADD_TO_CART)).alias("adds"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
        .withColumns(
            {
                "view_to_add_rate": safe_ratio("adds", "views"),
                "add_to_purchase_rate": safe_ratio("purchases", "adds"),
                "view_to_purchase_rate": safe_ratio("purchases", "views"),
            }
        )
    )


def conversion_funnel(events: DataFrame, products: int = FUNNEL_PRODUCTS) -> DataFrame:
    """Return the funnel for the most viewed products, breaking ties by ascending product id."""
    return (
        funnel_by_product(events).orderBy(desc("views"), "product_id").limit(products)
    )


def revenue_by_hour(events: DataFrame) -> DataFrame:
    """Aggregate revenue, units and purchases per event hour, unordered.

    Events with a null timestamp are grouped into one row.
    """
    aggregations = {
        "total_revenue": F.sum(line_value()),
        "units_sold": F.sum("quantity"),
        "purchase_events": count("*"),
    }
    return (
        events.filter(is_event_type(PURCHASE))
        .groupBy(hour_start("event_ts").alias("hour_start"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumns(hour_keys("hour_start"))
        .select(*HOUR_KEYS, *aggregations)
    )


def hourly_revenue(events: DataFrame) -> DataFrame:
    """Return ``revenue_by_hour`` in chronological order, with nulls last."""
    return revenue_by_hour(events).orderBy(*_ascending(*HOUR_KEYS))


def top_products(events: DataFrame, products: int = TOP_PRODUCTS) -> DataFrame:
    """Return the most viewed products, counting views per product and event category."""
    return (
        events.filter(is_event_type(PAGE_VIEW) & all_not_null("product_id"))
        .groupBy("product_id", "category")
        .agg(count("*").alias("view_count"))
        .orderBy(desc("view_count"), *_ascending("product_id", "category"))
        .limit(products)
    )


def category_performance(events: DataFrame) -> DataFrame:
    """Count events per day and category, in total and by event type.

    Search events rarely have a category, so most are excluded.
    """
    return (
        events.filter(all_not_null("category"))
        .groupBy(event_day(), "category")
        .agg(count("*").alias("total_events"), *type_counts())
        .orderBy(*_ascending("event_day", "category"))
    )


def daily_user_activity(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of distinct users, distinct session ids and events."""
    return (
        events.groupBy(event_day())
        .agg(
            count_distinct("user_id").alias("unique_users"),
            count_distinct("session_id").alias("unique_sessions"),
            count("*").alias("total_events"),
        )
        .orderBy(*_ascending("event_day"))
    )


GOLD_REPORTS = {
    "conversion_funnel": conversion_funnel,
    "hourly_revenue": hourly_revenue,
    "top_products": top_products,
    "category_performance": category_performance,
    "daily_user_activity": daily_user_activity,
}


def run_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion funnel for the 1,000 most viewed products."""
    return conversion_funnel(read_events(spark, data_dir))


def run_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, units sold and purchases per hour."""
    return hourly_revenue(read_events(spark, data_dir))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most viewed products."""
    return top_products(read_events(spark, data_dir))


def run_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event counts per category."""
    return category_performance(read_events(spark, data_dir))


def run_daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct users and sessions per day."""
    return daily_user_activity(read_events(spark, data_dir))
