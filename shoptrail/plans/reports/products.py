"""Product rankings and price history derived from events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, unix_date

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    line_cents,
    all_not_null,
)
from shoptrail.operators.ranking import rank_by_size, top_n_per_group
from shoptrail.operators.scans import (
    lead_value,
    group_total,
    lag_value,
    running_total,
    scan_groups,
)
from shoptrail.operators.slicing import SLICE, slice_large_groups
from shoptrail.schema import PAGE_VIEW, PURCHASE
from shoptrail.sources.tables import read_events

TOP_PER_CATEGORY = 3
TRENDING_PER_DAY = 10


def daily_category_top_products(
    events: DataFrame, products: int = TOP_PER_CATEGORY
) -> DataFrame:
    """Return the most viewed products per day and category, with their share of group views."""
    group_keys = ["event_day", "category"]
    view_counts = (
        events.filter(is_event_type(PAGE_VIEW) & all_not_null("product_id", "category"))
        .groupBy(event_day(), "category", "product_id")
        .agg(count("*").alias("view_count"))
    )
    # A struct join key is null-safe, so groups with a null event_day still match their total.
    totals = view_counts.groupBy(struct(*group_keys).alias("shelf")).agg(
        F.sum("view_count").alias("total")
    )
    order_by = [desc("view_count"), "product_id"]
    return (
        top_n_per_group(view_counts, group_keys, order_by, products, "product_rank")
        .join(totals, struct(*group_keys) == col("shelf"))
        .withColumn("view_share", col("view_count") / col("total"))
        .select(*group_keys, "product_rank", "product_id", "view_count", "view_share")
    )


def trending_products(events: DataFrame, products: int = TRENDING_PER_DAY) -> DataFrame:
    """Return each day's top products by increase in views over the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-1, -1)
    )
    view_gains = (
        events.filter(is_event_type(PAGE_VIEW) & all_not_null("event_ts", "product_id"))
        .groupBy(event_day(), "product_id")
        .agg(count("*").alias("views"))
        .withColumn(
            "previous_views", coalesce(F.sum("views").over(previous_day_window), lit(0))
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
    )
    order_by = [desc("gain"), "product_id"]
    return top_n_per_group(
        view_gains, ["event_day"], order_by, products, "trend_rank"
    ).select("event_day", "trend_rank", "product_id", "views", "previous_views", "gain")


def product_revenue_pareto(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share."""
    product_revenue = (
        events.filter(is_event_type(PURCHASE) & all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("revenue_cents"))
        .filter(col("revenue_cents") > 0)
    )
    return rank_by_size(
        product_revenue,
        "revenue_cents",
        tie_break="product_id",
        cents_so_far=running_total("revenue_cents"),
        all_cents=group_total("revenue_cents"),
    ).select(
        "product_id",
        "revenue_cents",
        col("rank").alias("revenue_rank"),
        (col("revenue_cents") / col("all_cents")).alias("revenue_share"),
        (col("cents_so_far") / col("all_cents")).alias("cumulative_share"),
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history. Each product's latest period has a null ``valid_to``.

    Observations are deduplicated by product and timestamp, keeping the highest price.
    """
    group_keys = ["product_id"]
    priced_events = events.filter(all_not_null("product_id", "event_ts", "price"))
    observations = (
        slice_large_groups(priced_events, group_keys, along="event_ts")
        .groupBy(*group_keys, SLICE, "event_ts")
        .agg(F.max("price").alias("price"))
    )
    price_changes = scan_groups(
        observations,
        group_keys,
        ["event_ts"],
        previous_price=lag_value("price"),
        number=running_total(lit(1)),
        last_number=group_total(lit(1)),
    ).filter(~col("price").eqNullSafe(col("previous_price")))
    periods = scan_groups(
        price_changes,
        group_keys,
        ["event_ts"],
        next_change=lead_value(struct("event_ts", "number")),
    )
    next_row_number = coalesce("next_change.number", col("last_number") + 1)
    return periods.select(
        "product_id",
        col("event_ts").alias("valid_from"),
        col("next_change.event_ts").alias("valid_to"),
        "price",
        "previous_price",
        (next_row_number - col("number")).alias("observations"),
    )


def run_daily_category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most viewed products per day and category."""
    return daily_category_top_products(read_events(spark, data_dir))


def run_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten trending products per day."""
    return trending_products(read_events(spark, data_dir))


def run_product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration across products."""
    return product_revenue_pareto(read_events(spark, data_dir))


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price history of each product."""
    return product_price_history(read_events(spark, data_dir))
