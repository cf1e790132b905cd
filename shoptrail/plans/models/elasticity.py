"""Price elasticity of demand by product category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log,
    regr_sxx,
    regr_sxy,
    when,
)

from shoptrail.functions.events import event_day, is_event_type, all_not_null
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW
from shoptrail.sources.tables import read_events, read_table

# Below this sum of squares, prices vary too little to fit a slope.
MIN_PRICE_VARIATION = 0.000001


def price_elasticity(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the percent change in adds per view for a 1% price increase, by catalog category.

    Each observation is a product-day with views and priced cart adds. The fit is log-log least
    squares with product fixed effects, so it reflects price changes within a product rather than
    price differences between products.
    """
    is_priced_add = is_event_type(ADD_TO_CART) & (col("price") > 0)
    log_price = log("mean_price")
    log_rate = log(col("adds") / col("views"))
    product_stats = (
        events.filter(
            (is_event_type(PAGE_VIEW) | is_priced_add)
            & all_not_null("event_ts", "product_id")
        )
        .groupBy("product_id", event_day())
        .agg(
            count_if(is_event_type(PAGE_VIEW)).alias("views"),
            count_if(is_priced_add).alias("adds"),
            avg(when(is_priced_add, col("price"))).alias("mean_price"),
        )
        .filter((col("views") > 0) & (col("adds") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("points"),
            regr_sxy(log_rate, log_price).alias("covariation"),
            regr_sxx(log_rate, log_price).alias("variation"),
        )
    )
    variation = F.sum("variation")
    slope = when(variation >= MIN_PRICE_VARIATION, F.sum("covariation") / variation)
    return (
        product_stats.join(catalog, "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("points").alias("points"),
            slope.alias("elasticity"),
        )
    )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of cart adds for each category."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return price_elasticity(read_events(spark, data_dir), catalog)
