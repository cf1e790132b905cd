"""View-to-purchase conversion funnels and time-to-purchase metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.events import is_event_type, all_not_null
from shoptrail.operators.ranking import cumulative_distribution, quantile
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events, read_table


def _timestamp_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_ts"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that viewed, added and purchased each product, in that order.

    A session converts if any add falls between its first view and its last purchase. The last
    add is almost always enough to determine this, so sessions are aggregated rather than sorted.
    Earlier adds are checked only when the last add follows the last purchase.
    """
    item_keys = [*SESSION_KEYS, "product_id"]
    first_view, last_add, last_purchase = map(
        col, ("first_view", "last_add", "last_purchase")
    )
    valid_df = events.filter(all_not_null("event_ts", *item_keys))
    step_times_df = (
        valid_df.filter(is_event_type(PAGE_VIEW, ADD_TO_CART, PURCHASE))
        .groupBy(*item_keys)
        .agg(
            F.min(_timestamp_if_type(PAGE_VIEW)).alias("first_view"),
            F.max(_timestamp_if_type(ADD_TO_CART)).alias("last_add"),
            F.max(_timestamp_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    # Aggregate resolved sessions to one row per product; keep one row per unresolved session.
    is_unresolved = (last_purchase >= first_view) & (last_add > last_purchase)
    unresolved_item = when(is_unresolved, struct(*item_keys, first_view, last_purchase))
    counts_df = materialize(
        step_times_df.filter(all_not_null("first_view"))
        .groupBy("product_id", unresolved_item.alias("undecided"))
        .agg(
            count("*").alias("viewed"),
            count_if(last_add >= first_view).alias("added"),
            count_if(last_add.between(first_view, last_purchase)).alias("purchased"),
        )
    )
    earlier_add_conversions_df = (
        valid_df.filter(is_event_type(ADD_TO_CART))
        .join(counts_df.select("undecided.*"), item_keys)
        .filter(col("event_ts").between(first_view, last_purchase))
        .select(*item_keys, lit(1).alias("purchased"))
        .distinct()
    )
    return (
        counts_df.unionByName(earlier_add_conversions_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *[
                F.sum(step).alias(f"{step}_sessions")
                for step in ("viewed", "added", "purchased")
            ]
        )
        .withColumn(
            "completion_rate", col("purchased_sessions") / col("viewed_sessions")
        )
    )


def time_to_purchase(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute exact quantiles of the time from a user's first view to purchase, per category.

    Categories come from the catalog; unlisted products are grouped under a null category.
    """
    pair_keys = ["user_id", "product_id"]
    valid_df = events.filter(all_not_null("event_ts", "product_id")).drop("category")
    first_views_df = materialize(
        valid_df.filter(is_event_type(PAGE_VIEW))
        .groupBy(*pair_keys)
        .agg(F.min("event_ts").alias("first_view"))
    )
    delays_df = (
        valid_df.filter(is_event_type(PURCHASE))
        .join(first_views_df, pair_keys)
        .filter(col("event_ts") >= col("first_view"))
        .groupBy(*pair_keys)
        .agg(F.min(seconds_between("first_view", "event_ts")).alias("delay"))
        .join(catalog, "product_id", "left")
    )
    purchase_stats_df = (
        cumulative_distribution(delays_df, ["category"], "delay")
        .groupBy(col("category").alias("bought_category"))
        .agg(
            F.sum("frequency").alias("bought_pairs"),
            quantile("delay", 50).alias("median_seconds"),
            quantile("delay", 90).alias("p90_seconds"),
        )
    )
    return (
        first_views_df.groupBy("product_id")
        .count()
        .join(catalog, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("count").alias("viewed_pairs"))
        .join(
            purchase_stats_df,
            col("category").eqNullSafe(col("bought_category")),
            "left",
        )
        .drop("bought_category")
        .fillna(0, ["bought_pairs"])
    )


def run_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's funnel, counting sessions that completed the steps in order."""
    return ordered_funnel(read_events(spark, data_dir))


def run_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from first view to purchase by category."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return time_to_purchase(read_events(spark, data_dir), catalog)
