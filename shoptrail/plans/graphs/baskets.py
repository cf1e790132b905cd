"""Market basket analysis of products viewed or purchased in the same session."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shoptrail.functions.events import is_event_type, all_not_null
from shoptrail.operators.cooccurrence import cooccurrence
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.schema import PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

PARTNERS_PER_PRODUCT = 5
MIN_SESSIONS = 2
# Inverse minimum support: a frequent itemset appears in at least one in this many baskets.
BASKETS_PER_FREQUENT_SET = 5000


def _build_session_baskets(events: DataFrame, event_type: str) -> tuple[DataFrame, int]:
    """Return the distinct (session, product) pairs for ``event_type`` and the session count."""
    basket_items = materialize(
        events.filter(is_event_type(event_type) & all_not_null("product_id"))
        .select(*SESSION_KEYS, col("product_id").alias("item"))
        .distinct()
    )
    return basket_items, basket_items.select(*SESSION_KEYS).distinct().count()


def co_viewed_products(
    events: DataFrame, partners: int = PARTNERS_PER_PRODUCT
) -> DataFrame:
    """Return each product's top co-viewed products by shared sessions, with no session size cap.

    ``confidence`` is the fraction of the product's sessions that contain the other product.
    ``lift`` is that confidence divided by the other product's support across all sessions.
    """
    viewed_items, num_sessions = _build_session_baskets(events, PAGE_VIEW)
    confidence = col("together") / col("baskets")
    return cooccurrence(
        viewed_items, SESSION_KEYS, min_count=MIN_SESSIONS, top=partners
    ).select(
        col("item").alias("product_id"),
        col("rank").alias("partner_rank"),
        col("other_item").alias("other_product_id"),
        col("together").alias("shared_sessions"),
        confidence.alias("confidence"),
        (confidence * num_sessions / col("other_baskets")).alias("lift"),
    )


def frequent_product_sets(
    events: DataFrame, inverse_min_support: int = BASKETS_PER_FREQUENT_SET
) -> DataFrame:
    """Find itemsets bought in at least two sessions with support >= ``1 / inverse_min_support``."""
    purchased_items, num_baskets = _build_session_baskets(events, PURCHASE)
    min_count = max(MIN_SESSIONS, math.ceil(num_baskets / inverse_min_support))
    return frequent_itemsets(purchased_items, SESSION_KEYS, min_count).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / num_baskets).alias("support"),
    )


def run_co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products to recommend for each product."""
    return co_viewed_products(read_events(spark, data_dir))


def run_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product sets as bundle candidates."""
    return frequent_product_sets(read_events(spark, data_dir))
