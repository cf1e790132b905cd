"""Search-to-view conversion and revenue attribution by search term."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from shoptrail.functions.events import (
    is_event_type,
    is_nonblank_search,
    all_not_null,
    revenue,
    search_term,
    sum_or_zero,
)
from shoptrail.operators.temporal import is_followed_within, fill_as_of
from shoptrail.schema import PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.tables import read_events

FOLLOW_UP_HORIZON = timedelta(minutes=5)
ATTRIBUTION_HORIZON = timedelta(hours=24)


def search_performance(
    events: DataFrame, horizon: timedelta = FOLLOW_UP_HORIZON
) -> DataFrame:
    """Compute searches, users and the same-session view rate within ``horizon`` for each term."""
    views_df = events.filter(is_event_type(PAGE_VIEW) & all_not_null("event_ts"))
    searches_df = (
        events.filter(is_nonblank_search())
        .groupBy(*SESSION_KEYS, "event_ts", search_term().alias("term"))
        .agg(count("*").alias("copies"))
    )
    flagged_df = is_followed_within(
        searches_df,
        views_df,
        SESSION_KEYS,
        horizon,
        same_instant=False,
        name="followed",
    )
    return (
        flagged_df.groupBy("term")
        .agg(
            F.sum("copies").alias("searches"),
            count_distinct("user_id").alias("users"),
            sum_or_zero(when(col("followed"), col("copies"))).alias(
                "followed_searches"
            ),
        )
        .withColumn("follow_rate", col("followed_searches") / col("searches"))
    )


def search_revenue_attribution(
    events: DataFrame, horizon: timedelta = ATTRIBUTION_HORIZON
) -> DataFrame:
    """Attribute purchases and revenue to the buyer's last search term within ``horizon``.

    Each purchase is counted once; unattributed purchases are grouped under a null term.
    """
    has_timestamp = all_not_null("event_ts")
    is_purchase = is_event_type(PURCHASE)
    timeline_df = events.filter(
        is_purchase | (is_nonblank_search() & has_timestamp)
    ).select(
        "user_id",
        "event_ts",
        revenue().alias("value"),
        when(~is_purchase, search_term()).alias("term"),
    )
    attributed_df = fill_as_of(
        timeline_df.filter(has_timestamp), ["user_id"], "term", horizon
    )
    null_timestamp_df = timeline_df.filter(~has_timestamp).withColumn("copies", lit(1))
    return (
        attributed_df.unionByName(null_timestamp_df, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum("copies").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero(col("value") * col("copies")).alias("revenue"),
        )
    )


def run_search_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume and follow-up view rate by term."""
    return search_performance(read_events(spark, data_dir))


def run_search_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per search term using a 24-hour attribution window."""
    return search_revenue_attribution(read_events(spark, data_dir))
