"""Cart abandonment and open cart reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions.events import (
    is_event_type,
    line_value,
    all_not_null,
    sum_or_zero,
)
from shoptrail.operators.scans import running_total, scan_groups
from shoptrail.operators.slicing import slice_and_collapse_duplicates
from shoptrail.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, SESSION_KEYS
from shoptrail.sources.tables import read_events

# Event types that modify a cart, in the order they apply when timestamps tie.
CART_TYPES = (ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)


def cart_events(events: DataFrame) -> DataFrame:
    """Return add, remove and purchase events with a non-null timestamp and product ID."""
    return events.filter(
        is_event_type(*CART_TYPES) & all_not_null("event_ts", "product_id")
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Return daily counts of cart items purchased, removed or abandoned after their last add."""
    event_ts = col("event_ts")
    added_at = col("last_add.event_ts")
    outcome = col("outcome")
    add_event = when(
        is_event_type(ADD_TO_CART), struct(event_ts, line_value().alias("value"))
    )
    items_df = (
        cart_events(events)
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(
            F.max(add_event).alias("last_add"),
            F.max(when(is_event_type(PURCHASE), event_ts)).alias("last_purchase"),
            F.max(when(is_event_type(REMOVE_FROM_CART), event_ts)).alias("last_remove"),
        )
        .filter(all_not_null("last_add"))
        .withColumn(
            "outcome",
            when(col("last_purchase") >= added_at, "purchased")
            .when(col("last_remove") >= added_at, "removed")
            .otherwise("abandoned"),
        )
    )
    abandoned_value = when(outcome == "abandoned", col("last_add.value"))
    return (
        items_df.groupBy(added_at.cast("date").alias("event_day"))
        .agg(
            count("*").alias("cart_items"),
            count_if(outcome == "purchased").alias("purchased_items"),
            count_if(outcome == "removed").alias("removed_items"),
            count_if(outcome == "abandoned").alias("abandoned_items"),
            sum_or_zero(abandoned_value).alias("abandoned_value"),
        )
        .withColumn("abandonment_rate", col("abandoned_items") / col("cart_items"))
    )


def open_carts(events: DataFrame) -> DataFrame:
    """Return the units remaining in the cart per user and product, across sessions.

    Quantities never go below zero and a purchase resets them. The remaining quantity is therefore
    the final balance of adds and removes minus the minimum balance since the last purchase. This
    needs only running totals and avoids replaying each cart event by event.
    """
    cart_keys = ["user_id", "product_id"]
    units = coalesce("quantity", lit(0))
    copies = col("copies")
    delta = (
        when(is_event_type(ADD_TO_CART), units)
        .when(is_event_type(PURCHASE), 0)
        .otherwise(-units)
    )
    deltas_df = cart_events(events).select(
        *cart_keys, "event_ts", "event_type", delta.alias("change")
    )
    balances_df = scan_groups(
        slice_and_collapse_duplicates(deltas_df, cart_keys, along="event_ts"),
        cart_keys,
        ["event_ts", array_position(lit(list(CART_TYPES)), col("event_type"))],
        balance=running_total(col("change") * copies),
        purchases=running_total(is_event_type(PURCHASE).cast("long")),
    )
    # Before the first purchase, the initial balance of zero also counts toward the minimum.
    candidate_min = least("balance", when(col("purchases") == 0, 0))
    min_since_purchase = F.min(struct(-col("purchases"), candidate_min.alias("low")))[
        "low"
    ]
    return (
        balances_df.groupBy(*cart_keys)
        .agg(
            (F.sum(col("change") * copies) - min_since_purchase).alias("units"),
            F.max(when(is_event_type(ADD_TO_CART), col("event_ts"))).alias(
                "last_added_at"
            ),
        )
        .filter(col("units") > 0)
    )


def run_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and value of abandoned cart items."""
    return cart_abandonment(read_events(spark, data_dir))


def run_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart contents as of the end of the input data."""
    return open_carts(read_events(spark, data_dir))
