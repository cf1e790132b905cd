"""Audits of field values in the raw feed and in cleaned events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    struct,
    trim,
    when,
)

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    all_not_null,
    sum_or_zero,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import exact_quantiles
from shoptrail.schema import (
    ADD_TO_CART,
    EVENT_SCHEMA,
    EVENT_TYPES,
    OPTIONAL_FIELDS,
    PAGE_VIEW,
    PURCHASE,
    RAW_FIELDS,
    REMOVE_FROM_CART,
    SEARCH,
    SESSION_KEYS,
)
from shoptrail.sources.tables import read_events, read_table

OUTLIER_FACTOR = 3

# Optional fields that each event type requires. All other optional fields should be null.
_CART_FIELDS = ("product_id", "quantity", "price", "category")
REQUIRED_FIELDS_BY_TYPE = {
    PAGE_VIEW: ("product_id", "category"),
    ADD_TO_CART: _CART_FIELDS,
    REMOVE_FROM_CART: _CART_FIELDS,
    PURCHASE: _CART_FIELDS,
    SEARCH: ("search_query",),
}


def field_profile(rows: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Profile each string field: null and blank counts, exact cardinality, max length and mode."""
    value = col("value")
    frequency = col("frequency")
    frequencies = (
        rows.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Ensure every field has an output row even when the table is empty.
    placeholder_rows = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("field"), lit(0).alias("frequency")
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        frequencies.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(when(trim(value) == "", frequency)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def _check_by_event_type(rule: Callable[[Sequence[str]], Column]) -> Column:
    """Return whether the event type is known and ``rule`` holds for its required fields."""
    has_violation = lit(False)
    for event_type, required_fields in REQUIRED_FIELDS_BY_TYPE.items():
        has_violation |= is_event_type(event_type) & rule(required_fields)
    return has_violation


def _has_unexpected_fields(required_fields: Sequence[str]) -> Column:
    unexpected = [
        col(name).isNotNull() for name in OPTIONAL_FIELDS if name not in required_fields
    ]
    return greatest(*unexpected, lit(False))


def event_shape_audit(events: DataFrame) -> DataFrame:
    """Count duplicates and events with missing or unexpected fields, per day and event type."""
    copies = col("copies")
    has_missing_fields = _check_by_event_type(lambda fields: ~all_not_null(*fields))
    return (
        events.groupBy(*EVENT_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            event_day(), "event_type", is_event_type(*EVENT_TYPES).alias("known_type")
        )
        .agg(
            F.sum(copies).alias("row_count"),
            sum_or_zero(when(has_missing_fields, copies)).alias("missing_rows"),
            sum_or_zero(
                when(_check_by_event_type(_has_unexpected_fields), copies)
            ).alias("surplus_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
        )
    )


def product_catalog_check(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check products against the catalog, flagging unlisted, unseen and miscategorised ones."""
    event_category = col("category")
    catalog_category = col("catalog_category")
    count = col("count")
    status = (
        when(catalog_category.isNull(), "unlisted")
        .when(col("event_count") == 0, "unseen")
        .when(col("mismatched_events") > 0, "mismatch")
        .otherwise("ok")
    )
    return (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id", "category")
        .count()
        .join(
            catalog.withColumnRenamed("category", "catalog_category"),
            "product_id",
            "full",
        )
        .groupBy("product_id", "catalog_category")
        .agg(
            sum_or_zero(count).alias("event_count"),
            sum_or_zero(when(event_category.isNull(), count)).alias(
                "uncategorised_events"
            ),
            sum_or_zero(when(event_category != catalog_category, count)).alias(
                "mismatched_events"
            ),
        )
        .withColumn("status", status)
    )


def price_outliers(events: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find purchases priced above ``median * factor`` or below ``median / factor``.

    The median is the exact lower median of positive prices across all of the product's events.
    """
    price = col("price")
    median = col("median_price")
    priced_events = events.filter(all_not_null("product_id") & (price > 0))
    medians = exact_quantiles(
        priced_events, ["product_id"], "price", {"median_price": 50}
    )
    return (
        lookup_join(events.filter(is_event_type(PURCHASE)), medians, ["product_id"])
        .filter((price > factor * median) | (factor * price < median))
        .select("event_ts", *SESSION_KEYS, "product_id", "quantity", price, median)
    )


def run_bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the Bronze events before cleaning."""
    bronze_events = read_table(spark, data_dir, "bronze_events").drop("landed_at")
    return field_profile(bronze_events, bronze_events.columns)


def run_event_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit cleaned events against the expected fields for their event type."""
    return event_shape_audit(read_events(spark, data_dir))


def run_product_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between events and the product catalog."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return product_catalog_check(read_events(spark, data_dir), catalog)


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases with outlier prices that distort revenue."""
    return price_outliers(read_events(spark, data_dir))
