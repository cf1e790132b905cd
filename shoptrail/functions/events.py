"""Column expressions for event data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    lower,
    regexp_replace,
    trim,
    try_divide,
    when,
)

from shoptrail.functions.clock import as_column
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, REMOVE_FROM_CART, SEARCH

# Maps each event type to its count column in reports.
TYPE_COUNT_NAMES = {
    PAGE_VIEW: "page_views",
    ADD_TO_CART: "adds",
    REMOVE_FROM_CART: "removes",
    PURCHASE: "purchases",
    SEARCH: "searches",
}


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def all_not_null(first_column: str, *other_columns: str) -> Column:
    """Check that all the given columns are non-null."""
    condition = col(first_column).isNotNull()
    for name in other_columns:
        condition &= col(name).isNotNull()
    return condition


def event_day() -> Column:
    """Return the event date as ``event_day``; null if the timestamp could not be parsed."""
    return col("event_ts").cast("date").alias("event_day")


def landing_day() -> Column:
    """Return the landing date of a raw line or record as ``landing_day``."""
    return col("landed_at").cast("date").alias("landing_day")


def type_counts() -> list[Column]:
    """Return one count aggregate per known event type."""
    return [
        count_if(is_event_type(event_type)).alias(name)
        for event_type, name in TYPE_COUNT_NAMES.items()
    ]


def line_value() -> Column:
    """Return price times quantity, or null if either is null."""
    return col("price") * col("quantity")


def line_cents() -> Column:
    """Return the price in integer cents times quantity, so sums are exact and safe to rank."""
    return floor(col("price") * 100 + 0.5) * col("quantity")


def revenue() -> Column:
    """Return the line value for purchases and null for all other events."""
    return when(is_event_type(PURCHASE), line_value())


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 on division by zero or null input."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def is_nonblank_search() -> Column:
    """Check whether the event is a search whose query is non-empty after trimming spaces."""
    return is_event_type(SEARCH) & (trim("search_query") != "")


def search_term() -> Column:
    """Normalize the search query: trim, lowercase and collapse repeated spaces."""
    return regexp_replace(lower(trim("search_query")), "  +", " ")
