"""Revenue reports by time and category: subtotals, trends and hourly anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    hour,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    line_value,
    all_not_null,
)
from shoptrail.schema import PURCHASE
from shoptrail.sources.tables import read_events

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
MIN_BASELINE_STDDEV = 0.01
ANOMALY_Z_SCORE = 3

# Subtotal level names, indexed by Spark's grouping id for (event_day, category).
_GROUPING_LEVELS = ["day_category", "day", "category", "total"]


def revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate revenue and exact distinct buyers by day and category, by each, and overall."""
    # Pre-aggregate per buyer, because the cube expands every input row into four.
    per_buyer = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(event_day(), "category", "user_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("revenue"),
        )
    )
    aggregations = {
        "purchase_events": F.sum("purchases"),
        "buyers": count_distinct("user_id"),
        "units_sold": F.sum("units"),
        "total_revenue": F.sum("revenue"),
    }
    return (
        per_buyer.cube("event_day", "category")
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("level", "event_day", "category", *aggregations)
    )


def revenue_by_trading_hour(events: DataFrame) -> DataFrame:
    """Return revenue for all 24 hours of each day with a purchase, filling gaps with 0."""
    hourly_totals = (
        events.filter(is_event_type(PURCHASE) & all_not_null("event_ts"))
        .groupBy(event_day(), hour("event_ts").alias("clock_hour"))
        .agg(F.sum(line_value()).alias("revenue"))
    )
    revenue_map = map_from_entries(collect_list(struct("clock_hour", "revenue")))
    hour_of_day = col("clock_hour")
    hour_start = col("event_day").cast("timestamp_ntz") + make_dt_interval(
        hours=hour_of_day
    )
    return (
        hourly_totals.groupBy("event_day")
        .agg(revenue_map.alias("by_hour"))
        .withColumn("clock_hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            unix_date("event_day").alias("day_number"),
            hour_of_day,
            hour_start.alias("hour_start"),
            coalesce(try_element_at("by_hour", hour_of_day), lit(0.0)).alias("revenue"),
        )
    )


def hourly_revenue_trend(events: DataFrame) -> DataFrame:
    """Return hourly revenue with day-to-date, trailing 24-hour and same-hour-last-week values."""
    # Replicate each day to the two later days that need it, so windows can be partitioned by day.
    days_back = explode(lit([0, 1, DAYS_PER_WEEK]))
    is_report_day = col("days_back") == 0
    day_window = Window.partitionBy(col("day_number") + col("days_back")).orderBy(
        col("clock_hour") - col("days_back") * HOURS_PER_DAY
    )
    hours_per_week = DAYS_PER_WEEK * HOURS_PER_DAY
    previous_week_revenue = F.sum("revenue").over(
        day_window.rangeBetween(-hours_per_week, -hours_per_week)
    )
    comparisons = {
        "day_to_date": F.sum(when(is_report_day, col("revenue"))).over(day_window),
        "trailing_24h": F.sum("revenue").over(
            day_window.rangeBetween(1 - HOURS_PER_DAY, 0)
        ),
        "week_before": coalesce(previous_week_revenue, lit(0.0)),
    }
    return (
        revenue_by_trading_hour(events)
        .withColumn("days_back", days_back)
        .withColumns(comparisons)
        .filter(is_report_day)
        .select("hour_start", "revenue", *comparisons)
    )


def revenue_anomaly_hours(
    events: DataFrame, threshold: float = ANOMALY_Z_SCORE
) -> DataFrame:
    """Return hours whose absolute revenue z-score exceeds ``threshold``.

    The baseline is the same hour of day over the previous two weeks.
    """
    baseline_window = (
        Window.partitionBy("clock_hour")
        .orderBy("day_number")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    deviation = col("revenue") - col("baseline_mean")
    return (
        revenue_by_trading_hour(events)
        .select(
            "hour_start",
            "revenue",
            count("*").over(baseline_window).alias("baseline_days"),
            avg("revenue").over(baseline_window).alias("baseline_mean"),
            stddev_samp("revenue").over(baseline_window).alias("baseline_stddev"),
        )
        .filter(col("baseline_days") >= MIN_BASELINE_DAYS)
        .filter(col("baseline_stddev") >= MIN_BASELINE_STDDEV)
        .withColumn("z_score", try_divide(deviation, "baseline_stddev"))
        .filter(F.abs("z_score") > threshold)
    )


def run_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and buyers by day and category, with subtotals."""
    return revenue_rollup(read_events(spark, data_dir))


def run_hourly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled hourly revenue with comparison metrics."""
    return hourly_revenue_trend(read_events(spark, data_dir))


def run_revenue_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomalous spikes and drops in hourly revenue."""
    return revenue_anomaly_hours(read_events(spark, data_dir))
