"""Estimates from mergeable sketches, for when exact distinct counts or ranks are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    xxhash64,
)

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    is_nonblank_search,
    line_value,
    all_not_null,
    search_term,
)
from shoptrail.operators.scans import running_total, scan_groups
from shoptrail.operators.slicing import slice_in_order
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

# 2**14 registers: at most 16 kB per sketch, for a standard error of 0.8 percent.
HLL_LOG2_REGISTERS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the count error is below 0.0004 of total searches.
TRACKED_TERMS = 8000
FREQUENT_SHARE = 0.0015
# Number of tasks that merge the search term sketches produced by the scan tasks.
_MERGING_TASKS = 64


def _distinct_sketch(col_name: str) -> Column:
    # Hash the ids first, because the sketch ignores empty strings, which are valid ids here.
    return hll_sketch_agg(xxhash64(col_name), HLL_LOG2_REGISTERS)


def approx_daily_user_activity(events: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per day, shuffling sketches instead of ids."""
    return events.groupBy(event_day()).agg(
        hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
        hll_sketch_estimate(_distinct_sketch("session_id")).alias("approx_sessions"),
        count("*").alias("total_events"),
    )


def daily_user_summaries(events: DataFrame) -> DataFrame:
    """Build a bounded-size HLL user sketch and an event count per day and category."""
    return (
        events.filter(all_not_null("event_ts", "category"))
        .groupBy(event_day(), "category")
        .agg(
            _distinct_sketch("user_id").alias("users"), count("*").alias("total_events")
        )
    )


def roll_up_user_summaries(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries to estimate distinct users per category by day, week and month."""
    period_starts = {
        "day": col("event_day"),
        "week": trunc("event_day", "week"),
        "month": trunc("event_day", "month"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(
            ["category", "users", "total_events"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "category")
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            F.sum("total_events").alias("total_events"),
        )
    )


def approx_user_rollup(events: DataFrame) -> DataFrame:
    """Materialize the daily user summaries per category and roll them up to every grain."""
    return roll_up_user_summaries(materialize(daily_user_summaries(events)))


def approx_revenue_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase value per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        line_value(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type(PURCHASE) & all_not_null("price", "quantity"))
        .groupBy("category")
        .agg(
            count("*").alias("purchases"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def approx_frequent_searches(
    events: DataFrame, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Estimate which terms make up at least ``share`` of searches, in one pass and fixed memory."""
    max_tracked = lit(TRACKED_TERMS)
    top_terms = call_function("approx_top_k", search_term(), max_tracked, max_tracked)
    return (
        events.filter(is_nonblank_search())
        .withColumn("merger", spark_partition_id() % _MERGING_TASKS)
        .groupBy("merger")
        .agg(top_terms.alias("leaders"), count("*").alias("searches"))
        .agg(
            flatten(collect_list("leaders")).alias("leaders"),
            F.sum("searches").alias("total_searches"),
        )
        .select(inline("leaders").alias("term", "searches"), "total_searches")
        .groupBy("term")
        .agg(
            F.sum("searches").alias("approx_searches"),
            F.max("total_searches").alias("total_searches"),
        )
        .filter(col("approx_searches") >= share * col("total_searches"))
    )


def approx_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of users for each pair of categories.

    Events are first aggregated to one sketch per category. Each sketch is then equi-joined to
    the later ones by row number, so only the output pairs are ever generated.
    """
    user_sketch = _distinct_sketch("user_id").alias("users")
    category_keys = ["category"]
    sliced = slice_in_order(
        events.filter(all_not_null("category"))
        .groupBy(*category_keys)
        .agg(user_sketch),
        category_keys,
    )
    audiences = materialize(
        scan_groups(sliced, [], category_keys, number=running_total(lit(1)))
    )
    preceding_row_numbers = explode(sequence(lit(1), col("number") - 1))
    exploded_audiences = audiences.filter(col("number") > 1).withColumn(
        "number", preceding_row_numbers
    )
    union_size = hll_sketch_estimate(hll_union("a.users", "b.users"))
    sizes = [hll_sketch_estimate(sketch_col) for sketch_col in ("a.users", "b.users")]
    intersection_size = greatest(
        least(sizes[0] + sizes[1] - union_size, *sizes, union_size), lit(0)
    )
    return (
        audiences.alias("a")
        .join(exploded_audiences.alias("b"), "number")
        .select(
            col("a.category").alias("category_a"),
            col("b.category").alias("category_b"),
            union_size.alias("approx_union"),
            intersection_size.alias("approx_shared"),
        )
    )


def run_approx_daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily user activity at a fraction of the exact report's cost."""
    return approx_daily_user_activity(read_events(spark, data_dir))


def run_approx_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct users per category by day, week and month."""
    return approx_user_rollup(read_events(spark, data_dir))


def run_approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate purchase value quantiles per category."""
    return approx_revenue_quantiles(read_events(spark, data_dir))


def run_approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent search terms without counting the long tail."""
    return approx_frequent_searches(read_events(spark, data_dir))


def run_approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate audience overlap between categories."""
    return approx_audience_overlap(read_events(spark, data_dir))
