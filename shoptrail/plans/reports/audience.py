"""Audience reports: active users, cohort retention, RFM scores and user sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    line_cents,
    all_not_null,
    sum_or_zero,
)
from shoptrail.operators.ranking import cumulative_distribution
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize, scratch_folder
from shoptrail.sources.tables import read_events

DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30
SCORE_BUCKETS = 5
SAMPLE_RATE = 0.1
_SAMPLE_BUCKETS = 2**32


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1, 7 and 30-day active user counts and new users for each day with events.

    On any date, a user is counted once via their latest active day. Each active day spans the
    dates until the user's next one, and only the aggregated span counts are exploded by date.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    days_until_next = datediff(lead("event_day").over(user_window), "event_day")
    spans = (
        events.filter(all_not_null("event_ts"))
        .select("user_id", event_day())
        .distinct()
        .select(
            "event_day",
            least(days_until_next, lit(DAYS_PER_MONTH)).alias("length"),
            lag("event_day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("event_day", "length", "is_new")
        .agg(count("*").alias("users"))
    )
    age = col("age")
    conditions = {
        "new_users": (age == 0) & col("is_new"),
        "daily_users": age == 0,
        "weekly_users": age < DAYS_PER_WEEK,
        "monthly_users": age < DAYS_PER_MONTH,
    }
    return (
        spans.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(
            *[
                sum_or_zero(when(condition, col("users"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of new users. Weeks run Monday to Sunday."""
    week_offset = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    # Every user is active in their first week, so the largest count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(all_not_null("event_ts"))
        .select("user_id", trunc(event_day(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def user_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 by percentile rank."""
    buyers = materialize(
        events.filter(is_event_type(PURCHASE) & all_not_null("event_ts"))
        .groupBy("user_id")
        .agg(
            F.max(event_day()).alias("last_purchase_day"),
            count_distinct("session_id").alias("buying_sessions"),
            sum_or_zero(line_cents()).alias("spend_cents"),
        )
    )
    measures = {
        "recency_score": unix_date("last_purchase_day").cast("long"),
        "frequency_score": col("buying_sessions"),
        "spend_score": col("spend_cents"),
    }
    values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    count_below = col("at_or_below") - col("frequency")
    score = (floor(SCORE_BUCKETS * count_below / col("total")) + 1).cast("int")
    # Scores are monotonic in the value, so only the lower bound of each score is needed:
    # at most five thresholds per measure.
    thresholds = (
        cumulative_distribution(values, ["measure"], "value")
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {name: lit(1) for name in measures}
    for name, bucket, lower_bound in sorted(thresholds):
        scores[name] = when(measures[name] >= lower_bound, bucket).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def sample_users(events: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Return all events for a fraction of users, sampled deterministically by user ID hash."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be from 0 to 1, not {rate}")
    return events.filter(
        pmod(xxhash64("user_id"), _SAMPLE_BUCKETS) < rate * _SAMPLE_BUCKETS
    )


def extract_user_sample(
    events: DataFrame, path: str, rate: float = SAMPLE_RATE
) -> DataFrame:
    """Write the output of ``sample_users`` to a new folder and read it back."""
    sample_users(events, rate).write.parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active users for each day."""
    return rolling_active_users(read_events(spark, data_dir))


def run_weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user retention by weekly acquisition cohort."""
    return weekly_cohort_retention(read_events(spark, data_dir))


def run_user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores for each buyer."""
    return user_rfm_scores(read_events(spark, data_dir))


def run_user_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all events for a deterministic 10% sample of users, for exploration and testing."""
    return extract_user_sample(
        read_events(spark, data_dir), f"{scratch_folder(spark)}/sample"
    )
