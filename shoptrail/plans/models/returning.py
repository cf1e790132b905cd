"""Predict which users will return soon and which are likely to churn."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, log1p, when

from shoptrail.functions.clock import instant, seconds_between
from shoptrail.functions.events import all_not_null
from shoptrail.operators.learning import fit_probability
from shoptrail.plans.models import CUT_OFF
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

HORIZON_DAYS = 7


def _build_user_features_as_of(
    active_days: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build features and the ``returned`` label for users seen before day number ``as_of_day``."""
    days_ago = as_of_day - col("day_number")
    is_historical = days_ago > 0
    return (
        active_days.groupBy("user_id")
        .agg(
            F.max(when(is_historical, col("last_seen"))).alias("last_seen"),
            F.min(when(is_historical, days_ago)).alias("days_away"),
            F.max(days_ago).alias("days_known"),
            count_if(is_historical).alias("active_days"),
            count_if(days_ago.between(1, 2 * horizon_days)).alias("recent_days"),
            F.sum(when(is_historical, col("events"))).alias("events"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(all_not_null("last_seen"))
    )


def user_return_model(
    events: DataFrame, cut_off: datetime = CUT_OFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Score users seen before ``cut_off`` by probability of returning within ``horizon_days``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels predate
    the cutoff. ``returned`` is the observed outcome.
    """
    days_since_cutoff = (
        seconds_between(instant(cut_off), "event_ts")
        / timedelta(days=1).total_seconds()
    )
    active_days = materialize(
        events.filter(all_not_null("event_ts"))
        .groupBy("user_id", floor(days_since_cutoff).alias("day_number"))
        .agg(count("*").alias("events"), F.max("event_ts").alias("last_seen"))
    )
    feature_cols = ("days_away", "days_known", "active_days", "recent_days", "events")
    training = _build_user_features_as_of(active_days, -horizon_days, horizon_days)
    score = fit_probability(
        training, {name: log1p(name) for name in feature_cols}, "returned"
    )
    users = _build_user_features_as_of(active_days, 0, horizon_days)
    return users.select("user_id", "last_seen", "returned", score.alias("score"))


def run_user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each existing user returns within a week."""
    return user_return_model(read_events(spark, data_dir))
