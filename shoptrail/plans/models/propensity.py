"""Purchase propensity model based on early session activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, when

from shoptrail.functions.clock import instant, seconds_between
from shoptrail.functions.events import TYPE_COUNT_NAMES, is_event_type, all_not_null
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.learning import fit_probability
from shoptrail.plans.models import CUT_OFF
from shoptrail.schema import PLACEHOLDER_USERS, PURCHASE, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

OBSERVATION_WINDOW = timedelta(seconds=120)


def _build_early_session_features(
    events: DataFrame, cut_off: datetime, observation_window: timedelta
) -> DataFrame:
    """Return features and a label per session, truncating sessions that span the cut-off."""
    event_ts = col("event_ts")
    started_at = col("started_at")
    timestamped_events = events.filter(all_not_null("event_ts"))
    session_starts = timestamped_events.groupBy(*SESSION_KEYS).agg(
        F.min(event_ts).alias("started_at")
    )
    is_training = started_at < instant(cut_off)
    in_window = event_ts <= started_at + observation_window
    return (
        lookup_join(timestamped_events, session_starts, SESSION_KEYS)
        .filter(~is_training | (event_ts < instant(cut_off)))
        .groupBy(*SESSION_KEYS, is_training.alias("is_past"))
        .agg(
            bool_or(is_event_type(PURCHASE) & ~in_window).alias("purchased"),
            F.max(when(in_window, seconds_between(started_at, event_ts))).alias(
                "active_seconds"
            ),
            *[
                count_if(in_window & is_event_type(event_type)).alias(name)
                for event_type, name in TYPE_COUNT_NAMES.items()
            ],
        )
    )


def _with_conversion_history(sessions: DataFrame) -> DataFrame:
    """Add leave-one-out counts of the user's converted and unconverted pre-cut-off sessions."""
    outcomes = {"bought": col("purchased"), "browsed": ~col("purchased")}
    outcomes = {name: outcome & col("is_past") for name, outcome in outcomes.items()}
    user_history = sessions.groupBy("user_id").agg(
        *[count_if(outcome).alias(name) for name, outcome in outcomes.items()]
    )
    return lookup_join(sessions, user_history, ["user_id"]).withColumns(
        {name: col(name) - outcome.cast("int") for name, outcome in outcomes.items()}
    )


def purchase_propensity(
    events: DataFrame,
    cut_off: datetime = CUT_OFF,
    observation_window: timedelta = OBSERVATION_WINDOW,
) -> DataFrame:
    """Predict the probability of a purchase after each session's ``observation_window``.

    A logistic regression is trained on sessions that start before ``cut_off`` and scores the rest.
    Features cover activity in the observation window and the user's conversion history before the
    cut-off. ``purchased`` is the actual outcome.
    """
    sessions = _with_conversion_history(
        materialize(_build_early_session_features(events, cut_off, observation_window))
    )
    count_columns = [*TYPE_COUNT_NAMES.values(), "bought", "browsed"]
    cart_size = col("adds") - col("removes") - col("purchases")
    features = {
        **{name: log1p(name) for name in count_columns},
        "cart_is_filled": (cart_size > 0).cast("int"),
        "active_share": col("active_seconds") / observation_window.total_seconds(),
        "is_anonymous": col("user_id").isin(*PLACEHOLDER_USERS).cast("int"),
    }
    score = fit_probability(sessions.filter("is_past"), features, "purchased")
    holdout_sessions = sessions.filter(~col("is_past"))
    return holdout_sessions.select(*SESSION_KEYS, "purchased", score.alias("score"))


def run_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent session's purchase probability from its first two minutes."""
    return purchase_propensity(read_events(spark, data_dir))
