"""Session anomaly detection for bot and abuse investigations."""

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from shoptrail.functions.clock import time_bucket
from shoptrail.functions.events import TYPE_COUNT_NAMES
from shoptrail.plans.behaviour.sessions import session_summary
from shoptrail.schema import SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

FEATURE_COLUMNS = (
    *TYPE_COUNT_NAMES.values(),
    "products",
    "revenue",
    "active_minutes",
    "peak_per_minute",
)
# Sessions above this Mahalanobis distance are flagged, and excluded when refitting the model.
ANOMALY_THRESHOLD = 6.0
# Added to every variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.05


def _build_session_features(events: DataFrame) -> DataFrame:
    """Return a summary of each session with log-scaled ``FEATURE_COLUMNS``."""
    # Use active minutes as a proxy for duration, which one clock reset could inflate to decades.
    activity = (
        events.groupBy(*SESSION_KEYS, time_bucket("event_ts", timedelta(minutes=1)))
        .count()
        .groupBy(*SESSION_KEYS)
        .agg(
            count("*").alias("active_minutes"), F.max("count").alias("peak_per_minute")
        )
    )
    sessions = session_summary(events).join(activity, list(SESSION_KEYS))
    return sessions.withColumns({name: log1p(F.abs(name)) for name in FEATURE_COLUMNS})


class _MultivariateNormal:
    """Mean and covariance of the given columns, estimated in a single aggregation."""

    def __init__(self, sessions: DataFrame, columns: Sequence[str]):
        means = array(*[avg(name) for name in columns])
        product_means = array(*[avg(col(x) * col(y)) for x in columns for y in columns])
        first_moments, second_moments = (
            np.nan_to_num(np.array(moments, dtype=float))
            for moments in sessions.select(means, product_means).first()
        )
        covariance = second_moments.reshape(len(columns), -1) - np.outer(
            first_moments, first_moments
        )
        self._covariance = covariance + _VARIANCE_FLOOR * np.eye(len(columns))
        self._offsets = {
            name: col(name) - float(mean) for name, mean in zip(columns, first_moments)
        }

    def distance(self) -> Column:
        """Return the Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self._covariance)).tolist()
        components = [
            sum(
                weight * offset
                for weight, offset in zip(row[: i + 1], self._offsets.values())
            )
            for i, row in enumerate(whitening)
        ]
        return sqrt(sum(component**2 for component in components))

    def farthest_trait(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        z_scores = [
            struct(
                (F.abs(offset) / math.sqrt(variance)).alias("size"),
                lit(name).alias("name"),
            )
            for (name, offset), variance in zip(
                self._offsets.items(), np.diag(self._covariance)
            )
        ]
        return greatest(*z_scores)["name"]


def unusual_sessions(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each session's anomaly score from its counts, length, event rate and revenue.

    The model is fitted, then refitted without the outliers from the first fit so that bots do not
    inflate the covariance. ``main_signal`` is the feature with the largest absolute z-score.
    """
    sessions = materialize(_build_session_features(events))
    initial_model = _MultivariateNormal(sessions, FEATURE_COLUMNS)
    model = _MultivariateNormal(
        sessions.filter(initial_model.distance() <= threshold), FEATURE_COLUMNS
    )
    return sessions.withColumn("score", model.distance()).select(
        *SESSION_KEYS,
        "started_at",
        "total_events",
        "score",
        (col("score") > threshold).alias("is_unusual"),
        model.farthest_trait().alias("main_signal"),
    )


def run_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with its anomaly score."""
    return unusual_sessions(read_events(spark, data_dir))
