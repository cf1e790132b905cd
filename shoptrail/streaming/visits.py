"""Streaming sessionization into visits. A late event may extend a visit or merge two."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from shoptrail.functions.clock import time_bucket
from shoptrail.functions.events import all_not_null, revenue, sum_or_zero
from shoptrail.operators.temporal import session_number
from shoptrail.plans.behaviour.sessions import VISIT_TIMEOUT
from shoptrail.sources.scratch import materialize
from shoptrail.sources.stored import KeyedTable, days_spanned
from shoptrail.streaming.replay import replay_history
from shoptrail.streaming.runner import StreamJob

_DAY = timedelta(days=1)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge spans by user and ``group_key``, and add the ``home_day`` partition column."""
    start = col("started_at")
    end = col("ended_at")
    return (
        spans.groupBy("user_id", group_key.alias("_together"))
        .agg(
            F.min(start).alias("started_at"),
            F.max(end).alias("ended_at"),
            F.sum("total_events").alias("total_events"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("home_day", when(end <= start + _DAY, start.cast("date")))
        .drop("_together")
    )


class LiveVisits(StreamJob):
    """Maintains one row per visit, replacing the visits affected by new events.

    Visits are partitioned by start date. The rare ones longer than a day go in the null partition,
    which is always read, so a batch otherwise needs only its own days and the day before.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_duration: timedelta = VISIT_TIMEOUT
    ):
        super().__init__(spark, path)
        self._pause = gap_duration
        self._visits = KeyedTable(
            spark,
            f"{path}/result",
            "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "total_events bigint, revenue double, home_day date",
            ["home_day", "user_id", "started_at"],
            day="home_day",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("event_ts")).select(
            "user_id",
            col("event_ts").alias("started_at"),
            col("event_ts").alias("ended_at"),
            lit(1).alias("total_events"),
            revenue().alias("revenue"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._visits.has_batch(batch_id):
            return
        started_at = col("started_at")
        days = [
            *days_spanned(
                batch_df, started_at - self._pause - _DAY, started_at + self._pause
            ),
            None,
        ]
        self._visits.compact_days(days, batch_id)
        existing_visits = self._visits.read(days, matching=batch_df.select("user_id"))
        new_spans = _merge_spans(batch_df, time_bucket(started_at, self._pause))
        spans = materialize(
            existing_visits.withColumn("is_new", lit(False))
            .unionByName(new_spans.withColumn("is_new", lit(True)))
            .withColumn("visit", session_number(["user_id"], self._pause))
            .withColumn(
                "changed",
                bool_or("is_new").over(Window.partitionBy("user_id", "visit")),
            )
            .filter("changed")
        )
        replaced_visits = spans.filter(~col("is_new"))
        self._visits.upsert(
            batch_id, _merge_spans(spans, col("visit")), deleted=replaced_visits
        )

    def result(self) -> DataFrame:
        return self._visits.read().drop("home_day")


def run_stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return all visits, including open ones."""
    return replay_history(spark, data_dir, LiveVisits)
