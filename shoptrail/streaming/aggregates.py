"""Streaming reports that reuse the aggregations of the batch reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_event_type, all_not_null
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.maintenance.gold_tables import (
    HOURLY_REVENUE_SCHEMA,
    DailyActivityTable,
)
from shoptrail.plans.reports.gold import funnel_by_product, revenue_by_hour
from shoptrail.schema import HOUR_KEYS, PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.session import changed_settings
from shoptrail.sources.stored import KeyedTable
from shoptrail.streaming.replay import replay_feed, replay_history
from shoptrail.streaming.runner import StreamJob

WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "15 minutes"
# Each state store partition writes several files per batch, and the state here is small.
MAX_STATE_PARTITIONS = 64


class StreamingAggregate(StreamJob):
    """A streaming aggregation whose changed groups are upserted into a stored table."""

    output_mode = "update"
    caches_batches = False
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = KeyedTable(spark, f"{path}/result", self.schema, self.keys)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        spark = stream.sparkSession
        num_partitions = min(
            spark.sparkContext.defaultParallelism, MAX_STATE_PARTITIONS
        )
        # A streaming query captures the session config when it starts.
        with changed_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return super().start(stream, every)

    def apply_batch(self, df: DataFrame, batch: int) -> None:
        if self._table.has_batch(batch):
            # Even a replayed batch must be consumed, or the state store will not commit.
            df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch, df)

    def result(self) -> DataFrame:
        return self._table.read()


class LiveHourlyRevenue(StreamingAggregate):
    """Hourly revenue computed from raw records. A late purchase updates its event hour."""

    schema = HOURLY_REVENUE_SCHEMA
    keys = HOUR_KEYS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return revenue_by_hour(to_silver(stream))


class LiveFunnel(StreamingAggregate):
    """Views, cart adds, purchases and conversion rates per product."""

    schema = (
        "product_id string, views bigint, adds bigint, purchases bigint, "
        "view_to_add_rate double, add_to_purchase_rate double, view_to_purchase_rate double"
    )
    keys = ("product_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return funnel_by_product(stream)


class SlidingCategoryViews(StreamingAggregate):
    """Views and purchases per category, in one-hour windows that slide every 15 minutes."""

    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, category string, "
        "page_views bigint, purchases bigint"
    )
    keys = ("window_start", "category")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                is_event_type(PAGE_VIEW, PURCHASE)
                & all_not_null("event_ts", "category")
            )
            .groupBy(window("event_ts", WINDOW_DURATION, SLIDE_DURATION), "category")
            .agg(
                count_if(is_event_type(PAGE_VIEW)).alias("page_views"),
                count_if(is_event_type(PURCHASE)).alias("purchases"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )


class LiveDailyActivity(StreamJob):
    """Exact distinct user and session counts per day, deduplicated across batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = DailyActivityTable(spark, f"{path}/result")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_ts", *SESSION_KEYS)

    def apply_batch(self, df: DataFrame, batch: int) -> None:
        self._table.merge(df, batch)

    def result(self) -> DataFrame:
        return self._table.read().drop("last_batch")


def run_stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full pre-parsed feed as a stream and return hourly revenue."""
    return replay_feed(spark, data_dir, LiveHourlyRevenue)


def run_stream_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history as a stream and return the funnel for each product."""
    return replay_history(spark, data_dir, LiveFunnel)


def run_stream_sliding_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history as a stream and return sliding-window counts per category."""
    return replay_history(spark, data_dir, SlidingCategoryViews)


def run_stream_daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history as a stream and return daily activity."""
    return replay_history(spark, data_dir, LiveDailyActivity)
