"""Gold tables updated incrementally from batches of cleaned events, without rereading history.

Batch numbers increase monotonically, and merges are idempotent per batch number.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from shoptrail.functions.events import (
    event_day,
    is_event_type,
    landing_day,
    all_not_null,
    revenue,
    sum_or_zero,
)
from shoptrail.operators.joins import find_new_rows
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.reports.gold import revenue_by_hour
from shoptrail.schema import HOUR_KEYS, PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.reach import hash_slot, build_slot_filter
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.stored import BATCH, AppendTable, KeyedTable, distinct_days
from shoptrail.sources.tables import read_events, read_raw_records

HOURLY_REVENUE_SCHEMA = (
    "year string, month string, day string, hour string, "
    "total_revenue double, units_sold bigint, purchase_events bigint"
)


class HourlyRevenueTable:
    """Revenue per event hour. A late-arriving purchase updates the hour in which it occurred."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{HOURLY_REVENUE_SCHEMA}, last_batch date"
        self._table = KeyedTable(spark, path, schema, HOUR_KEYS)

    def merge(
        self, events: DataFrame, batch: int, landing_date: date | None = None
    ) -> None:
        """Merge a batch of events. Omit ``landing_date`` for the initial load."""
        metrics = ("total_revenue", "units_sold", "purchase_events")
        self._table.accumulate(
            batch,
            revenue_by_hour(events).withColumn(
                "last_batch", lit(landing_date).cast("date")
            ),
            [
                *[F.sum(name).alias(name) for name in metrics],
                F.max("last_batch").alias("last_batch"),
            ],
        )

    def read(self) -> DataFrame:
        """Return one row per hour; ``last_batch`` is the latest landing date that updated it."""
        return self._table.read()


class DailyActivityTable:
    """Exact counts of distinct users and sessions per day.

    Distinct counts are not additive, so the ids seen on each day are stored alongside the report.
    A batch reads only the hash slots of its own ids and writes only the days it has events for.
    """

    def __init__(self, spark: SparkSession, path: str):
        ids_schema = "event_day date, kind string, id string, slot bigint"
        self._ids = AppendTable(
            spark, f"{path}/ids", ids_schema, day="event_day", order="slot"
        )
        self._report = KeyedTable(
            spark,
            f"{path}/report",
            "event_day date, unique_users bigint, unique_sessions bigint, total_events bigint, "
            "last_batch bigint",
            ["event_day"],
        )

    def merge(self, events: DataFrame, batch: int) -> None:
        """Merge a batch of events into the daily counts."""
        if self._report.has_batch(batch):
            return
        slot = hash_slot(col("event_day"), "id")
        ids = events.unpivot([event_day()], list(SESSION_KEYS), "kind", "id")
        slot_filter = build_slot_filter(ids.select("*", slot))
        self._ids.compact_days(slot_filter.days, batch)
        existing_ids = self._ids.read(slot_filter.days).filter(slot_filter.condition)
        self._ids.append(batch, find_new_rows(ids, existing_ids).select("*", slot))

        new_ids = self._ids.read_with_batch(slot_filter.days).filter(
            col(BATCH) == batch
        )
        kinds = {
            "unique_users": "user_id",
            "unique_sessions": "session_id",
            "total_events": "row",
        }
        increments = (
            events.select(event_day(), lit("row").alias("kind"))
            .unionByName(new_ids.select("event_day", "kind"))
            .groupBy("event_day")
            .agg(
                *[
                    count_if(col("kind") == kind).alias(name)
                    for name, kind in kinds.items()
                ]
            )
            .withColumn("last_batch", lit(batch))
        )
        sums = [F.sum(name).alias(name) for name in kinds]
        self._report.accumulate(
            batch, increments, [*sums, F.max("last_batch").alias("last_batch")]
        )

    def read(self) -> DataFrame:
        """Return one row per day; ``last_batch`` is the latest batch number that updated it."""
        return self._report.read()


class UserProfileTable:
    """One row per user, with lifetime totals and the last viewed product."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "user_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            "total_events bigint, purchases bigint, revenue double, "
            "last_view struct<event_ts: timestamp_ntz, product_id: string>, "
            "first_batch bigint, last_batch bigint",
            ["user_id"],
        )

    def merge(self, events: DataFrame, batch: int) -> None:
        """Upsert profiles from a batch. The last view is chosen by event time, not arrival time."""
        is_view = is_event_type(PAGE_VIEW) & all_not_null("event_ts", "product_id")
        # Output column -> (per-event expression, aggregate function).
        agg_specs = {
            "first_seen": (col("event_ts"), F.min),
            "last_seen": (col("event_ts"), F.max),
            "total_events": (lit(1), F.sum),
            "purchases": (is_event_type(PURCHASE).cast("int"), F.sum),
            "revenue": (revenue(), sum_or_zero),
            "last_view": (when(is_view, struct("event_ts", "product_id")), F.max),
            "first_batch": (lit(batch), F.min),
            "last_batch": (lit(batch), F.max),
        }
        increments = events.groupBy("user_id").agg(
            *[
                agg_func(expr).alias(name)
                for name, (expr, agg_func) in agg_specs.items()
            ]
        )
        totals = [
            agg_func(name).alias(name) for name, (_, agg_func) in agg_specs.items()
        ]
        self._table.accumulate(batch, increments, totals)

    def read(self) -> DataFrame:
        """Return the profiles; ``change_kind`` shows how the latest batch affected each one."""
        latest_batch = self._table.last_batch()
        change_kind = (
            when(col("first_batch") == latest_batch, "inserted")
            .when(col("last_batch") == latest_batch, "updated")
            .otherwise("unchanged")
        )
        return (
            self._table.read()
            .withColumn("last_viewed_product", col("last_view.product_id"))
            .withColumn("change_kind", change_kind)
            .drop("last_view", "first_batch", "last_batch")
        )


def run_gold_hourly_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly revenue from the history, then merge the feed one landing day at a time."""
    table = HourlyRevenueTable(spark, f"{scratch_folder(spark)}/hourly_revenue")
    table.merge(read_events(spark, data_dir), batch=0)
    records = read_raw_records(spark, data_dir)
    for batch, day in enumerate(sorted(distinct_days(records, landing_day())), start=1):
        table.merge(to_silver(records.filter(landing_day() == day)), batch, day)
    return table.read()


def run_gold_daily_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily activity from the history, then refresh the days affected by the feed."""
    table = DailyActivityTable(spark, f"{scratch_folder(spark)}/daily_activity")
    table.merge(read_events(spark, data_dir), batch=0)
    table.merge(to_silver(read_raw_records(spark, data_dir)), batch=1)
    return (
        table.read().withColumn("refreshed", col("last_batch") == 1).drop("last_batch")
    )


def run_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill user profiles from the history, then merge the feed into them."""
    table = UserProfileTable(spark, f"{scratch_folder(spark)}/user_profiles")
    table.merge(read_events(spark, data_dir), batch=0)
    table.merge(to_silver(read_raw_records(spark, data_dir)), batch=1)
    return table.read()
