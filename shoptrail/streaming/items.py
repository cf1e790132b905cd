"""Streaming jobs keyed by session and product: view-to-purchase matches and abandoned carts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from shoptrail.functions.events import event_day, is_event_type, all_not_null
from shoptrail.operators.joins import find_new_rows, null_safe_semi_join
from shoptrail.operators.temporal import is_followed_within, join_within_horizon
from shoptrail.plans.behaviour.carts import cart_events
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.reach import build_hour_filter
from shoptrail.sources.scratch import materialize
from shoptrail.sources.stored import BATCH, AppendTable, KeyedTable
from shoptrail.streaming.replay import replay_history
from shoptrail.streaming.runner import StreamJob

MATCH_HORIZON = timedelta(minutes=30)
ABANDONMENT_HORIZON = timedelta(minutes=60)

_ITEM_KEYS = (*SESSION_KEYS, "product_id")
_ITEM_SCHEMA = "event_day date, user_id string, session_id string, product_id string"
_EVENT_TIME_LAYOUT = {"day": "event_day", "order": "event_ts"}


class ViewPurchaseMatches(StreamJob):
    """Joins views to purchases of the item up to ``horizon`` later, appending each pair once.

    Distinct views and purchases are kept as state, partitioned by day. A pair is written by the
    batch that contains whichever of its two events arrives last.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = MATCH_HORIZON
    ):
        super().__init__(spark, path)
        self._horizon = horizon
        seen_schema = f"{_ITEM_SCHEMA}, event_type string, event_ts timestamp_ntz"
        match_schema = (
            f"{_ITEM_SCHEMA}, viewed_at timestamp_ntz, purchased_at timestamp_ntz"
        )
        self._seen = AppendTable(
            spark, f"{path}/seen", seen_schema, **_EVENT_TIME_LAYOUT
        )
        self._matches = AppendTable(
            spark, f"{path}/result", match_schema, day="event_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(
            is_event_type(PAGE_VIEW, PURCHASE) & all_not_null("event_ts", "product_id")
        )
        return events.select(event_day(), *_ITEM_KEYS, "event_type", "event_ts")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_ts = col("event_ts")
        hour_filter = build_hour_filter(batch_df, self._horizon)
        self._seen.compact_days(hour_filter.days, batch_id)
        self._matches.compact_days(hour_filter.days, batch_id)
        is_new = col(BATCH) == batch_id
        candidates = self._seen.read_with_batch(hour_filter.days).filter(
            hour_filter.condition & ~is_new
        )
        existing_events = materialize(
            null_safe_semi_join(candidates, batch_df.select(*_ITEM_KEYS))
        )
        self._seen.append(batch_id, find_new_rows(batch_df, existing_events))

        # Views are high-volume, so read back the deduplicated rows to avoid another aggregation.
        views = (
            self._seen.read_with_batch(hour_filter.days)
            .filter(is_new)
            .unionByName(existing_events)
            .filter(is_event_type(PAGE_VIEW))
            .select(
                *_ITEM_KEYS, event_ts.alias("viewed_at"), is_new.alias("is_new_view")
            )
        )
        purchases = (
            batch_df.withColumn(BATCH, lit(batch_id))
            .unionByName(existing_events)
            .filter(is_event_type(PURCHASE))
            .groupBy("event_day", *_ITEM_KEYS, event_ts.alias("purchased_at"))
            .agg(bool_and(is_new).alias("is_new_purchase"))
        )
        pairs = join_within_horizon(
            views, purchases, _ITEM_KEYS, ("viewed_at", "purchased_at"), self._horizon
        )
        self._matches.append(
            batch_id, pairs.filter(col("is_new_view") | col("is_new_purchase"))
        )

    def result(self) -> DataFrame:
        return self._matches.read().drop("event_day")


class AbandonedAdds(StreamJob):
    """Maintains an alert for each cart add with no purchase or removal within ``horizon``.

    An alert is stored as soon as its add arrives and is deleted when a settlement (a purchase or
    removal) arrives, however late. Consumers act on the alerts whose ``due_at`` has passed.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: timedelta = ABANDONMENT_HORIZON
    ):
        super().__init__(spark, path)
        self._horizon = horizon
        schema = f"{_ITEM_SCHEMA}, event_ts timestamp_ntz"
        keys = ["event_day", *_ITEM_KEYS, "event_ts"]
        self._settlements = AppendTable(
            spark, f"{path}/settlements", schema, **_EVENT_TIME_LAYOUT
        )
        self._alerts = KeyedTable(
            spark, f"{path}/result", schema, keys, **_EVENT_TIME_LAYOUT
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_add = is_event_type(ADD_TO_CART).alias("is_new_add")
        return cart_events(stream).select(event_day(), *_ITEM_KEYS, "event_ts", is_add)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new_add = col("is_new_add")
        hour_filter = build_hour_filter(batch_df, self._horizon)
        self._settlements.compact_days(hour_filter.days, batch_id)
        self._alerts.compact_days(hour_filter.days, batch_id)
        new_adds = batch_df.filter(is_new_add).drop("is_new_add")
        new_settlements = batch_df.filter(~is_new_add).drop("is_new_add")
        existing_settlements = self._settlements.read(hour_filter.days).filter(
            hour_filter.condition
        )
        self._settlements.append(batch_id, new_settlements)
        existing_alerts = materialize(
            self._alerts.read(
                hour_filter.days, new_settlements.select(*_ITEM_KEYS)
            ).filter(hour_filter.condition)
        )
        # Stored alerts were already checked against earlier settlements; only new adds need those.
        flagged_adds = is_followed_within(
            new_adds.unionByName(existing_alerts).distinct(),
            new_settlements.unionByName(
                null_safe_semi_join(existing_settlements, new_adds.select(*_ITEM_KEYS))
            ),
            _ITEM_KEYS,
            self._horizon,
            same_instant=True,
            name="settled",
        )
        # Alerts that are still unsettled are upserted again, which takes precedence over the delete.
        self._alerts.upsert(
            batch_id, flagged_adds.filter(~col("settled")), deleted=existing_alerts
        )

    def result(self) -> DataFrame:
        added_at = col("event_ts")
        return self._alerts.read().select(
            *_ITEM_KEYS,
            added_at.alias("added_at"),
            (added_at + self._horizon).alias("due_at"),
        )


def run_stream_view_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return the views that led up to each purchase."""
    return replay_history(spark, data_dir, ViewPurchaseMatches)


def run_stream_abandoned_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event history and return the alerts for unsettled cart adds."""
    return replay_history(spark, data_dir, AbandonedAdds)
