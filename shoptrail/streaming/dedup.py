"""Streaming deduplication of raw events, which producers may resend minutes or days later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, xxhash64

from shoptrail.functions.events import event_day
from shoptrail.functions.parsing import parse_timestamp
from shoptrail.operators.joins import find_new_rows
from shoptrail.schema import RAW_FIELDS
from shoptrail.sources.reach import hash_slot, build_slot_filter
from shoptrail.sources.stored import AppendTable
from shoptrail.streaming.replay import replay_feed
from shoptrail.streaming.runner import StreamJob


def _with_partition_columns(records: DataFrame) -> DataFrame:
    event_ts = parse_timestamp(col("timestamp"))
    slot_key = coalesce(hour("event_ts").cast("long"), xxhash64(*RAW_FIELDS))
    slot = hash_slot(event_day(), slot_key)
    return records.withColumn("event_ts", event_ts).select(
        *RAW_FIELDS, event_day(), slot
    )


class DistinctEvents(StreamJob):
    """Deduplicates records on all nine raw fields and appends the new ones.

    The output table doubles as the deduplication state. Duplicates share a timestamp string, so
    they map to the same day partition and hourly slot regardless of arrival time.
    Records without a parsable timestamp are distributed across slots by a hash of all fields.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        fields = ", ".join(f"{name} string" for name in RAW_FIELDS)
        schema = f"{fields}, event_day date, slot bigint"
        self._output = AppendTable(
            spark, f"{path}/result", schema, day="event_day", order="slot"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_partition_columns(stream.select(*RAW_FIELDS))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_filter = build_slot_filter(batch_df)
        self._output.compact_days(slot_filter.days, batch_id)
        existing = self._output.read(slot_filter.days).filter(slot_filter.condition)
        self._output.append(
            batch_id,
            _with_partition_columns(
                find_new_rows(batch_df.select(*RAW_FIELDS), existing)
            ),
        )

    def result(self) -> DataFrame:
        return self._output.read().select(*RAW_FIELDS)


def run_stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw feed as a stream and return the deduplicated events."""
    return replay_feed(spark, data_dir, DistinctEvents).withColumnRenamed(
        "timestamp", "event_time"
    )
