"""Event transitions and paths within sessions. Timestamp ties are broken by event type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    desc,
    floor,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.events import all_not_null, revenue, sum_or_zero
from shoptrail.operators.scans import lag_value, running_total, scan_groups
from shoptrail.operators.slicing import slice_and_collapse_duplicates
from shoptrail.schema import SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

TOP_PATHS = 50
SEPARATOR = ">"
# Paths are built in chunks of this many steps to avoid collecting an entire session at once.
STEPS_PER_CHUNK = 1000
_ORDER_COLUMNS = ("event_ts", "event_type")


def _event_transitions(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return timestamped events with ``copies`` and the previous event type as ``from_type``."""
    valid_df = events.filter(all_not_null("event_ts")).select(
        *SESSION_KEYS, *_ORDER_COLUMNS, *extra_cols
    )
    sliced_df = slice_and_collapse_duplicates(valid_df, SESSION_KEYS, along="event_ts")
    return scan_groups(
        sliced_df, SESSION_KEYS, _ORDER_COLUMNS, from_type=lag_value("event_type")
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types, using null for the start or end of a session."""
    previous = col("from_type")
    current = col("event_type")
    row_count = col("moves")
    session_end = lit(None).cast("string")

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        return struct(
            source.alias("from_type"), target.alias("to_type"), count.alias("count")
        )

    # The number of sessions ending on a type is its incoming minus its outgoing transitions.
    transitions = array(
        build_transition(previous, current, row_count),
        build_transition(current, current, col("events") - row_count),
        build_transition(current, session_end, row_count),
        build_transition(previous, session_end, -row_count),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        _event_transitions(events)
        .groupBy(previous, current)
        .agg(F.count("*").alias("moves"), F.sum("copies").alias("events"))
        .select(inline(transitions))
        .groupBy("from_type", "to_type")
        .agg(F.sum("count").alias("transitions"))
        .filter(col("transitions") > 0)
        .withColumn("probability", col("transitions") / total_outgoing)
    )


def _joined(
    position: Column, text: Column, condition: Column, separator: str
) -> Column:
    parts = collect_list(
        when(condition, struct(position.alias("at"), text.alias("text")))
    )
    return array_join(sort_array(parts)["text"], separator)


def _build_path_chunks(events: DataFrame, steps_per_chunk: int) -> DataFrame:
    """Return one row per session and path chunk (``piece``), with its ``text`` and revenue."""
    is_step = col("is_step")
    steps_df = _event_transitions(events, revenue().alias("revenue")).withColumn(
        "is_step", ~col("event_type").eqNullSafe(col("from_type"))
    )
    numbered_df = scan_groups(
        steps_df,
        SESSION_KEYS,
        [*_ORDER_COLUMNS, ~is_step],
        step=running_total(is_step.cast("long")),
    )
    chunk_index = floor((col("step") - 1) / steps_per_chunk)
    return numbered_df.groupBy(*SESSION_KEYS, chunk_index.alias("piece")).agg(
        _joined(col("step"), col("event_type"), is_step, SEPARATOR).alias("text"),
        F.sum(col("revenue") * col("copies")).alias("revenue"),
    )


def _count_paths(chunks_df: DataFrame) -> DataFrame:
    """Aggregate sessions and revenue per path, keyed by its first chunk and a hash of the rest."""
    is_first = col("piece") == 0
    hashes = [when(~is_first, xxhash64(lit(seed), "piece", "text")) for seed in (1, 2)]
    is_multi_chunk = F.max("piece") > 0
    prefix = F.max(when(is_first, col("text")))
    return (
        chunks_df.groupBy(*SESSION_KEYS)
        .agg(
            # Append the separator so that prefixes sort in the same order as the full paths.
            when(is_multi_chunk, concat(prefix, lit(SEPARATOR)))
            .otherwise(prefix)
            .alias("path"),
            when(is_multi_chunk, array(*map(bit_xor, hashes))).alias("rest"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("path", "rest")
        .agg(
            F.count("*").alias("sessions"),
            sum_or_zero("revenue").alias("revenue"),
            F.min(struct(*SESSION_KEYS)).alias("example"),
        )
    )


def top_session_paths(
    events: DataFrame, count: int = TOP_PATHS, steps_per_chunk: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Return the most common event type sequences, collapsing consecutive repeats into one step.

    Sessions of any length are included. A multi-chunk path is fully reconstructed only if it is
    a candidate for the result, and then from a single representative session.
    """
    order = [desc("sessions"), "path"]
    chunks_df = materialize(_build_path_chunks(events, steps_per_chunk))
    paths_df = _count_paths(chunks_df)
    top_paths_df = materialize(paths_df.orderBy(*order).limit(count))
    if not top_paths_df.filter(all_not_null("rest")).isEmpty():
        top_paths_df = (
            paths_df.join(top_paths_df, ["path", "sessions"], "left_semi")
            .select("example.*", "sessions", "revenue")
            .join(chunks_df.drop("revenue"), list(SESSION_KEYS))
            .groupBy(*SESSION_KEYS, "sessions", "revenue")
            .agg(_joined(col("piece"), col("text"), lit(True), SEPARATOR).alias("path"))
            .orderBy(*order)
            .limit(count)
        )
    rank = row_number().over(Window.orderBy(*order))
    return top_paths_df.select(rank.alias("path_rank"), "path", "sessions", "revenue")


def run_event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition counts and probabilities between event types."""
    return event_transitions(read_events(spark, data_dir))


def run_top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 most common session paths and their revenue."""
    return top_session_paths(read_events(spark, data_dir))
