"""Helpers for window functions over skewed data, where most keys have a row or two.

Aggregation barely shrinks small groups, so joining an aggregate back would shuffle the table
twice. A window shuffles it once, but processes each group in a single task. To avoid skew, hot keys
are detected by sampling, and rows whose result the sample already determines are salted into
separate window partitions. The sample affects only load balancing, never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, monotonically_increasing_id, when

from shoptrail.operators.joins import estimated_bytes
from shoptrail.sources.scratch import materialize

MAX_CROWDS = 65_536
# These two detect groups of about 2,000 rows or more, half of what a window buffers before it
# switches to an external sorter.
MAX_SAMPLE_RATE = 1 / 256
_SAMPLES_PER_HOT_KEY = 8
_MAX_SAMPLE_BYTES = 64 * 2**20


def find_hot_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the most frequent sampled keys with their sample count (``probes``) and aggregates.

    The result has at most ``MAX_CROWDS`` rows, so it is safe to broadcast. Sampling is eager,
    so ``rows`` should be a scan or a materialized table rather than an expensive plan.
    """
    rate = min(_MAX_SAMPLE_BYTES / max(estimated_bytes(rows), 1), MAX_SAMPLE_RATE)
    counts = (
        rows.sample(rate, seed=0)
        .groupBy(key)
        .agg(count("*").alias("probes"), *aggregates)
    )
    hot_keys = counts.filter(col("probes") >= _SAMPLES_PER_HOT_KEY)
    return materialize(hot_keys.orderBy(desc("probes")).limit(MAX_CROWDS))


def window_salt(should_salt: Column) -> Column:
    """Return the window salt column ``apart``: unique where ``should_salt`` holds, otherwise null.

    The salt is the row's position in a scan of materialized data. Unlike a hash, it separates
    duplicate rows, and unlike a random number, it is stable across task retries.
    """
    return when(should_salt, monotonically_increasing_id()).alias("apart")
