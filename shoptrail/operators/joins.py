"""Joins that tolerate skew from hot keys or heavily duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, xxhash64

from shoptrail.sources.scratch import materialize

# Maximum number of 8-byte row hashes to broadcast.
MAX_BROADCAST_HASHES = 5_000_000
# Prefiltering costs two extra passes over the small side, so it needs at least this size ratio.
_PREFILTER_SIZE_RATIO = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, avoiding skew from hot keys.

    In a direct join, the final aggregation runs in the join stage, which prevents Spark from
    splitting skewed partitions. Once the aggregate is materialized, Spark broadcasts it if its
    actual size allows, and otherwise splits the skewed partitions.
    """
    return df.join(materialize(lookup), list(keys), how)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, treating nulls as equal."""
    key = struct(*keys.columns)
    return df.join(
        keys.distinct().select(key.alias("_key")), key == col("_key"), "left_semi"
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the query plan's inputs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _prefilter_existing_rows(
    existing: DataFrame, incoming: DataFrame, max_hashes: int
) -> DataFrame:
    """Drop existing rows that cannot match an incoming row, if a small broadcast suffices."""
    if estimated_bytes(existing) <= _PREFILTER_SIZE_RATIO * estimated_bytes(incoming):
        return existing
    if incoming.count() > max_hashes:
        return existing
    row_hash = xxhash64(*incoming.columns)
    hashes = broadcast(incoming.select(row_hash.alias("_hash")).distinct())
    return existing.join(hashes, row_hash == col("_hash"), "left_semi")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, max_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return the distinct rows of ``incoming`` not in ``existing``, treating nulls as equal.

    Uses one aggregation instead of an anti-join, so duplicates on either side are combined before
    the shuffle and cannot cause skew. When ``incoming`` is small, most of ``existing`` is
    scanned but never shuffled.
    """
    existing = _prefilter_existing_rows(
        existing.select(*incoming.columns), incoming, max_hashes
    )
    combined = incoming.withColumn("_known", lit(False)).union(
        existing.withColumn("_known", lit(True))
    )
    flagged = combined.groupBy(*incoming.columns).agg(bool_or("_known").alias("_known"))
    return flagged.filter(~col("_known")).drop("_known")
