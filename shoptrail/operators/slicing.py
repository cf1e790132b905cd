"""Split skewed groups that are too large for one task into contiguous, ordered slices.

A window sorts each group in a single task, which fails when one user, session or product has
a large share of all rows. ``slice_large_groups`` detects these groups and assigns slice IDs;
``shoptrail.operators.scans`` then processes each slice independently and combines the results.
As in range partitioning, boundaries are estimated from a small sample. They affect only load
balancing, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64
from pyspark.sql.types import TimestampNTZType

from shoptrail.functions.clock import to_micros
from shoptrail.operators.joins import scanned_bytes
from shoptrail.sources.scratch import materialize

SLICE = "_slice"
_UNSLICED_ID = -(2**63)

# The target slice size is SLICE_ROWS rows, capped at 1/MIN_SLICES of all rows.
SLICE_ROWS = 500_000
MIN_SLICES = 32
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 32
# Caps the sample, the only data collected to the driver, at 32 MB.
_MAX_SAMPLE_ROWS = 8 * MAX_SLICES * _SAMPLES_PER_SLICE
# Overestimates the size of a stored event, so estimates from file sizes favour a denser sample.
_BYTES_PER_ROW = 64

# Below this slice size, the overhead outweighs the benefit. Configurable per Spark session.
MIN_SLICE_ROWS_SETTING = "spark.shoptrail.minSliceRows"
MIN_SLICE_ROWS = 10_000


def is_sliced() -> Column:
    """Return whether the row belongs to a group that was split into slices."""
    return col(SLICE) != _UNSLICED_ID


def with_slices(rows: DataFrame, total: int, number: Column | None = None) -> DataFrame:
    """Add ``number`` as the ``SLICE`` column, or mark all groups as unsliced if it is omitted.

    ``total`` is the approximate row count, stored as column metadata for ``repartition_by_slice``.
    """
    has_slices = number is not None
    sliced_df = rows.withColumn(SLICE, number if has_slices else lit(_UNSLICED_ID))
    return sliced_df.withMetadata(SLICE, {"rows": total, "is_cut": has_slices})


def repartition_by_slice(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a window over ``keys`` and ``SLICE``, at about ``SLICE_ROWS`` rows per task.

    This replaces the window's own shuffle, whose fixed partition count would make each task's
    sort grow with the input. Small inputs are returned unchanged and use the window's shuffle.
    """
    spark = sliced_df.sparkSession
    metadata = sliced_df.schema[SLICE].metadata
    num_tasks = min(math.ceil(metadata.get("rows", 0) / SLICE_ROWS), MAX_SLICES)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Adaptive query execution may coalesce shuffle partitions down to one per core.
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return sliced_df
    # Windows drop constant partition keys, so omit a constant SLICE to avoid a second shuffle.
    partition_keys = [*keys, SLICE] if metadata["is_cut"] else keys
    return sliced_df.repartition(max(num_tasks, shuffle_partitions), *partition_keys)


def _target_rows_per_slice(spark: SparkSession, total: int) -> int:
    num_slices = min(max(total // SLICE_ROWS, MIN_SLICES), MAX_SLICES)
    return max(
        total // num_slices,
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
    )


def _sample_positions(placed: DataFrame) -> tuple[pa.Table, float]:
    """Return a sample large enough to estimate slice boundaries, and its sampling fraction.

    The fraction is estimated from the input size. Rows are counted only if that estimate is poor.
    """

    def get_fraction(total: float) -> float:
        return min(
            _SAMPLES_PER_SLICE
            / _target_rows_per_slice(placed.sparkSession, int(total)),
            1.0,
        )

    fraction = get_fraction(scanned_bytes(placed) / _BYTES_PER_ROW)
    sample = placed.sample(fraction, seed=0).limit(_MAX_SAMPLE_ROWS).toArrow()
    if (
        len(sample) == _MAX_SAMPLE_ROWS
        or get_fraction(len(sample) / fraction) > 2 * fraction
    ):
        fraction = get_fraction(placed.count())
        sample = placed.sample(fraction, seed=0).toArrow()
    return sample, fraction


def _compute_slice_boundaries(sample: pa.Table, stride: int) -> dict[int, list[float]]:
    """Return boundaries for each group with over ``stride`` rows in a (group, position) sample."""
    by_group = defaultdict(list)
    for group, position in zip(*[column.to_pylist() for column in sample.columns]):
        if math.isfinite(position):
            by_group[group].append(position)
    return {
        group: sorted(values)[stride::stride]
        for group, values in by_group.items()
        if len(values) > stride
    }


class _SliceBoundaries:
    """Sampled boundaries that split each oversized group into evenly sized slices."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], along: str):
        is_timestamp = isinstance(rows.schema[along].dataType, TimestampNTZType)
        self.position = (to_micros(along) if is_timestamp else col(along)).cast(
            "double"
        )
        self._group = xxhash64(*keys) if keys else lit(0)
        sample, fraction = _sample_positions(rows.select(self._group, self.position))
        self._total = int(len(sample) / fraction)
        stride = math.ceil(
            fraction * _target_rows_per_slice(rows.sparkSession, self._total)
        )
        self._of_group = _compute_slice_boundaries(sample, stride)

    def crowded_positions(self) -> list[float]:
        """Return the positions at which a single group exceeds the target slice size."""
        group_bounds = self._of_group.values()
        return list(
            {
                lo
                for bounds in group_bounds
                for lo, hi in zip(bounds, bounds[1:])
                if lo == hi
            }
        )

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID as the ``SLICE`` column."""
        if not self._of_group:
            return with_slices(rows, self._total)
        boundaries = sorted(
            {bound for bounds in self._of_group.values() for bound in bounds}
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_position",
            outputCol="_bucket",
            handleInvalid="keep",
        )
        bucketed_df = bucketizer.transform(rows.withColumn("_position", self.position))
        is_large = self._group.isin(list(self._of_group))
        slice_id = when(is_large, col("_bucket").cast("long")).otherwise(_UNSLICED_ID)
        return with_slices(bucketed_df, self._total, slice_id).select(
            *rows.columns, SLICE
        )


def slice_large_groups(rows: DataFrame, keys: Sequence[str], along: str) -> DataFrame:
    """Add a ``SLICE`` column that is non-decreasing in ``along`` within each group.

    ``along`` must be a non-null numeric or timestamp column. Only oversized groups are split.
    This samples ``rows`` eagerly, so pass a scan or a materialized table, not an expensive plan.
    """
    return _SliceBoundaries(rows, keys, along).number_slices(rows)


def slice_in_order(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``SLICE`` by range partitioning all rows on ``order``; later columns can split ties."""
    materialized_df = materialize(rows)
    total = materialized_df.count()
    num_slices = math.ceil(total / _target_rows_per_slice(rows.sparkSession, total))
    if num_slices < 2:
        return with_slices(materialized_df, total)
    # Spark resamples range boundaries on every evaluation, so materialize to keep them stable.
    slice_id = spark_partition_id().cast("long")
    return materialize(
        with_slices(
            materialized_df.repartitionByRange(num_slices, *order), total, slice_id
        )
    )


def slice_and_collapse_duplicates(
    rows: DataFrame, keys: Sequence[str], along: str
) -> DataFrame:
    """Slice large groups that may contain duplicates. Each output row represents ``copies`` rows.

    Like ``slice_large_groups``, but since no boundary can separate identical rows, duplicates at
    skewed positions are pre-aggregated before the shuffle. All other rows skip that aggregation
    and have ``copies`` set to 1.
    """
    boundaries = _SliceBoundaries(rows, keys, along)
    weighted_df = rows.withColumn("copies", lit(1).cast("long"))
    if skewed_positions := boundaries.crowded_positions():
        is_skewed = boundaries.position.isin(skewed_positions)
        deduped_df = (
            rows.filter(is_skewed)
            .groupBy(*rows.columns)
            .agg(count("*").alias("copies"))
        )
        weighted_df = weighted_df.filter(~is_skewed).unionByName(deduped_df)
    return boundaries.number_slices(weighted_df)
