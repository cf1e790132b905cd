"""Exact ranks and quantiles that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from shoptrail.operators.scans import Scan, group_total, running_total, scan_groups
from shoptrail.operators.slicing import SLICE, slice_in_order, slice_large_groups
from shoptrail.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies this kind of window limit within each task before the shuffle, so a large group
    shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact cumulative distribution of ``value_col`` per group, ignoring nulls.

    Returns one row per group and distinct value, with its row count (``frequency``), cumulative
    count (``at_or_below``) and group size (``total``).
    """
    # Drop nulls after aggregating, because filtering the input would evaluate each value twice.
    counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    )
    frequencies = counts.filter(col(value_col).isNotNull()).withColumn(
        "_group", struct(*keys)
    )
    return scan_groups(
        slice_large_groups(frequencies, ["_group"], along=value_col),
        ["_group"],
        [value_col],
        at_or_below=running_total("frequency"),
        total=group_total("frequency"),
    ).select(*keys, value_col, "frequency", "at_or_below", "total")


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a ``cumulative_distribution``."""
    return F.min(
        when(col("at_or_below") * 100 >= col("total") * percent, col(value_col))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute a named ``quantile`` per entry of ``percents`` for each group with non-null values."""
    columns = [
        quantile(value_col, percent).alias(name) for name, percent in percents.items()
    ]
    return cumulative_distribution(df, keys, value_col).groupBy(*keys).agg(*columns)


def rank_by_size(
    df: DataFrame, size_col: str, tie_break: str, **scans: Scan
) -> DataFrame:
    """Add a 1-based global ``rank`` by descending ``size_col``, and any ``scans`` in that order."""
    order_by = ["_falling", tie_break]
    sliced = slice_in_order(df.withColumn("_falling", -col(size_col)), order_by)
    ranked = scan_groups(sliced, [], order_by, rank=running_total(lit(1)), **scans)
    return ranked.drop("_falling", SLICE)
