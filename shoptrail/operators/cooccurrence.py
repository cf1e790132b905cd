"""Exact item co-occurrence counts, without exploding baskets into one row per pair.

The counts are the product of the basket-by-item matrix with its transpose, computed tile by
tile. Items are indexed and split into blocks. A basket contributes only two short item lists to
each tile, which a task accumulates into a fixed-size count matrix. A tile can be split across many
tasks, whose partial matrices are merged stripe by stripe. A basket of any length is distributed
across the tiles. The product is symmetric, so the lower triangle is mirrored from the upper one.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from shoptrail.functions.events import sum_or_zero
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import materialize

# Pickle the tile functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 2**11 items per block make a tile of 32 MB.
BLOCK_BITS = 11
_MAX_CELLS_PER_BATCH = 2**21
# Number of row stripes per tile. Each stripe can be merged by a separate task.
_STRIPES = 32
# Minimum input rows per tile split to justify allocating another count matrix.
_MIN_ROWS_PER_SPLIT = 100_000
_TILE_COLUMNS = ("left_block", "right_block")

Batches = Iterator[pa.RecordBatch]
Key = tuple[pa.Scalar, ...]


def _flat_cell_indices(baskets: pa.RecordBatch, width: int) -> np.ndarray:
    """Return flat tile indices for the cross product of each basket's ``left`` and ``right``."""
    left, right = baskets["left"], baskets["right"]
    heights, widths = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    )
    run_length = np.repeat(widths, heights)
    run_source = np.repeat(np.cumsum(widths) - widths, heights)
    run_start = np.cumsum(run_length) - run_length
    right_indices = np.arange(run_length.sum()) + np.repeat(
        run_source - run_start, run_length
    )
    rows = np.repeat(left.flatten().to_numpy(), run_length)
    return rows * width + right.flatten().to_numpy()[right_indices]


def _chunk_baskets(baskets: pa.RecordBatch) -> Batches:
    heights, widths = (
        baskets[side].value_lengths().to_numpy() for side in ("left", "right")
    )
    chunk_ids = np.cumsum(heights.astype(np.int64) * widths) // _MAX_CELLS_PER_BATCH
    starts = np.unique(chunk_ids, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(baskets)]):
        yield baskets.slice(start, end - start)


def _count_partial_stripes(
    block_pairs: DataFrame, width: int, height: int
) -> DataFrame:
    """Compute partial counts for each tile split and return the non-zero cells of each stripe."""

    def count_tile(key: Key, batches: Batches) -> Batches:
        tile = np.zeros(width * width, dtype=np.int64)
        for batch in batches:
            for baskets in _chunk_baskets(batch):
                np.add.at(tile, _flat_cell_indices(baskets, width), 1)
        tile_key = {name: [block.as_py()] for name, block in zip(_TILE_COLUMNS, key)}
        for stripe_id, stripe in enumerate(tile.reshape(-1, height * width)):
            cells = np.flatnonzero(stripe).astype(np.int32)
            if len(cells):
                stripe_data = {
                    "stripe": [stripe_id],
                    "cells": [cells],
                    "counts": [stripe[cells]],
                }
                yield pa.record_batch(tile_key | stripe_data)

    schema = "left_block long, right_block long, stripe long, cells array<int>, counts array<long>"
    return block_pairs.groupBy(*_TILE_COLUMNS, "share").applyInArrow(count_tile, schema)


def _merge_stripes(
    partial_counts: DataFrame, width: int, height: int, min_count: int, top: int | None
) -> DataFrame:
    """Sum each stripe and return off-diagonal index pairs that meet ``min_count`` and ``top``."""

    def select_pairs(
        counts: np.ndarray, first_row: int, first_column: int
    ) -> pa.RecordBatch:
        rows, columns = np.nonzero(counts >= min_count)
        if top is not None:
            # The sort is stable, so ties stay in column order.
            columns = columns[np.lexsort((-counts[rows, columns], rows))]
            in_top_n = np.arange(len(rows)) - np.searchsorted(rows, rows) < top
            rows, columns = rows[in_top_n], columns[in_top_n]
        arrays = [first_row + rows, first_column + columns, counts[rows, columns]]
        return pa.record_batch(arrays, ["number", "other_number", "together"])

    def merge_stripe(key: Key, batches: Batches) -> Batches:
        left_block, right_block, stripe_id = (part.as_py() for part in key)
        stripe = np.zeros((height, width), dtype=np.int64)
        for batch in batches:
            cells, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(stripe.reshape(-1), cells, counts)
        first_row = left_block * width + stripe_id * height
        first_column = right_block * width
        if left_block == right_block:
            np.fill_diagonal(stripe[:, stripe_id * height :], 0)
        else:
            yield select_pairs(stripe.T, first_column, first_row)
        yield select_pairs(stripe, first_row, first_column)

    schema = "number long, other_number long, together long"
    return partial_counts.groupBy(*_TILE_COLUMNS, "stripe").applyInArrow(
        merge_stripe, schema
    )


def _splits_per_tile(items: DataFrame, width: int) -> int:
    """Choose a split count that gives each shuffle partition a few splits, capped by input size."""
    item_count, row_count = items.select(count("*"), sum_or_zero("baskets")).first()
    tile_count = math.comb(item_count // width + 2, 2)
    partition_count = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(4 * partition_count // tile_count, row_count // _MIN_ROWS_PER_SPLIT) + 1


def cooccurrence(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    *,
    min_count: int,
    top: int | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Count the baskets containing each item pair, keeping counts of at least ``min_count``.

    ``basket_items`` has one row per basket and ``item``. Returns each pair in both directions as
    ``(item, other_item, together, baskets, other_baskets)``; the last two are per-item counts.
    With ``top``, only that many pairs are kept per item, with a ``rank`` ordered by descending
    count and then by ascending ``other_item``.
    """
    width = 2**block_bits
    height = max(width // _STRIPES, 1)
    # Indices follow item order but are not consecutive. Gaps only leave some blocks partly empty.
    items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
        .orderBy("item")
        .withColumn("number", monotonically_increasing_id())
    )
    splits = _splits_per_tile(items, width)

    block_items = (
        basket_items.join(items, "item")
        .groupBy(*basket_keys, shiftright("number", block_bits).alias("block"))
        .agg(collect_list((col("number") % width).cast("int")))
    )
    block_pairs = (
        block_items.toDF(*basket_keys, "left_block", "left")
        .join(block_items.toDF(*basket_keys, "right_block", "right"), list(basket_keys))
        .filter(col("left_block") <= col("right_block"))
        .filter((col("left_block") != col("right_block")) | (size("left") > 1))
        .select(
            *_TILE_COLUMNS,
            pmod(xxhash64(*basket_keys), splits).alias("share"),
            "left",
            "right",
        )
    )
    partial_counts = _count_partial_stripes(block_pairs, width, height)
    counts = _merge_stripes(partial_counts, width, height, max(min_count, 1), top)
    if top is not None:
        order_by = [desc("together"), "other_number"]
        counts = top_n_per_group(counts, ["number"], order_by, top, "rank")
    others = items.toDF("other_item", "other_baskets", "other_number")
    return (
        counts.join(items, "number")
        .join(others, "other_number")
        .drop("number", "other_number")
    )
