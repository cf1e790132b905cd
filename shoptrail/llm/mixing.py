"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded order and repeated up to the repeat limit, and
that stream is split into equal-sized blocks. Block k has the quotient ``target / (2k + 1)``. Blocks
are selected in descending quotient order, and a fixed number of them form a shard. Every shard thus
has a whole number of blocks from each source, and every prefix of the shards matches the targets as
closely as whole blocks allow. A source whose target is too small to be selected still gets its
first block, at the end of the mix.

Running totals are computed per range partition, so no task holds an entire source or all sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.copies import explode_copies
from shoptrail.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    deduplicate_by_document_key,
    document_key,
    text_or_empty,
    read_documents,
    repartition_if_small,
    word_count,
)
from shoptrail.operators.scans import Scan, group_total, running_total, scan_groups
from shoptrail.operators.slicing import SLICE, slice_in_order
from shoptrail.sources.scratch import materialize, stored_result

WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3
SHARD_BLOCKS = 4096
# Default block size in words, reduced if sources would otherwise get too few blocks.
MAX_BLOCK_WORDS = 512
BLOCKS_PER_SOURCE = 1024
# Documents that need more copies than this are replicated across multiple tasks.
_COPIES_PER_TASK = 100


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word ranges to blocks and shards."""

    sources: DataFrame
    """Each ``source`` with its ``source_no``, and its ``source_size`` and ``target`` in words."""
    documents: DataFrame
    """Each row's ``doc_id``, ``DOCUMENT_KEY_COLUMNS``, source columns, ``size`` and stream ``start``."""
    blocks: DataFrame
    """Selected blocks: ``source_no``, ``block`` index in the stream, ``shard`` and ``slot`` in it."""
    block_words: int
    max_repeats: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        counts = self.blocks.groupBy("shard", "source_no").agg(
            count("*").alias("blocks")
        )
        return counts.join(self.sources, "source_no").select(
            "shard", "source", "blocks"
        )

    def _segments(self) -> DataFrame:
        block_size = lit(self.block_words)
        doc_start = col("repeat") * col("source_size") + col("start")
        doc_end = doc_start + col("size")
        segment_start = greatest(doc_start, col("block") * block_size)
        segment_end = least(doc_end, (col("block") + 1) * block_size)
        return (
            self.documents.filter(col("size") > 0)
            .withColumn("repeat", explode(lit(list(range(self.max_repeats)))))
            .withColumn(
                "block",
                explode(
                    sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
                ),
            )
            .join(self.blocks, ["source_no", "block"])
            .withColumns(
                {
                    "offset": segment_start % block_size,
                    "first_word": segment_start - doc_start,
                    "words": segment_end - segment_start,
                }
            )
        )

    def segments(self) -> DataFrame:
        """Return each segment's block ``offset``, document ``first_word`` and length in ``words``."""
        columns = ("shard", "slot", "offset", "source", "doc_id", "first_word", "words")
        return self._segments().select(*columns)

    def _with_taken(self) -> DataFrame:
        join_keys = ["source_no", "start", "size"]
        sampled_words = (
            self._segments().groupBy(*join_keys).agg(F.sum("words").alias("taken"))
        )
        return self.documents.join(sampled_words, join_keys, "left").fillna(
            0, ["taken"]
        )

    def taken(self) -> DataFrame:
        """Return each row's sampled word count (``taken``, including repeats) and source totals."""
        columns = ("doc_id", "size", "source_size", "target", "taken", "source")
        return self._with_taken().select(*columns)

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents in full, each repeated as often as it occurs in the mix.

        The document in which a source's last block ends is rounded to a whole number of copies.
        Rows with the same id, text and source are all represented by one of them.
        """
        copies = materialize(
            self._with_taken()
            .filter(col("size") > 0)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.round(F.sum("taken") / F.max("size")).cast("long").alias("copies"))
        )
        is_hot_key = col("copies") > _COPIES_PER_TASK
        deduplicated = deduplicate_by_document_key(documents, "source")
        hot_keys = copies.filter(is_hot_key)
        repeated_rows = inline(array_repeat("row", col("copies").cast("int")))
        mixed = deduplicated.join(
            copies.filter(~is_hot_key), list(DOCUMENT_KEY_COLUMNS)
        ).select(repeated_rows)
        if hot_keys.isEmpty():
            return mixed
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        return mixed.union(
            explode_copies(
                deduplicated.join(hot_keys, list(DOCUMENT_KEY_COLUMNS)), parallelism
            ).select("row.*")
        )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    return scan_groups(
        slice_in_order(rows, [*keys, *order]), keys, order, **scans
    ).drop(SLICE)


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source", isnull("source").alias("is_null")).distinct()
    numbered = _scan(sources, [], ["is_null", "source"], turn=running_total(lit(1)))
    cycle_index = ((col("turn") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate words by weight up to each source's limit, redistributing the excess (water-filling).

    Sources saturate in order of limit / weight. For each source, assuming that all earlier ones are
    saturated gives the words per unit weight for the rest; the largest such value is the solution.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight, limit = col("weight"), col("limit")
    sources = (
        source_sizes.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("source_size").alias("source_size"),
            greatest(F.sum(weight).cast("double"), lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size")
        .withColumn(
            "limit", when(weight > 0, col("source_size") * max_repeats).otherwise(0)
        )
        .withColumn("room", try_divide(limit, weight))
    )
    totals = {
        "source_no": running_total(lit(1)),
        "limits_so_far": running_total(limit),
        "weight_so_far": running_total(weight),
        "all_words": group_total("source_size"),
        "all_weight": group_total(weight),
    }
    ranked_sources = materialize(_scan(sources, [], ["room", "source"], **totals))
    remaining_words = share * col("all_words") - col("limits_so_far") + limit
    remaining_weight = col("all_weight") - col("weight_so_far") + weight
    (words_per_weight,) = ranked_sources.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()
    target = least(limit.cast("double"), weight * (words_per_weight or 0.0))
    return ranked_sources.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _count_candidate_quotients(
    sources: DataFrame, num_blocks: int, divisor: float
) -> Column:
    """Count each source's candidate quotients: those above a divisor that allocates all blocks."""
    while True:
        allocation = least(col("most"), floor(col("target") / divisor + 0.5))
        (is_underallocated,) = sources.agg(
            F.sum(allocation) < least(F.sum("most"), lit(num_blocks))
        ).first()
        if not is_underallocated:
            return least(col("most"), allocation + 1)
        divisor /= 2


@stored_result
def apportion(sources: DataFrame, num_blocks: int, seat_all: bool = False) -> DataFrame:
    """Allocate ``num_blocks`` to ``(source_no, target, most)`` by highest Sainte-Laguë quotient.

    Returns ``source_no``, the zero-based ``block`` index, and its zero-based position ``place``. No
    source gets more than ``most`` blocks; ties go to the lower ``source_no``. With ``seat_all``,
    one block is reserved for each source with a positive target, regardless of its quotient.
    """
    sources = sources.filter((col("target") > 0) & (col("most") > 0))
    num_sources, total_target = sources.agg(
        count("*"), coalesce(F.sum("target"), lit(1.0))
    ).first()
    range_size = max(math.isqrt(num_blocks), 1)
    # Rounding loses less than one block per source, so this divisor suffices unless limits apply.
    num_candidates = _count_candidate_quotients(
        sources, num_blocks, total_target / (num_blocks + num_sources + 1)
    )
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    candidates = (
        sources.select("source_no", "target", (num_candidates - 1).alias("last"))
        .withColumn("first", explode(sequence(lit(0), "last", lit(range_size))))
        .repartition(parallelism, "source_no", "first")
        .withColumn("last", least("last", col("first") + range_size - 1))
        .withColumn("block", explode(sequence("first", "last")))
    )
    quotient = col("target") / (2 * col("block") + 1)
    scored = candidates.select("source_no", "block", (-quotient).alias("falling"))
    is_reserved = (col("block") == 0) & lit(seat_all)
    num_unreserved = max(num_blocks - num_sources, 0) if seat_all else num_blocks
    ranks = {
        "rank": running_total(lit(1)),
        "rivals": running_total((~is_reserved).cast("int")),
    }
    num_rejected = greatest(col("rivals") - num_unreserved, lit(0))
    ranked = _scan(scored, [], ["falling", "source_no"], **ranks)
    selected = ranked.filter(is_reserved | (num_rejected == 0))
    return selected.select(
        "source_no", "block", (col("rank") - num_rejected - 1).alias("place")
    )


@stored_result
def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source columns and each document's ``start`` offset in its source's seeded order."""
    hashed = (
        doc_sizes.join(
            sources.withColumnRenamed("source", "named"), equal_null("source", "named")
        )
        .withColumn("draw", xxhash64(lit(seed), *DOCUMENT_KEY_COLUMNS))
        .drop("named")
    )
    with_offsets = _scan(
        hashed,
        ["source_no"],
        ["draw", *DOCUMENT_KEY_COLUMNS],
        end=running_total("size"),
    )
    return with_offsets.withColumn("start", col("end") - col("size")).drop(
        "draw", "end"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` of all words, weighted by the ``(source, weight)`` table.

    Each source is used up to ``max_repeats`` times, and null is treated as a regular source.
    Sources without a positive weight are excluded; those with a positive target get at least one
    block. Null or empty text has size 0 and is never sampled. Duplicate rows count separately. The
    result is deterministic for a given seed, regardless of input partitioning.
    """
    size = word_count(text_or_empty()).alias("size")
    texts = repartition_if_small(documents.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        texts.select("doc_id", *document_key("source"), "source", size)
    )
    sources = _allocate_word_targets(doc_sizes, weights, share, max_repeats)
    num_sources, target_words = sources.agg(
        count("*"), coalesce(F.sum("target"), lit(0.0))
    ).first()
    if block_words is None:
        ideal_block_words = int(target_words) // (
            max(num_sources, 1) * BLOCKS_PER_SOURCE
        )
        block_words = min(max(ideal_block_words, 1), MAX_BLOCK_WORDS)

    max_blocks = ceil(col("source_size") * max_repeats / block_words)
    # Round targets below one block up, so their reserved blocks don't reduce other sources' shares.
    shortfall = when(col("target") > 0, greatest(block_words - col("target"), lit(0.0)))
    (padding,) = sources.agg(coalesce(F.sum(shortfall), lit(0.0))).first()
    num_blocks = round((target_words + padding) / block_words)
    blocks = apportion(
        sources.withColumn("most", max_blocks), num_blocks, seat_all=True
    ).select(
        "source_no",
        "block",
        _div(col("place"), lit(shard_blocks)).alias("shard"),
        (col("place") % shard_blocks).alias("slot"),
    )
    return MixPlan(
        sources,
        _assign_document_offsets(doc_sizes, sources, seed),
        blocks,
        block_words,
        max_repeats,
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, using round-robin source weights 5, 2 and 1."""
    documents = read_documents(spark, data_dir)
    return mix_sources(documents, cyclic_weights(documents)).taken()
