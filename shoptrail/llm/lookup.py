"""Count keys in texts and sum per-key values when the lookup table is too large for one machine.

A corpus has far more key occurrences (words, byte sequences) than distinct keys, so occurrences are
never shuffled. Documents are hash-partitioned into blocks. Each block's distinct keys are joined to
the lookup table, and the matches are cogrouped with the block. Even a hot key has only one row per
block.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from shoptrail.llm.batches import prepare_for_python_tasks, segment_sums, split_batches
from shoptrail.llm.copies import salt_duplicate_texts
from shoptrail.llm.corpus import text_or_empty, repartition_if_small
from shoptrail.sources.scratch import stored_result

BLOCK_BYTES = 16 * 2**20
_BATCHES_PER_COUNT = 5


@dataclass(frozen=True)
class KeyExtractor:
    """Defines how to split texts into keys and how many bytes of text to split per batch."""

    name: str
    sql_type: str
    split: Callable[[pa.StringArray], pa.ListArray]
    batch_bytes: int

    def _lists(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
        # Arrow's memory pool would otherwise retain peak allocations from this worker's earlier steps.
        pa.default_memory_pool().release_unused()
        return (
            self.split(batch["text"])
            for batch in split_batches(batches, self.batch_bytes)
        )

    def count_in(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        """Return each distinct key in the batches with its ``count``."""

        def aggregate_by_key(table: pa.Table, aggregation: tuple) -> pa.Table:
            grouped = table.group_by(self.name, use_threads=False)
            return grouped.aggregate([aggregation]).rename_columns([self.name, "count"])

        occurrences = (
            pa.table({self.name: lists.flatten()}) for lists in self._lists(batches)
        )
        counts = [aggregate_by_key(keys, ([], "count_all")) for keys in occurrences]
        return aggregate_by_key(pa.concat_tables(counts), ("count", "sum"))

    def sum_in(self, block: pa.Table, lookup: pa.Table) -> dict[str, np.ndarray]:
        """Return each text's key count and the sums of its keys' values in ``lookup``."""
        lookup = lookup.filter(lookup[self.name].is_valid())
        value_columns = lookup.drop_columns(self.name).column_names
        padded = {name: np.append(lookup[name].to_numpy(), 0) for name in value_columns}
        sums = defaultdict(list)
        for lists in self._lists(block.to_batches()):
            offsets = lists.offsets.to_numpy().astype(np.int64)
            indices = (
                pc.index_in(lists.flatten(), lookup[self.name])
                .fill_null(len(lookup))
                .to_numpy()
            )
            sums[f"n_{self.name}s"].append(np.diff(offsets))
            for name, column in padded.items():
                sums[name].append(segment_sums(column[indices], offsets))
        return {name: np.concatenate(parts) for name, parts in sums.items()}


@stored_result
def count_keys(documents: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return each distinct key in the corpus with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_COUNT)):
            yield from extractor.count_in(batch_group).to_batches()

    return (
        prepare_for_python_tasks(
            repartition_if_small(documents.select(text_or_empty()))
        )
        .mapInArrow(
            count_partition, f"{extractor.name} {extractor.sql_type}, count long"
        )
        .groupBy(extractor.name)
        .agg(F.sum("count").alias("count"))
    )


def _lookup_block_keys(
    blocks: DataFrame, extractor: KeyExtractor, lookup: DataFrame
) -> DataFrame:
    def extract_distinct_keys(block: pa.Table) -> pa.Table:
        keys = extractor.count_in(block.to_batches())[extractor.name]
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(keys)), extractor.name: keys}
        )

    block_keys = blocks.groupBy("block").applyInArrow(
        extract_distinct_keys, f"block long, {extractor.name} {extractor.sql_type}"
    )
    return block_keys.join(lookup, extractor.name)


def _sum_block(
    value_columns: Mapping[KeyExtractor, list[str]], block: pa.Table, matches: pa.Table
) -> pa.Table:
    sums = {"doc_id": block["doc_id"]}
    for extractor, names in value_columns.items():
        sums |= extractor.sum_in(block, matches.select([extractor.name, *names]))
    return pa.table(sums)


def sum_over_keys(
    documents: DataFrame,
    lookups: Mapping[KeyExtractor, DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the lookup value columns summed over its text's keys.

    Each lookup table has one row per key; missing keys contribute 0. ``n_<key name>s`` is the
    number of keys in the text. The texts are shuffled once, regardless of the number of tables.
    """
    texts, total_bytes = salt_duplicate_texts(documents, block_bytes)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(math.ceil(total_bytes / 2**20), 2 * parallelism),
        1,
    )
    block_id = (
        xxhash64("doc_id", "text").bitwiseAND(2**62 - 1) + col("copy")
    ) % num_blocks
    blocks = prepare_for_python_tasks(
        texts.select(block_id.alias("block"), "doc_id", "text")
    )
    matches = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            _lookup_block_keys(blocks, extractor, lookup)
            for extractor, lookup in lookups.items()
        ],
    )

    schema = StructType([documents.select("doc_id").schema[0]])
    value_columns = {}
    for extractor, lookup in lookups.items():
        value_columns[extractor] = lookup.drop(extractor.name).columns
        schema.add(f"n_{extractor.name}s", "long")
        for name in value_columns[extractor]:
            schema.add(name, lookup.schema[name].dataType)
    cogrouped = blocks.groupBy("block").cogroup(matches.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left, right: _sum_block(value_columns, left, right), schema
    )
