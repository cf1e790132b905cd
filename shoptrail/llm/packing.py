"""Pack tokenized documents into training sequences by sum-of-squares bin packing (Csirik et al.).

Let N(g) be the number of open sequences with exactly g tokens free. Each chunk is placed to
minimize the sum of N(g)^2, which keeps a wide range of gap sizes available for later chunks.

Chunks are hash-partitioned into fixed-size shards, which are packed in parallel, longest chunk
first. The algorithm only tracks open gaps, so token ids are streamed and shuffled once. Duplicates
of a row that would overflow a shard are distributed round-robin across shards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm.batches import (
    to_binary_array,
    prepare_for_python_tasks,
    lengths_to_offsets,
    split_batches,
)
from shoptrail.llm.copies import salt_duplicate_texts
from shoptrail.llm.corpus import read_documents, repartition_if_small
from shoptrail.llm.tokens import ENCODE_BYTES, make_task_encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
# At this size a shard holds thousands of sequences, of which only a few are left underfilled.
SHARD_BYTES = 32 * 2**20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_INT32_MAX = np.iinfo(np.int32).max


class SumOfSquaresPacker:
    """Bin packer that tracks the open sequences of one shard."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._with_gap = defaultdict(list)
        self._opened = 0

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares, preferring the smallest on ties.

        A gap equal to the capacity means opening a new sequence.
        """
        gap_counts = self._counts[length:]
        remainder_counts = self._counts[: len(gap_counts)]
        deltas = np.where(
            gap_counts > 0, 2 * (remainder_counts - gap_counts + 1), _INT32_MAX
        )
        # Neither an empty nor a full sequence counts as open.
        deltas[-1] = 2 * remainder_counts[-1] + 1
        deltas[0] -= 1
        return length + int(deltas.argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Allocate space for a chunk and return its sequence number and offset in that sequence."""
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if remainder := gap - length:
            self._with_gap[remainder].append(sequence)
            self._counts[remainder] += 1
        return sequence, self._capacity - gap


def _tokenize_and_chunk(
    encode: Callable, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ENCODE_BYTES):
        token_ids = encode(batch["text"])
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        chunk_counts = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(chunk_counts)[row_indices]
        )
        bounds = np.append(offsets[row_indices] + chunk_indices * capacity, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(bounds),
                "ids": to_binary_array(
                    token_ids.values.to_numpy().astype("<u4"), 4 * bounds
                ),
                "copy": batch["copy"].take(row_indices),
            }
        )


def _pack_chunks(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = SumOfSquaresPacker(capacity)
            sequence, offset = packer.place(length)
            sequence_ids.append(shard << 32 | sequence)
            offsets.append(offset)
        packed = batch.drop_columns("shard").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed.append_column("offset", pa.array(offsets))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack each row's token ids, including ``end_id``, into sequences of at most ``capacity``.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Each chunk
    has ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``, its ``ids``
    as little-endian unsigned 32-bit integers, and its ``sequence_id`` and ``offset``. Null or empty
    text yields only ``end_id``, and duplicate rows are packed separately. Ties are broken by id and
    content, so the result does not depend on input partitioning.
    """
    encode = make_task_encoder(documents.sparkSession, tokenizer_path, end_id)
    texts, total_bytes = salt_duplicate_texts(documents, shard_bytes)
    num_shards = max(math.ceil(total_bytes / shard_bytes), 1)
    base_shard = pmod(xxhash64("doc_id", "piece", "ids"), lit(num_shards))
    return (
        prepare_for_python_tasks(
            repartition_if_small(texts.withColumn("doc_id", col("doc_id").cast("long")))
        )
        .mapInArrow(
            partial(_tokenize_and_chunk, encode, capacity),
            f"{_PIECE_SCHEMA}, copy long",
        )
        .withColumn("shard", (base_shard + col("copy")) % num_shards)
        .drop("copy")
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(
            partial(_pack_chunks, capacity),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group chunks by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` with the word vocabulary and replace each chunk's ids with a checksum."""
    chunks = pack_documents(
        documents, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk within sequences of 4,096 tokens."""
    return build_packing_plan(read_documents(spark, data_dir))
