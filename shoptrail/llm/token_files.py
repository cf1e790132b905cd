"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

``documents/`` has one file per shard and one row per document. ORC stores the ids with integer
run-length encoding, in stripes that tasks read independently. Every stripe has a row index and a
Bloom filter on ``doc_id``, so lookups can prune files, stripes and row groups using metadata.
``index/`` records each shard's ``doc_id`` range and its offset in the global token stream.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, xxhash64

from shoptrail.llm.batches import prepare_for_python_tasks, split_batches
from shoptrail.llm.copies import salt_duplicate_texts
from shoptrail.llm.corpus import doc_id_sort_key, read_documents
from shoptrail.llm.tokens import ENCODE_BYTES, make_task_encoder, tokenizer_file
from shoptrail.sources.scratch import scratch_folder

# Target bytes of text per shard. MAX_SHARDS caps the index, which readers broadcast, at 12 MB.
SHARD_BYTES = 256 * 2**20
MAX_SHARDS = 1_000_000
STRIPE_BYTES = 16 * 2**20
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size more often than the default.
    "orc.rows.between.memory.checks": "250",
    "orc.row.batch.size": "250",
}
FILE_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, start long"


def _encode_shard(
    encode: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in split_batches(batches, ENCODE_BYTES):
        token_ids = encode(batch["text"])
        offsets = shard_offset + token_ids.offsets.to_numpy().astype(np.int64)
        shard_offset = offsets[-1]
        columns = {
            "doc_id": batch["doc_id"],
            "shard": batch["shard"],
            "shard_offset": offsets[:-1],
        }
        yield pa.record_batch(
            {**columns, "n_tokens": np.diff(offsets), "token_ids": token_ids}
        )


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).orc(f"{path}/documents")


def _build_shard_index(df: DataFrame) -> DataFrame:
    shard_stats = df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("start", cumulative_tokens - col("tokens"))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each row, append ``end_id`` and write the result under a new ``path``.

    Null or empty texts produce only ``end_id``. Null document ids sort last, and ties are broken
    by a hash of the text. Duplicate rows are preserved; rows sharing an id may span many shards.
    The index is written last, so its presence marks the dataset as complete.
    """
    spark = documents.sparkSession
    texts, total_bytes = salt_duplicate_texts(documents, shard_bytes)
    min_shards = min(
        math.ceil(total_bytes / 2**20), 2 * spark.sparkContext.defaultParallelism
    )
    n_shards = min(max(math.ceil(total_bytes / shard_bytes), min_shards, 1), MAX_SHARDS)
    encode = make_task_encoder(spark, tokenizer_path, end_id)
    sort_keys = {"position": doc_id_sort_key(), "digest": xxhash64("text")}
    # Sort before encoding, because range partitioning evaluates its input an extra time to sample it.
    (
        prepare_for_python_tasks(texts.withColumns(sort_keys))
        .repartitionByRange(n_shards, *sort_keys, "copy")
        .sortWithinPartitions(*sort_keys, "text")
        .select(col("doc_id").cast("long"), "text", spark_partition_id().alias("shard"))
        .mapInArrow(partial(_encode_shard, encode), FILE_SCHEMA)
        .write.options(**ORC_OPTIONS, **{"orc.stripe.size": stripe_bytes})
        .orc(f"{path}/documents")
    )
    _build_shard_index(_read_rows(spark, path)).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .select("shard", "start")
    )
    start = (col("start") + col("shard_offset")).alias("start")
    df = _read_rows(spark, path).join(broadcast(index), "shard")
    return df.select("doc_id", start, "n_tokens", "token_ids")


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["token_ids"].values.to_numpy().astype("<u4")
        bounds = pairwise(batch["token_ids"].offsets.to_pylist())
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files, replacing ``token_ids`` with a CRC-32 of their little-endian uint32 bytes."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return prepare_for_python_tasks(read_token_files(spark, path)).mapInArrow(
        _compute_checksums, schema
    )


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files using the byte-level BPE vocabulary and return per-document checksums."""
    path = scratch_folder(spark)
    documents = read_documents(spark, data_dir)
    write_token_files(documents, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_checksums(spark, path)
