"""Mitigate data skew caused by rows that are duplicated millions of times.

Hash and range partitioning cannot separate identical rows, and a random salt is not deterministic
across task retries. Instead, each large group of duplicates is collapsed to one row before the
shuffle, then expanded across many tasks with a copy index that serves as the salt.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
    xxhash64,
)

from shoptrail.llm.corpus import TASK_BYTES, text_or_empty
from shoptrail.sources.scratch import materialize

# Per-row overhead added to the text size, so duplicates with empty text can also count as skewed.
_ROW_BYTES = 32


def explode_copies(row_counts: DataFrame, tasks: int) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy`` index.

    ``copies`` must be positive. Each row is first split into chunks of about the square root of
    its copy count, which are distributed across tasks before being expanded.
    """
    copies = col("copies")
    chunk_start = col("copy")
    chunk_size = ceil(sqrt(copies))
    chunks = row_counts.withColumn(
        "copy", explode(sequence(lit(0), copies - 1, chunk_size))
    )
    return (
        chunks.repartition(tasks)
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + chunk_size, copies) - 1)),
        )
        .drop("copies")
    )


def salt_duplicate_texts(
    documents: DataFrame, crowd_bytes: int
) -> tuple[DataFrame, int]:
    """Return all rows as ``(doc_id, text, copy)`` and the total text size in UTF-8 bytes.

    Rows in duplicate groups larger than ``crowd_bytes`` get a zero-based ``copy`` index; all others
    get 0. Null text is treated as empty. This triggers a scan of the texts, and returns a plain
    projection if no group exceeds the threshold.
    """
    texts = documents.select("doc_id", text_or_empty())
    hashed = texts.withColumn("digest", xxhash64("doc_id", "text"))
    copies = count("*").alias("copies")
    group_bytes = F.sum(octet_length("text")).alias("bytes")
    groups = hashed.groupBy("digest").agg(copies, group_bytes)
    is_skewed = (col("copies") > 1) & (
        col("bytes") + col("copies") * _ROW_BYTES > crowd_bytes
    )
    total_bytes, num_skewed = groups.agg(
        coalesce(F.sum("bytes"), lit(0)), count_if(is_skewed)
    ).first()
    unsalted_columns = ("doc_id", "text", lit(0).cast("long").alias("copy"))
    if not num_skewed:
        return texts.select(*unsalted_columns), total_bytes

    skewed_keys = materialize(groups.filter(is_skewed).select("digest"))
    skewed_counts = (
        hashed.join(skewed_keys, "digest", "left_semi")
        .groupBy("doc_id", "text")
        .agg(copies)
    )
    unsalted = hashed.join(skewed_keys, "digest", "left_anti").select(*unsalted_columns)
    tasks = max(
        math.ceil(total_bytes / TASK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        unsalted.unionByName(explode_copies(materialize(skewed_counts), tasks)),
        total_bytes,
    )
