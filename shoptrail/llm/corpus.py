"""Document table readers and helpers shared by all text operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    pmod,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import estimated_bytes
from shoptrail.session import configure

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Words are delimited by ASCII whitespace only.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("key_id", "key_digest")

TASK_BYTES = 128 * 2**20
_MAX_DOC_ID = 2**63 - 1
_ID_SLOTS = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return (
        configure(spark)
        .read.schema(DOCUMENT_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages from ``data_dir``."""
    return (
        configure(spark).read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the text column ``name`` with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the ``doc_id`` string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def document_key(*columns: str) -> list[Column]:
    """Build ``DOCUMENT_KEY_COLUMNS``. Rows with the same id, text and ``columns`` share a key."""
    names = ("doc_id", "text", *columns)
    digest = xxhash64(*names[1:], *map(isnull, names))
    return [
        doc_id_sort_key().alias(DOCUMENT_KEY_COLUMNS[0]),
        digest.alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def make_key_compactor(
    documents: DataFrame,
) -> Callable[[Column, Column], list[Column]]:
    """Return a function that zeroes the ``document_key`` digest for ids known to be unique.

    The compact key preserves uniqueness and sort order but compresses better in a shuffle. This
    scans the ids. Duplicate ids are tracked by hash bucket, so the list stays small for any corpus.
    """

    def hash_bucket(key_id: Column | str) -> Column:
        return pmod(xxhash64(key_id), lit(_ID_SLOTS))

    duplicate_ids = (
        documents.groupBy(doc_id_sort_key().alias("id"))
        .count()
        .filter(col("count") > 1)
    )
    duplicate_buckets = [
        bucket
        for (bucket,) in duplicate_ids.select(hash_bucket("id")).distinct().collect()
    ]

    def compact_key(key_id: Column, digest: Column) -> list[Column]:
        return [
            key_id,
            when(hash_bucket(key_id).isin(duplicate_buckets), digest)
            .otherwise(0)
            .alias(DOCUMENT_KEY_COLUMNS[1]),
        ]

    return compact_key


def with_document_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Add the ``document_key``, nesting the input columns in ``row`` to avoid name collisions."""
    return documents.select(*document_key(*columns), struct("*").alias("row"))


def deduplicate_by_document_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one ``with_document_key`` row per key. Each task deduplicates before the shuffle."""
    key_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        *DOCUMENT_KEY_COLUMNS
    )
    numbered = with_document_key(documents, *columns).withColumn(
        "copy", row_number().over(key_window)
    )
    return numbered.filter(col("copy") == 1).drop("copy")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Return large scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < parallelism * TASK_BYTES
    return (
        df.repartition(parallelism)
        if is_small and 0 < len(df.inputFiles()) < parallelism
        else df
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows from across the table, based on a hash of their values."""
    stride = max(math.ceil(1.25 * df.count() / max_rows), 1)
    return df.filter(pmod(xxhash64(*df.columns), lit(stride)) == 0).limit(max_rows)
