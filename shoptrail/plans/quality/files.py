"""File-level audits: record count reconciliation and duplicate upload detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    floor,
    lit,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.scans import running_total, scan_groups
from shoptrail.operators.slicing import with_slices
from shoptrail.sources.json_lines import BLANK, KEPT, classify_lines
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_landed_lines, read_table

LINES_PER_SLICE = 100_000
_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 4


def file_count_reconciliation(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each upload's reported, landed and kept record counts and assign a status."""
    counts = (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            count_if(col("verdict") != BLANK).alias("landed_records"),
            count_if(col("verdict") == KEPT).alias("kept_rows"),
        )
    )
    reported = col("reported_events")
    landed = col("landed_records")
    status = (
        when(col("object_key").isNull(), "no_receipt")
        .when(reported.isNull(), "unreported")
        .when(landed == reported, "complete")
        .when(landed == 0, "lost")
        .when(landed < reported, "short")
        .otherwise("excess")
    )
    return (
        receipts.select(
            "file_id", "object_key", col("event_count").alias("reported_events")
        )
        .join(counts, "file_id", "full")
        .fillna(0, ["landed_records", "kept_rows"])
        .withColumn("status", status)
    )


def _find_duplicate_file_candidates(lines: DataFrame) -> DataFrame:
    """Find possible duplicate files using an order-independent fingerprint of their lines."""
    fingerprint = struct(count("*"), F.sum(xxhash64("raw_line").cast("decimal(20)")))
    files = materialize(lines.groupBy("file_id").agg(fingerprint.alias("bag")))
    duplicate_fingerprints = files.groupBy("bag").count().filter(col("count") > 1)
    return lookup_join(files, duplicate_fingerprints, ["bag"], "left_semi").select(
        "file_id"
    )


def _ordered_digest() -> Column:
    """Build a 240-bit digest of a file's lines and positions that supports partial aggregation."""
    digest = sha2(concat_ws(":", "position", "line_digest"), 256)
    words = [
        conv(
            substring(digest, 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for i in range(_DIGEST_WORDS)
    ]
    return array(*[bit_xor(word.cast("long")) for word in words])


def repeated_files(lines: DataFrame) -> DataFrame:
    """Match each duplicate file to the earliest file with the same lines in the same order.

    A cheap aggregate rules out most files. Only the remaining candidates have their lines
    renumbered, since ``line_no`` may have gaps, and are compared by a SHA-256 digest. File
    contents are never reassembled.
    """
    candidate_lines = materialize(
        lines.join(
            _find_duplicate_file_candidates(lines), "file_id", "left_semi"
        ).select(
            "file_id",
            "line_no",
            "landed_at",
            sha2("raw_line", 256).alias("line_digest"),
        )
    )
    sliced = with_slices(
        candidate_lines,
        candidate_lines.count(),
        floor(col("line_no") / LINES_PER_SLICE),
    )
    files = materialize(
        scan_groups(sliced, ["file_id"], ["line_no"], position=running_total(lit(1)))
        .groupBy("file_id")
        .agg(
            _ordered_digest().alias("content"),
            count("*").alias("line_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    originals = files.groupBy("content").agg(
        F.min(struct("landed_at", "file_id")).alias("original")
    )
    return (
        lookup_join(files, originals, ["content"])
        .filter(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            col("original.file_id").alias("original_file_id"),
            "line_count",
            "landed_at",
            col("original.landed_at").alias("original_landed_at"),
        )
    )


def run_file_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's record count against the count reported by its producer."""
    receipts = read_table(spark, data_dir, "upload_receipts")
    return file_count_reconciliation(receipts, read_landed_lines(spark, data_dir))


def run_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under a new name, which a scheduled load treats as new data."""
    return repeated_files(read_table(spark, data_dir, "bronze_lines"))
