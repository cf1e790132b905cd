"""Reconcile the Silver table with landed files and identify hourly partitions to backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shoptrail.plans.etl.batch import run_silver_batch_etl
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.schema import HOUR_KEYS
from shoptrail.sources.json_lines import parse_records
from shoptrail.sources.silver import row_hash
from shoptrail.sources.tables import read_landed_lines


def _signed_hashes(silver: DataFrame, sign: int) -> DataFrame:
    signed_hash = row_hash().cast("decimal(20)") * sign
    return silver.select(*HOUR_KEYS, lit(sign).alias("sign"), signed_hash.alias("hash"))


def compare_partitions(expected: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the ``expected`` and stored row counts and a ``status`` for each hourly partition.

    The status is ``missing_rows``, ``surplus_rows``, ``different_rows`` or ``equal``. Contents
    are compared by a sum of row hashes, so only one row per task and hour is shuffled.
    """
    expected_count = col("landed_rows")
    actual_count = col("stored_rows")
    status = (
        when(actual_count < expected_count, "missing_rows")
        .when(actual_count > expected_count, "surplus_rows")
        .when(col("imbalance") != 0, "different_rows")
        .otherwise("equal")
    )
    return (
        _signed_hashes(expected, 1)
        .union(_signed_hashes(silver, -1))
        .groupBy(*HOUR_KEYS)
        .agg(
            count_if(col("sign") > 0).alias("landed_rows"),
            count_if(col("sign") < 0).alias("stored_rows"),
            F.sum("hash").alias("imbalance"),
        )
        .select(*HOUR_KEYS, expected_count, actual_count, status.alias("status"))
    )


def verify_silver(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Parse and clean ``lines``, then check them against ``silver`` with ``compare_partitions``."""
    return compare_partitions(to_silver(parse_records(lines)), silver)


def run_silver_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ETL on all lines, then verify the Silver table against the source lines."""
    return verify_silver(
        read_landed_lines(spark, data_dir), run_silver_batch_etl(spark, data_dir)
    )
