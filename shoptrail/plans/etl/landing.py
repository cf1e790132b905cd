"""Write raw data to the Bronze landing zone and expose it as a SQL staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if

from shoptrail.schema import MINUTE_KEYS, RAW_FIELDS
from shoptrail.sources.bronze import land_lines, land_records, read_bronze
from shoptrail.sources.catalog import Namespace, register_staging_table
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.tables import read_raw_records, read_table


def landing_inventory(staging: DataFrame) -> DataFrame:
    """Count total and empty records (all raw fields null) per landing-minute partition."""
    return staging.groupBy(*MINUTE_KEYS).agg(
        count("*").alias("records"),
        count_if(coalesce(*RAW_FIELDS).isNull()).alias("empty_records"),
    )


def run_bronze_landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records as gzipped JSON Lines and read them back. The round trip is lossless."""
    bronze_path = f"{scratch_folder(spark)}/bronze"
    land_records(read_raw_records(spark, data_dir), bronze_path)
    return read_bronze(spark, bronze_path)


def run_staging_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw lines to Bronze, register the staging table over them and read it by name."""
    scratch_dir = scratch_folder(spark)
    land_lines(read_table(spark, data_dir, "bronze_lines"), f"{scratch_dir}/bronze")
    return spark.table(
        register_staging_table(
            spark, Namespace.temporary(scratch_dir), f"{scratch_dir}/bronze"
        )
    )


def run_bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging table's discovered partitions, to verify that every upload is visible."""
    return landing_inventory(run_staging_table_scan(spark, data_dir))
