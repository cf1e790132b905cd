"""Replay a stored table through a streaming job to backfill its result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, when

from shoptrail.functions.clock import to_micros
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.tables import read_events, read_raw_records
from shoptrail.streaming.runner import StreamJob

NUM_BATCHES = 3
JobFactory = Callable[[SparkSession, str], StreamJob]


def assign_batches_by_time(
    df: DataFrame, time_col: str, num_batches: int = NUM_BATCHES
) -> Column:
    """Assign batch ids by approximate quantiles of ``time_col``. Nulls go in the first batch."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    (boundaries,) = df.select(
        percentile_approx(to_micros(time_col), quantiles, 100)
    ).first()
    batch_id = lit(0)
    for index, boundary in enumerate(boundaries or [], start=1):
        batch_id = when(to_micros(time_col) > boundary, index).otherwise(batch_id)
    return batch_id


def replay(df: DataFrame, batch_id: Column, job_factory: JobFactory) -> DataFrame:
    """Stream ``df`` through a file source one batch at a time and return the job's final result.

    For each batch, the job restarts from its checkpoint, processes the new files and stops.
    """
    spark = df.sparkSession
    base_dir = Folder(spark, scratch_folder(spark))
    staging_dir = base_dir / "waiting"
    input_dir = base_dir / "inbox"
    job_path = (base_dir / "job").path
    df.withColumn("wave", batch_id).write.partitionBy("wave").parquet(staging_dir.path)
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
    for partition in staging_dir.names():
        (staging_dir / partition).rename(input_dir / partition)
        job_factory(spark, job_path).start(
            reader.parquet(input_dir.path)
        ).awaitTermination()
    return job_factory(spark, job_path).result()


def replay_history(
    spark: SparkSession, data_dir: str, job_factory: JobFactory
) -> DataFrame:
    """Replay the cleaned events in event-time order."""
    events = read_events(spark, data_dir)
    return replay(events, assign_batches_by_time(events, "event_ts"), job_factory)


def replay_feed(
    spark: SparkSession, data_dir: str, job_factory: JobFactory
) -> DataFrame:
    """Replay the raw feed records in arrival order."""
    feed = read_raw_records(spark, data_dir)
    return replay(feed, assign_batches_by_time(feed, "landed_at"), job_factory)
