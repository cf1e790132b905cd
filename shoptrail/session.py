"""Spark session settings that the jobs rely on."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Use UTC for all dates and hours, regardless of the host time zone.
    "spark.sql.session.timeZone": "UTC",
    # Preserve leading zeros in partition values such as month=01.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Treat a line with an invalid value as malformed instead of partially parsing it.
    "spark.sql.json.enablePartialResults": "false",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid relisting every file for size statistics during partition discovery.
    "spark.sql.hive.gatherFastStats": "false",
    # Calendar partition levels stay below the default of 32 paths and would be listed serially.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "23",
}
MIN_LISTING_TASKS = 32

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. All of the library's readers call this first."""
    for name, value in SQL_SETTINGS.items():
        spark.conf.set(name, value)
    # The default is one task per directory, where task overhead exceeds the listing time.
    listing_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    return spark


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override SQL settings, holding a lock so only one thread does so at a time."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)
