"""Replay exported lines through the incremental load to simulate daily runs and crash recovery."""

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shoptrail.functions.clock import instant
from shoptrail.functions.events import is_event_type, landing_day
from shoptrail.plans.etl.incremental import load_history, load_new_files
from shoptrail.schema import HOUR_KEYS, PURCHASE
from shoptrail.sources.bronze import land_lines
from shoptrail.sources.catalog import Namespace
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.stored import distinct_days
from shoptrail.sources.tables import read_table

DRILL_SPLIT_TIME = datetime(2025, 12, 31)
_DRILL_FAILURE_MESSAGE = "stopped on purpose by the recovery drill"


class _Rehearsal:
    """Harness that incrementally loads the lines in ``data_dir`` using isolated scratch folders."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.lines = read_table(spark, data_dir, "bronze_lines")
        scratch_dir = scratch_folder(spark)
        self._spark = spark
        self._namespace = Namespace.temporary(scratch_dir)
        self._bronze = f"{scratch_dir}/bronze"
        self._silver = f"{scratch_dir}/silver"
        self._progress = f"{scratch_dir}/progress"

    def land(self, lines: DataFrame) -> None:
        land_lines(lines, self._bronze)

    def load(self, after_batch: Callable[[int], None] | None = None) -> None:
        load_args = (self._bronze, self._silver, self._namespace, self._progress)
        load_new_files(self._spark, *load_args, after_batch=after_batch)

    def load_day_by_day(self) -> "_Rehearsal":
        for day in sorted(distinct_days(self.lines, landing_day())):
            self.land(self.lines.filter(landing_day() == day))
            self.load()
        self.load()
        return self

    def table(self) -> DataFrame:
        return self._spark.table(self._namespace.analytics_table)

    def history(self) -> DataFrame:
        return load_history(self._spark, self._progress)


def run_silver_incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per landing day, plus one with no new files, and return the Silver table."""
    return _Rehearsal(spark, data_dir).load_day_by_day().table()


def run_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily incremental loads and return the per-batch record counts."""
    return _Rehearsal(spark, data_dir).load_day_by_day().history()


def _fail_before_checkpoint(batch: int) -> None:
    raise InterruptedError(f"batch {batch} {_DRILL_FAILURE_MESSAGE}")


def run_silver_restart_recovery(
    spark: SparkSession, data_dir: str, split_time: datetime = DRILL_SPLIT_TIME
) -> DataFrame:
    """Simulate crash recovery of the incremental load and return control totals per partition.

    Lines that landed before ``split_time`` are loaded normally. For the rest, a failure is
    injected between the write and the checkpoint commit, and the load is then retried.
    """
    harness = _Rehearsal(spark, data_dir)
    is_before_split = col("landed_at") < instant(split_time)

    harness.land(harness.lines.filter(is_before_split))
    harness.load()
    harness.land(harness.lines.filter(~is_before_split))
    try:
        harness.load(after_batch=_fail_before_checkpoint)
    except StreamingQueryException as exc:
        if _DRILL_FAILURE_MESSAGE not in str(exc):
            raise
    harness.load()

    return (
        harness.table()
        .groupBy(*HOUR_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_event_type(PURCHASE)).alias("purchase_events"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
