"""Starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import configure
from shoptrail.sources.scratch import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_path: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch, resuming from ``checkpoint_path``.

    The query stops once caught up, unless ``every`` sets a trigger interval like "5 minutes".
    Scratch tables created during a micro-batch are removed when it ends.
    """

    def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(apply_with_cleanup).start()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and result under one directory.

    Spark may replay the last micro-batch after a restart, so ``apply_batch`` must be idempotent.
    """

    output_mode = "append"
    # Without caching, each action on a micro-batch would decompress and parse its files again.
    caches_batches = True

    def __init__(self, spark: SparkSession, path: str):
        configure(spark)
        self._progress_path = f"{path}/progress"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. See ``start_foreach_batch`` for trigger behaviour."""
        batch_handler = self._apply_cached if self.caches_batches else self.apply_batch
        prepared = self.prepare(stream)
        return start_foreach_batch(
            prepared, self._progress_path, batch_handler, self.output_mode, every
        )

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Materialize the cache so Spark knows whether the batch is small enough to broadcast.
            batch_df.persist().count()
            self.apply_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
