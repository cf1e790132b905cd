"""Working storage that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import changed_settings
from shoptrail.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# By default, shuffle files stay on the executors until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class _TempFolder(Folder):
    """A uniquely named temporary folder that this object creates and can safely delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{_shared_root(spark)}/shoptrail-{uuid.uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so they do not accumulate."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that lasts until the ``scratch_scope`` or the application exits."""
    folder = _TempFolder(spark)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage: later steps avoid recomputation, the result survives executor
    loss, and the planner knows the actual size when it picks a join strategy.
    """
    return _store(rows, scratch_folder(rows.sparkSession))


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and clean up intermediate tables and shuffles."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(rows.sparkSession)
        with scratch_scope(), changed_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
        ):
            return _store(step(rows, *args, **kwargs), folder)

    return wrapper


@contextmanager
def cached_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``rows``, partitioned by ``key``, for reuse across iterations within the context.

    The rows are materialized first, to size the partitions and allow lost ones to be recovered.
    """
    materialized = materialize(rows)
    # Spark does not treat a single partition as partitioned by a key.
    cached = materialized.repartition(
        max(materialized.rdd.getNumPartitions(), 2), key
    ).persist()
    try:
        yield cached
    finally:
        cached.unpersist()
