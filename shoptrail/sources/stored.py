"""Parquet tables updated in numbered batches, each committed atomically and idempotently.

A batch writes only its own ``batch=<n>`` partitions, followed by a commit marker. Readers see
batches up to the latest marker, so partial writes are never visible, and an already committed
batch is skipped. Batch IDs must increase, and a failed batch must be retried before the next,
which is how Structured Streaming calls a sink.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, sequence
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shoptrail.functions.clock import is_in_supported_year_range
from shoptrail.operators.joins import null_safe_semi_join
from shoptrail.sources.changes import REPLACED, StagedChange
from shoptrail.sources.folders import NULL_PARTITION, Folder
from shoptrail.sources.scratch import materialize, scratch_scope

BATCH = "batch"
_LIVE = "live"

# After this many change batches, a keyed table not partitioned by day is rewritten as a snapshot.
MAX_CHANGE_BATCHES = 16
# A day partition with more batch folders than this is compacted into one.
MAX_BATCHES_PER_DAY = 64
# Commit markers are sharded into folders of this size to find the latest without a full listing.
_MARKERS_PER_FOLDER = 256

Days = Iterable[date | None]


def distinct_days(df: DataFrame, timestamp: Column) -> list[date | None]:
    """Collect the distinct dates of ``timestamp``, including null: at most one value per day."""
    return [day for (day,) in df.select(timestamp.cast("date")).distinct().collect()]


def days_spanned(df: DataFrame, start: Column, end: Column) -> list[date | None]:
    """Collect the dates covered by any row's range from ``start`` to ``end``, inclusive."""
    days = df.select(
        explode(sequence(start.cast("date"), end.cast("date"))).alias("day")
    )
    # A range around a placeholder timestamp such as 9999-12-31 can include an unsupported date.
    return distinct_days(days.filter(is_in_supported_year_range("day")), col("day"))


class _BatchTable:
    """A table's batch folders and commit markers, partitioned by the date column ``day`` if given.

    If ``order`` is also given, files in each day partition are sorted by that column.
    """

    # Metadata columns stored in addition to the schema.
    _bookkeeping: tuple[StructField, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str | None = None,
        order: str | None = None,
    ):
        self._root = Folder(spark, path)
        self._markers = self._root / "_batches"
        self._schema = StructType.fromDDL(schema)
        self._day = day
        self._order = order or day

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        for folder in sorted(self._markers.names(), key=int, reverse=True):
            if names := (self._markers / folder).names():
                return max(map(int, names))
        return None

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is committed. Raise if it is uncommitted and out of order."""
        if self._marker(batch).exists():
            return True
        last_batch = self.last_batch()
        if last_batch is not None and batch < last_batch:
            raise ValueError(
                f"batch {batch} comes after batch {last_batch} in {self._root.path}"
            )
        return False

    def compact_days(
        self, days: Days, batch: int, max_batches: int = MAX_BATCHES_PER_DAY
    ) -> None:
        """Compact each of ``days`` that has more than ``max_batches`` earlier batch folders.

        Call this before ``batch`` reads the table. The compacted rows are assigned to batch 0.
        """
        change = StagedChange.begin(self._root.spark, self._root.path, "compaction")
        folders_to_compact = []
        for day in self._day_folders(days) if batch > max_batches else ():
            earlier_folders = set((self._root / day).names()) - {f"{BATCH}={batch}"}
            if len(earlier_folders) > max_batches:
                folders_to_compact += [f"{day}/{name}" for name in earlier_folders]
        if folders_to_compact:
            self._stage(
                0, self._merge_batches(self._read_folders(folders_to_compact)), change
            )
            change.replace(folders_to_compact)

    def _merge_batches(self, df: DataFrame) -> DataFrame:
        return df

    def _marker(self, batch: int) -> Folder:
        return self._markers / f"{batch // _MARKERS_PER_FOLDER}/{batch}"

    def _parts(self) -> list[int]:
        """Return the batch IDs that make up the table, or only the latest if partitioned by day."""
        last_batch = self.last_batch()
        return [] if last_batch is None else self._marker(last_batch).read_note()

    def _stage(self, batch: int, df: DataFrame, change: StagedChange) -> list[str]:
        partition_columns = [self._day, BATCH] if self._day else [BATCH]
        df = df.withColumn(BATCH, lit(batch))
        if self._day:
            df = df.hint("rebalance", self._day).sortWithinPartitions(
                *partition_columns, self._order
            )
        df.write.partitionBy(*partition_columns).parquet(change.folder.path)
        return change.folder.names(len(partition_columns))

    def _write(self, batch: int, df: DataFrame, is_snapshot: bool = False) -> None:
        earlier_batches = [] if is_snapshot or self._day else self._parts()
        change = StagedChange.begin(self._root.spark, self._root.path, f"batch-{batch}")
        staged_folders = self._stage(batch, df, change)
        change.replace(staged_folders)
        self._marker(batch).write_note(
            [*earlier_batches, batch]
            if staged_folders or self._day
            else earlier_batches
        )
        for superseded in (
            set(self._root.names()).difference(staged_folders) if is_snapshot else ()
        ):
            (self._root / superseded).move_into(
                self._root / REPLACED / change.name / superseded
            )

    def _day_folders(self, days: Days | None) -> list[str]:
        folders = self._root.names()
        if days is None:
            return folders
        return sorted(
            {f"{self._day}={day or NULL_PARTITION}" for day in days} & set(folders)
        )

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType(
            [*self._schema, *self._bookkeeping, StructField(BATCH, LongType())]
        )
        return self._root.read_parquet(schema, folders).select(*schema.names)

    def _scan(self, days: Days | None = None) -> DataFrame:
        batches = self._parts()
        if self._day and batches:
            return self._read_folders(self._day_folders(days)).filter(
                col(BATCH) <= batches[-1]
            )
        return self._read_folders(f"{BATCH}={batch}" for batch in batches)


class AppendTable(_BatchTable):
    """An append-only table, partitioned by the date column ``day`` for partition pruning."""

    def append(self, batch: int, df: DataFrame) -> None:
        """Append ``df``, unless this batch is already committed."""
        if not self.has_batch(batch):
            self._write(batch, df.to(self._schema))

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the given days, or the full table by default."""
        return self._scan(days).drop(BATCH)

    def read_with_batch(self, days: Days | None = None) -> DataFrame:
        """Read the same rows as ``read``, with the ID of the ``batch`` that added each one."""
        return self._scan(days)


class KeyedTable(_BatchTable):
    """A large merge-on-read table: batches store changes, and reads return the latest row per key.

    If the table is partitioned by a date column ``day``, that column must be one of the keys.
    """

    _bookkeeping = (StructField(_LIVE, BooleanType()),)

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self._keys = list(keys)

    def upsert(
        self, batch: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``df``. Committed batches are skipped."""
        if self.has_batch(batch):
            return
        changes = df.to(self._schema).withColumn(_LIVE, lit(True))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, lit(False).alias(_LIVE))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        is_snapshot = not self._day and len(self._parts()) >= MAX_CHANGE_BATCHES
        if is_snapshot:
            versions = self._scan().unionByName(changes.withColumn(BATCH, lit(batch)))
            changes = self._merge_batches(versions)
        self._write(batch, changes, is_snapshot)

    def accumulate(
        self, batch: int, increments: DataFrame, aggregates: Sequence[Column]
    ) -> None:
        """Merge ``increments``, one row per key, into the stored rows using ``aggregates``."""
        if self.last_batch() is None:
            self.upsert(batch, increments)
        elif not self.has_batch(batch):
            with scratch_scope():
                increments = materialize(increments)
                combined = increments.unionByName(
                    self.read(matching=increments.select(*self._keys))
                )
                self.upsert(batch, combined.groupBy(*self._keys).agg(*aggregates))

    def read(
        self, days: Days | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``days`` and the keys in ``matching``."""
        versions = self._scan(days)
        if matching is not None:
            versions = null_safe_semi_join(versions, matching)
        return self._merge_batches(versions).select(*self._schema.names)

    def _merge_batches(self, df: DataFrame) -> DataFrame:
        # Later batches take precedence. Within a batch, an upsert outranks its key's tombstone.
        rank = col(BATCH) * 2 + col(_LIVE).cast("int")
        value_columns = [
            name for name in (*self._schema.names, _LIVE) if name not in self._keys
        ]
        latest_values = [max_by(name, rank).alias(name) for name in value_columns]
        return df.groupBy(*self._keys).agg(*latest_values).filter(_LIVE)
