"""Folder operations on any file system that Spark supports (HDFS, object store, local)."""

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import compress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File system calls are network-bound, so run several concurrently.
_PARALLEL_CALLS = 16


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply a file system operation to ``items`` concurrently and return the results in order."""
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


class Folder:
    """A path on a Hadoop file system. Supports list, create and rename, but never deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._location)

    def existing(self, paths: Iterable[str]) -> list[str]:
        """Return the relative paths in ``paths`` that exist."""
        paths = list(paths) if self.names() else []
        return list(
            compress(paths, parallel_map(lambda path: (self / path).exists(), paths))
        )

    def names(self, depth: int = 1) -> list[str]:
        """List sorted relative paths at ``depth``, excluding those that Spark treats as hidden."""
        pattern = self / "/".join(["[^_.]*"] * depth)
        paths = [
            status.getPath().toString()
            for status in self._system.globStatus(pattern._location)
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_parquet(self, schema: StructType, partitions: Iterable[str]) -> DataFrame:
        """Read the given partition folders, which must exist, without listing any others."""
        paths = [(self / partition).path for partition in partitions]
        if not paths:
            return self.spark.range(1).select().to(schema.toNullable()).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._location)

    def write_note(self, content: Any) -> None:
        """Atomically create a small JSON file at this path, which must not exist yet."""
        temp_file = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def read_note(self) -> Any:
        """Read and parse a JSON file written by ``write_note``."""
        stream = self._system.open(self._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Move this path to ``target``, which must not exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_into(self, target: "Folder") -> None:
        """Merge this tree into ``target`` with as few renames as possible, run concurrently.

        After a failure, a retry moves the remaining files. A file already in the target is one
        that an object store copied but did not yet delete from the source, and is skipped.
        """
        pending_moves = [(self, target)]
        while pending_moves:
            child_moves = parallel_map(
                lambda move: move[0]._rename_or_list(move[1]), pending_moves
            )
            pending_moves = [move for moves in child_moves for move in moves]

    def _rename_or_list(self, target: "Folder") -> list[tuple["Folder", "Folder"]]:
        if target.exists():
            return [(self / name, target / name) for name in self.names()]
        if self.exists():
            self.rename(target)
        return []
