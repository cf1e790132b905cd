"""Crash-safe changes to a file-based table: a failure never loses or duplicates data.

New files are written in full under ``_staged``, which readers ignore, and are then renamed into
place. Replaced files are backed up under ``_replaced``, so a change can be rolled back manually.
Assumes a single writer per table.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from shoptrail.sources.folders import Folder, parallel_map

STAGED = "_staged"
REPLACED = "_replaced"
# This manifest exists while a swap is in progress. It records the change and the folders to swap.
_SWAP_MANIFEST = "_swap.json"


class StagedChange:
    """A pending table change. Write files to ``folder``, then call ``add`` or ``replace``."""

    def __init__(self, spark: SparkSession, table_path: str, name: str):
        self.name = name
        self.table = Folder(spark, table_path)
        self.folder = self.table / STAGED / name
        self._replaced = self.table / REPLACED / name
        self.follows_stop = False

    @classmethod
    def begin(
        cls, spark: SparkSession, table_path: str, operation: str
    ) -> "StagedChange":
        """Start a new change, first completing any interrupted swap from an earlier job.

        A read-modify-write job must call this before reading the table.
        """
        change = cls(spark, table_path, f"{operation}-{uuid.uuid4().hex}")
        manifest_file = change.table / _SWAP_MANIFEST
        if manifest_file.exists():
            manifest = manifest_file.read_note()
            cls(spark, table_path, manifest["change"])._finish_swap(manifest["folders"])
            change.follows_stop = True
        return change

    def add(self) -> None:
        """Append the staged files to the table. A retry moves only the remaining files."""
        self.folder.move_into(self.table)

    def replace(self, folders: Iterable[str]) -> None:
        """Move the staged files into the table, replacing the contents of ``folders``."""
        if existing_folders := self.table.existing(folders):
            (self.table / _SWAP_MANIFEST).write_note(
                {"change": self.name, "folders": existing_folders}
            )
            self._finish_swap(existing_folders)
        else:
            self.add()

    def _finish_swap(self, folders: list[str]) -> None:
        parallel_map(self._swap, folders)
        self.add()
        (self.table / _SWAP_MANIFEST).rename(self._replaced / _SWAP_MANIFEST)

    def _swap(self, folder: str) -> None:
        # The marker prevents a retry from mistaking new files for old ones.
        cleared_marker = self._replaced / "_cleared" / folder
        if not cleared_marker.exists():
            (self.table / folder).move_into(self._replaced / folder)
            cleared_marker.create()
        (self.folder / folder).move_into(self.table / folder)
