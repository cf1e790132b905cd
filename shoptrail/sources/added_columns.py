"""Columns added to a Silver table by schema evolution, and their extraction from raw lines.

Definitions are stored in the table directory so that every reader and writer can find them.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from shoptrail.sources.folders import Folder
from shoptrail.sources.json_lines import TYPED_READERS, with_typed_values

_METADATA_FOLDER = "_columns"
ADDED_STRUCT = "added"


@dataclass(frozen=True)
class AddedColumn:
    """A column populated from the JSON path ``keys`` when the value is of ``sql_type``."""

    name: str
    keys: tuple[str, ...]
    sql_type: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name) or not self.keys:
            raise ValueError(
                f"{self.name!r} must be a lower-case identifier and have a source key"
            )
        if self.sql_type not in TYPED_READERS:
            raise ValueError(
                f"the type of {self.name} must be one of {list(TYPED_READERS)}"
            )


def read_added_columns(spark: SparkSession, path: str) -> list[AddedColumn]:
    """Read the table's added column definitions, oldest first."""
    metadata_dir = Folder(spark, path) / _METADATA_FOLDER
    entries = [
        entry
        for name in metadata_dir.names()
        for entry in (metadata_dir / name).read_note()
    ]
    return [AddedColumn(**{**entry, "keys": tuple(entry["keys"])}) for entry in entries]


def record_added_columns(
    spark: SparkSession, path: str, columns: Sequence[AddedColumn]
) -> None:
    """Atomically append column definitions to the table metadata."""
    metadata_dir = Folder(spark, path) / _METADATA_FOLDER
    (metadata_dir / f"{len(metadata_dir.names()):06}.json").write_note(
        [asdict(column) for column in columns]
    )


def with_added_values(lines: DataFrame, columns: Sequence[AddedColumn]) -> DataFrame:
    """Add an ``ADDED_STRUCT`` column with the values of ``columns`` parsed from ``raw_line``."""
    if not columns:
        return lines.withColumn(ADDED_STRUCT, struct())
    field_specs = {column.name: (column.keys, column.sql_type) for column in columns}
    return with_typed_values(lines, ADDED_STRUCT, field_specs)


def added_value(df: DataFrame, column: AddedColumn) -> Column:
    """Resolve the column at the top level of ``df``, else in ``ADDED_STRUCT``, else as null."""
    if column.name in df.columns:
        return col(column.name)
    value = col(ADDED_STRUCT)[column.name] if ADDED_STRUCT in df.columns else lit(None)
    return value.cast(column.sql_type).alias(column.name)
