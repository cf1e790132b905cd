"""External tables that expose the Bronze and Silver layers to SQL users."""

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from shoptrail.schema import HOUR_KEYS, MINUTE_KEYS, RAW_FIELDS
from shoptrail.sources.bronze import LANDED_SCHEMA, LINE_SEP_OPTIONS
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.folders import Folder
from shoptrail.sources.json_lines import IS_BLANK_SQL, record_sql
from shoptrail.sources.silver import silver_schema

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Namespace:
    """Database and table names for one deployment.

    Hyphens in ``name`` become underscores. Databases are created under ``warehouse``,
    which defaults to the session's warehouse directory.
    """

    name: str
    warehouse: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.name):
            raise ValueError(
                f"a namespace has only letters, digits, _ and -, not {self.name!r}"
            )

    @classmethod
    def of(cls, namespace: "Namespace | str") -> "Namespace":
        """Convert a name to a ``Namespace``, or return an existing one unchanged."""
        return cls(namespace) if isinstance(namespace, str) else namespace

    @classmethod
    def temporary(cls, base_dir: str) -> "Namespace":
        """Create a namespace unique to this run, with its warehouse under ``base_dir``."""
        return cls(f"run-{uuid.uuid4().hex[:12]}", f"{base_dir}/warehouse")

    @property
    def staging_table(self) -> str:
        """Qualified name of the view that parses the Bronze files into records."""
        return f"{self._prefix}_staging.bronze_events"

    @property
    def lines_table(self) -> str:
        """Qualified name of the partitioned table of raw lines behind ``staging_table``."""
        return f"{self._prefix}_staging.bronze_lines"

    @property
    def analytics_table(self) -> str:
        """Qualified name of the table over the Silver files."""
        return f"{self._prefix}_analytics.silver_events"

    @property
    def _prefix(self) -> str:
        return self.name.replace("-", "_")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


@dataclass(frozen=True)
class _ExternalTable:
    name: str
    location: Folder
    warehouse: str | None
    schema: StructType
    partition_keys: tuple[str, ...]
    file_format: str
    options: Mapping[str, str]

    def _create(self) -> None:
        spark = self.location.spark
        database = self.name.split(".")[0]
        location_clause = (
            f"LOCATION {_quote_sql_string(f'{self.warehouse}/{database}.db')}"
            if self.warehouse
            else ""
        )
        options_ddl = ", ".join(
            f"{name} {_quote_sql_string(value)}" for name, value in self.options.items()
        )
        self.location.create()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.name} ({_columns_ddl(self.schema)}) "
            f"USING {self.file_format} OPTIONS ({options_ddl}) "
            f"PARTITIONED BY ({', '.join(self.partition_keys)}) "
            f"LOCATION {_quote_sql_string(self.location.uri())}"
        )

    def _check_and_extend(self) -> None:
        spark = self.location.spark
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        (registered_path,) = [value for name, value, _ in details if name == "Location"]
        if Folder(spark, registered_path).uri() != self.location.uri():
            expected_path = self.location.path
            raise ValueError(
                f"{self.name} is registered over {registered_path}, not over {expected_path}"
            )
        existing_names = {name for name, _, _ in details}
        if missing_fields := [
            field for field in self.schema if field.name not in existing_names
        ]:
            spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_columns_ddl(missing_fields)})"
            )

    def declare(self, discover: bool = False) -> bool:
        """Create the table or add missing columns. Return whether full partition discovery ran."""
        is_new = not self.location.spark.catalog.tableExists(self.name)
        if is_new:
            self._create()
        else:
            self._check_and_extend()
        if is_new or discover:
            self.location.spark.sql(f"MSCK REPAIR TABLE {self.name}")
        return is_new or discover

    def _alter(
        self, action: str, separator: str, partition_paths: Iterable[str]
    ) -> None:
        path_pattern = re.compile(
            "/".join(rf"{key}=(?P<{key}>\w+)" for key in self.partition_keys)
        )
        partition_specs = [
            ", ".join(f"{key} = '{value}'" for key, value in match.groupdict().items())
            for match in filter(None, map(path_pattern.fullmatch, partition_paths))
        ]
        for offset in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
            batch = map(
                "PARTITION ({})".format,
                partition_specs[offset : offset + _PARTITIONS_PER_STATEMENT],
            )
            self.location.spark.sql(
                f"ALTER TABLE {self.name} {action} {separator.join(batch)}"
            )

    def update(
        self, added: Iterable[str], dropped: Iterable[str], discover: bool = False
    ) -> None:
        """Add and drop catalog partitions. The table is external, so no files are deleted."""
        if not self.declare(discover):
            self._alter("ADD IF NOT EXISTS", " ", added)
        self._alter("DROP IF EXISTS", ", ", dropped)
        self.location.spark.catalog.refreshTable(self.name)


def _analytics_table(
    spark: SparkSession, namespace: Namespace | str, path: str
) -> _ExternalTable:
    namespace = Namespace.of(namespace)
    return _ExternalTable(
        namespace.analytics_table,
        Folder(spark, path),
        namespace.warehouse,
        silver_schema(spark, path),
        HOUR_KEYS,
        "parquet",
        {"mergeSchema": "false"},
    )


def update_staging_partitions(
    spark: SparkSession,
    namespace: Namespace | str,
    path: str,
    added: Iterable[str] = (),
    dropped: Iterable[str] = (),
    discover: bool = False,
) -> None:
    """Create the Bronze table if needed, and add or drop the given partitions.

    Spark's JSON source accepts lines that the load jobs reject. The external table therefore
    holds raw text lines, and ``staging_table`` is a view that uses the load jobs' parser.
    """
    namespace = Namespace.of(namespace)
    table_args = (namespace.lines_table, Folder(spark, path), namespace.warehouse)
    lines_table = _ExternalTable(
        *table_args, LANDED_SCHEMA, MINUTE_KEYS, "text", LINE_SEP_OPTIONS
    )
    lines_table.update(added, dropped, discover)
    if not spark.catalog.tableExists(namespace.staging_table):
        columns = ", ".join(
            [*[f"record.{field}" for field in RAW_FIELDS], *MINUTE_KEYS]
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {namespace.staging_table} AS SELECT {columns} "
            f"FROM {lines_table.name} LATERAL VIEW explode(array({record_sql()})) parsed AS record "
            f"WHERE NOT ({IS_BLANK_SQL})"
        )


def register_staging_table(
    spark: SparkSession, namespace: Namespace | str, path: str
) -> str:
    """Create the Bronze table if needed, discover all partitions and return its view's name."""
    update_staging_partitions(spark, namespace, path, discover=True)
    return Namespace.of(namespace).staging_table


def register_analytics_table(
    spark: SparkSession, namespace: Namespace | str, path: str
) -> str:
    """Create the Silver table if needed, discover all partitions and return its name."""
    _analytics_table(spark, namespace, path).declare(discover=True)
    return Namespace.of(namespace).analytics_table


def declare_analytics_table(
    spark: SparkSession, namespace: Namespace | str, path: str
) -> None:
    """Create the Silver table, or add any new columns if it already exists."""
    _analytics_table(spark, namespace, path).declare()


def publish_change(
    change: StagedChange, namespace: Namespace | str | None, partitions: Iterable[str]
) -> None:
    """Sync the given Silver partitions to the catalog. Do nothing if ``namespace`` is None."""
    if namespace is not None:
        partitions = set(partitions)
        existing = change.table.existing(partitions)
        table = _analytics_table(change.table.spark, namespace, change.table.path)
        table.update(
            existing, partitions.difference(existing), discover=change.follows_stop
        )


def register_tables(
    spark: SparkSession, namespace: Namespace | str, bronze_path: str, silver_path: str
) -> tuple[str, str]:
    """Register the Bronze and Silver tables, and return their names in that order."""
    return (
        register_staging_table(spark, namespace, bronze_path),
        register_analytics_table(spark, namespace, silver_path),
    )


def register_views(
    spark: SparkSession, namespace: Namespace | str, bronze_path: str, silver_path: str
) -> None:
    """Register both tables and create temporary views under their unqualified names."""
    for table in register_tables(spark, namespace, bronze_path, silver_path):
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {table.split('.')[-1]} AS SELECT * FROM {table}"
        )
