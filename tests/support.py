"""Test helpers for building small input datasets and comparing results."""

import gzip
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schema import EVENT_SCHEMA
from shoptrail.sources.catalog import Namespace
from shoptrail.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 12, 1, 10)
MAX_CONCURRENT_JOBS = 5
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def event(seconds: float | None, event_type: str = "page_view", **overrides) -> dict:
    """Build a cleaned event at ``timestamp_at(seconds)`` with default user, session and product IDs."""
    defaults = {"user_id": "u", "session_id": "s", "product_id": "p"}
    event_ts = None if seconds is None else timestamp_at(seconds)
    return {"event_ts": event_ts, "event_type": event_type, **defaults, **overrides}


def make_raw_record(seconds: float = 0, **overrides) -> dict:
    """Build a complete raw record at ``timestamp_at(seconds)``."""
    defaults = {
        "user_id": "u",
        "session_id": "s",
        "event_type": "page_view",
        "product_id": "p",
    }
    return {
        "timestamp": f"{timestamp_at(seconds).isoformat()}+00:00",
        **defaults,
        **overrides,
    }


class LakeFixture:
    """Directories and catalog namespace of a test data lake, with simulated producer uploads."""

    def __init__(self, home: Path):
        self.home = home
        self.bronze = str(home / "bronze")
        self.silver = str(home / "silver")
        self.gold = str(home / "gold")
        self.progress = str(home / "progress")
        self.namespace = Namespace.temporary(str(home))

    def upload(
        self, *lines: dict | str, landed: datetime = START, end: str = ""
    ) -> str:
        """Write records or raw text lines to one gzip file in bronze and return its object key."""
        partition_path = landed.strftime("year=%Y/month=%m/day=%d/hour=%H/minute=%M")
        key = f"{partition_path}/events-{uuid.uuid4().hex}.jsonl.gz"
        text = "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        Path(self.bronze, partition_path).mkdir(parents=True, exist_ok=True)
        Path(self.bronze, key).write_bytes(gzip.compress((text + end).encode()))
        return key


def list_data_files(table_dir: str | Path) -> set[str]:
    """Return the relative paths of a table's data files, excluding hidden and metadata paths."""
    paths = [
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    ]
    return {
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    }


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType | str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_to_struct_type(schema)))


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: StructType | str = EVENT_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields become null."""
    columns = _to_struct_type(schema).names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(
        _to_arrow_table(records, schema), _to_struct_type(schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in _table(result).columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match, including duplicates, with a float tolerance for summation order."""
    actual = collect_rows(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str, ordered=False
) -> None:
    """Assert that ``result`` matches the reference query's column names, types and rows."""
    actual = _table(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, collect_rows(expected), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    plan = get_physical_plan(df)
    assert not [op for op in FORBIDDEN_PLAN_OPERATORS if op in plan], plan


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` with the parameters of every selected test that uses the requesting fixture.

    Small Spark jobs mostly wait, so they run concurrently. Yields futures keyed by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {test.nodeid: pool.submit(func, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
