"""Test user erasure and schema evolution on the Silver table. All failures are simulated."""

import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans.etl.batch import LoadCounts, load_all_files
from shoptrail.plans.etl.incremental import load_new_files
from shoptrail.plans.maintenance.compaction import compact
from shoptrail.plans.maintenance.erasure import erase_users
from shoptrail.plans.maintenance.evolution import CLIENT_COLUMNS, add_columns
from shoptrail.schema import SchemaMismatchError
from shoptrail.sources.added_columns import AddedColumn, with_added_values
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.folders import Folder
from tests.support import (
    assert_rows,
    list_data_files,
    create_dataframe,
    make_raw_record,
)

HOUR = 3600


def run_incremental_load(spark, lake):
    return load_new_files(
        spark, lake.bronze, lake.silver, lake.namespace, lake.progress
    )


def run_user_erasure(spark, lake):
    users_df = create_dataframe(
        spark, [("gone",), ("gone",), (None,)], "user_id string"
    )
    return erase_users(
        users_df, lake.silver, str(lake.home / "disposal"), lake.namespace
    )


def read_user_ids_from_files(lake):
    files = Path(lake.silver).rglob("hour=*/*.parquet")
    return {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }


def fail(*_):
    raise InterruptedError("made-up failure")


def test_erased_users_are_purged_from_files_and_not_reloaded(spark, lake):
    for _ in range(2):
        lake.upload(
            make_raw_record(0),
            make_raw_record(HOUR),
            make_raw_record(0, user_id="gone"),
            make_raw_record(timestamp="?", user_id="gone"),
        )
        run_incremental_load(spark, lake)
    compact(spark, lake.silver, namespace=lake.namespace)
    unaffected_files = {
        file for file in list_data_files(lake.silver) if "hour=11" in file
    }

    assert len(run_user_erasure(spark, lake)) == 2
    files = set(lake.home.rglob("*.parquet"))
    assert (
        run_user_erasure(spark, lake) == []
        and set(lake.home.rglob("*.parquet")) == files
    )
    assert read_user_ids_from_files(lake) == {
        "u"
    } and unaffected_files < list_data_files(lake.silver)
    assert spark.sql(f"SHOW PARTITIONS {lake.namespace.analytics_table}").count() == 2

    lake.upload(make_raw_record(user_id="gone"), make_raw_record(user_id="Gone"))
    assert run_incremental_load(spark, lake) == LoadCounts(
        records_read=2, rows_written=1, of_erased_users=1
    )
    load_all_files(spark, lake.bronze, lake.silver, lake.namespace)
    user_counts_df = (
        spark.table(lake.namespace.analytics_table).groupBy("user_id").count()
    )
    assert_rows(user_counts_df, [("u", 4), ("Gone", 1)])


@pytest.mark.parametrize("renames_before_stop", [0, 2, 4])
def test_interrupted_erasure_recovers_after_failed_load(
    spark, lake, monkeypatch, renames_before_stop
):
    lake.upload(make_raw_record(0), make_raw_record(0, user_id="gone"))
    run_incremental_load(spark, lake)
    lake.upload(make_raw_record(HOUR), make_raw_record(HOUR, user_id="gone"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(StagedChange, "add", fail)
        run_incremental_load(spark, lake)

    original_rename = Folder.rename
    call_counter = count()

    def rename_or_fail(folder, target):
        return (
            original_rename(folder, target)
            if next(call_counter) < renames_before_stop
            else fail()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_fail)
        run_user_erasure(spark, lake)
    run_user_erasure(spark, lake)
    assert read_user_ids_from_files(lake) == {"u"}
    run_incremental_load(spark, lake)
    assert_rows(
        spark.table(lake.namespace.analytics_table).select("hour"), [("10",), ("11",)]
    )


def test_added_columns_require_matching_json_types(spark):
    cases = {
        '"device": {"kind": "s\\u00e9 ", "width": -7}, "tags": ["b", "a", "b"], "is_test": false': (
            "sé ",
            -7,
            ["b", "a", "b"],
            False,
        ),
        '"device":{"kind":5,"width":"7"},"tags":[],"is_test":"true"': (
            None,
            None,
            [],
            None,
        ),
        '"device": {"width": 7.0}, "tags": ["a", 1], "is_test": 1': (None,) * 4,
        '"device": {"width": 2147483648}, "tags": ["a", null], "Is_Test": true': (None,)
        * 4,
        '"device": "{\\"kind\\": \\"x\\"}", "tags": "[]"': (None,) * 4,
        '"device": [{"kind": "x"}], "tags": [["a"]]': (None,) * 4,
        '"device": {"width": 1}, "device": {"kind": "a", "kind": ""}, "tags": [], "tags": null': (
            "",
            *[None] * 3,
        ),
    }
    lines_df = create_dataframe(
        spark, [(f"{{{members}}}",) for members in cases], "raw_line string"
    )
    assert_rows(
        with_added_values(lines_df, CLIENT_COLUMNS).select("added.*"),
        cases.values(),
        True,
    )


def test_added_columns_preserve_existing_files_and_survive_rewrites(spark, lake):
    line = json.dumps(make_raw_record(tags=["new"]))
    lake.upload(line, make_raw_record(user_id="gone"))
    run_incremental_load(spark, lake)
    old_files = list_data_files(lake.silver)
    assert add_columns(spark, lake.silver, lake.namespace, CLIENT_COLUMNS) == list(
        CLIENT_COLUMNS
    )
    assert add_columns(spark, lake.silver, lake.namespace, CLIENT_COLUMNS[:2]) == []
    for name in ("tags", "price"):
        with pytest.raises(SchemaMismatchError):
            add_columns(
                spark,
                lake.silver,
                lake.namespace,
                [AddedColumn(name, (name,), "string")],
            )
    lake.upload(line)
    run_incremental_load(spark, lake)
    assert old_files < list_data_files(lake.silver)

    compact(spark, lake.silver, namespace=lake.namespace)
    run_user_erasure(spark, lake)
    assert_rows(
        spark.table(lake.namespace.analytics_table).select("tags"),
        [(None,), (["new"],)],
    )
