"""Compaction, backfill, merges and stored tables, with made-up failures at awkward moments."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.plans.etl.cleaning import derive_columns, to_silver
from shoptrail.plans.maintenance import compaction
from shoptrail.plans.maintenance.backfill import backfill_day
from shoptrail.plans.maintenance.gold_tables import (
    DailyActivityTable,
    HourlyRevenueTable,
    UserProfileTable,
)
from shoptrail.plans.maintenance.merge import merge_new_events
from shoptrail.schema import RAW_SCHEMA
from shoptrail.sources.catalog import register_analytics_table
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import materialize, scratch_folder, scratch_scope
from shoptrail.sources.silver import DataLossError, append_silver, read_silver
from shoptrail.sources.stored import MAX_CHANGE_BATCHES, AppendTable, KeyedTable
from shoptrail.sql_text import load_sql
from tests.support import (
    assert_rows,
    timestamp_at,
    list_data_files,
    event,
    create_dataframe,
    make_raw_record,
    collect_rows,
    run_sql,
)

HOUR = 3600
DAY = 24 * HOUR
FIRST_DAY = date(2025, 12, 1)
SECOND_DAY = date(2025, 12, 2)


def append_events(spark, path, *offsets):
    append_silver(
        derive_columns(
            create_dataframe(spark, [event(seconds) for seconds in offsets])
        ),
        path,
    )


def read_stored_timestamps(spark, path):
    return read_silver(spark, path).select("event_ts")


def fail(*_):
    raise InterruptedError("made-up failure")


@pytest.mark.parametrize("renames_before_stop", range(7))
def test_interrupted_replace_is_completed_or_rolled_back(
    spark, tmp_path, monkeypatch, renames_before_stop
):
    old_files = {"a/old", "b/old", "gone/old", "other/old"}
    new_files = {"a/new", "b/new", "c/new"}
    change = StagedChange.begin(spark, str(tmp_path), "test")
    for path in [
        *(tmp_path / name for name in old_files),
        *(Path(change.folder.path, n) for n in new_files),
    ]:
        path.parent.mkdir(parents=True)
        path.touch()
    original_rename, calls = Folder.rename, count()

    def failing_rename(folder, target):
        return (
            original_rename(folder, target)
            if next(calls) < renames_before_stop
            else fail()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", failing_rename)
        change.replace(["a", "b", "c", "gone"])
    StagedChange.begin(spark, str(tmp_path), "next")

    if renames_before_stop == 0:
        assert list_data_files(tmp_path) == old_files
    else:
        assert list_data_files(tmp_path) == new_files | {"other/old"}
        assert list_data_files(tmp_path / "_replaced" / change.name) == old_files - {
            "other/old"
        }


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"])
def test_compaction_preserves_totals_and_writes_one_file_per_partition(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    result = compaction.run_silver_compaction(spark, data_dir).toArrow()
    expected = run_sql(load_sql("partition_totals"), data_dir)
    assert_rows(result.select(range(6)), collect_rows(expected.select(range(6))))
    landing_hours = {row[:4]: row[6] for row in collect_rows(expected)}
    for *partition, _, _, files_before, files_after in collect_rows(result):
        assert files_before >= landing_hours[tuple(partition)] and files_after == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    append_events(spark, lake.silver, 0, HOUR, None)
    append_events(spark, lake.silver, 1, None)
    untouched_files = {
        file for file in list_data_files(lake.silver) if "hour=11" in file
    }

    assert len(compaction.compact(spark, lake.silver)) == 2
    assert compaction.compact(spark, lake.silver) == []
    assert len(list_data_files(lake.silver)) == 3 and untouched_files < list_data_files(
        lake.silver
    )
    timestamps = [timestamp_at(0), timestamp_at(1), timestamp_at(HOUR), None, None]
    assert_rows(
        read_stored_timestamps(spark, lake.silver), [(ts,) for ts in timestamps]
    )


def test_compaction_splits_large_partition_by_target_file_size(spark, lake):
    for batch in range(6):
        append_events(spark, lake.silver, *[batch + n / 10_000 for n in range(8000)])
    total_bytes = sum(
        Path(lake.silver, file).stat().st_size for file in list_data_files(lake.silver)
    )
    compaction.compact(spark, lake.silver, target_bytes=total_bytes // 3 + 1)
    assert len(list_data_files(lake.silver)) == 3
    assert read_stored_timestamps(spark, lake.silver).distinct().count() == 48_000


def test_compaction_aborts_without_changes_on_data_loss(spark, lake, monkeypatch):
    append_events(spark, lake.silver, 0)
    append_events(spark, lake.silver, 1)
    files_before = list_data_files(lake.silver)
    original_stage = compaction.stage_silver
    monkeypatch.setattr(
        compaction,
        "stage_silver",
        lambda df, target, **_: original_stage(df.limit(1), target),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(spark, lake.silver)
    assert list_data_files(lake.silver) == files_before


def test_backfill_overwrites_one_day_idempotently(spark, lake):
    append_events(spark, lake.silver, 0, 5 * HOUR, DAY, None)
    untouched_files = {
        file for file in list_data_files(lake.silver) if "day=01" not in file
    }
    events = to_silver(
        create_dataframe(
            spark,
            [
                make_raw_record(1),
                make_raw_record(1),
                make_raw_record(HOUR),
                make_raw_record(DAY + 1),
            ],
            RAW_SCHEMA,
        )
    )
    files_before = list_data_files(lake.silver)
    with pytest.raises(DataLossError, match="2 rows in 2 partitions"):
        backfill_day(events, lake.silver, FIRST_DAY)
    assert list_data_files(lake.silver) == files_before
    for _ in range(2):
        backfill_day(events, lake.silver, FIRST_DAY, force=True)
        timestamps = [
            timestamp_at(1),
            timestamp_at(1),
            timestamp_at(HOUR),
            timestamp_at(DAY),
            None,
        ]
        assert_rows(
            read_stored_timestamps(spark, lake.silver), [(ts,) for ts in timestamps]
        )
    assert untouched_files < list_data_files(lake.silver)


def test_registered_table_reflects_backfill_merge_and_compaction(spark, lake):
    append_events(spark, lake.silver, 0, 5 * HOUR)
    table = register_analytics_table(spark, lake.namespace, lake.silver)

    def assert_rows_and_partitions(*offsets):
        assert_rows(
            spark.table(table).select("event_ts"),
            [(seconds and timestamp_at(seconds),) for seconds in offsets],
        )
        hours = {seconds and seconds // HOUR for seconds in offsets}
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == len(hours)

    assert spark.table(table).count() == 2
    events = to_silver(
        create_dataframe(spark, [make_raw_record(1), make_raw_record(HOUR)], RAW_SCHEMA)
    )
    backfill_day(events, lake.silver, FIRST_DAY, lake.namespace, force=True)
    assert_rows_and_partitions(1, HOUR)
    merge_new_events(
        create_dataframe(spark, map(event, (2, DAY, None))), lake.silver, lake.namespace
    )
    assert_rows_and_partitions(1, 2, HOUR, DAY, None)
    assert compaction.compact(spark, lake.silver, namespace=lake.namespace)
    assert_rows_and_partitions(1, 2, HOUR, DAY, None)


def test_repeated_merge_inserts_nothing(spark, lake):
    append_events(spark, lake.silver, 0, 0, None)
    incoming_df = create_dataframe(
        spark, [event(0), event(None), event(DAY), event(DAY)]
    )
    assert merge_new_events(incoming_df, lake.silver).count() == 1
    files_before = list_data_files(lake.silver)
    assert merge_new_events(incoming_df, lake.silver).isEmpty()
    assert list_data_files(lake.silver) == files_before
    assert_rows(
        read_stored_timestamps(spark, lake.silver),
        [(timestamp_at(0),), (timestamp_at(0),), (None,), (timestamp_at(DAY),)],
    )


def test_late_purchase_updates_hourly_revenue_exactly_once(spark, lake):
    purchase_df = create_dataframe(spark, [event(0, "purchase", quantity=2, price=5.0)])
    table = HourlyRevenueTable(spark, lake.gold)
    for batch, landing_date in ((0, None), (2, SECOND_DAY), (2, SECOND_DAY), (0, None)):
        table.merge(purchase_df, batch, landing_date)
    assert_rows(table.read(), [("2025", "12", "01", "10", 20.0, 4, 2, SECOND_DAY)])
    with pytest.raises(ValueError, match="comes after"):
        table.merge(purchase_df, 1, FIRST_DAY)
    table.merge(purchase_df, 3, SECOND_DAY)
    assert_rows(table.read(), [("2025", "12", "01", "10", 30.0, 6, 3, SECOND_DAY)])


def test_daily_activity_deduplicates_ids_across_batches(spark, lake):
    table = DailyActivityTable(spark, lake.gold)
    table.merge(create_dataframe(spark, [event(0), event(DAY)]), 0)
    for _ in range(2):
        table.merge(create_dataframe(spark, [event(1, session_id="t"), event(None)]), 1)
    expected = [(FIRST_DAY, 1, 2, 2, 1), (SECOND_DAY, 1, 1, 1, 0), (None, 1, 1, 1, 1)]
    assert_rows(table.read(), expected)
    written_df = spark.read.parquet(f"{lake.gold}/report/batch=1").select("event_day")
    assert_rows(written_df, [(FIRST_DAY,), (None,)])


def test_late_view_does_not_overwrite_latest_view(spark, lake):
    table = UserProfileTable(spark, lake.gold)
    table.merge(create_dataframe(spark, [event(9, product_id="new")]), 0)
    for _ in range(2):
        table.merge(create_dataframe(spark, [event(0, product_id="old")]), 1)
    assert_rows(
        table.read(),
        [("u", timestamp_at(0), timestamp_at(9), 2, 0, 0.0, "new", "updated")],
    )


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, lake, monkeypatch):
    schema = "day date, id int"
    table = AppendTable(spark, lake.gold, schema, day="day")
    table.append(255, create_dataframe(spark, [(FIRST_DAY, 1)], schema))
    df = create_dataframe(spark, [(FIRST_DAY, 2), (None, 3)], schema)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", fail)
        table.append(256, df)
    assert_rows(table.read(), [(FIRST_DAY, 1)])

    table.append(256, df)
    assert_rows(table.read([FIRST_DAY]), [(FIRST_DAY, 1), (FIRST_DAY, 2)])
    assert_rows(table.read([None, SECOND_DAY]), [(None, 3)])


def test_daily_files_are_sorted_for_data_skipping(spark, lake):
    schema = "day date, id int"
    df = create_dataframe(
        spark, [(FIRST_DAY, n * 37 % 100) for n in range(100)], schema
    ).repartition(4)
    AppendTable(spark, lake.gold, schema, day="day", order="id").append(0, df)
    assert_rows(
        spark.read.parquet(lake.gold).select("id"), zip(range(100)), ordered=True
    )


def test_keyed_table_applies_upserts_and_deletes_and_compacts_at_batch_limit(
    spark, lake
):
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, lake.gold, schema, ["key"])
    for batch in range(MAX_CHANGE_BATCHES + 2):
        key = batch % 7 or None
        deleted_key = batch * 2 % 7
        expected.pop(deleted_key, None)
        expected[key] = batch if batch % 2 else None
        updates_df = create_dataframe(spark, [(key, expected[key])], schema)
        table.upsert(
            batch,
            updates_df,
            deleted=create_dataframe(spark, [(deleted_key,)], "key int"),
        )
    assert_rows(table.read(), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(Folder(spark, lake.gold).names()) == 2


def test_compact_days_preserves_rows_and_skips_current_batch(spark, lake):
    schema = "day date, id int"
    table = AppendTable(spark, lake.gold, schema, day="day")
    for batch in range(1, 5):
        table.append(
            batch, create_dataframe(spark, [(None, batch), (FIRST_DAY, batch)], schema)
        )
    table.compact_days([None], batch=4, max_batches=2)
    assert_rows(
        table.read_with_batch([None]).drop("day"), [(1, 0), (2, 0), (3, 0), (4, 4)]
    )
    assert len(list_data_files(lake.gold)) == 2 + 4


def test_compact_days_drops_superseded_and_deleted_rows(spark, lake):
    schema = "day date, key int, value int"
    table = KeyedTable(spark, lake.gold, schema, ["day", "key"], day="day")
    for batch in range(4):
        table.compact_days([FIRST_DAY], batch, max_batches=2)
        updates_df = create_dataframe(
            spark, [(FIRST_DAY, batch, batch), (FIRST_DAY, 99, batch)], schema
        )
        table.upsert(
            batch,
            updates_df,
            deleted=create_dataframe(spark, [(FIRST_DAY, batch - 2)], schema),
        )
    assert_rows(table.read().drop("day"), [(2, 2), (3, 3), (99, 3)])
    assert len(list_data_files(lake.gold)) == 2


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_path = Path(scratch_folder(spark))
    with pytest.raises(InterruptedError), scratch_scope():
        df = materialize(spark.range(3))
        scoped_path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert scoped_path.exists() and df.select(F.sum("id")).first() == (3,)
        fail()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert str(unscoped_path.parent) == spark.conf.get("spark.checkpoint.dir")
