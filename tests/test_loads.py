"""Tests for loading gzip files into catalog tables. Malformed lines and failures are simulated."""

import gzip
import json
import logging
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans.etl.batch import LoadCounts, load_all_files, run_silver_batch_etl
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.etl.incremental import load_history, load_new_files
from shoptrail.plans.etl.landing import run_staging_table_scan
from shoptrail.plans.etl.publishing import control_totals, load_and_publish
from shoptrail.plans.maintenance.expiry import expire_bronze
from shoptrail.plans.quality.quarantine import (
    blank_kept_lines,
    quarantine,
    read_quarantine,
    run_bronze_quarantine,
)
from shoptrail.plans.quality.verification import verify_silver
from shoptrail.schema import RAW_FIELDS, RAW_SCHEMA, SILVER_SCHEMA, describe_schema
from shoptrail.sources.bronze import land_records, read_lines, read_lines_with_lineage
from shoptrail.sources.catalog import (
    Namespace,
    register_analytics_table,
    register_staging_table,
)
from shoptrail.sources.changes import StagedChange
from shoptrail.sources.folders import Folder
from shoptrail.sources.silver import (
    DataLossError,
    append_silver,
    read_silver,
    read_time_range,
)
from tests.support import (
    START,
    assert_rows,
    timestamp_at,
    list_data_files,
    create_dataframe,
    get_physical_plan,
    make_raw_record,
    collect_rows,
    write_tables,
)

HOUR = 3600


def load_all(spark, lake):
    return load_all_files(spark, lake.bronze, lake.silver, lake.namespace)


def load_new(spark, lake, **options):
    return load_new_files(
        spark, lake.bronze, lake.silver, lake.namespace, lake.progress, **options
    )


def read_stored_timestamps(spark, lake):
    return spark.table(lake.namespace.analytics_table).select("event_ts")


def fail(*_):
    raise InterruptedError("made-up failure")


def test_full_load_returns_counts_logs_samples_and_registers_tables(
    spark, lake, caplog
):
    lake.upload(
        *[make_raw_record(n) for n in range(6)],
        "",
        "{oops",
        make_raw_record(user_id=None),
        end="\n",
    )
    lake.upload(make_raw_record(timestamp="unknown"), landed=timestamp_at(300))
    with caplog.at_level(logging.INFO, "shoptrail"):
        counts = load_all_files(
            spark, lake.bronze + "/", lake.silver + "/", lake.namespace
        )

    assert counts == LoadCounts(records_read=9, malformed=1, rows_written=7)
    assert caplog.text.count("cleaned row") == 5
    assert "timestamp string" in caplog.text and "revenue double" in caplog.text
    assert spark.table(lake.namespace.staging_table).count() == 9
    assert describe_schema(
        spark.table(lake.namespace.analytics_table).schema
    ) == describe_schema(SILVER_SCHEMA)
    assert spark.sql(f"SHOW PARTITIONS {lake.namespace.analytics_table}").count() == 2


def test_full_load_rerun_adds_no_duplicates_and_archives_replaced_files(spark, lake):
    lake.upload(
        make_raw_record(0), make_raw_record(0), make_raw_record(timestamp="unknown")
    )
    load_all(spark, lake)
    old_files = list_data_files(lake.silver)
    lake.upload(make_raw_record(HOUR))
    load_all(spark, lake)

    assert_rows(
        read_stored_timestamps(spark, lake),
        [(timestamp_at(0),), (timestamp_at(0),), (timestamp_at(HOUR),), (None,)],
    )
    (archive_dir,) = Path(lake.silver, "_replaced").iterdir()
    assert list_data_files(archive_dir) == old_files


def test_bronze_expiry_preserves_silver_rows_and_allows_late_arriving_data(spark, lake):
    expired_file = lake.upload(make_raw_record(0), make_raw_record(0))
    retained_file = lake.upload(make_raw_record(HOUR), landed=timestamp_at(60))
    load_new(spark, lake)
    late_file = lake.upload(make_raw_record(0), landed=timestamp_at(24 * HOUR))
    for _ in range(2):
        expire_bronze(
            spark, lake.bronze, lake.namespace, timestamp_at(119) + timedelta(days=30)
        )
        assert list_data_files(lake.bronze) == {retained_file, late_file}
        assert list_data_files(f"{lake.bronze}-expired") == {
            f"keep_until=2026-01-07/{expired_file}"
        }
        assert spark.sql(f"SHOW PARTITIONS {lake.namespace.lines_table}").count() == 1

    with pytest.raises(DataLossError, match="1 rows in 1 partitions"):
        load_all(spark, lake)
    load_new(spark, lake)
    assert_rows(
        read_stored_timestamps(spark, lake),
        [(timestamp_at(0),)] * 3 + [(timestamp_at(HOUR),)],
    )
    assert spark.table(lake.namespace.staging_table).count() == 2
    load_all_files(spark, lake.bronze, lake.silver, lake.namespace, force=True)
    assert read_stored_timestamps(spark, lake).count() == 2


def test_interleaved_full_and_incremental_loads_ingest_each_file_once(spark, lake):
    lake.bronze = str(lake.home / "raw + 100% files")
    for i, load in enumerate([load_all, load_new, load_all, load_new]):
        lake.upload(make_raw_record(i))
        load(spark, lake)
        assert_rows(
            read_stored_timestamps(spark, lake),
            [(timestamp_at(n),) for n in range(i + 1)],
        )


def test_incremental_load_rejects_table_with_unknown_lineage(spark, lake):
    append_silver(
        to_silver(create_dataframe(spark, [make_raw_record()], RAW_SCHEMA)), lake.silver
    )
    lake.upload(make_raw_record(1))
    with pytest.raises(RuntimeError, match="could be doubled"):
        load_new(spark, lake)
    assert load_new(spark, lake, force=True).rows_written == 1


def test_incremental_load_registers_only_current_batch_partitions(
    spark, lake, monkeypatch
):
    load_new(spark, lake)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    lake.upload(make_raw_record(0), make_raw_record(timestamp="unknown"))
    load_new(spark, lake)
    assert " ".join(statements).count("PARTITION (") == 3 and "MSCK" not in " ".join(
        statements
    )
    assert read_stored_timestamps(spark, lake).count() == 2
    assert spark.table(lake.namespace.staging_table).count() == 2


def test_batch_etl_quarantine_and_staging_parse_lines_consistently(spark, tmp_path):
    valid_line = json.dumps(make_raw_record())
    numeric_literals = ["1.50", "1e3", "12345678.5"]
    malformed_lines = [
        "[]",
        f"[{valid_line},{valid_line}]",
        f"{valid_line} junk",
        valid_line * 2,
    ]
    malformed_lines += [f"{valid_line},{valid_line}]", f"{valid_line},null] junk"]
    raw_lines = [
        *[valid_line.replace('"s"', literal) for literal in numeric_literals],
        *malformed_lines,
        "\f",
    ]
    rows = [
        dict(file_id=1, line_no=n, landed_at=START, raw_line=line)
        for n, line in enumerate(raw_lines)
    ]
    data_dir = write_tables(tmp_path, bronze_lines=rows)
    expected_ids = [(literal,) for literal in numeric_literals]
    assert_rows(
        run_silver_batch_etl(spark, data_dir).select("session_id"), expected_ids
    )
    assert_rows(
        run_staging_table_scan(spark, data_dir).select("session_id"),
        expected_ids + [(None,)] * 6,
    )
    rejected_df = run_bronze_quarantine(spark, data_dir).select("reason", "raw_line")
    assert_rows(rejected_df, [("malformed", line) for line in malformed_lines])


@pytest.mark.parametrize("load", [load_all, load_new])
def test_load_reports_counts_when_all_records_are_rejected(spark, lake, load):
    lake.upload("{oops", make_raw_record(user_id=None))
    assert load(spark, lake) == LoadCounts(records_read=2, malformed=1, rows_written=0)
    assert read_stored_timestamps(spark, lake).isEmpty()


def test_hourly_partition_has_one_file_sorted_by_event_type(spark, lake):
    for minute in range(4):
        lake.upload(
            make_raw_record(event_type="search"),
            make_raw_record(event_type="purchase"),
            landed=timestamp_at(60 * minute),
        )
    load_all(spark, lake)
    (file,) = list_data_files(lake.silver)
    event_types = (
        pq.ParquetFile(Path(lake.silver, file)).read()["event_type"].to_pylist()
    )
    assert event_types == ["purchase"] * 4 + ["search"] * 4


def test_incremental_load_reads_only_new_files_and_preserves_existing_output(
    spark, lake
):
    assert load_new(spark, lake) == LoadCounts()
    first_file = lake.upload(make_raw_record(0), "{oops")
    assert load_new(spark, lake) == LoadCounts(2, 1, 1)
    first_output = list_data_files(lake.silver)

    # Corrupt the first file so that any attempt to reread it fails.
    Path(lake.bronze, first_file).write_bytes(b"not gzip")
    late_file = lake.upload(
        make_raw_record(0), make_raw_record(-5 * HOUR), landed=timestamp_at(2 * HOUR)
    )
    os.utime(Path(lake.bronze, late_file), (1e9, 1e9))
    assert load_new(spark, lake) == LoadCounts(2, 0, 2)
    assert load_new(spark, lake) == LoadCounts()

    assert first_output < list_data_files(lake.silver)
    hourly_counts_df = (
        spark.table(lake.namespace.analytics_table).groupBy("hour").count()
    )
    assert_rows(hourly_counts_df, [("05", 1), ("10", 2)])
    assert_rows(load_history(spark, lake.progress), [(0, 2, 1, 1, 0), (1, 2, 0, 2, 0)])


def test_backlog_is_loaded_in_multiple_batches(spark, lake):
    for i in range(3):
        lake.upload(make_raw_record(i))
    batch_ids = []
    counts = load_new(spark, lake, max_files_per_batch=2, after_batch=batch_ids.append)
    assert (batch_ids, counts.rows_written) == ([0, 1], 3)


def test_load_with_trigger_interval_keeps_running_and_registering_partitions(
    spark, lake
):
    visible_row_counts = []

    def upload_more_then_fail(batch_id):
        visible_row_counts.append(read_stored_timestamps(spark, lake).count())
        return fail() if batch_id else lake.upload(make_raw_record(HOUR))

    lake.upload(make_raw_record(0))
    with pytest.raises(StreamingQueryException, match="made-up"):
        load_new(spark, lake, every="1 second", after_batch=upload_more_then_fail)
    assert visible_row_counts == [1, 2]


@pytest.mark.parametrize(
    "stop", ["after staging", "before moving", "amid moving", "after moving"]
)
def test_retry_after_failure_loads_each_line_exactly_once(
    spark, lake, monkeypatch, stop
):
    lake.upload(make_raw_record(0), make_raw_record(HOUR))
    load_new(spark, lake)
    lake.upload(make_raw_record(1), make_raw_record(HOUR + 1))

    def move_one_partition_then_fail(staged_change):
        partition = staged_change.folder.names(4)[0]
        (staged_change.folder / partition).move_into(
            Folder(spark, lake.silver) / partition
        )
        fail()

    patches = {
        "after staging": (Folder, "write_note", fail),
        "before moving": (StagedChange, "add", fail),
        "amid moving": (StagedChange, "add", move_one_partition_then_fail),
    }
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        if stop in patches:
            patch.setattr(*patches[stop])
        load_new(spark, lake, after_batch=fail)
    rows_before_retry = collect_rows(read_silver(spark, lake.silver).select("event_ts"))
    assert len(set(rows_before_retry)) == len(rows_before_retry)

    lake.upload(make_raw_record(2))
    load_new(spark, lake)
    assert_rows(
        read_stored_timestamps(spark, lake),
        [(timestamp_at(n),) for n in (0, 1, 2, HOUR, HOUR + 1)],
    )
    history_df = load_history(spark, lake.progress).select("batch", "rows_written")
    assert_rows(history_df, [(0, 2), (1, 2), (2, 1)])


def test_load_and_publish_is_idempotent(spark, lake):
    lake.upload(
        make_raw_record(0),
        make_raw_record(1, event_type="purchase", quantity=2, price=5.0),
    )
    for _ in range(2):
        load_and_publish(spark, lake.bronze, lake.silver, lake.namespace, lake.gold)
        assert_rows(
            control_totals(spark, lake.gold),
            [
                ("conversion_funnel", 1, 1),
                ("hourly_revenue", 1, 1),
                ("top_products", 1, 1),
                ("category_performance", 0, 0),
                ("daily_user_activity", 1, 2),
            ],
        )


def test_read_time_range_prunes_partitions(spark, lake):
    lake.upload(
        *[
            make_raw_record(seconds)
            for seconds in (-HOUR, 1799, 1800, 2 * HOUR - 1, 2 * HOUR)
        ]
    )
    load_all(spark, lake)
    for file in list_data_files(lake.silver):
        if "hour=09" in file or "hour=12" in file:
            Path(lake.silver, file).write_bytes(b"not parquet")

    end = datetime(2025, 12, 2, 1, tzinfo=timezone(timedelta(hours=13)))
    actual_df = read_time_range(spark, lake.silver, timestamp_at(1800), end)
    assert_rows(
        actual_df.select("event_ts", "day"),
        [(timestamp_at(1800), "01"), (timestamp_at(2 * HOUR - 1), "01")],
    )
    assert read_time_range(
        spark, lake.silver, timestamp_at(90 * HOUR), timestamp_at(99 * HOUR)
    ).isEmpty()


def test_verification_reports_status_per_hourly_partition(spark, lake):
    lake.upload(
        make_raw_record(0),
        make_raw_record(HOUR),
        make_raw_record(HOUR),
        make_raw_record(2 * HOUR, category="a"),
        "{oops",
    )
    stored_records = [
        make_raw_record(0),
        make_raw_record(HOUR),
        make_raw_record(2 * HOUR, search_query="a"),
        make_raw_record(timestamp="unknown"),
    ]
    silver_df = to_silver(create_dataframe(spark, stored_records, RAW_SCHEMA))
    verification_df = verify_silver(read_lines(spark, lake.bronze), silver_df)
    assert dict(collect_rows(verification_df.select("hour", "status"))) == {
        "10": "equal",
        "11": "missing_rows",
        "12": "different_rows",
        None: "surplus_rows",
    }


def test_landed_records_include_all_raw_fields(spark, lake):
    schema = f"{', '.join(describe_schema(RAW_SCHEMA))}, landed_at timestamp_ntz"
    raw_df = create_dataframe(
        spark, [{"search_query": "a\nü", "landed_at": timestamp_at(300)}], schema
    )
    land_records(raw_df, lake.bronze)
    (file,) = list_data_files(lake.bronze)
    assert file.startswith("year=2025/month=12/day=01/hour=10/minute=05/")
    (line,) = (
        gzip.decompress(Path(lake.bronze, file).read_bytes()).decode().splitlines()
    )
    assert json.loads(line) == dict.fromkeys(RAW_FIELDS) | {"search_query": "a\nü"}


def test_lines_include_lineage_metadata(spark, lake):
    early_file = lake.upload("a", "", "c")
    late_file = lake.upload("d", landed=timestamp_at(330), end="\n")
    expected = [
        (early_file, line_no, START, line)
        for line_no, line in enumerate(["a", "", "c"], start=1)
    ]
    assert_rows(
        read_lines_with_lineage(spark, lake.bronze),
        [*expected, (late_file, 1, timestamp_at(300), "d")],
    )
    assert (
        read_lines_with_lineage(spark, lake.bronze, (START, timestamp_at(300))).count()
        == 3
    )


def test_valid_lines_are_blanked_before_line_numbering_shuffle(spark, lake):
    lake.upload(make_raw_record(), "{oops", make_raw_record())
    lines_df = read_lines_with_lineage(spark, lake.bronze, shorten=blank_kept_lines)
    assert_rows(
        lines_df.select("line_no", "raw_line"), [(1, ""), (2, "{oops"), (3, "")]
    )
    plan = get_physical_plan(lines_df)
    assert plan.index("Exchange") < plan.index("from_json")


def test_quarantine_stores_each_rejected_line_once(spark, lake):
    path = str(lake.home / "quarantine")
    first_file = lake.upload(make_raw_record(), "{oops", "{oops")
    quarantine(read_lines_with_lineage(spark, lake.bronze), path)
    second_file = lake.upload(make_raw_record(session_id=None))
    quarantine(read_lines_with_lineage(spark, lake.bronze), path)
    assert_rows(
        read_quarantine(spark, path, "string").select("file_id", "line_no", "reason"),
        [
            (first_file, 2, "malformed"),
            (first_file, 3, "malformed"),
            (second_file, 1, "missing_session_id"),
        ],
    )


def test_reregistering_table_only_adds_new_partitions(spark, lake):
    lake.upload(make_raw_record())
    table = register_staging_table(spark, lake.namespace, lake.bronze)
    lake.upload(make_raw_record(), landed=timestamp_at(300))
    assert spark.table(table).count() == 1
    for _ in range(2):
        assert register_staging_table(spark, lake.namespace, lake.bronze) == table
        assert_rows(spark.table(table).select("minute"), [("00",), ("05",)])


def test_reregistering_table_at_different_location_fails(spark, lake):
    register_analytics_table(spark, lake.namespace, lake.silver)
    with pytest.raises(ValueError, match="is registered over"):
        register_analytics_table(spark, lake.namespace, lake.gold)


def test_supports_paths_with_spaces_and_quotes(spark, lake):
    lake.silver = str(lake.home / "the shop's events")
    lake.upload(make_raw_record())
    for _ in range(2):
        load_all(spark, lake)
    assert read_stored_timestamps(spark, lake).count() == 1


def test_namespace_names():
    assert Namespace("web-shop").staging_table == "web_shop_staging.bronze_events"
    assert Namespace("web-shop").analytics_table == "web_shop_analytics.silver_events"
    with pytest.raises(ValueError):
        Namespace("two words")
