"""End-to-end CLI tests on real directories. The malformed and schema-drift lines are synthetic."""

import pytest

from shoptrail.cli import main
from shoptrail.sources.silver import DataLossError
from tests.support import (
    assert_rows,
    timestamp_at,
    list_data_files,
    create_dataframe,
    make_raw_record,
)


@pytest.fixture
def run(spark, lake):
    """Run a CLI command, filling in path and namespace options from the test lake."""
    option_values = {
        "--bronze": lake.bronze,
        "--silver": lake.silver,
        "--gold": lake.gold,
        "--progress": lake.progress,
        "--namespace": lake.namespace.name,
        "--quarantine": str(lake.home / "quarantine"),
    }

    def run_command(*args: str) -> None:
        main(
            [
                f"{arg}={option_values[arg]}" if arg in option_values else arg
                for arg in args
            ]
        )

    return run_command


@pytest.fixture
def result(spark, run, tmp_path_factory):
    """Run a CLI command and read the Parquet data it wrote to ``--output``."""

    def read_result(*args: str):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        run(*args, "--output", output_path)
        return spark.read.parquet(output_path)

    return read_result


@pytest.fixture
def upload(lake) -> str:
    purchase = make_raw_record(60, event_type="purchase", quantity=2, price=5.0)
    return lake.upload(
        make_raw_record(0),
        purchase,
        "{oops",
        make_raw_record(3600, user_id=None, userId="v"),
        landed=timestamp_at(3900),
    )


def test_daily_operations_end_to_end(run, result, lake, upload, capsys):
    table_options = ("--bronze", "--silver", "--namespace")
    run("load-new", *table_options, "--progress")
    lake.upload(make_raw_record(120), landed=timestamp_at(4200))
    run("load-new", *table_options, "--progress")
    assert_rows(
        result("load-history", "--progress"), [(0, 4, 1, 2, 1), (1, 1, 0, 1, 0)]
    )

    run("compact", "--silver")
    assert len(list_data_files(lake.silver)) == 1
    run("backfill", "--bronze", "--silver", "--day", "2025-12-01")
    run("quarantine", "--bronze", "--quarantine")
    for _ in range(2):
        run("repair", "--quarantine", "--silver")
    mismatches_df = result("verify", "--bronze", "--silver").select("hour", "status")
    assert_rows(mismatches_df, [("11", "surplus_rows")])
    with pytest.raises(DataLossError):
        run("backfill", *table_options, "--day", "2025-12-01")
    run("backfill", *table_options, "--quarantine", "--day", "2025-12-01")
    assert result("verify", "--bronze", "--silver", "--quarantine").isEmpty()
    statement = (
        "SELECT date(event_ts) AS day, count(DISTINCT user_id) AS users, "
        "count_if(event_type = 'page_view') AS views FROM silver_events GROUP BY date(event_ts)"
    )
    assert_rows(
        result("sql", statement, *table_options), [(timestamp_at(0).date(), 2, 3)]
    )

    run("publish", "--silver", "--gold")
    assert "daily_user_activity" in capsys.readouterr().out


def test_added_column_and_user_erasure_persist_after_backfill_and_expiry(
    spark, run, result, lake
):
    table_options = ("--bronze", "--silver", "--namespace")
    users_path = str(lake.home / "users")
    lake.upload(
        make_raw_record(0, app={"build": 7}), make_raw_record(1, user_id="crawler")
    )
    run("load-all", *table_options)
    run(
        "add-columns",
        "--silver",
        "--namespace",
        "--column",
        "build",
        "app.build",
        "int",
    )
    create_dataframe(spark, [("crawler",)], "user_id string").write.parquet(users_path)
    run(
        "erase",
        "--silver",
        "--namespace",
        "--users",
        users_path,
        "--disposal",
        str(lake.home / "bin"),
    )
    assert result("verify", "--bronze", "--silver").isEmpty()
    run("backfill", *table_options, "--day", "2025-12-01")
    run("expire", "--bronze", "--namespace", "--keep-days", "1")
    assert (
        not list_data_files(lake.bronze)
        and result("audit", "ingest_audit", "--bronze").isEmpty()
    )
    assert_rows(
        result("sql", "SELECT user_id, build FROM silver_events", *table_options),
        [("u", 7)],
    )


def test_reports_and_predictions(spark, run, result, lake, upload):
    run("load-all", "--bronze", "--silver", "--namespace")
    run("rebuild", "--bronze", "--silver", "--namespace", "--gold")
    assert len(list_data_files(lake.gold)) == 5
    time_range_args = ("--between", "2025-12-01T10:00:30", "2025-12-02")
    funnel_df = result("report", "conversion_funnel", "--silver", *time_range_args)
    assert_rows(funnel_df, [("p", 0, 0, 1, 0.0, 0.0, 0.0)])

    catalog_path = str(lake.home / "catalog")
    create_dataframe(
        spark, [("p", "bath")], "product_id string, category string"
    ).write.parquet(catalog_path)
    delays_df = result(
        "report", "time_to_purchase", "--silver", "--catalog", catalog_path
    )
    assert_rows(delays_df, [("bath", 1, 1, 60.0, 60.0)])
    scores_df = result(
        "predict", "user_return_model", "--silver", "--cut-off", "2025-12-02"
    )
    assert_rows(scores_df.drop("score"), [("u", timestamp_at(60), False)])


def test_report_fails_when_required_catalog_is_missing(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "price_elasticity", "--silver")
    assert "needs --catalog" in capsys.readouterr().err


def test_audits(spark, result, lake, upload):
    assert_rows(
        result("audit", "schema_conformance", "--bronze"), [(upload, 4, 1, 0, 1, False)]
    )
    routing_df = result("audit", "late_event_routing", "--bronze").select(
        "hour", "hours_late"
    )
    assert_rows(routing_df, [("10", 1)])

    receipts_path = str(lake.home / "receipts")
    schema = "object_key string, event_count bigint"
    create_dataframe(spark, [(f"events/{upload}", 5)], schema).write.parquet(
        receipts_path
    )
    reconciliation_df = result("reconcile", "--bronze", "--receipts", receipts_path)
    assert_rows(reconciliation_df, [(upload, f"events/{upload}", 5, 4, 2, "short")])


@pytest.mark.parametrize("job", ["hourly_revenue", "user_visits"])
def test_streams_resume_from_checkpoint(result, lake, upload, job):
    command = ("stream", job, "--bronze", "--home", str(lake.home / "job"))
    assert result(*command).count() == 1
    lake.upload(make_raw_record(7200, event_type="purchase"))
    assert result(*command).count() == 2
