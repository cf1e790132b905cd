"""Test that physical plans scale to large data and that every job handles empty input."""

import re

import pytest

from shoptrail import jobs
from shoptrail.plans.etl.cleaning import derive_columns, run_silver_transform
from shoptrail.plans.quality.lines import ingest_audit
from shoptrail.plans.reports import gold
from shoptrail.sources.bronze import (
    read_lines,
    read_lines_with_lineage,
    repartition_for_parsing,
)
from shoptrail.sources.tables import read_events, read_raw_records, read_table
from tests.support import (
    assert_scalable,
    get_physical_plan,
    make_raw_record,
    running_ahead,
)

ALL_JOBS = {
    **jobs.EVENT_REPORTS,
    **jobs.CATALOG_REPORTS,
    **jobs.PREDICTIONS,
    **jobs.LINE_AUDITS,
    **jobs.RECORD_AUDITS,
}


@pytest.mark.parametrize(
    ("report", "columns", "pushed_filter"),
    [
        (gold.conversion_funnel, ["event_type", "product_id"], "IsNotNull(product_id)"),
        (
            gold.hourly_revenue,
            ["event_ts", "event_type", "quantity", "price"],
            "purchase",
        ),
        (gold.top_products, ["event_type", "product_id", "category"], "page_view"),
        (
            gold.category_performance,
            ["event_ts", "event_type", "category"],
            "IsNotNull(category)",
        ),
        (gold.daily_user_activity, ["event_ts", "user_id", "session_id"], ""),
    ],
)
def test_gold_report_scans_once_with_pruning_and_pushdown(
    spark, small_dir, report, columns, pushed_filter
):
    plan = get_physical_plan(report(read_events(spark, small_dir)))
    ((filters, schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", schema) == columns
    assert pushed_filter in filters and "partial_" in plan


@pytest.mark.parametrize("report", [gold.conversion_funnel, gold.top_products])
def test_top_n_report_avoids_global_sort(spark, small_dir, report):
    assert "TakeOrderedAndProject" in get_physical_plan(
        report(read_events(spark, small_dir))
    )


def test_cleaning_avoids_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(run_silver_transform(spark, small_dir))


def test_audit_parses_each_line_once_without_line_numbering(spark, lake):
    lake.upload(make_raw_record())
    plan = get_physical_plan(ingest_audit(read_lines_with_lineage(spark, lake.bronze)))
    # A single plan node routes each line to the default parser or the one for numeric edge cases.
    (parse_node,) = [node for node in plan.splitlines() if "from_json" in node]
    assert (
        "explode(array(if (RLIKE" in parse_node and parse_node.count("from_json") == 2
    )
    assert "Window" not in plan


def test_repartitions_before_parsing_only_with_fewer_files_than_cores(spark, lake):
    def is_shuffled() -> bool:
        return "Exchange" in get_physical_plan(
            repartition_for_parsing(read_lines(spark, lake.bronze))
        )

    cores = spark.sparkContext.defaultParallelism
    lake.upload(make_raw_record())
    assert is_shuffled() == (cores > 1)
    for _ in range(cores - 1):
        lake.upload(make_raw_record())
    assert not is_shuffled()


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    events = derive_columns(read_events(spark, empty_dir))
    catalog = read_table(spark, empty_dir, "product_catalog")
    inputs = {
        **dict.fromkeys(jobs.CATALOG_REPORTS, (events, catalog)),
        **dict.fromkeys(
            jobs.LINE_AUDITS, (read_table(spark, empty_dir, "bronze_lines"),)
        ),
        **dict.fromkeys(jobs.RECORD_AUDITS, (read_raw_records(spark, empty_dir),)),
    }

    def run_job(name):
        result = ALL_JOBS[name](*inputs.get(name, (events,)))
        assert_scalable(result)
        return result.collect()

    with running_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_on_empty_tables(request, empty_results, name):
    rows = empty_results[request.node.nodeid].result()
    assert len(rows) == (9 if name == "field_profile" else 0)
