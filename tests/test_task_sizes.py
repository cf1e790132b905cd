"""Test that window operations scale by task count, not task size, without changing results."""

import random

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from shoptrail.operators import slicing
from shoptrail.operators.scans import running_total, scan_groups
from shoptrail.plans.behaviour import paths
from shoptrail.session import changed_settings
from shoptrail.sources.tables import read_events
from shoptrail.sql_text import load_sql
from tests.support import assert_matches_sql, event, get_physical_plan, write_tables

SLICE_ROWS = 500
SLICERS = {
    "large_groups": lambda df: slicing.slice_large_groups(df, ["key"], along="id"),
    "folded": lambda df: slicing.slice_and_collapse_duplicates(df, ["key"], along="id"),
    "in_order": lambda df: slicing.slice_in_order(df, ["key", "id"]),
}


@pytest.fixture(autouse=True)
def small_slices(spark, monkeypatch):
    monkeypatch.setattr(slicing, "SLICE_ROWS", SLICE_ROWS)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def write_sessions(data_dir, hot_share: float) -> str:
    rng = random.Random(0)
    events = [
        event(
            rng.randrange(600),
            rng.choice(["page_view", "search", "purchase"]),
            session_id="hot" if rng.random() < hot_share else f"s{rng.randrange(2000)}",
            price=2.5,
            quantity=1,
        )
        for _ in range(8000)
    ]
    return write_tables(data_dir, event_history=events)


@pytest.mark.parametrize("total", [4000, 16_000])
@pytest.mark.parametrize("slicer", SLICERS)
def test_rows_per_task_stay_bounded_as_input_grows(spark, slicer, total):
    df = spark.range(total).withColumn("key", floor(col("id") / 4))
    numbered_df = scan_groups(
        SLICERS[slicer](df), ["key"], ["id"], number=running_total(lit(1))
    )
    actual = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert actual["task"].value_counts().max() < 2 * SLICE_ROWS
    assert sorted(zip(actual["id"], actual["number"])) == [
        (n, n % 4 + 1) for n in range(total)
    ]


def test_path_chunks_are_built_in_small_tasks_after_one_shuffle(spark, tmp_path):
    events_df = read_events(spark, write_sessions(tmp_path, hot_share=0))
    chunks_df = paths._build_path_chunks(events_df, paths.STEPS_PER_CHUNK)
    chunk_tasks_df = chunks_df.withColumn("task", spark_partition_id())
    assert len({row.task for row in chunk_tasks_df.collect()}) > events_df.count() / (
        2 * SLICE_ROWS
    )
    assert get_physical_plan(chunk_tasks_df).count("Exchange") == 1


@pytest.mark.parametrize("hot_share", [0, 1 / 3])
def test_top_paths_match_sql_across_many_tasks(spark, tmp_path, hot_share):
    data_dir = write_sessions(tmp_path, hot_share)
    actual = paths.run_top_session_paths(spark, data_dir)
    assert_matches_sql(actual, load_sql("top_session_paths"), data_dir)
