"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from shoptrail.sources.folders import Folder
from shoptrail.sources.reach import (
    MAX_RANGES,
    hash_slot,
    build_hour_filter,
    build_slot_filter,
)
from shoptrail.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from shoptrail.sources.stored import _BatchTable
from shoptrail.sources.tables import read_events, read_raw_records
from shoptrail.sql_text import load_sql
from shoptrail.streaming import aggregates, dedup, items, visits
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    event,
    create_dataframe,
    get_physical_plan,
    running_ahead,
)

JOBS = [
    (aggregates.LiveHourlyRevenue, read_raw_records, "feed_hourly_revenue"),
    (aggregates.LiveFunnel, read_events, "funnel_by_product"),
    (aggregates.SlidingCategoryViews, read_events, "sliding_category_views"),
    (aggregates.LiveDailyActivity, read_events, "daily_user_activity"),
    (dedup.DistinctEvents, read_raw_records, "distinct_events"),
    (visits.LiveVisits, read_events, "live_visits"),
    (items.ViewPurchaseMatches, read_events, "view_purchase_matches"),
    (items.AbandonedAdds, read_events, "abandoned_adds"),
]
DAY = 86_400


def replay_shuffled_with_failure(source_df, job_class):
    """Replay the input out of order in three micro-batches, failing once between write and commit."""

    class FailAfterWriteJob(job_class):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            raise InterruptedError("made-up failure")

    spark = source_df.sparkSession
    input_dir = scratch_folder(spark)
    job_dir = scratch_folder(spark)

    def process_available(job):
        query = job.start(spark.readStream.schema(source_df.schema).parquet(input_dir))
        query.awaitTermination()
        return query.lastProgress.numInputRows

    for batch_index in range(3):
        in_batch = pmod(xxhash64("_metadata.row_index"), 3) == batch_index
        source_df.filter(in_batch).write.mode("append").parquet(input_dir)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                process_available(FailAfterWriteJob(spark, job_dir))
        else:
            rows_read = process_available(job_class(spark, job_dir))
            assert (
                rows_read == source_df.filter(in_batch).count()
            ), "the batch was not read exactly once"
    return (
        job_class(spark, job_dir)
        .result()
        .withColumnRenamed("timestamp", "event_time")
        .toArrow()
    )


@pytest.fixture(scope="module")
def stream_results(request, spark, awkward_dir):
    def run_replay(job_class, read, **_):
        return replay_shuffled_with_failure(read(spark, awkward_dir), job_class)

    with running_ahead(request, run_replay) as futures:
        yield futures


@pytest.mark.parametrize(("job_class", "read", "sql"), JOBS)
def test_out_of_order_input_matches_sql_after_restart(
    request, stream_results, awkward_dir, job_class, read, sql
):
    assert_matches_sql(
        stream_results[request.node.nodeid].result(), load_sql(sql), awkward_dir
    )


def test_batch_filters_prune_unrelated_hours_and_slots(spark):
    hourly_events = [event(hour * 3600) for hour in range(500)]
    stored_df = materialize(create_dataframe(spark, hourly_events).coalesce(1))
    hour_filter = build_hour_filter(
        create_dataframe(spark, [event(1800), event(DAY + 1800)]), timedelta(minutes=30)
    )
    assert sorted(hour_filter.days) == [
        timestamp_at(0).date(),
        timestamp_at(DAY).date(),
    ]
    filtered_df = stored_df.filter(hour_filter.condition).select("event_ts")
    assert_rows(
        filtered_df,
        [(timestamp_at(seconds),) for seconds in (0, 3600, DAY, DAY + 3600)],
    )
    assert "GreaterThanOrEqual(event_ts" in get_physical_plan(filtered_df)

    sparse_df = create_dataframe(spark, hourly_events[:: 400 // MAX_RANGES // 2])
    assert sparse_df.filter(
        ~build_hour_filter(sparse_df, timedelta(0)).condition
    ).isEmpty()
    null_day = lit(None).cast("date").alias("event_day")
    null_day_df = spark.range(5000).select("id", null_day, hash_slot(null_day, "id"))
    assert (
        0
        < null_day_df.filter(
            build_slot_filter(null_day_df.filter("id = 7")).condition
        ).count()
        < 50
    )


def test_batches_clean_up_scratch_tables(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    events_df = create_dataframe(spark, [event(0)])
    events_df.write.parquet(input_dir)
    scratch_root = Folder(spark, spark.conf.get(CHECKPOINT_SETTING))
    entries_before = scratch_root.names()
    job = visits.LiveVisits(spark, str(tmp_path / "job"))
    job.start(
        spark.readStream.schema(events_df.schema).parquet(input_dir)
    ).awaitTermination()
    assert job.result().count() == 1 and scratch_root.names() == entries_before


def test_late_event_merges_multi_day_visit_with_next_visit(spark, tmp_path):
    job = visits.LiveVisits(spark, str(tmp_path))
    visit_end = 4 * DAY
    first_batch = [
        event(seconds) for seconds in [*range(0, visit_end + 1, 1800), visit_end + 3600]
    ]
    job.apply_batch(job.prepare(create_dataframe(spark, first_batch)), 0)
    assert job.result().count() == 2

    job.apply_batch(job.prepare(create_dataframe(spark, [event(visit_end + 1800)])), 1)
    assert_rows(
        job.result(),
        [
            (
                "u",
                timestamp_at(0),
                timestamp_at(visit_end + 3600),
                len(first_batch) + 1,
                0.0,
            )
        ],
    )


@pytest.mark.parametrize("job_class", [visits.LiveVisits, items.ViewPurchaseMatches])
def test_handles_min_and_max_sentinel_timestamps(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))
    for batch_id, event_type in enumerate(["page_view", "purchase"]):
        events = [
            event(0, event_type, event_ts=ts) for ts in (datetime.min, datetime.max)
        ]
        job.apply_batch(job.prepare(create_dataframe(spark, events)), batch_id)
    assert job.result().count() == 2


@pytest.fixture
def written_plans(monkeypatch, stored_plans) -> list[str]:
    """Capture the physical plans of the test's scratch table and batch writes."""
    original_write = _BatchTable._write

    def capture_plan_and_write(table, batch_id, df, *options):
        stored_plans.append(get_physical_plan(df))
        original_write(table, batch_id, df, *options)

    monkeypatch.setattr(_BatchTable, "_write", capture_plan_and_write)
    return stored_plans


def apply_events(spark, job, batch_id, events):
    job.apply_batch(job.prepare(create_dataframe(spark, events)), batch_id)


def fail_before_result_write(spark, job, batch_id, events):
    """Inject a failure after a batch writes its events but before it writes its result."""
    original_write = _BatchTable._write

    def write_or_fail(table, *args):
        if table._root.path.endswith("/result"):
            raise InterruptedError("made-up failure")
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(_BatchTable, "_write", write_or_fail)
        apply_events(spark, job, batch_id, events)


def test_matching_uses_one_state_lookup_and_one_inner_join(
    spark, tmp_path, written_plans
):
    job = items.ViewPurchaseMatches(spark, str(tmp_path))
    apply_events(spark, job, 0, [event(0), event(30, "purchase")])
    written_plans.clear()
    apply_events(spark, job, 1, [event(10), event(20, "purchase")])
    plans = "".join(written_plans)
    assert len(re.findall(r"\[_key#\d+\], LeftSemi", plans)) == 1
    assert plans.count("Inner") == 1
    assert job.result().count() == 4


def test_matches_are_written_once_despite_duplicates_null_keys_and_retry(
    spark, tmp_path
):
    job = items.ViewPurchaseMatches(spark, str(tmp_path))
    first_batch = [event(0), event(30, "purchase")]
    for column in ("user_id", "session_id", "product_id", "event_ts"):
        first_batch += [
            event(0, **{column: None}),
            event(30, "purchase", **{column: None}),
        ]
    second_batch = [*first_batch, event(10), event(20, "purchase")] * 2
    apply_events(spark, job, 0, first_batch * 2)
    fail_before_result_write(spark, job, 1, second_batch)
    apply_events(spark, job, 1, second_batch)
    apply_events(spark, job, 2, [])
    expected = [
        ("u", "s", "p", timestamp_at(view_sec), timestamp_at(purchase_sec))
        for view_sec in (0, 10)
        for purchase_sec in (20, 30)
    ]
    assert_rows(job.result(), expected)


def test_alert_is_emitted_immediately_and_retracted_permanently(spark, tmp_path):
    job = items.AbandonedAdds(spark, str(tmp_path))
    cart_add = event(0, "add_to_cart")

    job.apply_batch(
        job.prepare(
            create_dataframe(spark, [cart_add, event(3600.000001, "purchase")])
        ),
        0,
    )
    assert_rows(job.result(), [("u", "s", "p", timestamp_at(0), timestamp_at(3600))])

    job.apply_batch(
        job.prepare(create_dataframe(spark, [event(3600, "remove_from_cart")])), 1
    )
    job.apply_batch(job.prepare(create_dataframe(spark, [cart_add])), 2)
    assert job.result().isEmpty()


def test_alerts_are_computed_without_rereading_the_batch(
    spark, tmp_path, written_plans
):
    job = items.AbandonedAdds(spark, str(tmp_path))
    events = [event(0, "add_to_cart"), event(10, "purchase"), event(20, "add_to_cart")]
    apply_events(spark, job, 0, events)
    # Only the stored alerts to re-evaluate and the purchase/removal bounds are materialized.
    assert not [
        plan for plan in written_plans[:-1] if "FileScan" in plan or "Join" in plan
    ]
    assert written_plans[-1].count("LeftOuter") == 1
    assert_rows(job.result(), [("u", "s", "p", timestamp_at(20), timestamp_at(3620))])


def test_alerts_stay_open_despite_unrelated_purchases_duplicates_null_keys_and_retry(
    spark, tmp_path
):
    job = items.AbandonedAdds(spark, str(tmp_path))
    null_overrides = [
        {column: None} for column in ("user_id", "session_id", "product_id", "event_ts")
    ]
    cart_adds = [event(0, "add_to_cart", **fields) for fields in [{}, *null_overrides]]
    purchases = [event(10, "purchase", **fields) for fields in [{}, *null_overrides]]
    apply_events(
        spark,
        job,
        0,
        [*cart_adds, event(20, "add_to_cart"), event(30, "add_to_cart")] * 2,
    )
    second_batch = [*purchases, event(30, "add_to_cart")] * 2
    fail_before_result_write(spark, job, 1, second_batch)
    apply_events(spark, job, 1, second_batch)
    apply_events(spark, job, 2, [event(5, "add_to_cart")])
    apply_events(spark, job, 3, [])
    open_alerts = [("u", "s", 20), ("u", "s", 30), (None, "s", 0), ("u", None, 0)]
    assert_rows(
        job.result(),
        [
            (*ids, "p", timestamp_at(seconds), timestamp_at(seconds + 3600))
            for *ids, seconds in open_alerts
        ],
    )


def test_job_keeps_running_with_trigger_interval(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    events_df = create_dataframe(spark, [event(0)])
    events_df.write.parquet(input_dir)
    job = aggregates.LiveFunnel(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.schema(events_df.schema).parquet(input_dir), every="1 second"
    )
    try:
        query.processAllAvailable()
        events_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().first()["views"] == 2
