"""Compare each job's output with its reference SQL query on sample and edge-case data."""

import pytest

from shoptrail.plans.behaviour import carts, funnels, paths, search, sessions
from shoptrail.plans.etl import (
    batch,
    cleaning,
    landing,
    partitions,
    publishing,
    rehearsal,
    steps,
)
from shoptrail.plans.graphs import baskets, identity, navigation
from shoptrail.plans.maintenance import (
    backfill,
    erasure,
    evolution,
    expiry,
    gold_tables,
    merge,
)
from shoptrail.plans.models import elasticity
from shoptrail.plans.quality import (
    arrivals,
    drift,
    files,
    lines,
    quarantine,
    values,
    verification,
)
from shoptrail.plans.reports import audience, gold, products, revenue
from shoptrail.sql_text import load_sql
from shoptrail.streaming import aggregates, dedup, items, visits
from tests.support import assert_matches_sql, running_ahead

ORDERED_JOBS = [
    (gold.run_conversion_funnel, "conversion_funnel"),
    (gold.run_hourly_revenue, "hourly_revenue"),
    (gold.run_top_products, "top_products"),
    (gold.run_category_performance, "category_performance"),
    (gold.run_daily_user_activity, "daily_user_activity"),
    (steps.run_preview_rows, "preview_rows"),
]
JOBS = [
    (cleaning.run_silver_transform, "silver_transform"),
    (steps.run_filter_required_keys, "filter_required_keys"),
    (steps.run_normalize_text, "normalize_text"),
    (steps.run_parse_event_ts, "parse_event_ts"),
    (steps.run_cast_measures, "cast_measures"),
    (steps.run_clean_measures, "clean_measures"),
    (steps.run_calendar_parts, "calendar_parts"),
    (steps.run_derive_revenue, "derive_revenue"),
    (revenue.run_revenue_rollup, "revenue_rollup"),
    (revenue.run_hourly_revenue_trend, "hourly_revenue_trend"),
    (revenue.run_revenue_anomaly_hours, "revenue_anomaly_hours"),
    (products.run_daily_category_top_products, "daily_category_top_products"),
    (products.run_trending_products, "trending_products"),
    (products.run_product_revenue_pareto, "product_revenue_pareto"),
    (products.run_product_price_history, "product_price_history"),
    (audience.run_rolling_active_users, "rolling_active_users"),
    (audience.run_weekly_cohort_retention, "weekly_cohort_retention"),
    (audience.run_user_rfm_scores, "user_rfm_scores"),
    (lines.run_ingest_audit, "ingest_audit"),
    (drift.run_schema_drift_report, "schema_drift_report"),
    (drift.run_schema_conformance, "schema_conformance"),
    (files.run_file_count_reconciliation, "file_count_reconciliation"),
    (files.run_repeated_files, "repeated_files"),
    (arrivals.run_late_event_routing, "late_event_routing"),
    (arrivals.run_arrival_lag_profile, "arrival_lag_profile"),
    (arrivals.run_landing_gaps, "landing_gaps"),
    (values.run_bronze_field_profile, "bronze_field_profile"),
    (values.run_event_shape_audit, "event_shape_audit"),
    (values.run_product_catalog_check, "product_catalog_check"),
    (values.run_price_outliers, "price_outliers"),
    (sessions.run_session_summary, "session_summary"),
    (sessions.run_user_visits, "user_visits"),
    (sessions.run_burst_users, "burst_users"),
    (funnels.run_ordered_funnel, "ordered_funnel"),
    (funnels.run_time_to_purchase, "time_to_purchase"),
    (carts.run_cart_abandonment, "cart_abandonment"),
    (carts.run_open_carts, "open_carts"),
    (paths.run_event_transitions, "event_transitions"),
    (paths.run_top_session_paths, "top_session_paths"),
    (search.run_search_performance, "search_performance"),
    (search.run_search_revenue_attribution, "search_revenue_attribution"),
    (identity.run_identity_groups, "identity_groups"),
    (navigation.run_product_pagerank, "product_pagerank"),
    (navigation.run_purchase_reach_probability, "purchase_reach_probability"),
    (baskets.run_co_viewed_products, "co_viewed_products"),
    (baskets.run_frequent_product_sets, "frequent_product_sets"),
    (elasticity.run_price_elasticity, "price_elasticity"),
]
WRITE_JOBS = [
    (batch.run_silver_batch_etl, "loaded_lines"),
    (rehearsal.run_silver_incremental_etl, "loaded_lines"),
    (rehearsal.run_silver_restart_recovery, "silver_restart_recovery"),
    (rehearsal.run_load_history, "load_history"),
    (publishing.run_bronze_to_gold, "control_totals"),
    (landing.run_bronze_landing_write, "bronze_landing_write"),
    (landing.run_staging_table_scan, "staging_table_scan"),
    (landing.run_bronze_partitions, "bronze_partitions"),
    (partitions.run_analytics_table_partitions, "analytics_table_partitions"),
    (partitions.run_silver_time_range_scan, "silver_time_range_scan"),
    (quarantine.run_bronze_quarantine, "bronze_quarantine"),
    (quarantine.run_quarantine_repair, "repaired_lines"),
    (verification.run_silver_verification, "verified_partitions"),
    (backfill.run_silver_day_backfill, "silver_day_backfill"),
    (merge.run_silver_dedup_merge, "silver_dedup_merge"),
    (expiry.run_bronze_expiry, "rows_around_expiry"),
    (erasure.run_silver_user_erasure, "rows_around_erasure"),
    (evolution.run_silver_schema_evolution, "lines_with_client_columns"),
    (gold_tables.run_gold_hourly_revenue_upsert, "gold_hourly_revenue_upsert"),
    (gold_tables.run_gold_daily_activity_refresh, "gold_daily_activity_refresh"),
    (gold_tables.run_user_profile_upsert, "user_profile_upsert"),
    (aggregates.run_stream_hourly_revenue, "feed_hourly_revenue"),
    (aggregates.run_stream_conversion_funnel, "funnel_by_product"),
    (aggregates.run_stream_sliding_category_views, "sliding_category_views"),
    (aggregates.run_stream_daily_user_activity, "daily_user_activity"),
    (dedup.run_stream_dedup_events, "distinct_events"),
    (visits.run_stream_user_visits, "live_visits"),
    (items.run_stream_view_purchase_match, "view_purchase_matches"),
    (items.run_stream_abandoned_adds, "abandoned_adds"),
]
CASES = [
    *[
        (*job, dataset)
        for job in ORDERED_JOBS + JOBS
        for dataset in ("sample", "awkward")
    ],
    *[
        (*job, dataset)
        for job in WRITE_JOBS
        for dataset in ("sample", "awkward", "empty")
    ],
]


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def job_results(request, spark, folders):
    with running_ahead(
        request, lambda job, data, **_: job(spark, folders[data]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize(("job", "sql", "data"), CASES)
def test_job_matches_reference_sql(request, job_results, folders, job, sql, data):
    actual = job_results[request.node.nodeid].result()
    assert_matches_sql(
        actual, load_sql(sql), folders[data], ordered=(job, sql) in ORDERED_JOBS
    )
