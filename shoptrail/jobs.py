"""Registries of reports, audits and streaming jobs, keyed by name and grouped by input type."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans.behaviour import carts, funnels, paths, search, sessions
from shoptrail.plans.etl import partitions
from shoptrail.plans.graphs import baskets, communities, identity, navigation
from shoptrail.plans.models import (
    anomalies,
    elasticity,
    forecast,
    product_vectors,
    propensity,
    recommendations,
    returning,
    search_category,
    segments,
)
from shoptrail.plans.quality import arrivals, drift, files, lines, quarantine, values
from shoptrail.plans.reports import audience, gold, products, revenue, sketches
from shoptrail.streaming import aggregates, dedup, items, visits

Report = Callable[..., DataFrame]


def _index_by_name(*reports: Report) -> dict[str, Report]:
    return {report.__name__: report for report in reports}


# Input: cleaned events.
EVENT_REPORTS = gold.GOLD_REPORTS | _index_by_name(
    partitions.partition_inventory,
    revenue.revenue_rollup,
    revenue.hourly_revenue_trend,
    revenue.revenue_anomaly_hours,
    products.daily_category_top_products,
    products.trending_products,
    products.product_revenue_pareto,
    products.product_price_history,
    audience.rolling_active_users,
    audience.weekly_cohort_retention,
    audience.user_rfm_scores,
    audience.sample_users,
    sketches.approx_daily_user_activity,
    sketches.approx_user_rollup,
    sketches.approx_revenue_quantiles,
    sketches.approx_frequent_searches,
    sketches.approx_audience_overlap,
    values.event_shape_audit,
    values.price_outliers,
    sessions.session_summary,
    sessions.user_visits,
    sessions.burst_users,
    funnels.ordered_funnel,
    carts.cart_abandonment,
    carts.open_carts,
    paths.event_transitions,
    paths.top_session_paths,
    search.search_performance,
    search.search_revenue_attribution,
    identity.identity_groups,
    navigation.product_pagerank,
    navigation.purchase_reach_probability,
    baskets.co_viewed_products,
    baskets.frequent_product_sets,
    anomalies.unusual_sessions,
    product_vectors.similar_products,
    segments.user_segments,
)

# Input: cleaned events and the product catalog.
CATALOG_REPORTS = _index_by_name(
    values.product_catalog_check,
    funnels.time_to_purchase,
    communities.product_communities,
    elasticity.price_elasticity,
)

# Input: cleaned events and the training cutoff timestamp.
PREDICTIONS = _index_by_name(
    forecast.hourly_revenue_forecast,
    propensity.purchase_propensity,
    recommendations.product_recommendations,
    returning.user_return_model,
    search_category.search_category_model,
)

# Input: raw lines with their source file, position and landing time.
LINE_AUDITS = _index_by_name(
    lines.ingest_audit,
    quarantine.rejected_lines,
    drift.schema_drift_report,
    drift.schema_conformance,
    files.repeated_files,
)

# Input: raw records with their landing time.
RECORD_AUDITS = _index_by_name(
    arrivals.late_event_routing,
    arrivals.arrival_lag_profile,
    arrivals.landing_gaps,
    values.field_profile,
)

# Input: a stream of raw records.
RECORD_STREAMS = {
    "hourly_revenue": aggregates.LiveHourlyRevenue,
    "distinct_events": dedup.DistinctEvents,
}

# Input: a stream of cleaned events.
EVENT_STREAMS = {
    "conversion_funnel": aggregates.LiveFunnel,
    "daily_user_activity": aggregates.LiveDailyActivity,
    "sliding_category_views": aggregates.SlidingCategoryViews,
    "user_visits": visits.LiveVisits,
    "view_purchase_matches": items.ViewPurchaseMatches,
    "abandoned_adds": items.AbandonedAdds,
}
