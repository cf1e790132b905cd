"""Test that exploratory analyses recover known patterns from synthetic data with edge-case rows."""

import random

import numpy as np
import pytest

from shoptrail.plans.graphs.communities import product_communities
from shoptrail.plans.models.anomalies import unusual_sessions
from shoptrail.plans.models.forecast import hourly_revenue_forecast
from shoptrail.plans.models.product_vectors import similar_products
from shoptrail.plans.models.recommendations import product_recommendations
from shoptrail.plans.models.segments import user_segments
from shoptrail.plans.reports.audience import sample_users
from shoptrail.schema import EVENT_TYPES
from tests.support import (
    assert_rows,
    timestamp_at,
    event,
    create_dataframe,
    collect_rows,
)

HOUR = 3600
DAY = 24 * HOUR
PRODUCTS_BY_CATEGORY = {
    "bath": ["", *(f"b{n}" for n in range(6))],
    "garden": [f"g{n}" for n in range(7)],
}
CATEGORY_BY_PRODUCT = {
    product: category
    for category, products in PRODUCTS_BY_CATEGORY.items()
    for product in products
}
EDGE_CASE_ROWS = [
    event(None, user_id="", session_id="", product_id="never timed"),
    event(0, user_id="", session_id="", product_id=None),
    event(0, user_id="", session_id="alone", product_id="viewed alone"),
    event(0, user_id="", session_id="alone", product_id="viewed alone"),
    event(1, "purchase\t", user_id="odd type", product_id="b0"),
]


@pytest.fixture
def browsing() -> list[dict]:
    """Return the edge-case rows plus events for sessions that each browse a single category."""
    rng = random.Random(0)
    return EDGE_CASE_ROWS + [
        event(step * 40, user_id=f"{category}{user_index}", product_id=product)
        for category, products in PRODUCTS_BY_CATEGORY.items()
        for user_index in range(60)
        for step, product in enumerate(rng.sample(products, rng.randint(3, 5)))
    ]


def test_communities_match_categories_and_reveal_miscategorized_product(
    spark, browsing
):
    catalog_categories = {
        product: category
        for product, category in CATEGORY_BY_PRODUCT.items()
        if product != "b0"
    }
    catalog_categories["g0"] = "bath"
    catalog = create_dataframe(
        spark, catalog_categories.items(), "product_id string, category string"
    )
    assert_rows(
        product_communities(create_dataframe(spark, browsing), catalog),
        [
            (
                p,
                catalog_categories.get(p),
                min(PRODUCTS_BY_CATEGORY[category]),
                7,
                category,
                6 / 7,
            )
            for p, category in CATEGORY_BY_PRODUCT.items()
        ],
    )


def test_similar_products_share_category(spark, browsing):
    pairs = collect_rows(similar_products(create_dataframe(spark, browsing)))
    expected_ranks = [
        (product, rank) for product in CATEGORY_BY_PRODUCT for rank in range(1, 6)
    ]
    assert sorted(row[:2] for row in pairs) == sorted(expected_ranks)
    assert all(
        CATEGORY_BY_PRODUCT[product] == CATEGORY_BY_PRODUCT[other]
        for product, _, other, _ in pairs
    )


def test_recommendations_match_browsed_category_and_ignore_events_after_cutoff(
    spark, browsing
):
    future_events = [
        event(DAY + n, user_id="bath0", product_id=f"{'bg'[n % 2]}1")
        for n in range(500)
    ]
    result = product_recommendations(
        create_dataframe(spark, browsing + future_events),
        cut_off=timestamp_at(DAY),
        count=2,
    )
    recommendations = collect_rows(
        result.where("user_id != ''").select("user_id", "product_id")
    )
    assert len(recommendations) == 2 * 120
    assert all(
        user.startswith(CATEGORY_BY_PRODUCT[product])
        for user, product in recommendations
    )


def test_only_crawler_session_is_flagged_as_anomaly(spark, browsing):
    crawler_events = [
        event(n / 10, user_id="crawler", product_id=f"p{n}") for n in range(900)
    ]
    sessions = unusual_sessions(
        create_dataframe(spark, browsing + crawler_events)
    ).toPandas()
    assert len(sessions) == 120 + 3 + 1 and np.isfinite(sessions["score"]).all()
    assert list(sessions["user_id"][sessions["is_unusual"]]) == ["crawler"]


def test_segments_group_users_by_dominant_event_type(spark):
    events = EDGE_CASE_ROWS + [
        event(None, event_type, user_id=f"{dominant_type} {event_count}")
        for dominant_type in EVENT_TYPES[:4]
        for event_count in range(8, 14)
        for event_type in [dominant_type] * event_count + ["search", "unknown"]
    ]
    segment_by_user = dict(
        collect_rows(
            user_segments(create_dataframe(spark, events)).select("user_id", "segment")
        )
    )
    assert (
        "odd type" not in segment_by_user
        and segment_by_user.pop("") == segment_by_user["page_view 8"]
    )
    assert (
        len({(user.split()[0], segment) for user, segment in segment_by_user.items()})
        == 4
    )
    assert set(segment_by_user.values()) == {0, 1, 2, 3}


def test_forecast_captures_daily_seasonality(spark):
    purchase = {
        "event_type": "purchase",
        "category": "bath",
        "quantity": 1,
        "price": 2.0,
    }
    events = [event(day * DAY + 3 * HOUR, **purchase) for day in range(28)] * 50
    events += [
        *EDGE_CASE_ROWS,
        event(None, **purchase),
        event(0, **purchase | {"price": None}),
    ]
    forecast_df = hourly_revenue_forecast(
        create_dataframe(spark, events), cut_off=timestamp_at(28 * DAY)
    )
    expected = {
        timestamp_at(28 * DAY + n * HOUR): 100 if n % 24 == 3 else 0 for n in range(168)
    }
    result = dict(collect_rows(forecast_df.select("hour_start", "forecast_revenue")))
    assert result == pytest.approx(expected, abs=2)


def test_user_samples_are_nested_from_rate_zero_to_one(spark, browsing):
    events = create_dataframe(spark, browsing)
    small_sample, large_sample = (
        set(collect_rows(sample_users(events, rate))) for rate in (0.2, 0.6)
    )
    assert sample_users(events, 0).isEmpty() and set() < small_sample < large_sample
    assert_rows(sample_users(events, 1), collect_rows(events))
    with pytest.raises(ValueError):
        sample_users(events, 10)
