"""Evaluate models on held-out events and check for data leakage from the prediction period."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.clock import instant
from shoptrail.operators import neighbours
from shoptrail.plans.graphs.communities import run_product_communities
from shoptrail.plans.models import (
    CUT_OFF,
    anomalies,
    forecast,
    product_vectors,
    propensity,
    recommendations,
    returning,
    search_category,
    segments,
)
from shoptrail.schema import SESSION_KEYS
from shoptrail.sources.tables import read_events
from shoptrail.sql_text import load_sql
from tests.support import (
    assert_rows,
    timestamp_at,
    event,
    create_dataframe,
    collect_rows,
    run_sql,
)


def assert_non_model_columns_match(result, sql_name: str, data_dir: str) -> None:
    """Assert that the model-independent columns match the reference SQL query."""
    expected = run_sql(load_sql(sql_name), data_dir)
    assert_rows(result.select(expected.column_names), collect_rows(expected))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def is_before_cutoff():
    return col("event_ts") < instant(CUT_OFF)


def read_catalog_categories(data_dir: str) -> dict[str, str]:
    return dict(collect_rows(run_sql("FROM product_catalog", data_dir)))


@pytest.mark.parametrize(
    ("job", "facts", "outcome", "min_area"),
    [
        (propensity.run_purchase_propensity, "session_outcomes", "purchased", 0.6),
        (returning.run_user_return_model, "user_returns", "returned", 0.7),
    ],
)
def test_scores_meet_minimum_auc(spark, large_dir, job, facts, outcome, min_area):
    result = job(spark, large_dir).toArrow()
    assert_non_model_columns_match(result, facts, large_dir)
    predictions = result.to_pandas()
    assert predictions["score"].between(0, 1).all()
    assert area_under_roc(predictions["score"], predictions[outcome]) >= min_area


def test_propensity_uses_only_history_and_observation_window(spark, awkward_dir):
    events = read_events(spark, awkward_dir)
    result = propensity.purchase_propensity(events).toArrow()
    assert_non_model_columns_match(result, "session_outcomes", awkward_dir)

    session_start = F.min("event_ts").over(Window.partitionBy(*SESSION_KEYS))
    in_observation_window = (session_start >= instant(CUT_OFF)) & (
        col("event_ts") <= session_start + propensity.OBSERVATION_WINDOW
    )
    visible_events = events.withColumn(
        "visible", is_before_cutoff() | in_observation_window
    ).where("visible")
    leak_free_df = propensity.purchase_propensity(visible_events).drop("purchased")
    assert_rows(leak_free_df, collect_rows(result.drop_columns("purchased")))


def test_return_scores_ignore_events_after_cutoff(spark, awkward_dir):
    events = read_events(spark, awkward_dir)
    result = returning.user_return_model(events).toArrow()
    assert_non_model_columns_match(result, "user_returns", awkward_dir)
    leak_free_df = returning.user_return_model(events.where(is_before_cutoff())).drop(
        "returned"
    )
    assert_rows(leak_free_df, collect_rows(result.drop_columns("returned")))


def test_forecast_beats_four_week_mean_baseline(spark, large_dir):
    result = forecast.run_hourly_revenue_forecast(spark, large_dir).toArrow()
    assert_non_model_columns_match(result, "coming_week_revenue", large_dir)
    sql = f"""
        SELECT category, sum(price * quantity) / 672 FROM event_history
        WHERE event_type = 'purchase' AND event_ts >= '{CUT_OFF - timedelta(hours=672)}'
            AND event_ts < '{CUT_OFF}'
        GROUP BY ALL
    """
    predictions = result.to_pandas()
    baseline = (
        predictions["category"]
        .map(dict(collect_rows(run_sql(sql, large_dir))))
        .fillna(0)
    )
    actual = predictions["actual_revenue"]
    assert ((predictions["forecast_revenue"] - actual) ** 2).sum() < (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_ignores_events_after_cutoff(spark, awkward_dir):
    events = read_events(spark, awkward_dir)
    result = forecast.hourly_revenue_forecast(events).toArrow()
    assert_non_model_columns_match(result, "coming_week_revenue", awkward_dir)
    assert all(0 <= value < np.inf for value in result["forecast_revenue"].to_pylist())
    leak_free_df = forecast.hourly_revenue_forecast(
        events.where(is_before_cutoff())
    ).drop("actual_revenue")
    assert_rows(leak_free_df, collect_rows(result.drop_columns("actual_revenue")))


def test_forecast_downweights_old_purchases_and_tolerates_outlier_timestamps(spark):
    def make_purchase(days_ago, category):
        ts = CUT_OFF - timedelta(days=days_ago)
        return event(
            0, "purchase", event_ts=ts, category=category, quantity=1, price=24.0
        )

    purchases = [make_purchase(days, "daily") for days in [*range(1, 43), 20_000]]
    purchases += [make_purchase(35, "old"), make_purchase(2, "new")]
    forecast_df = forecast.hourly_revenue_forecast(create_dataframe(spark, purchases))
    avg_revenue = dict(
        collect_rows(forecast_df.groupBy("category").avg("forecast_revenue"))
    )
    assert 0 < avg_revenue["old"] < avg_revenue["new"] and avg_revenue[
        "daily"
    ] == pytest.approx(1, rel=0.02)


def test_search_category_meets_minimum_accuracy(spark, large_dir):
    result = search_category.run_search_category_model(spark, large_dir).toArrow()
    assert_non_model_columns_match(result, "viewed_after_search", large_dir)
    labelled = result.to_pandas().dropna(subset="viewed_category")
    assert (
        labelled["predicted_category"] == labelled["viewed_category"]
    ).mean() >= 0.65


def test_search_category_depends_only_on_query_text(spark, awkward_dir):
    result = search_category.run_search_category_model(spark, awkward_dir).toArrow()
    assert_non_model_columns_match(result, "viewed_after_search", awkward_dir)
    assert result["predicted_category"].null_count == 0
    assert (
        result.to_pandas().groupby("search_query")["predicted_category"].nunique() == 1
    ).all()


def test_search_model_does_not_train_on_views_after_cutoff(spark):
    events = [
        event(0, "search", search_query="soap"),
        event(1, category="bath"),
        event(99, "search", search_query="rake"),
        event(100, category="garden"),
        event(101, "search", search_query="rake"),
    ]
    result = search_category.search_category_model(
        create_dataframe(spark, events), cut_off=timestamp_at(100)
    )
    assert_rows(result, [("u", "s", timestamp_at(101), "rake", None, "bath")])


@pytest.mark.parametrize("data_dir", ["large_dir", "awkward_dir"])
def test_recommendations_rank_unseen_products_and_beat_bestsellers(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    history = collect_rows(run_sql(load_sql("products_before_and_after"), data_dir))
    user_counts = pd.Series(
        [product for _, past_products, _ in history for product in past_products]
    ).value_counts()
    bestsellers = sorted(
        user_counts.index, key=lambda product: (-user_counts[product], product)
    )
    result = recommendations.run_product_recommendations(spark, data_dir).toPandas()
    recs_by_user = (
        result.sort_values("rec_rank").groupby("user_id").agg(list).to_dict("index")
    )
    assert np.isfinite(result["score"]).all()

    expected_row_count = bestseller_hits = 0
    for user, past_products, future_products in history:
        past_products, future_products = set(past_products), set(future_products)
        baseline = [
            product
            for product in bestsellers[: len(past_products) + 10]
            if product not in past_products
        ][:10]
        expected_row_count += len(baseline)
        bestseller_hits += len(future_products.intersection(baseline))
        if baseline:
            ranks, products, scores, hits = recs_by_user[user].values()
            assert (
                ranks == list(range(1, len(baseline) + 1))
                and scores == sorted(scores)[::-1]
            )
            assert len(set(products) - past_products) == len(baseline)
            assert all(product in user_counts.index for product in products)
            assert hits == [product in future_products for product in products]
    assert len(result) == expected_row_count
    if len(history) >= 2000:
        assert result["hit"].sum() > bestseller_hits


def test_recommendations_match_dense_reference_including_rare_transitions(spark):
    rng = np.random.default_rng(0)
    sessions = [(0, 0, 1)] * 2000 + [(0, 0, 2)] * 10 + [(1, 0, 0)]
    sessions += [(rng.integers(2, 30), *rng.integers(0, 25, 2)) for _ in range(90)]
    events = []
    transitions = np.zeros((25, 25))
    interactions = np.zeros((30, 25))
    for session, (user, *products) in enumerate(sessions):
        ids = {"user_id": str(user), "session_id": str(session)}
        events += [
            event(step, product_id=str(p), **ids) for step, p in enumerate(products)
        ]
        transitions[products, products[::-1]] += products[0] != products[1]
        interactions[user, products] += 1
    probabilities = np.maximum(transitions - 0.75, 0) / (
        transitions.sum(axis=1, keepdims=True) + 5
    )
    assert 0 < probabilities[0, 2] < 0.01
    probabilities += np.outer(
        1 - probabilities.sum(axis=1),
        (interactions > 0).sum(axis=0) / (interactions > 0).sum(),
    )

    result = recommendations.product_recommendations(
        create_dataframe(spark, events), count=4, tile_entries=80
    )
    for user, user_recs in result.toPandas().sort_values("rec_rank").groupby("user_id"):
        user_history = interactions[int(user)]
        scores = np.where(
            user_history > 0, 0, user_history @ probabilities / user_history.sum()
        )
        assert np.allclose(user_recs["score"], np.sort(scores)[::-1][:4])
        assert np.allclose(
            user_recs["score"], scores[user_recs["product_id"].astype(int)]
        )


def test_segments_explain_half_of_the_variance(spark, medium_dir):
    result = segments.run_user_segments(spark, medium_dir).toArrow()
    assert_non_model_columns_match(result, "event_type_shares", medium_dir)
    users = result.to_pandas()
    features = users.filter(like="_share")
    assert set(users["segment"]) == {0, 1, 2, 3}
    assert (users.groupby(list(features))["segment"].nunique() == 1).all()
    squared_errors = (
        features - features.groupby(users["segment"]).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_communities_recover_catalog_categories_unsupervised(spark, large_dir):
    products = run_product_communities(spark, large_dir).toPandas()
    communities = products.groupby("community_id")["product_id"]
    assert products["product_id"].is_unique
    assert (communities.transform("size") == products["community_size"]).all()
    assert (communities.transform("min") == products["community_id"]).all()
    assert products["community_size"].median() >= 10
    categorized = products.dropna(subset="catalog_category")
    assert (
        categorized["catalog_category"] == categorized["main_category"]
    ).mean() >= 0.8


def test_similar_products_meet_recall_and_category_match_within_budget(
    spark, large_dir, monkeypatch
):
    original_search = neighbours._search
    comparisons = []

    def counting_search(probes, members, *sizes):
        comparisons.append(
            probes.select("cell").join(members.select("cell"), "cell").count()
        )
        return original_search(probes, members, *sizes)

    vectors_df = product_vectors.product_vectors(read_events(spark, large_dir))
    monkeypatch.setattr(neighbours, "_search", counting_search)
    monkeypatch.setattr(product_vectors, "product_vectors", lambda _: vectors_df)
    pairs = product_vectors.run_similar_products(spark, large_dir).toPandas()
    vectors = vectors_df.toPandas().set_index("product_id")["vector"]
    matrix = np.stack(vectors)
    top5_threshold = vectors.map(lambda vector: np.partition(matrix @ vector, -6)[-6])
    assert set(pairs["product_id"]) == set(vectors.index)
    assert (
        pairs["similarity"] >= pairs["product_id"].map(top5_threshold) - 1e-9
    ).mean() >= 0.9
    assert sum(comparisons) < 0.1 * len(vectors) ** 2
    pairs_by_product = pairs.sort_values("similar_rank").groupby("product_id")
    assert (pairs_by_product["similar_product_id"].nunique() == 5).all()
    assert pairs_by_product["similarity"].is_monotonic_decreasing.all()
    assert (pairs["product_id"] != pairs["similar_product_id"]).all()
    category_pairs = pairs[["product_id", "similar_product_id"]].map(
        read_catalog_categories(large_dir).get
    )
    categorized = category_pairs.dropna()
    assert (
        categorized["product_id"] == categorized["similar_product_id"]
    ).mean() >= 0.8


def test_injected_abusive_sessions_are_flagged_as_anomalies(spark, medium_dir):
    # Inject two synthetic sessions: a crawler, and purchases without any browsing.
    injected_events = [
        event(n / 2, user_id="crawler", product_id=f"p_{n}") for n in range(400)
    ]
    injected_events += [
        event(n, "purchase", user_id="buyer", quantity=1, price=1.0) for n in range(40)
    ]
    events = read_events(spark, medium_dir).unionByName(
        create_dataframe(spark, injected_events)
    )
    sessions = anomalies.unusual_sessions(events).toPandas()
    assert len(sessions) == events.select(*SESSION_KEYS).distinct().count()
    is_injected = sessions["user_id"].isin(["crawler", "buyer"])
    assert (
        sessions["is_unusual"][is_injected].all()
        and sessions["is_unusual"].mean() < 0.05
    )
    assert sessions["score"][is_injected].min() > sessions["score"].quantile(0.99)
