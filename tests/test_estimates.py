"""Tests comparing sketch estimates and user sampling with exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from shoptrail.plans.reports import audience, sketches
from shoptrail.sources.tables import read_events
from shoptrail.sql_text import load_sql
from tests.support import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_daily_activity(spark, data_dir):
    exact = collect_rows(run_sql(load_sql("daily_user_activity"), data_dir))
    actual = collect_rows(sketches.run_approx_daily_user_activity(spark, data_dir))
    assert {day: tuple(counts) for day, *counts in actual} == {
        day: (approx_count(users), approx_count(sessions), events)
        for day, users, sessions, events in exact
    }


def test_user_rollup(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, event_ts)::DATE, category, count(DISTINCT user_id), count(*)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM event_history)
        WHERE event_ts IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL
    """
    expected = {
        row[:3]: (approx_count(row[3]), row[4])
        for row in collect_rows(run_sql(sql, data_dir))
    }
    actual = collect_rows(sketches.run_approx_user_rollup(spark, data_dir))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_revenue_quantiles(spark, data_dir):
    sql = """
        SELECT category, list_sort(list(price * quantity)) FROM event_history
        WHERE event_type = 'purchase' AND price * quantity IS NOT NULL
        GROUP BY ALL
    """
    exact = dict(collect_rows(run_sql(sql, data_dir)))
    actual = collect_rows(sketches.run_approx_revenue_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in exact.items()
    }
    for category, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(exact[category], estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(exact[category], estimate)
                >= (quantile - 0.005) * count - 1
            )


def test_frequent_searches(spark, data_dir):
    sql = f"SELECT term, count(*) FROM ({load_sql('typed_searches')}) GROUP BY ALL"
    exact = dict(collect_rows(run_sql(sql, data_dir)))
    total = sum(exact.values())
    actual = collect_rows(sketches.run_approx_frequent_searches(spark, data_dir))
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for term, estimate, reported_total in actual:
        assert reported_total == total and exact[term] >= 0.001 * total
        assert abs(estimate - exact[term]) <= 0.001 * total


def test_finds_frequent_searches_when_long_tail_exceeds_sketch_capacity(spark):
    term_expr = (
        "CASE WHEN id % 500 < 3 THEN concat('top ', id % 500) ELSE string(id) END"
    )
    events_df = spark.range(400_000).selectExpr(
        "'search' AS event_type", f"{term_expr} AS search_query"
    )
    actual = {
        row[0]: row[1]
        for row in collect_rows(sketches.approx_frequent_searches(events_df))
    }
    assert actual == {f"top {n}": pytest.approx(800, abs=400) for n in range(3)}


def test_audience_overlap(spark, data_dir):
    sql = "SELECT category, list(user_id) FROM event_history WHERE category NOT NULL GROUP BY ALL"
    audiences = {
        category: set(users) for category, users in collect_rows(run_sql(sql, data_dir))
    }
    actual = collect_rows(sketches.run_approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for category_a, category_b, approx_union, approx_intersection in actual:
        exact_union = len(audiences[category_a] | audiences[category_b])
        assert abs(approx_union - exact_union) <= 0.05 * exact_union + 2
        assert (
            abs(
                approx_intersection - len(audiences[category_a] & audiences[category_b])
            )
            <= 0.08 * exact_union + 2
        )
        assert 0 <= approx_intersection <= approx_union


def test_sample_includes_all_rows_for_ten_percent_of_users(spark, medium_dir):
    events = collect_rows(run_sql("FROM event_history", medium_dir))
    sample = audience.run_user_sample_extract(spark, medium_dir).toArrow()
    user_count = len({row[1] for row in events})
    sampled_users = set(sample["user_id"].to_pylist())
    assert abs(len(sampled_users) - 0.1 * user_count) <= 1 + 1.2 * math.sqrt(user_count)
    assert_rows(sample, [row for row in events if row[1] in sampled_users])

    purchases_df = (
        read_events(spark, medium_dir).filter("event_type = 'purchase'").repartition(3)
    )
    expected = [
        row for row in events if row[1] in sampled_users and row[3] == "purchase"
    ]
    assert_rows(audience.sample_users(purchases_df), expected)
