"""Tests that hot keys are detected and the result stays small enough to broadcast."""

import pytest
from pyspark.sql.functions import col, when

from shoptrail.operators import groups
from shoptrail.sources.scratch import materialize
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("max_crowds", "expected"), [(9, [(-1,), (-2,)]), (1, [(-1,)])]
)
def test_find_hot_keys_returns_most_frequent_keys_up_to_limit(
    spark, monkeypatch, max_crowds, expected
):
    monkeypatch.setattr(groups, "MAX_CROWDS", max_crowds)
    row_id = col("id")
    key = when(row_id % 2 == 0, -1).when(row_id % 10 == 1, -2).otherwise(row_id)
    skewed_df = materialize(spark.range(100_000).select(key.alias("key")))
    assert_rows(groups.find_hot_keys(skewed_df, "key").select("key"), expected)
