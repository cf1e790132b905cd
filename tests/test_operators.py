"""Compare operators with brute-force results on small inputs with hot keys, duplicates and ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
    xxhash64,
)

from shoptrail.operators import scans
from shoptrail.operators.communities import find_communities
from shoptrail.operators.components import connected_components
from shoptrail.operators.cooccurrence import cooccurrence
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.operators.joins import lookup_join, find_new_rows
from shoptrail.operators.neighbours import nearest_neighbours
from shoptrail.operators.propagation import propagate
from shoptrail.operators.ranking import exact_quantiles, rank_by_size
from shoptrail.operators.slicing import (
    SLICE,
    slice_and_collapse_duplicates,
    slice_in_order,
    slice_large_groups,
)
from shoptrail.operators.temporal import (
    is_followed_within,
    fill_as_of,
    join_within_horizon,
)
from shoptrail.session import changed_settings
from shoptrail.sources.scratch import materialize
from tests.support import (
    assert_rows,
    timestamp_at,
    create_dataframe,
    get_physical_plan,
    collect_rows,
)

HORIZON = timedelta(seconds=10)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)


def generate_skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(200)}"


def group_by_label(labels: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def get_max_slice_size(sliced_df) -> int:
    return sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]


def test_slice_large_groups_splits_only_hot_key(spark, rng):
    df = create_dataframe(
        spark,
        [(generate_skewed_key(rng), n) for n in range(9000)],
        "key string, at int",
    )
    sliced_df = slice_large_groups(df, ["key"], along="at")
    assert get_max_slice_size(sliced_df) < 9000 / 16
    slice_counts = sliced_df.groupBy("key").agg(count_distinct(SLICE).alias("slices"))
    assert_rows(slice_counts.where("slices > 1").select("key"), [("hot",)])


def test_slice_in_order_splits_ties_in_first_sort_column(spark):
    df = spark.range(9000).select(lit("all").alias("key"), col("id").cast("string"))
    assert get_max_slice_size(slice_in_order(df, ["key", "id"])) < 9000 / 16


def test_slicing_collapses_duplicate_rows(spark, rng):
    rows = [(generate_skewed_key(rng), n) for n in range(6000)] + [("hot", 77)] * 3000
    sliced_df = slice_and_collapse_duplicates(
        create_dataframe(spark, rows, "key string, at int"), ["key"], along="at"
    )
    assert get_max_slice_size(sliced_df) < 9000 / 16
    row_counts = sliced_df.groupBy("key", "at").agg(F.sum("copies"))
    assert_rows(row_counts, [(*row, count) for row, count in Counter(rows).items()])


def test_scans_carry_state_across_slices(spark, rng):
    rows = [
        (generate_skewed_key(rng), n, rng.choice([None, rng.randrange(-n, 99)]))
        for n in range(3000)
    ]
    df = create_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, at int, value int"
    )
    result = scans.scan_groups(
        slice_large_groups(df, ["key"], along="at"),
        ["key"],
        ["at"],
        before=scans.lag_value("value"),
        after=scans.lead_value("value"),
        lowest=scans.running_minimum("value"),
        so_far=scans.running_total("at"),
        total=scans.group_total("at"),
    )
    expected = []
    for key in {key for key, _, _ in rows}:
        _, positions, values = zip(*[row for row in rows if row[0] == key])
        running_min = accumulate(
            values, lambda *pair: min(set(pair) - {None}, default=None)
        )
        totals = [sum(positions)] * len(positions)
        lag_and_lead = (None, *values), (*values[1:], None)
        expected += zip(
            positions, *lag_and_lead, running_min, accumulate(positions), totals
        )
    assert_rows(
        result.select("at", "before", "after", "lowest", "so_far", "total"), expected
    )


def test_exact_quantiles(spark, rng):
    groups = {
        None: [rng.gauss(0, 1e6) for _ in range(2000)],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
        "pair": [1.0, 2.0],
        "single": [-7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_dataframe(
        spark, [*rows, ("only null", None)], "key string, value double"
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    def get_nearest_rank_value(values, percentile):
        return sorted(values)[math.ceil(len(values) * percentile / 100) - 1]

    expected = [
        (
            key,
            *[
                get_nearest_rank_value(values, percentile)
                for percentile in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "value", percentiles), expected)


def test_rank_by_size(spark, rng):
    rows = [(f"p{n}", rng.choice([1, rng.randrange(500)])) for n in range(1500)]
    ranked_df = rank_by_size(
        create_dataframe(spark, rows, "name string, size int"), "size", "name"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_rows(
        ranked_df.select("rank", "name"),
        enumerate([name for name, _ in sorted_rows], start=1),
    )


@pytest.mark.parametrize(("forward", "same_instant"), [(False, True), (True, False)])
def test_fill_as_of_uses_nearest_non_null_value(spark, rng, forward, same_instant):
    values = [None, None, None, "", "a", "b"]
    rows = [
        (rng.choice("aab"), timestamp_at(rng.randrange(900)), rng.choice(values))
        for _ in range(600)
    ]
    rows += [("a", timestamp_at(450), None)] * 300 + [("a", timestamp_at(450), "c")]

    def find_nearest_value(key, ts):
        gaps = [(t - ts if forward else ts - t, v) for k, t, v in rows if k == key]
        min_gap = timedelta(0) if same_instant else timedelta(microseconds=1)
        candidates = [
            (gap, v) for gap, v in gaps if v is not None and min_gap <= gap <= HORIZON
        ]
        return min(candidates)[1] if candidates else None

    df = create_dataframe(
        spark, rows, "key string, event_ts timestamp_ntz, mark string"
    )
    result = fill_as_of(
        df, ["key"], "mark", HORIZON, forward=forward, same_instant=same_instant
    )
    expected = Counter(
        (key, ts, find_nearest_value(key, ts)) for key, ts, v in rows if v is None
    )
    row_counts = result.groupBy(*df.columns).agg(F.sum("copies"))
    assert_rows(row_counts, [(*row, count) for row, count in expected.items()])


@pytest.mark.parametrize("same_instant", [True, False])
def test_temporal_joins_within_horizon(spark, rng, same_instant):
    rows = [(rng.choice("ab"), timestamp_at(rng.randrange(900))) for _ in range(300)]
    left_rows, right_rows = rows[:150], rows[150:]
    schema = "key string, event_ts timestamp_ntz"
    left_df = create_dataframe(spark, left_rows, schema)
    right_df = create_dataframe(spark, right_rows, schema)
    expected_pairs = [
        (key, left_ts, right_ts)
        for (key, left_ts), (right_key, right_ts) in product(left_rows, right_rows)
        if key == right_key and left_ts <= right_ts <= left_ts + HORIZON
    ]

    renamed_df = right_df.withColumnRenamed("event_ts", "then")
    assert_rows(
        join_within_horizon(
            left_df, renamed_df, ["key"], ("event_ts", "then"), HORIZON
        ),
        expected_pairs,
    )
    matched_rows = {
        (key, left_ts)
        for key, left_ts, right_ts in expected_pairs
        if same_instant or left_ts < right_ts
    }
    assert_rows(
        is_followed_within(
            left_df, right_df, ["key"], HORIZON, same_instant=same_instant, name="flag"
        ),
        [(*row, row in matched_rows) for row in left_rows],
    )


def test_lookup_join_allows_aqe_skew_handling(spark):
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    df = spark.range(300_000, numPartitions=16).select(
        key, xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with changed_settings(spark, skew_join_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
        )
        match_count_df = joined_df.select(count_if(col("value") == col("top")))
        assert match_count_df.collect() == [(200_001,)]
    assert "skew=true" in get_physical_plan(match_count_df)


@pytest.mark.parametrize(("max_hashes", "is_broadcast"), [(5, True), (4, False)])
def test_find_new_rows_broadcasts_only_within_limit(spark, max_hashes, is_broadcast):
    existing_df = materialize(
        spark.range(50_000).select(nullif("id", lit(0)).alias("id"))
    )
    incoming_df = create_dataframe(spark, [(None,), (0,), (0,), (7,), (-1,)], "id long")
    new_df = find_new_rows(
        materialize(incoming_df.coalesce(1)), existing_df, max_hashes
    )
    assert ("Broadcast" in get_physical_plan(new_df)) == is_broadcast
    assert_rows(new_df, [(0,), (-1,)])


def test_connected_components_on_chain_star_and_cycle_graphs(spark, rng):
    chain = rng.sample(range(400), 400)
    star = range(1000, 1400)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(-1, -2), (-2, -1), (-5, -5)]
    labels = collect_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int"))
    )
    assert group_by_label(labels) == {
        frozenset(chain),
        frozenset(star),
        frozenset({-1, -2}),
    }
    assert len(labels) == 802


def test_find_communities_separates_cliques_connected_by_hub(spark):
    cliques = [[f"{name}{n}" for n in range(8)] for name in "abcd"]
    edges = [(*pair, 3) for clique in cliques for pair in permutations(clique, 2)]
    edges += [
        (*p, 1)
        for clique in cliques
        for node in clique
        for p in permutations([node, "hub"])
    ]
    edges_df = create_dataframe(
        spark, edges, "source string, target string, weight long"
    )
    labels = collect_rows(find_communities(edges_df))
    assert group_by_label([row for row in labels if row[0] != "hub"]) == set(
        map(frozenset, cliques)
    )
    assert len(labels) == 33


def test_propagate_equals_repeated_matrix_products(spark):
    generator = np.random.default_rng(0)
    weights = generator.random((9, 9)) * (generator.random((9, 9)) < 0.4)
    values = generator.random(9)
    constant = generator.random(9)
    edges = [(int(s), int(t), float(weights[t, s])) for t, s in zip(*weights.nonzero())]
    result = propagate(
        create_dataframe(spark, edges, "source int, target int, weight double"),
        create_dataframe(spark, enumerate(values), "node int, value double"),
        create_dataframe(spark, enumerate(constant), "node int, value double"),
        steps=7,
    )
    for _ in range(7):
        values = constant + weights @ values
    assert_rows(result, enumerate(values.tolist()))


@pytest.fixture
def baskets(rng) -> list[list[str]]:
    items = ["", *"abcdefghijk"]
    return [
        items,
        items[1:],
        *(rng.sample(items, rng.randint(1, 6)) for _ in range(60)),
        ["rare"],
    ]


@pytest.fixture
def contents(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_dataframe(spark, rows, "basket int, item string")


@pytest.mark.parametrize("top", [None, 3])
def test_cooccurrence_across_multiple_tiles(contents, baskets, top):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        cooccurring = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 7
        )
        expected += [
            (item, other, -n, item_counts[item], item_counts[other])
            for n, other in cooccurring[:top]
        ]
    result = cooccurrence(contents, ["basket"], min_count=7, top=top, block_bits=2)
    columns = ["item", "other_item", "together", "baskets", "other_baskets"]
    assert_rows(result.select(*columns), expected)


def test_frequent_itemsets_of_every_size(contents, baskets):
    counts = Counter()
    for basket, size in product(baskets, range(2, 13)):
        counts.update(combinations(sorted(basket), size))
    expected = [(list(items), n) for items, n in counts.items() if n >= 3]
    assert max(len(items) for items, _ in expected) == 6
    assert_rows(frequent_itemsets(contents, ["basket"], min_count=3), expected)


def test_nearest_neighbours_are_exact_with_skewed_cell(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3))
    vectors[:100] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)

    vectors_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    result = nearest_neighbours(vectors_df, count=4, cell_size=10, block_size=40)
    result = result.sort("id", "rank").toPandas()
    assert np.allclose(result["similarity"], -np.sort(-similarity)[:, :4].ravel())
    assert np.allclose(
        result["similarity"], similarity[result["id"], result["other_id"]]
    )
    assert not result.duplicated(["id", "other_id"]).any()


@pytest.mark.parametrize(
    "id_step, recall, least", [(10, 0.95, 0.95), (10, 1, 1), (1, 0.95, 1)]
)
def test_search_budget_increases_to_meet_target_recall(spark, id_step, recall, least):
    vectors = np.random.default_rng(1).normal(size=(1000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top5_threshold = np.sort(vectors @ vectors.T)[:, -6]

    rows = [(index * id_step, vector) for index, vector in enumerate(vectors.tolist())]
    vectors_df = create_dataframe(spark, rows, "id long, vector array<double>")
    result = nearest_neighbours(
        vectors_df, count=5, budget=50, recall=recall
    ).toPandas()
    assert len(result) == 5 * len(vectors)
    assert (
        result["similarity"] >= top5_threshold[result["id"] // id_step] - 1e-9
    ).mean() >= least
