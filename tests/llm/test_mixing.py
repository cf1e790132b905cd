from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shoptrail.llm.mixing import apportion, cyclic_weights, mix_sources
from tests.llm.support import documents, make_edge_case_rows, prose, split_words
from tests.support import assert_rows, create_dataframe, get_physical_plan, collect_rows

SOURCES = ["hot"] * 12 + ["a", "b", "Z", None]
ROWS = [(i, prose(i, 1 + i % 7), "en", SOURCES[i % 16]) for i in range(320)]
ROWS += [*make_edge_case_rows(30), (999, "", "en", "blank")]
BLOCK_WORDS = 16


def compute_expected_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name for name in weights if weights[name] * scale > 3 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * source_sizes[name]
            del weights[name]


def run_mix_sources(df, **options):
    weights_df = cyclic_weights(df)
    return mix_sources(
        df, weights_df, block_words=BLOCK_WORDS, shard_blocks=50, **options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(documents(spark, ROWS))


@pytest.fixture(scope="module")
def targets():
    source_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(split_words(text))
    return compute_expected_targets(source_sizes)


def test_apportion_matches_sequential_sainte_lague(spark):
    sources = [(1, 53.0, 999), (2, 24.0, 999), (3, 24.0, 999)]
    sources += [(4, 72.0, 30), (5, 0.1, 9), (6, 0.0, 9)]
    allocated, expected = Counter(), []
    for position in range(500):
        quotients = [
            (target / (2 * allocated[i] + 1), -i)
            for i, target, cap in sources
            if allocated[i] < cap
        ]
        selected = -max(quotients)[1]
        expected.append((selected, allocated[selected], position))
        allocated[selected] += 1
    df = create_dataframe(spark, sources, "source_no int, target double, most long")
    assert_rows(apportion(df, 500), expected)


def test_source_totals_are_within_one_block_of_targets(mix, targets):
    rows = mix.taken().collect()
    sampled_words = Counter()
    doc_sizes = [(row[0], len(split_words(row[1]))) for row in ROWS]
    assert Counter(row[:2] for row in rows) == Counter(doc_sizes)
    for row in rows:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert any(0 < row.target == 3 * row.source_size for row in rows)
    assert all(
        abs(sampled_words[source] - target) <= BLOCK_WORDS
        for source, target in targets.items()
    )
    assert not any(
        op in get_physical_plan(mix.taken()) for op in ("Python", "Arrow", "Pandas")
    )


def test_shards_get_proportional_quotas_of_full_blocks(mix, targets):
    quotas = mix.quotas().collect()
    for shard, source, blocks in quotas:
        if shard < max(quota.shard for quota in quotas):
            assert abs(blocks - 50 * targets[source] / sum(targets.values())) < 2
    block_sizes = defaultdict(int)
    for segment in sorted(mix.segments().collect(), key=lambda segment: segment.offset):
        assert (
            segment.offset == block_sizes[segment.shard, segment.source, segment.slot]
        )
        block_sizes[segment.shard, segment.source, segment.slot] += segment.words
    assert Counter(block[:2] for block in block_sizes) == {
        quota[:2]: quota.blocks for quota in quotas
    }
    # Only the last block of an exhausted source may be partial.
    assert sum(size != BLOCK_WORDS for size in block_sizes.values()) < len(targets)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    df = documents(spark, ROWS[::-1]).repartition(7)
    assert_rows(run_mix_sources(df).taken(), collect_rows(mix.taken()))
    assert set(collect_rows(run_mix_sources(df, seed=1).taken())) != set(
        collect_rows(mix.taken())
    )


def test_resample_drops_and_repeats_whole_documents_to_approximate_targets(
    spark, mix, targets
):
    df = documents(spark, ROWS)
    input_counts = Counter(df.collect())
    output_counts = Counter(mix.resample(df).collect())
    sampled_words = Counter()
    for row, copies in output_counts.items():
        assert copies <= 3 * input_counts[row]
        sampled_words[row.source] += copies * len(split_words(row.text))
    assert set(input_counts) - set(output_counts) and max(output_counts.values()) >= 3
    assert all(
        abs(sampled_words[source] - target) < 160 for source, target in targets.items()
    )


def test_sources_much_smaller_than_a_block_are_sampled_without_displacing_others(spark):
    small_rows = [
        (i, "a b c", "en", source) for i, source in enumerate([None, *"pqrst"])
    ]
    df = documents(
        spark, small_rows + [(i, "w " * 256, "en", "large") for i in range(10, 30)]
    )
    mix = mix_sources(df, cyclic_weights(df), block_words=512)
    sampled_words = dict(mix.taken().groupBy("source").sum("taken").collect())
    assert sampled_words == {"large": 5120} | {row[3]: 9 for row in small_rows}
    assert sorted(block.slot for block in mix.blocks.collect()) == list(range(16))
    assert_rows(
        mix.resample(df).where("doc_id < 10"),
        collect_rows(documents(spark, small_rows)) * 3,
    )


def test_handles_unweighted_sources_and_empty_input(spark):
    df = documents(spark, [(1, "a b", "en", "x"), (2, "c " * 20, "en", "y")])
    weights_df = create_dataframe(
        spark, [("x", 1.0), ("absent", 4.0)], "source string, weight double"
    )
    expected = [(1, 2, 2, 6.0, 6, "x"), (2, 20, 20, 0.0, 0, "y")]
    assert_rows(mix_sources(df, weights_df).taken(), expected)
    assert run_mix_sources(documents(spark, [])).taken().collect() == []


def test_resample_distributes_duplicate_rows_across_partitions(spark):
    df = documents(spark, [(1, "a b c")] * 500 + [(2, "d e")])
    resampled_df = mix_sources(
        df, cyclic_weights(df), share=2.0, block_words=1
    ).resample(df)
    assert resampled_df.dtypes == df.dtypes
    assert_rows(resampled_df, collect_rows(df) * 2)
    assert resampled_df.selectExpr("spark_partition_id()").distinct().count() > 2
