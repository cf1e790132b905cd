import random
from collections import Counter

from pyspark.sql.functions import assert_true, lit

from shoptrail.llm.quality import (
    ABUSIVE,
    BASE_MEASURES,
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    evaluate_quality,
    filter_by_quality,
    profile_rules,
    run_quality_cascade,
)
from tests.llm.support import documents, make_edge_case_rows, prose, split_words
from tests.support import assert_rows, get_physical_plan, collect_rows


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|>",
        *[" "] * 4,
        "\n",
        "\n",
        "\t",
        "\r",
        "\u00a0",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ] + make_edge_case_rows(10_000)
    rows += [(200, "a a a"), (201, "a a a a"), (202, "go on " * 30_000)]
    result_df = evaluate_quality(
        documents(spark, rows), [TOO_SHORT], BASE_MEASURES, sample_rows=10
    )
    assert_rows(
        result_df.drop("rejected_by"),
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    clean_text = prose(1, 12)
    words = clean_text.split()
    # Synthetic texts, each deliberately degraded to trigger one rule. The None entry should pass.
    text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words * 2),
        "odd_word_length": " ".join(word * 4 for word in words),
        "symbols": clean_text.replace(" ", "# "),
        "duplicate_lines": "\nhome\n".join(words),
        "bullet_list": "\n".join(f"- {prose(seed, 1)}" for seed in range(9)),
        "teasers": "..\n".join(prose(seed, 1) for seed in range(9)),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": clean_text.upper(),
        "abusive": f"{clean_text} You stupid, worthless Idiots.",
        None: f"{clean_text} A closer look at an oxymoron.",
    }
    rows = list(enumerate(text_by_rule.values()))
    result_df = evaluate_quality(documents(spark, rows), [*RULES, ABUSIVE])
    assert_rows(result_df.select("doc_id", "rejected_by"), enumerate(text_by_rule))


def test_filter_preserves_all_columns_of_passing_rows(spark):
    passing_rows = [
        row for row in make_edge_case_rows(20) if len(split_words(row[1])) >= 50
    ]
    filtered_df = filter_by_quality(
        documents(spark, make_edge_case_rows(20)), [TOO_SHORT, REPETITIVE]
    )
    assert_rows(filtered_df, collect_rows(documents(spark, passing_rows)))
    assert filter_by_quality(documents(spark, []), [TOO_SHORT]).collect() == []


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, noop = (Rule(name, (), lit) for name in "abcd")
    costs = {noop: 0.5, expensive: 10.0, redundant: 2.0, cheap: 1.0}
    outcomes = {
        frozenset([cheap, redundant]): 30,
        frozenset([expensive]): 50,
        frozenset(): 20,
    }
    assert RuleProfile(costs, outcomes).cascade() == [cheap, expensive, noop, redundant]


def test_profiling_estimates_selectivity_from_bounded_sample(spark):
    rows = [(i, prose(i, 1 if i % 2 else 9)) for i in range(600)]
    profile = profile_rules(
        documents(spark, rows), [REPETITIVE, TOO_SHORT], sample_rows=200
    )
    assert 100 < sum(profile.outcomes.values()) <= 200
    assert (
        0.35
        < profile.outcomes[frozenset([TOO_SHORT])] / sum(profile.outcomes.values())
        < 0.65
    )
    assert profile.cascade() == [TOO_SHORT, REPETITIVE]


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "trap", ("word_chars",), lambda chars: assert_true(chars > 100).isNotNull()
    )
    profile = RuleProfile({TOO_SHORT: 1.0, raising_rule: 2.0}, {})
    monkeypatch.setattr("shoptrail.llm.quality.profile_rules", lambda *_: profile)
    result_df = evaluate_quality(
        documents(spark, [(1, "short"), (2, prose(2))]), [raising_rule, TOO_SHORT]
    )
    assert_rows(
        result_df.select("doc_id", "rejected_by"), [(1, "too_short"), (2, None)]
    )


def test_cascade_results_agree_with_labels(spark, medium_dir):
    result_df = run_quality_cascade(spark, medium_dir)
    rows = result_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    clean_kept = [row.kept for row in rows if row.quality and not row.base_failed]
    junk_kept = [row.kept for row in rows if not row.quality]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) and sum(junk_kept) <= 0.05 * len(
        junk_kept
    )
    flagged_labels = [row.toxic for row in rows if row.abusive]
    assert (
        all(flagged_labels) and len(flagged_labels) > sum(row.toxic for row in rows) / 2
    )
    assert not any(row.kept and row.base_failed for row in rows)
    plan = get_physical_plan(result_df)
    assert not any(op in plan for op in ("Python", "Arrow", "Pandas", "Join"))
