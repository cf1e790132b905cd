"""Filter documents with a cascade of quality rules, using only DataFrame operations.

Evaluation short-circuits at the first rule that rejects a document. Rules are profiled on a sample
and ordered by rejections per unit cost. The order affects the runtime and the reported rejection
reason, but never whether a document passes.
"""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from shoptrail.llm.corpus import (
    bounded_sample,
    text_or_empty,
    read_documents,
    repartition_if_small,
)
from shoptrail.llm.text_measures import MEASURES
from shoptrail.sources.scratch import materialize, scratch_scope

SAMPLE_ROWS = 2000
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Timings below this many seconds are noise.
_MIN_RULE_COST = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection condition on one or more of the ``MEASURES``."""

    name: str
    measures: tuple[str, ...]
    condition: Callable[..., Column]

    def rejects(self, reported: Sequence[str]) -> Column:
        """Build the rejection predicate on ``text``, reusing the ``reported`` measure columns."""
        values = [
            col(name) if name in reported else _measure(name, col("text"))
            for name in self.measures
        ]
        return coalesce(self.condition(*values), lit(False))


def ratio_rule(
    name: str,
    numerator: str,
    denominator: str,
    least: float = 0,
    most: float = math.inf,
) -> Rule:
    """Build a rule that rejects ratios outside ``[least, most]``. A zero denominator passes."""
    return Rule(
        name,
        (numerator, denominator),
        lambda a, b: ~try_divide(a, b).between(least, most),
    )


TOO_SHORT = Rule("too_short", ("n_words",), lambda n_words: n_words < 50)
REPETITIVE = ratio_rule("repetitive", "n_repeat_words", "n_words", most=0.5)
# Thresholds follow Rae et al. (2021) wherever theirs are language-independent.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    ratio_rule("odd_word_length", "word_chars", "n_words", least=3, most=10),
    ratio_rule("symbols", "n_symbols", "n_words", most=0.1),
    ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.3),
    ratio_rule("bullet_list", "n_bullet_lines", "n_lines", most=0.9),
    ratio_rule("teasers", "n_ellipsis_lines", "n_lines", most=0.3),
    ratio_rule("few_letters", "n_letter_words", "n_words", least=0.8),
    ratio_rule("shouting", "n_capital_runs", "n_words", most=0.5),
)
# This rule is opt-in: abusive text can be well written, and some corpora need it.
ABUSIVE = ratio_rule("abusive", "n_insults", "n_words", most=0.005)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: each rule's cost in seconds, and row counts per set of rejecting rules."""

    costs: Mapping[Rule, float]
    outcomes: Mapping[frozenset[Rule], int]

    def cascade(self) -> list[Rule]:
        """Order rules greedily by rejections per cost, counting only rows that pass earlier rules."""
        ordered_rules = []

        def score_rule(rule: Rule) -> tuple[float, float]:
            num_rejected = sum(
                row_count
                for rejecting_rules, row_count in self.outcomes.items()
                if rule in rejecting_rules and rejecting_rules.isdisjoint(ordered_rules)
            )
            return num_rejected / self.costs[rule], -self.costs[rule]

        while remaining_rules := [
            rule for rule in self.costs if rule not in ordered_rules
        ]:
            ordered_rules.append(max(remaining_rules, key=score_rule))
        return ordered_rules


def _measure(name: str, text: Column) -> Column:
    return MEASURES[name](text).cast("long")


def _with_measures(documents: DataFrame, reported: Sequence[str]) -> DataFrame:
    df = documents.select(struct("*").alias("row"), text_or_empty())
    return df.withColumns({name: _measure(name, col("text")) for name in reported})


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Time each rule and count its rejections on at most ``sample_rows`` documents.

    The ``reported`` measures are computed for all rows anyway, so rule costs exclude them.
    """
    with scratch_scope():
        sampled_documents = bounded_sample(
            documents.select("doc_id", "text"), sample_rows
        )
        sample = materialize(_with_measures(sampled_documents, reported).drop("row"))

        def time_expression(expr: Column) -> float:
            writer = sample.select(expr, "text").write.format("noop").mode("append")
            start = time.perf_counter()
            writer.save()
            return time.perf_counter() - start

        predicates = {rule: rule.rejects(reported) for rule in rules}
        counts = (
            sample.select(array(*predicates.values()).alias("flags"))
            .groupBy("flags")
            .count()
        )
        outcomes = {
            frozenset(rule for rule, flag in zip(predicates, flags) if flag): row_count
            for flags, row_count in counts.collect()
        }
        overhead = min(time_expression(lit(True)) for _ in range(2))
        costs = {
            rule: max(time_expression(predicates[rule]) - overhead, _MIN_RULE_COST)
            for rule in rules
        }
    return RuleProfile(costs, outcomes)


def _apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    reported: Sequence[str],
    sample_rows: int,
) -> DataFrame:
    reason = when(lit(False), lit(""))
    for rule in profile_rules(documents, rules, reported, sample_rows).cascade():
        reason = reason.when(rule.rejects(reported), rule.name)
    return _with_measures(repartition_if_small(documents), reported).withColumn(
        "rejected_by", reason
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``reported`` measures and rejecting rule (``rejected_by``).

    ``rejected_by`` is null if the text passes. Null text is treated as empty, and so is too short.
    Rows are evaluated independently, including duplicates. Tied rules keep their input order.
    """
    evaluated = _apply_rules(
        documents.select("doc_id", "text"), rules, reported, sample_rows
    )
    return evaluated.select("row.doc_id", *reported, "rejected_by")


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule."""
    evaluated = _apply_rules(documents, rules, ("n_words",), sample_rows)
    # Using a filter here would make Spark recompute the word count for every rule.
    return evaluated.select(inline(when(isnull("rejected_by"), array("row"))))


def run_quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, pass status, and flags for short, repetitive or abusive text."""
    reported = (*BASE_MEASURES, "n_insults")
    return evaluate_quality(read_documents(spark, data_dir), reported=reported).select(
        "doc_id",
        *BASE_MEASURES,
        (TOO_SHORT.rejects(reported) | REPETITIVE.rejects(reported)).alias(
            "base_failed"
        ),
        isnull("rejected_by").alias("kept"),
        ABUSIVE.rejects(reported).alias("abusive"),
    )
