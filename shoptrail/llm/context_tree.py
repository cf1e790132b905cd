"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. A node represents one decision (the bit prefix of
the current byte) in one context (the preceding bytes). It mixes the Krichevsky-Trofimov estimate
``Pe`` of the bits observed in training with its children, which have one more byte of context::

    Pw(node) = Pe(node) / 2 + product of Pw(child) / 2

``Pe`` depends only on counts, not on order, so one aggregation per depth builds the exact tree.
The tree remains a DataFrame: no context is pruned, and nothing is collected or broadcast.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    max_by,
    posexplode,
    sequence,
    shiftright,
    transform,
    when,
)

from shoptrail.llm.batches import to_utf8_buffer
from shoptrail.llm.corpus import in_fold, read_documents
from shoptrail.llm.lookup import BLOCK_BYTES, KeyExtractor, count_keys, sum_over_keys
from shoptrail.llm.unigrams import TOKEN_EXTRACTOR, train_unigrams
from shoptrail.sources.scratch import materialize, stored_result

DEPTH = 4
# The context and the next byte must fit in one 64-bit key.
MAX_DEPTH = 6
_PADDING = 7


def _extract_byte_ngrams(depth: int, texts: pa.StringArray) -> pa.ListArray:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    padded = pc.binary_join_element_wise(
        "\n" * _PADDING, pc.binary_join(words, " "), "\n", ""
    )
    data, offsets = to_utf8_buffer(padded)
    windows = np.ndarray(len(data) - _PADDING, ">i8", data, strides=1)
    cross_text_indices = offsets[1:-1, None] - np.arange(1, _PADDING + 1)
    ngrams = np.delete(windows & (256 ** (depth + 1) - 1), cross_text_indices.ravel())
    return pa.ListArray.from_arrays(
        offsets - _PADDING * np.arange(len(offsets)), ngrams
    )


def byte_ngram_extractor(depth: int) -> KeyExtractor:
    """Build an extractor that packs each byte and its ``depth`` preceding bytes into an integer.

    Text is normalized by lowercasing A-Z and joining words with single spaces. A line feed marks
    the end of the text, and line feeds also pad the context before its start.
    """
    return KeyExtractor(
        "gram", "long", partial(_extract_byte_ngrams, depth), batch_bytes=3 * 2**19
    )


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Emit eight rows per n-gram. ``node`` packs the context, a sentinel 1 and the bit prefix."""
    byte = col("gram").bitwiseAND(255)
    bit_prefixes = [shiftright(byte + 256, 7 - position) for position in range(8)]
    return ngrams.withColumn("path", explode(array(*bit_prefixes))).select(
        *ngrams.columns,
        (col("gram") - byte + shiftright("path", 1)).alias("node"),
        col("path").bitwiseAND(1).alias("bit"),
    )


def _ancestor(depth: int) -> Column:
    return col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 8 for ten-digit accuracy."""
    z = x + 8
    series = 1 / (12 * z) - z**-3 / 360 + z**-5 / 1260
    rising_factorial = aggregate(
        sequence(lit(1), lit(7)), x, lambda acc, n: acc * (x + n)
    )
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _with_kt_estimate(nodes: DataFrame, name: str) -> DataFrame:
    """Add the logarithm of Γ(zeros + ½) Γ(ones + ½) / (π Γ(zeros + ones + 1))."""
    zeros = col("zeros") + 0.5
    ones = col("ones") + 0.5
    log_gammas = col(name)
    nodes = nodes.withColumn(
        name, transform(array(zeros, ones, zeros + ones), _log_gamma)
    )
    return nodes.withColumn(
        name, log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)
    )


def _compute_node_weights(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each node's bit counts and ``weight``, the fraction of ``Pw`` due to its ``Pe``."""
    ones = col("count") * col("bit")
    level = (
        _explode_bit_decisions(counts)
        .groupBy("node")
        .agg(F.sum(col("count") - ones).alias("zeros"), F.sum(ones).alias("ones"))
        .transform(_with_kt_estimate, "log_weighted")
        .withColumn("weight", lit(1.0))
    )
    levels = {depth: level}
    log_own = col("log_own")
    log_split = col("log_split")
    log_sum = greatest(log_own, log_split) + log1p(exp(-F.abs(log_own - log_split)))
    for parent_depth in reversed(range(depth)):
        levels[parent_depth] = level = (
            level.groupBy(_ancestor(parent_depth).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("log_split"),
            )
            .transform(_with_kt_estimate, "log_own")
            .withColumns(
                {
                    "log_weighted": log_sum - math.log(2),
                    "weight": exp(log_own - log_sum),
                }
            )
        )
    columns = ("node", "zeros", "ones", "weight")
    level_dfs = [
        level.select(lit(level_depth).alias("depth"), *columns)
        for level_depth, level in levels.items()
    ]
    return reduce(DataFrame.union, level_dfs)


def _compute_mixture_probabilities(nodes: DataFrame, depth: int) -> DataFrame:
    """Compute bit probabilities ``p0`` and ``p1`` with each node as the deepest matching context.

    Each ancestor contributes its weighted estimate. The remaining weight goes to unseen contexts,
    which assign equal probability to both bits.
    """
    smoothed_total = col("zeros") + col("ones") + 1
    mixture_weight = col("left") * col("weight")
    mixture_columns = {
        "p0": col("p0") + mixture_weight * (col("zeros") + 0.5) / smoothed_total,
        "p1": col("p1") + mixture_weight * (col("ones") + 0.5) / smoothed_total,
        "left": col("left") - mixture_weight,
    }
    levels = []
    for level_depth in range(depth + 1):
        level = nodes.filter(col("depth") == level_depth)
        if levels:
            parents = levels[-1].select(col("node").alias("parent"), *mixture_columns)
            level = level.withColumn("parent", _ancestor(level_depth - 1)).join(
                parents, "parent"
            )
        else:
            level = level.withColumns(
                {"p0": lit(0.0), "p1": lit(0.0), "left": lit(1.0)}
            )
        levels.append(
            level.withColumns(mixture_columns).select("depth", "node", *mixture_columns)
        )
    probabilities = [(col(name) + col("left") / 2).alias(name) for name in ("p0", "p1")]
    return reduce(DataFrame.union, levels).select("depth", "node", *probabilities)


@stored_result
def _build_nodes(counts: DataFrame, depth: int) -> DataFrame:
    return _compute_mixture_probabilities(
        materialize(_compute_node_weights(counts, depth)), depth
    )


@stored_result
def _code_lengths(ngrams: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    decisions = _explode_bit_decisions(ngrams.select("gram").distinct())
    leaves = nodes.filter(col("depth") == depth)
    bit_prob = when(col("bit") == 1, col("p1")).otherwise(col("p0"))
    leaf_probs = decisions.join(leaves, "node").select("gram", bit_prob.alias("chance"))
    ancestors = array(*[_ancestor(level_depth) for level_depth in range(depth + 1)])
    backoff_probs = (
        decisions.join(leaves, "node", "left_anti")
        .select("gram", "bit", "node", posexplode(ancestors).alias("depth", "ancestor"))
        .join(
            nodes.withColumnRenamed("node", "ancestor"), ["depth", "ancestor"], "left"
        )
        .groupBy("gram", "node")
        .agg(max_by(bit_prob, when(bit_prob.isNotNull(), col("depth"))).alias("chance"))
        .select("gram", coalesce("chance", lit(0.5)))
    )
    return (
        leaf_probs.union(backoff_probs)
        .groupBy("gram")
        .agg(F.sum(-log2("chance")).alias("bits"))
    )


@dataclass(frozen=True)
class ContextTree:
    """A trained model: the node table ``(depth, node, p0, p1)``, tree depth and n-gram counts."""

    nodes: DataFrame
    depth: int
    counts: DataFrame

    def code_lengths(self, documents: DataFrame) -> dict[KeyExtractor, DataFrame]:
        """Return the last byte's code length in ``bits`` for each training or input n-gram."""
        extractor = byte_ngram_extractor(self.depth)
        ngrams = self.counts.union(count_keys(documents, extractor))
        return {extractor: _code_lengths(ngrams, self.nodes, self.depth)}


def train_context_tree(documents: DataFrame, depth: int = DEPTH) -> ContextTree:
    """Train a context tree on the full text of all documents, including duplicate rows."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    counts = count_keys(documents, byte_ngram_extractor(depth))
    return ContextTree(_build_nodes(counts, depth), depth, counts)


def _score_columns() -> list[Column]:
    return [
        (-math.log10(2) * col("bits")).alias("score"),
        col("n_grams").alias("n_bytes"),
        (col("bits") / col("n_grams")).alias("bits_per_byte"),
    ]


def score_documents(
    documents: DataFrame, model: ContextTree, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte`` per row.

    The model is fixed during scoring, so identical texts get identical scores. Null or empty text
    is encoded as just the end-of-text byte. A model trained on no documents yields 8 bits per byte.
    """
    sums = sum_over_keys(documents, model.code_lengths(documents), block_bytes)
    return sums.select("doc_id", *_score_columns())


def evaluate_context_tree(
    documents: DataFrame, held_out: Column, depth: int = DEPTH
) -> DataFrame:
    """Score all rows with context-tree and unigram models trained on the rows not held out.

    ``held_out`` is a predicate on ``doc_id``. The output extends that of ``score_documents`` with
    the token count (``n_tokens``), the in-vocabulary token count (``n_known``), the total training
    token count (``train_tokens``) and the unigram log10 probability (``base_score``).
    """
    train_docs = documents.filter(~held_out)
    tree = train_context_tree(train_docs, depth)
    unigrams = train_unigrams(train_docs)
    lookup_tables = {
        **tree.code_lengths(documents.filter(held_out)),
        TOKEN_EXTRACTOR: unigrams.terms(),
    }
    return sum_over_keys(documents, lookup_tables).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.total).cast("long").alias("train_tokens"),
        unigrams.score().alias("base_score"),
        *_score_columns(),
    )


def run_context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of each document, holding out one of seven folds from training."""
    return evaluate_context_tree(read_documents(spark, data_dir), in_fold(7, 2))
