"""Personalized product recommendations from a first-order Markov model of product transitions.

The model starts from a product in the user's history and applies the transition probabilities
observed across all users. Probabilities are smoothed by absolute discounting: a discount below one
is subtracted from each count, and that mass is redistributed over all products by popularity.
Every observed transition therefore contributes, and the discount matters less as counts grow.

Scores are the product of two sparse matrices, user-by-product and product-by-product. It is
computed in bounded-size tiles that return only each user's top N, which avoids a row per path.
"""

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.functions.clock import instant
from shoptrail.functions.events import is_event_type, all_not_null, sum_or_zero
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import rank_by_size, top_n_per_group
from shoptrail.operators.scans import group_total
from shoptrail.plans.graphs.navigation import build_page_edges
from shoptrail.plans.models import CUT_OFF
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

RECOMMENDATIONS_PER_USER = 10
DISCOUNT = 0.75
# Pseudo-count added to each product's transition total to avoid overconfidence on sparse data.
PRIOR_TRANSITIONS = 5
# Approximate number of entries from each matrix per tile.
TILE_ENTRIES = 500_000
# Ranks start at 1, so row 0 of the transition matrix is reserved for product popularity.
_FALLBACK_SOURCE = 0


def _transition_probabilities(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from ``source`` rank to ``target`` rank."""
    edges = materialize(build_page_edges(events))
    ranks = products.select("product_id", "rank")
    totals = edges.groupBy("source").agg(
        (F.sum("moves") + PRIOR_TRANSITIONS).alias("total")
    )
    transitions = lookup_join(edges, totals, ["source"])
    for endpoint in ("source", "target"):
        transitions = (
            transitions.join(ranks.toDF(endpoint, "rank"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("rank", endpoint)
        )
    probability = ((col("moves") - DISCOUNT) / col("total")).alias("chance")
    popularity = col("audience") / col("all_audiences")
    fallback = products.select(lit(_FALLBACK_SOURCE), "rank", popularity)
    return transitions.select("source", "target", probability).union(fallback)


def _user_source_weights(history: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each user's ``weight`` per ``source``, assigning the remainder to the fallback."""
    outgoing_mass = transitions.groupBy("source").agg(F.sum("chance").alias("moved"))
    users = materialize(
        lookup_join(history, outgoing_mass, ["source"], "left")
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("total"),
            sum_or_zero(col("sessions") * col("moved")).alias("moved"),
        )
    )
    weight = (col("sessions") / col("total")).alias("weight")
    fallback = users.select(
        "user_id", lit(_FALLBACK_SOURCE), 1 - col("moved") / col("total")
    )
    return (
        history.join(users, "user_id")
        .select("user_id", "source", weight)
        .union(fallback)
    )


def _score_new_products(
    user_weights: DataFrame, transitions: DataFrame, count: int, tile_entries: int
) -> DataFrame:
    """Return the top ``count`` unseen products for each user and stripe of target products."""

    def score_tile(
        weights_pdf: pd.DataFrame, transitions_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if weights_pdf.empty or transitions_pdf.empty:
            return pd.DataFrame()
        sorted_pdf = transitions_pdf.sort_values(["source", "target"])
        sources = sorted_pdf["source"].to_numpy()
        targets = sorted_pdf["target"].to_numpy()
        probs = sorted_pdf["chance"].to_numpy()
        popular = targets[sources == _FALLBACK_SOURCE]
        all_seen = weights_pdf["source"].to_numpy()
        all_weights = weights_pdf["weight"].to_numpy()
        results = []
        for user_id, rows in weights_pdf.groupby("user_id").indices.items():
            rows = rows[np.argsort(all_seen[rows])]
            seen = all_seen[rows[1:]]
            weights = all_weights[rows[1:]]
            fallback_weight = all_weights[rows[0]]
            offsets = sources.searchsorted(seen)
            lengths = sources.searchsorted(seen, "right") - offsets
            edge_idx = np.repeat(offsets + lengths - lengths.cumsum(), lengths)
            edge_idx += np.arange(len(edge_idx))
            # Among products that no transition reaches, only the most popular can make the top N.
            candidate_pool = np.append(targets[edge_idx], popular[: len(seen) + count])
            candidates, inverse = np.unique(candidate_pool, return_inverse=True)
            scores = fallback_weight * probs[popular.searchsorted(candidates)]
            np.add.at(
                scores,
                inverse[: len(edge_idx)],
                probs[edge_idx] * np.repeat(weights, lengths),
            )
            unseen_idx = np.flatnonzero(~np.isin(candidates, seen))
            top_idx = unseen_idx[np.argsort(-scores[unseen_idx], kind="stable")[:count]]
            results += zip([user_id] * count, candidates[top_idx], scores[top_idx])
        return pd.DataFrame(results, columns=["user_id", "rank", "score"])

    parallelism = user_weights.sparkSession.sparkContext.defaultParallelism
    num_stripes = max(math.ceil(transitions.count() / tile_entries), 1)
    num_blocks = max(
        math.ceil(user_weights.count() / tile_entries),
        math.ceil(parallelism / num_stripes),
    )

    def group_by_tile(df: DataFrame, block: Column, stripe: Column) -> GroupedData:
        tiled = df.select(block.alias("block"), stripe.alias("stripe"), *df.columns)
        return tiled.groupBy("block", "stripe")

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    return (
        group_by_tile(
            user_weights,
            pmod(xxhash64("user_id"), num_blocks),
            explode_range(num_stripes),
        )
        .cogroup(
            group_by_tile(
                transitions, explode_range(num_blocks), col("target") % num_stripes
            )
        )
        .applyInPandas(score_tile, "user_id string, rank long, score double")
    )


def product_recommendations(
    events: DataFrame,
    cut_off: datetime = CUT_OFF,
    count: int = RECOMMENDATIONS_PER_USER,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Recommend the top unseen products to each user with history before ``cut_off``.

    ``hit`` indicates whether the user viewed, added or bought the product at or after the cutoff.
    """
    user_product_keys = ["user_id", "product_id"]
    is_before_cutoff = col("event_ts") < instant(cut_off)
    interactions = materialize(
        events.where(
            is_event_type(PAGE_VIEW, ADD_TO_CART, PURCHASE)
            & all_not_null("event_ts", "product_id")
        )
        .groupBy(*user_product_keys)
        .agg(
            count_distinct(when(is_before_cutoff, col("session_id"))).alias("sessions"),
            bool_or(~is_before_cutoff).alias("hit"),
        )
    )
    history = interactions.where(col("sessions") > 0).drop("hit")
    audiences = history.groupBy("product_id").agg(F.count("*").alias("audience"))
    products = materialize(
        rank_by_size(
            audiences, "audience", "product_id", all_audiences=group_total("audience")
        )
    )
    transitions = materialize(
        _transition_probabilities(events.where(is_before_cutoff), products)
    )
    ranked_history = history.join(products, "product_id").withColumnRenamed(
        "rank", "source"
    )
    user_weights = materialize(_user_source_weights(ranked_history, transitions))
    scored = _score_new_products(user_weights, transitions, count, tile_entries)
    return (
        top_n_per_group(scored, ["user_id"], [desc("score"), "rank"], count, "rec_rank")
        .join(products, "rank")
        .join(interactions.where("hit"), user_product_keys, "left")
        .select(
            "user_id",
            "rec_rank",
            "product_id",
            "score",
            all_not_null("hit").alias("hit"),
        )
    )


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products to each user."""
    return product_recommendations(read_events(spark, data_dir))
