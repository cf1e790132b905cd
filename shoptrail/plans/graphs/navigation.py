"""Build and analyze the graph of transitions between product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    substr,
    when,
)

from shoptrail.functions.events import is_event_type, all_not_null, sum_or_zero
from shoptrail.operators.propagation import propagate
from shoptrail.operators.scans import lead_value, scan_groups
from shoptrail.operators.slicing import slice_and_collapse_duplicates
from shoptrail.schema import PAGE_VIEW, PURCHASE, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

DAMPING = 0.85
PAGERANK_STEPS = 20
REACH_STEPS = 15

# Prefix product nodes so that no product ID can collide with the synthetic base node.
_PRODUCT_NODE_PREFIX = "product "
_BASE_NODE = "base"


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count within-session transitions from a view of ``source`` to a view of another product.

    Every viewed product appears as a source: views that lead to no other product are counted
    under a null ``target``.
    """
    order_cols = ["event_ts", "product_id"]
    views = events.filter(is_event_type(PAGE_VIEW) & all_not_null(*order_cols)).select(
        *SESSION_KEYS, *order_cols
    )
    deduped_views = slice_and_collapse_duplicates(views, SESSION_KEYS, along="event_ts")
    return (
        scan_groups(
            deduped_views,
            SESSION_KEYS,
            order_cols,
            next_product=lead_value("product_id"),
        )
        .groupBy(
            col("product_id").alias("source"),
            nullif("next_product", "product_id").alias("target"),
        )
        .agg(count("*").alias("moves"))
    )


def build_page_edges(events: DataFrame) -> DataFrame:
    """Build a symmetric edge list of product pairs, with ``moves`` summed over both directions."""
    forward_edge = struct("source", "target")
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return (
        count_page_transitions(events)
        .filter(all_not_null("target"))
        .select(inline(array(forward_edge, reverse_edge)), "moves")
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"))
    )


def product_pagerank(
    events: DataFrame, steps: int = PAGERANK_STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute the PageRank of every viewed product over ``steps`` iterations. Scores sum to 1.

    Each iteration gives all products the same base score: the teleport term plus an equal share of
    the dangling nodes' scores. The base is linear in the previous iteration's values, so it is
    modeled as a synthetic node, which avoids a global aggregation per iteration.
    """
    prefixed_cols = {
        name: concat(lit(_PRODUCT_NODE_PREFIX), name) for name in ("source", "target")
    }
    transitions = materialize(count_page_transitions(events).withColumns(prefixed_cols))
    out_weight = F.sum(when(all_not_null("target"), col("moves")))
    products = materialize(
        transitions.groupBy("source").agg(out_weight.alias("leaving"))
    )
    is_dangling = col("leaving").isNull()
    num_products, num_dangling = products.select(
        count("*"), count_if(is_dangling)
    ).first()
    uniform_prob = 1 / max(num_products, 1)

    transition_edges = (
        transitions.filter(all_not_null("target"))
        .join(products, "source")
        .select(
            "source",
            "target",
            (damping * col("moves") / col("leaving")).alias("weight"),
        )
    )
    edges = transition_edges.union(products.select(lit(_BASE_NODE), "source", lit(1.0)))
    edges_to_base = (
        edges.join(
            products.filter(is_dangling).select(col("source").alias("target")), "target"
        )
        .groupBy("source", lit(_BASE_NODE).alias("target"))
        .agg((F.sum("weight") * damping * uniform_prob).alias("weight"))
    )

    def build_base_node(value: float) -> DataFrame:
        one_row = events.sparkSession.range(1, numPartitions=1)
        return one_row.select(lit(_BASE_NODE).alias("node"), lit(value).alias("value"))

    teleport_prob = (1 - damping) * uniform_prob
    initial_scores = build_base_node(
        teleport_prob + damping * num_dangling * uniform_prob**2
    ).union(products.select("source", lit(uniform_prob)))
    return (
        propagate(
            edges.unionByName(edges_to_base),
            initial_scores,
            build_base_node(teleport_prob),
            steps,
        )
        .filter(col("node") != _BASE_NODE)
        .select(
            substr("node", lit(len(_PRODUCT_NODE_PREFIX) + 1)).alias("product_id"),
            col("value").alias("score"),
        )
    )


def _count_view_outcomes(events: DataFrame) -> DataFrame:
    """Count each ``source`` product's views by outcome: a ``target`` page, purchase or exit."""
    order_cols = ["event_ts", "is_purchase", "product_id"]
    session_events = (
        events.filter(
            is_event_type(PAGE_VIEW, PURCHASE) & all_not_null("event_ts", "product_id")
        )
        .withColumn("is_purchase", is_event_type(PURCHASE))
        .select(*SESSION_KEYS, *order_cols)
    )
    session_events = slice_and_collapse_duplicates(
        session_events, SESSION_KEYS, along="event_ts"
    )
    with_next_event = scan_groups(
        session_events,
        SESSION_KEYS,
        order_cols,
        after=lead_value(struct(*order_cols[1:])),
    )
    next_is_purchase = coalesce("after.is_purchase", lit(False))
    target = when(~next_is_purchase, col("after.product_id"))
    last_view_outcome = struct(
        target.alias("target"), next_is_purchase.alias("sold"), lit(1).alias("views")
    )
    duplicate_self_loops = struct(
        col("product_id").alias("target"),
        lit(False).alias("sold"),
        (col("copies") - 1).alias("views"),
    )
    return (
        with_next_event.filter(~col("is_purchase"))
        .select(
            col("product_id").alias("source"),
            inline(array(last_view_outcome, duplicate_self_loops)),
        )
        .filter(col("views") > 0)
        .groupBy("source", "target", "sold")
        .agg(F.sum("views").alias("views"))
    )


def purchase_reach_probability(
    events: DataFrame, steps: int = REACH_STEPS
) -> DataFrame:
    """Compute each page's probability of a purchase as the next event and within ``steps`` pages.

    Navigation is modeled as a Markov chain with transition probabilities estimated from past views.
    """
    outcomes = materialize(_count_view_outcomes(events))
    conversions = sum_or_zero(when(col("sold"), col("views")))
    agg_exprs = [
        F.sum("views").alias("all_views"),
        (conversions / F.sum("views")).alias("direct"),
    ]
    page_stats = materialize(outcomes.groupBy("source").agg(*agg_exprs))
    edges = (
        outcomes.filter(all_not_null("target"))
        .join(page_stats, "source")
        .select("source", "target", (col("views") / col("all_views")).alias("weight"))
    )
    # Reverse the edges: purchase probability propagates from each page to its predecessors.
    reversed_edges = edges.toDF("target", "source", "weight")
    direct_probs = page_stats.select("source", "direct").toDF("node", "value")
    reach_probs = propagate(
        reversed_edges, direct_probs.withColumn("value", lit(0.0)), direct_probs, steps
    )
    return page_stats.toDF("product_id", "views", "direct_probability").join(
        reach_probs.toDF("product_id", "reach_probability"), "product_id"
    )


def run_product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the navigation graph."""
    return product_pagerank(read_events(spark, data_dir))


def run_purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's probability of leading to a purchase, directly or via other pages."""
    return purchase_reach_probability(read_events(spark, data_dir))
