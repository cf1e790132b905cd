"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the member of its neighbourhood with the lowest hash. The graph
shrinks by a constant factor per pass in expectation, so even a long chain takes only
logarithmically many passes. A pass is one aggregation and two joins, and never collects a node's
adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _choose_components(edges: DataFrame, seed: int) -> DataFrame:
    def priority(id_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), id_col).alias("hash"), col(id_col).alias("node")
        )

    min_endpoint = least(priority("a"), priority("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(components.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``(a, b)``, omitting isolated nodes.

    Returns ``(node, component)``, where the label is an arbitrary node of the component.
    """
    edges = _normalize_edges(edges)
    labels_by_pass = []
    while not labels_by_pass or not edges.isEmpty():
        labels_by_pass.append(
            materialize(_choose_components(edges, seed=len(labels_by_pass)))
        )
        edges = _normalize_edges(_contract_edges(edges, labels_by_pass[-1]))
    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        later_labels = labels.toDF("component", "later_component")
        labels = earlier_labels.join(later_labels, "component", "left").select(
            "node", coalesce("later_component", "component").alias("component")
        )
    return labels
