"""Community detection by modularity-maximising label propagation (Barber and Clark, 2009).

Every node starts in its own community. In each iteration, a node moves to the neighbouring
community with the highest modularity gain (edge weight above that expected by chance), so a hub
cannot collapse the graph into one community. The number of communities is inferred from the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, when, xxhash64

from shoptrail.sources.scratch import cached_by, materialize

SWEEPS = 10
# Fraction of nodes skipped in each iteration, to stop labels oscillating between neighbours.
_INACTIVE_NODE_FRACTION = 1 / 3
# Maximum jitter added to a gain to break ties deterministically.
_TIE_BREAK = 1e-9


def _seeded_uniform(seed: int, col_name: str) -> Column:
    """Return a pseudorandom number from 0 to 1, determined by the seed and the column value."""
    return xxhash64(lit(seed), col_name) / 2.0**64 + 0.5


def _reassign_communities(
    edges: DataFrame, nodes: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    targets = nodes.select(col("source").alias("target"), "community").join(
        volumes, "community"
    )
    is_self_loop = col("source") == col("target")
    other_volume = col("volume") - when(bool_or(is_self_loop), col("degree")).otherwise(
        0
    )
    gain = F.sum("weight") / col("degree") - other_volume / total_weight
    return (
        edges.filter(
            is_self_loop | (_seeded_uniform(seed, "source") > _INACTIVE_NODE_FRACTION)
        )
        .join(targets, "target")
        .groupBy("source", "degree", "community", "volume")
        .agg((gain + _TIE_BREAK * _seeded_uniform(-1, "community")).alias("gain"))
        .groupBy("source", "degree")
        .agg(max_by("community", "gain").alias("community"))
    )


def find_communities(edges: DataFrame, iterations: int = SWEEPS) -> DataFrame:
    """Return ``(node, community)`` for each node, where the community ID is an arbitrary number.

    ``edges`` has ``(source, target, weight)`` and lists every edge in both directions. Edges are
    partitioned once and not shuffled again as long as the labels are small enough to broadcast.
    """
    edges = materialize(edges)
    degrees = materialize(edges.groupBy("source").agg(F.sum("weight").alias("degree")))
    (total_weight,) = degrees.select(F.sum("degree")).first()
    # A zero-weight self-loop identifies each node's current community and keeps it a candidate.
    self_loops = degrees.withColumns({"target": col("source"), "weight": lit(0)})
    # Hashing node IDs makes all aggregates fixed-width, which avoids sort-based aggregation.
    hashed_ids = {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
    graph = (
        edges.join(degrees, "source").unionByName(self_loops).withColumns(hashed_ids)
    )
    nodes = self_loops.withColumns(hashed_ids).withColumnRenamed("target", "community")
    with cached_by(graph, "source") as cached_graph:
        for i in range(iterations if total_weight else 0):
            nodes = materialize(
                _reassign_communities(cached_graph, nodes, total_weight, seed=i)
            )
    id_lookup = degrees.select(
        col("source").alias("node"), hashed_ids["source"].alias("source")
    )
    return id_lookup.join(nodes, "source").select("node", "community")
