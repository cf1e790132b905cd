"""Iterative value propagation along weighted edges, for PageRank and related algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.sources.scratch import materialize

# Checkpoints truncate the lineage. The steps between them form one plan that shuffles edges once.
STEPS_PER_CHECKPOINT = 5


def _propagate_once(
    edges: DataFrame, values: DataFrame, constant: DataFrame
) -> DataFrame:
    source_values = values.withColumnRenamed("node", "source").hint("shuffle_hash")
    return (
        edges.join(source_values, "source")
        .select(
            col("target").alias("node"), (col("weight") * col("value")).alias("value")
        )
        .unionByName(constant)
        .groupBy("node")
        .agg(F.sum("value").alias("value"))
    )


def propagate(
    edges: DataFrame, initial: DataFrame, constant: DataFrame, steps: int
) -> DataFrame:
    """Iterate ``x[target] = constant[target] + sum(weight * x[source])`` starting from ``initial``.

    ``edges`` has ``(source, target, weight)``, one row per pair. The other inputs and the result
    have ``(node, value)``, and missing nodes default to 0. Every step reads ``constant``, so it
    should be a scan.
    """
    edges, values = materialize(edges), initial
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
        values = _propagate_once(edges, values, constant)
    return values
