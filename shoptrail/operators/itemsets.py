"""Frequent itemset mining that extends frequent pairs one item at a time.

MLlib's FPGrowth builds a tree as deep as the longest basket and sends all baskets containing a
popular item to one task. Here an itemset is extended only by items that frequently co-occur with
each of its members, and every step is a join or an aggregation that Spark can distribute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
)

from shoptrail.operators.cooccurrence import cooccurrence
from shoptrail.sources.scratch import materialize


def _extend_itemsets(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``options``, pruning them to that item's extensions."""
    return (
        itemsets.withColumn("item", explode("options"))
        .join(extensions, "item", "left")
        .select(
            array_append("items", col("item")).alias("items"),
            array_intersect("partners", "options").alias("options"),
            "baskets",
        )
    )


def frequent_itemsets(
    basket_items: DataFrame, basket_keys: Sequence[str], min_count: int
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``basket_items`` has one row per basket and ``item``. Returns each itemset's sorted ``items``
    and its support count in ``baskets``.
    """
    pairs = materialize(cooccurrence(basket_items, basket_keys, min_count=min_count))
    ascending_pairs = pairs.filter(col("item") < col("other_item"))
    result = ascending_pairs.select(
        array("item", "other_item").alias("items"), col("together").alias("baskets")
    )
    # Both collected lists hold only frequent items, so their size is bounded by rows / min_count.
    extensions = ascending_pairs.groupBy("item").agg(
        collect_list("other_item").alias("partners")
    )
    empty_itemsets = (
        basket_items.join(pairs.select("item").distinct(), "item")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("item")).alias("options"))
        .filter(size("options") > 2)
        .groupBy("options")
        .agg(count("*").alias("baskets"))
        .withColumn("items", F.slice("options", 1, 0))
    )
    candidates = _extend_itemsets(
        _extend_itemsets(empty_itemsets, extensions), extensions
    )
    while True:
        candidates = materialize(_extend_itemsets(candidates, extensions))
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        frequent = materialize(counts.filter(col("baskets") >= min_count))
        if frequent.isEmpty():
            return result
        result = result.unionByName(frequent)
        candidates = candidates.join(frequent, "items", "left_semi")
