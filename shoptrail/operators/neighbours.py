"""Nearest neighbours among unit vectors, exactly or to a measured recall.

K-means divides the vectors into cells. Each vector first searches its own cell. Of the other cells,
only those whose border is nearer than the worst neighbour that it has can hold a better one. In
many dimensions that rules out few, so a budget may end the search after the nearest of them. It is
raised until test queries find enough of the neighbours that brute force gives them. A crowded cell
is searched in blocks by several tasks.
"""

import math
import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    avg,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    std,
    xxhash64,
)

from shoptrail.operators.learning import KMeansClustering
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import materialize

# The block functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 50
# Every task has all centres: 8 MB of them in 32 dimensions.
MAX_CELLS = 32_768
BLOCK_SIZE = 2000
RECALL = 0.95
# The vectors whose id is divisible by this are the test queries.
_QUERY_STRIDE = 100
# Fewer test queries than this say too little about the others.
_MIN_QUERIES = 30
_CELL_ITERATIONS = 5
_BLOCK_COLUMNS = ("cell", "row", "column")
_ROUNDING_MARGIN = 1e-6


def _count_blocks_per_cell(rows: DataFrame, name: str, block_size: int) -> DataFrame:
    return rows.groupBy("cell").agg(ceil(F.count("*") / block_size).alias(name))


def _search(
    probes: DataFrame, members: DataFrame, count: int, block_size: int
) -> DataFrame:
    """For each probe of a cell, the ``count`` most similar members of each block of that cell."""

    def most_similar(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or offered.empty:
            return pd.DataFrame()
        ids = asking["id"].to_numpy()
        other_ids = offered["id"].to_numpy()
        similarity = np.stack(asking["vector"]) @ np.stack(offered["vector"]).T
        kept = min(count + 1, len(other_ids))
        columns = np.argpartition(-similarity, kept - 1, axis=1)[:, :kept].ravel()
        rows = np.repeat(np.arange(len(ids)), kept)
        found = {"id": ids[rows], "other_id": other_ids[columns]}
        return pd.DataFrame({**found, "similarity": similarity[rows, columns]})

    grid = _count_blocks_per_cell(probes, "row", block_size).join(
        _count_blocks_per_cell(members, "column", block_size), "cell"
    )

    def spread(side: DataFrame, one: str, every: str) -> GroupedData:
        placed = side.join(grid, "cell").withColumn(one, pmod(xxhash64("id"), one))
        placed = placed.withColumn(every, explode(sequence(lit(0), col(every) - 1)))
        # Both sides may come from one table, so each gets columns of its own.
        columns = [col(name).alias(name) for name in (*_BLOCK_COLUMNS, "id", "vector")]
        return placed.select(*columns).groupBy(*_BLOCK_COLUMNS)

    return (
        spread(probes, "row", "column")
        .cogroup(spread(members, "column", "row"))
        .applyInPandas(most_similar, "id long, other_id long, similarity double")
        .where(col("id") != col("other_id"))
    )


def _candidate_cells(centres: np.ndarray, sizes: np.ndarray, budget: float) -> Column:
    """The other cells whose border is nearer to ``vector`` than its ``worst`` neighbour is.

    They are taken by the nearness of their centres, until they hold ``budget`` vectors.
    """

    def of_one(vector: np.ndarray, own: int, worst: float) -> np.ndarray:
        squares = ((centres - vector) ** 2).sum(axis=1)
        apart = np.linalg.norm(centres - centres[own], axis=1)
        radius = math.sqrt(max(2 - 2 * worst, 0)) + _ROUNDING_MARGIN
        reached = np.flatnonzero(
            squares - squares[own] <= 2 * apart * radius + _ROUNDING_MARGIN
        )
        reached = reached[reached != own]
        nearest = reached[np.argsort(squares[reached])]
        return nearest[np.cumsum(sizes[nearest]) - sizes[nearest] < budget]

    @pandas_udf("array<int>")
    def in_reach(vectors: pd.Series, cells: pd.Series, worst: pd.Series) -> pd.Series:
        return pd.Series(map(of_one, vectors, cells, worst))

    return in_reach("vector", "cell", "worst")


def _tune_search_budget(
    queries: DataFrame,
    reach: Callable[[float], Column],
    budget: float,
    recall: float,
    total: int,
) -> float:
    """Double ``budget`` until the queries reach the share ``recall`` of their ``wanted`` cells.

    As they stand for all ``total`` vectors, they must exceed it by two standard errors.
    """
    while budget < total:
        searched = queries.withColumn("cells", array_append(reach(budget), col("cell")))
        found = F.filter("wanted", lambda cell: array_contains("cells", cell))
        share = size(found) / size("wanted")
        tested, mean, deviation = searched.agg(
            F.count("*"), avg(share), std(share)
        ).first()
        if tested < _MIN_QUERIES:
            break
        if mean - 2 * deviation / math.sqrt(tested) >= recall:
            return budget
        budget *= 2
    return math.inf


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    budget: float = math.inf,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
    recall: float = RECALL,
) -> DataFrame:
    """The ``count`` others with the highest cosine for each ``(id, vector)`` of unit length.

    Returns ``(id, other_id, similarity, rank)``. With a ``budget``, each vector is compared with
    its own cell and about that many others, or as many more as it takes to find the share
    ``recall`` of the true neighbours; it always gets ``count``. The search is exact without a
    budget, with a ``recall`` of 1, or if there are too few test queries to measure the recall.
    """
    total = vectors.count()
    cells = min(math.ceil(total / cell_size), MAX_CELLS)
    clustering = KMeansClustering(vectors, cells, iterations=_CELL_ITERATIONS)
    members = materialize(clustering.assign(vectors.select("id", "vector"), "cell"))

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(
            found, ["id"], [desc("similarity"), "other_id"], count, "rank"
        )

    at_home = best(_search(members, members, count, block_size))
    if len(clustering.centres()) < 2:
        return at_home
    at_home = materialize(at_home)
    worst = at_home.where(col("rank") == count).select(
        "id", col("similarity").alias("worst")
    )
    centres = np.stack(clustering.centres())
    filled = dict(members.groupBy("cell").count().collect())
    sizes = np.array([filled.get(cell, 0) for cell in range(len(centres))])
    reach = partial(_candidate_cells, centres, sizes)
    asking = members.join(worst, "id", "left").fillna(-1.0, ["worst"])
    if budget < total and recall < 1:
        queries = asking.where(col("id") % _QUERY_STRIDE == 0)
        in_one_cell = (side.withColumn("cell", lit(0)) for side in (queries, members))
        wanted = (
            best(_search(*map(materialize, in_one_cell), count, block_size))
            .join(members.select(col("id").alias("other_id"), "cell"), "other_id")
            .groupBy("id")
            .agg(collect_list("cell").alias("wanted"))
        )
        queries = materialize(queries.join(wanted, "id"))
        budget = _tune_search_budget(queries, reach, max(budget, count), recall, total)
    else:
        budget = math.inf
    probes = materialize(asking.withColumn("cell", explode(reach(budget))))
    return best(at_home.drop("rank").union(_search(probes, members, count, block_size)))
