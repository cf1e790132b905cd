"""Product embeddings learned from page view sequences, used to find substitute products."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, log1p, sqrt, transform

from shoptrail.operators.neighbours import RECALL, nearest_neighbours
from shoptrail.operators.ranking import rank_by_size
from shoptrail.plans.graphs.navigation import build_page_edges
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

DIMENSIONS = 32
SUBSTITUTES_PER_PRODUCT = 5
# Initial comparisons per product; the search increases this to reach its target recall.
INITIAL_SEARCH_BUDGET = 400
_ALS_PARAMS = {
    "implicitPrefs": True,
    "alpha": 30.0,
    "regParam": 3.0,
    "maxIter": 5,
    "seed": 0,
}


def product_vectors(events: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return a unit ``vector`` and numeric ``id`` for each product in a view-to-view transition.

    The product transition matrix is factorised with alternating least squares (ALS), so products
    have similar vectors when they share incoming and outgoing transitions.
    """
    edges = materialize(build_page_edges(events))
    degrees = edges.groupBy(col("source").alias("product_id")).count()
    ranked = rank_by_size(degrees, "count", tie_break="product_id")
    products = materialize(ranked.select("product_id", col("rank").alias("id")))
    if products.isEmpty():
        return products.withColumn("vector", array().cast("array<double>"))

    ratings = (
        edges.join(products.toDF("source", "user"), "source")
        .join(products.toDF("target", "item"), "target")
        .select("user", "item", log1p("moves").alias("rating"))
    )
    num_blocks = max(len(edges.inputFiles()), 2)
    estimator = ALS(
        rank=dimensions,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        **_ALS_PARAMS
    )
    l2_norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    return materialize(
        estimator.fit(ratings)
        .userFactors.withColumn("length", l2_norm)
        .filter(col("length") > 0)
        .select(
            "id", transform("features", lambda x: x / col("length")).alias("vector")
        )
        .join(products, "id")
    )


def similar_products(
    events: DataFrame, count: int = SUBSTITUTES_PER_PRODUCT, recall: float = RECALL
) -> DataFrame:
    """Return the ``count`` nearest neighbours by cosine similarity for each product with a vector.

    The approximate search expands until it reaches the target ``recall``; 1 gives an exact search.
    """
    vectors = product_vectors(events)
    id_lookup = vectors.select("id", "product_id")
    return (
        nearest_neighbours(vectors, count, budget=INITIAL_SEARCH_BUDGET, recall=recall)
        .join(id_lookup, "id")
        .join(id_lookup.toDF("other_id", "similar_product_id"), "other_id")
        .withColumnRenamed("rank", "similar_rank")
        .select("product_id", "similar_rank", "similar_product_id", "similarity")
    )


def run_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest substitutes for each product."""
    return similar_products(read_events(spark, data_dir))
