"""Community detection on products browsed together, independent of catalog categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shoptrail.functions.events import all_not_null
from shoptrail.operators.communities import SWEEPS, find_communities
from shoptrail.plans.graphs.navigation import build_page_edges
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events, read_table


def product_communities(
    events: DataFrame, catalog: DataFrame, iterations: int = SWEEPS
) -> DataFrame:
    """Assign a community to each product viewed immediately before or after another product.

    Communities are based only on page transitions and are identified by their smallest product ID.
    ``main_category`` is the most common catalog category in a community, and
    ``main_category_share`` is the fraction of its products in that category. A product with a
    different category is being browsed with products from outside its own catalog category.
    """
    edges = build_page_edges(events).withColumnRenamed("moves", "weight")
    members = materialize(
        find_communities(edges, iterations)
        .withColumnRenamed("node", "product_id")
        .join(
            catalog.withColumnRenamed("category", "catalog_category"),
            "product_id",
            "left",
        )
    )
    category_sort_key = struct((-col("products")).alias("fewest"), "catalog_category")
    top_category = F.min(when(all_not_null("catalog_category"), category_sort_key))
    community_stats = (
        members.groupBy("community", "catalog_category")
        .agg(count("*").alias("products"), F.min("product_id").alias("first_product"))
        .groupBy("community")
        .agg(
            F.min("first_product").alias("community_id"),
            F.sum("products").alias("community_size"),
            top_category["catalog_category"].alias("main_category"),
            (-top_category["fewest"] / F.sum("products")).alias("main_category_share"),
        )
    )
    return members.join(community_stats, "community").drop("community")


def run_product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities and compare them with the catalog categories."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return product_communities(read_events(spark, data_dir), catalog)
