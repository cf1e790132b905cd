"""Segment users by their share of view, add-to-cart, removal, purchase and search events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg

from shoptrail.functions.events import is_event_type
from shoptrail.operators.learning import KMeansClustering
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, REMOVE_FROM_CART, SEARCH
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

NUM_SEGMENTS = 4
_NUM_CLUSTERING_RUNS = 3
_SHARE_NAMES = {
    PAGE_VIEW: "view_share",
    ADD_TO_CART: "add_share",
    REMOVE_FROM_CART: "remove_share",
    PURCHASE: "purchase_share",
    SEARCH: "search_share",
}


def user_segments(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Compute each user's shares of the five event types and assign a k-means segment."""
    shares = [
        avg(is_event_type(event_type).cast("int")).alias(name)
        for event_type, name in _SHARE_NAMES.items()
    ]
    users = materialize(
        events.filter(is_event_type(*_SHARE_NAMES)).groupBy("user_id").agg(*shares)
    )
    points = users.withColumn("vector", array(*_SHARE_NAMES.values()))
    # Many users have identical shares, so fit on distinct points weighted by count.
    distinct_points = materialize(points.groupBy("vector").count())
    clustering = KMeansClustering(
        distinct_points, num_segments, _NUM_CLUSTERING_RUNS, weight="count"
    )
    return clustering.assign(points, "segment").drop("vector")


def run_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments."""
    return user_segments(read_events(spark, data_dir))
