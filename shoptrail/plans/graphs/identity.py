"""Identity resolution: group user IDs that belong to the same person or household."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.schema import PLACEHOLDER_USERS, SESSION_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events


def identity_groups(
    events: DataFrame, placeholder_ids: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Group user IDs into connected components, linking users that share a session ID.

    ``group_id`` is the smallest user ID. Placeholder users and empty session IDs create no edges.
    """
    sessions = materialize(events.select(*SESSION_KEYS).distinct())
    session_users = sessions.filter(
        (col("session_id") != "") & ~col("user_id").isin(*placeholder_ids)
    )
    # Linking a session's users to one anchor user yields the same components as linking all pairs.
    anchors = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(session_users, anchors, ["session_id"]).select(
        "user_id", "anchor"
    )
    components = materialize(
        connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    )
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        sessions.select("user_id")
        .distinct()
        .join(lookup_join(components, groups, ["component"]), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def run_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's identity group, for counting people or households rather than IDs."""
    return identity_groups(read_events(spark, data_dir))
