"""The erasure list: users permanently excluded from a Silver table, stored in the table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from shoptrail.operators.joins import find_new_rows
from shoptrail.sources.folders import Folder

_ERASED_USERS_FOLDER = "_erased/users"
IS_ERASED = "is_erased"


def _read_erased_users(spark: SparkSession, path: str) -> DataFrame | None:
    folder = Folder(spark, path) / _ERASED_USERS_FOLDER
    return (
        spark.read.schema("user_id string").parquet(folder.path)
        if folder.exists()
        else None
    )


def record_erased_users(users: DataFrame, path: str) -> None:
    """Append each new, non-null ``user_id`` to the table's erasure list."""
    spark = users.sparkSession
    users = users.select("user_id").dropna()
    erased_users = _read_erased_users(spark, path)
    new_users = (
        users.distinct() if erased_users is None else find_new_rows(users, erased_users)
    )
    if not new_users.isEmpty():
        new_users.write.mode("append").parquet(
            (Folder(spark, path) / _ERASED_USERS_FOLDER).path
        )


def flag_erased(events: DataFrame, path: str) -> DataFrame:
    """Add ``IS_ERASED``. Spark broadcasts a small list and otherwise splits skewed partitions."""
    erased_users = _read_erased_users(events.sparkSession, path)
    if erased_users is None:
        return events.withColumn(IS_ERASED, lit(False))
    joined = events.join(
        erased_users.withColumn(IS_ERASED, lit(True)), "user_id", "left"
    )
    return joined.select(*events.columns, isnotnull(IS_ERASED).alias(IS_ERASED))


def exclude_erased_users(events: DataFrame, path: str) -> DataFrame:
    """Filter out events from users on the table's erasure list."""
    return flag_erased(events, path).filter(~col(IS_ERASED)).drop(IS_ERASED)
