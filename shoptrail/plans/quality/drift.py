"""Detect schema drift between landed lines and the declared raw schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, forall, greatest, inline, when

from shoptrail.functions.events import sum_or_zero
from shoptrail.operators.joins import lookup_join
from shoptrail.schema import RAW_FIELDS
from shoptrail.sources.json_lines import is_blank, line_outline, with_members
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_table


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Report each observed key and JSON type with its count and first and last landing times."""
    outlines = lines.groupBy(line_outline()).agg(
        count("*").alias("lines"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    return (
        with_members(outlines)
        .select("lines", "first", "last", inline("members"))
        .groupBy("field", "json_type", col("field").isin(*RAW_FIELDS).alias("declared"))
        .agg(
            F.sum("lines").alias("records"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
    )


def _is_declared(member: Column) -> Column:
    return member["field"].isin(*RAW_FIELDS)


def _has_wrong_type(member: Column) -> Column:
    field = member["field"]
    json_type = member["json_type"]
    is_int32 = (json_type == "integer") & member["literal"].try_cast("int").isNotNull()
    is_valid_type = (
        when(json_type == "null", True)
        .when(field == "quantity", is_int32)
        .when(field == "price", json_type.isin("integer", "fraction"))
        .otherwise(json_type == "string")
    )
    return ~is_valid_type & _is_declared(member)


def schema_conformance(lines: DataFrame) -> DataFrame:
    """Count the records in each file that are malformed or have type mismatches or extra keys."""
    violations = {
        "malformed": col("members").isNull() & ~is_blank(),
        "wrong_type": exists("members", _has_wrong_type),
        "extra_keys": ~forall("members", _is_declared),
    }
    conditions = {"records": ~is_blank(), **violations}
    outlines = materialize(lines.groupBy("file_id", line_outline()).count())
    outline_flags = with_members(outlines.select("raw_line").distinct()).select(
        "raw_line",
        *[condition.cast("int").alias(name) for name, condition in conditions.items()]
    )
    return (
        lookup_join(outlines, outline_flags, ["raw_line"])
        .groupBy("file_id")
        .agg(
            *[sum_or_zero(col(name) * col("count")).alias(name) for name in conditions]
        )
        .withColumn("conforms", greatest(*violations) == 0)
    )


def run_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers actually send."""
    return schema_drift_report(read_table(spark, data_dir, "bronze_lines"))


def run_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the declared raw schema by file and violation type."""
    return schema_conformance(read_table(spark, data_dir, "bronze_lines"))
