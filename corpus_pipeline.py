"""Turn raw documents into packed training sequences using the ``shoptrail.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return documents with their input columns preserved. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import configure
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.language import filter_by_language_score, train_language_model
from shoptrail.llm.mixing import cyclic_weights, mix_sources
from shoptrail.llm.packing import build_packing_plan
from shoptrail.llm.sentence_spans import remove_repeated_spans
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.sources.scratch import stored_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID on labelled rows; drop null, letterless and low-confidence texts."""
    configure(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages and drop documents left empty as a result."""
    configure(spark)
    return remove_repeated_spans(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to weight sources (including null) by 5, 2 and 1."""
    configure(spark)
    return mix_sources(docs, cyclic_weights(docs)).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all rows, including duplicates, into 4,096-token sequences."""
    configure(spark)
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


@stored_result
def _apply_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs
