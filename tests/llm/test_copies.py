from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shoptrail.llm.copies import salt_duplicate_texts, explode_copies
from tests.llm.support import make_duplicate_rows, documents, make_edge_case_rows
from tests.support import assert_rows, create_dataframe, get_physical_plan


def test_salting_avoids_shuffle_without_hot_keys(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/rows")
    texts, total_bytes = salt_duplicate_texts(
        spark.read.parquet(f"{tmp_path}/rows"), crowd_bytes=10_000
    )
    assert total_bytes == sum(
        len((text or "").encode()) for _, text, *_ in make_edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(texts)
    assert_rows(
        texts, [(doc_id, text or "", 0) for doc_id, text, *_ in make_edge_case_rows()]
    )


def test_hot_key_duplicates_get_distinct_salts(spark):
    duplicates = [*make_duplicate_rows(), *[(7, None)] * 200, *[(7, "")] * 200]
    texts, _ = salt_duplicate_texts(
        documents(spark, duplicates + make_edge_case_rows()), crowd_bytes=10_000
    )
    counts = Counter((doc_id, text or "") for doc_id, text in duplicates)
    salted_rows = [
        (*row, salt) for row, count in counts.items() for salt in range(count)
    ]
    assert_rows(
        texts,
        salted_rows
        + [(doc_id, text or "", 0) for doc_id, text, *_ in make_edge_case_rows()],
    )


def test_explode_copies_distributes_one_row_across_all_tasks(spark):
    exploded = explode_copies(
        create_dataframe(
            spark, [("a", 1_000_001), ("b", 1)], "text string, copies long"
        ),
        tasks=8,
    )
    partition_stats = (
        exploded.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("copy"))
        .collect()
    )
    _, counts, sums = zip(*partition_stats)
    assert sum(counts) == 1_000_002 and max(counts) < 130_000
    assert sum(sums) == sum(range(1_000_001))


def test_empty_input(spark):
    texts, total_bytes = salt_duplicate_texts(documents(spark, []), crowd_bytes=1)
    assert (texts.collect(), total_bytes) == ([], 0)
