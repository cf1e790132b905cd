import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from shoptrail.llm.token_files import (
    read_token_files,
    token_checksums,
    write_token_files,
)
from shoptrail.llm.tokens import tokenizer_file
from shoptrail.session import changed_settings
from tests.llm.support import make_duplicate_rows, documents, make_edge_case_rows, prose
from tests.support import assert_rows, get_physical_plan

VOCABULARY = "byte_bpe_50k.json"


def place_of(row):
    doc_id, text, *_ = row
    digest = xxh64_digest((text or "").encode(), seed=42)
    return doc_id is None, doc_id, int.from_bytes(digest, signed=True)


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows() + [(i * 7 % 200, prose(i, 2)) for i in range(200)]
    df, path = documents(spark, rows), str(tmp_path)
    write_token_files(df, path, tokenizer_file(VOCABULARY), 2, shard_bytes=30_000)

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    expected, checksums, offset = [], [], 0
    for doc_id, text, *_ in sorted(rows, key=place_of):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tokenizer.decode(ids[:-1]) == (text or "")
        expected.append((doc_id, offset, len(ids), ids))
        checksums.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_rows(read_token_files(spark, path), expected)
    assert_rows(token_checksums(spark, path), checksums)

    files = sorted(tmp_path.glob("documents/*.orc"))
    columns = [orc.read_table(file)["token_ids"] for file in files]
    pyarrow_token_ids = [ids for column in columns for ids in column.to_pylist()]
    assert len(files) > 2 and pyarrow_token_ids == [ids for *_, ids in expected]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(df, path, tokenizer_file(VOCABULARY), 2)


def test_duplicate_ids_and_rows_are_distributed_across_shards(spark, tmp_path):
    rows = make_duplicate_rows() + [(None, prose(i)) for i in range(300)]
    path = str(tmp_path)
    write_token_files(
        documents(spark, rows), path, tokenizer_file(VOCABULARY), 2, 30_000
    )
    shard_sizes = [
        shard.documents for shard in spark.read.parquet(f"{path}/index").collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 100

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    offset = 0
    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    for row, (doc_id, text) in zip(
        stored_rows, sorted(rows, key=place_of), strict=True
    ):
        assert (row.doc_id, row.start) == (doc_id, offset)
        assert tokenizer.decode(row.token_ids[:-1]) == text
        offset += row.n_tokens


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    even_ids_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_files(
        even_ids_df, str(tmp_path), tokenizer_file(VOCABULARY), 2, stripe_bytes=200_000
    )
    (file,) = tmp_path.glob("documents/*.orc")
    metadata = orc.ORCFile(file)
    assert metadata.nstripes > 2 and metadata.row_index_stride == 1000
    assert metadata.file_version == "0.12"

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(20_100) <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(20_101) == 0
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        tokens_df = read_token_files(spark, str(tmp_path))
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert "EqualTo(doc_id,20100)" in get_physical_plan(
        tokens_df.filter("doc_id = 20100")
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(VOCABULARY), 2
    )
    assert token_checksums(spark, str(tmp_path)).collect() == []
