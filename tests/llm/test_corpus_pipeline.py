from collections import Counter

import corpus_pipeline
from shoptrail.sources.scratch import materialize
from tests.llm.support import documents, make_edge_case_rows, prose


def test_each_stage_takes_effect(spark):
    passage, original = prose(100, 7), prose(101, 120)
    rows = [
        (doc_id, prose(doc_id), "en", "b") for doc_id in range(40)
    ] + make_edge_case_rows(20)
    rows += [(50, original, "en", "b"), (51, f"{original} Extra.", "en", "b")]
    rows += [(52, "1 2 3", "en", "a")]
    rows += [
        (doc_id, f"{prose(doc_id, 20)}\n{passage}", "en", "a") for doc_id in (60, 61)
    ]
    docs, stage_outputs = documents(spark, rows), []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    filtered, deduped, span_deduped, mixed, packed = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    assert {row[0] for row in rows} - set(filtered) == {52, 900, 901, 902}
    assert filtered - deduped == {51: 1, 906: 1}
    assert span_deduped == deduped and [
        row.doc_id for row in stage_outputs[2] if passage in row.text
    ] == [60]
    assert mixed[60] == 3 and set(span_deduped) - set(mixed)
    assert packed == mixed


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and packed.collect() == []
