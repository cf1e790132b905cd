import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.llm.batches import sentences
from shoptrail.llm.corpus import document_key, make_key_compactor
from shoptrail.llm.sentence_spans import (
    SpanConfig,
    _find_duplicate_ranges,
    split_clauses,
    find_repeated_spans,
    remove_repeated_spans,
)
from shoptrail.llm.word_windows import (
    SPAN_SCHEMA,
    combine_duplicate_spans,
    find_duplicate_occurrences,
)
from shoptrail.operators import groups
from shoptrail.session import changed_settings
from shoptrail.sources.scratch import materialize
from tests.llm.support import make_duplicate_rows, documents, make_edge_case_rows, prose
from tests.support import assert_rows, create_dataframe, collect_rows


@pytest.mark.parametrize(
    "parts",
    [
        ["One. ", "Two?! ", 'He said "no." ', "Line\n\n", "3.5 e.g.x stays"],
        ["日本語。", "次！ ", "\n"][:2],
        ["\n ", "a"],
        [],
    ],
)
def test_splits_text_into_sentences(parts):
    assert sentences("".join(parts)) == parts


def find_removed_positions_brute_force(texts, config):
    """Return the set of code point offsets to remove from each text."""

    def meets_threshold(span):
        word_count = sum(len(words) for words, _ in span)
        meets_minimums = (
            len(span) >= config.sentences and word_count >= config.min_words
        )
        return meets_minimums or word_count >= config.enough_words

    seen, result = set(), []
    for text in texts:
        tokenized, removed, end = [], set(), 0
        for sentence in sentences(text):
            end += len(sentence)
            tokenized += (
                [(sentence.lower().split(), range(end - len(sentence), end))]
                if sentence.split()
                else []
            )
        for start in range(len(tokenized)):
            for span in (
                tokenized[start:stop] for stop in range(start + 1, len(tokenized) + 1)
            ):
                if meets_threshold(span) and not (
                    meets_threshold(span[1:]) and meets_threshold(span[:-1])
                ):
                    span_key = tuple(word for words, _ in span for word in words)
                    removed.update(
                        *[offsets for _, offsets in span if span_key in seen]
                    )
                    seen.add(span_key)
        result.append(removed)
    return result


@pytest.mark.parametrize("shape", [SpanConfig(), SpanConfig(2, 1, 1000)])
def test_span_removal_matches_brute_force(spark, shape):
    rng = random.Random(1)
    pool = [prose(seed, 1) for seed in range(5)] + [
        "No.",
        "Yes!",
        "word " * 40 + "end.",
    ]
    texts = [
        "".join(
            rng.choice(pool) + rng.choice([" ", "\n", "  "])
            for _ in range(rng.randint(0, 14))
        )
        for _ in range(60)
    ]
    actual = sorted(
        find_repeated_spans(documents(spark, enumerate(texts)), shape).collect()
    )
    for row, text, removed in zip(
        actual, texts, find_removed_positions_brute_force(texts, shape), strict=True
    ):
        assert {
            i for start, end in row.removed_spans for i in range(start, end)
        } == removed
        assert row.removed_chars == len(removed)
        assert (
            row.text.split()
            == "".join(c for i, c in enumerate(text) if i not in removed).split()
        )
    assert 10 < sum(row.removed_chars > 0 for row in actual) < len(texts)


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = prose(50, 6).replace("\n", " ")
    unchanged_rows = [
        (1, f"First. {passage} Last."),
        (5, "No. Yes. No."),
        (6, "No. Yes. No."),
    ]
    unchanged_rows += make_edge_case_rows()
    rows_with_duplicates = [(2, f"Before. {passage.upper()}\nAfter."), (3, passage)]
    rows_with_duplicates += [(None, f"Own start.\n{passage}")]
    expected_df = documents(
        spark, [*unchanged_rows, (2, "Before.\nAfter."), (None, "Own start.")]
    )
    result_df = remove_repeated_spans(
        documents(spark, unchanged_rows + rows_with_duplicates)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_rows(result_df, collect_rows(expected_df))


def make_unpunctuated_words(seed, word_count):
    return prose(seed, word_count).replace(".", "").split()[:word_count]


@pytest.mark.parametrize(
    "text",
    ["", " ", " İ  a\tb ", "same " * 100, " ".join(make_unpunctuated_words(0, 200))],
)
def test_split_clauses_is_lossless_and_limits_clause_length(text):
    assert "".join(split_clauses(text)) == text
    assert all(len(clause.split()) <= 12 for clause in split_clauses(text))


def test_removes_duplicate_passages_from_unpunctuated_text(spark):
    passages = [make_unpunctuated_words(100 + i, 60) for i in range(20)] * 2
    parts = [
        (make_unpunctuated_words(i, 20 + i), words, make_unpunctuated_words(50 + i, 30))
        for i, words in enumerate(passages)
    ]
    texts = [" ".join(prefix + passage + suffix) for prefix, passage, suffix in parts]
    actual = sorted(find_repeated_spans(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in actual[:20]] == texts[:20]
    for row, (prefix, _, suffix) in zip(actual[20:], parts[20:], strict=True):
        words = row.text.split()
        assert words[: len(prefix)] == prefix and words[-len(suffix) :] == suffix
        assert len(words) - len(prefix) - len(suffix) < 30


def test_fully_removes_long_duplicates_not_aligned_to_sentence_boundaries(spark):
    originals, duplicates, expected = [], [], []
    for length in range(51, 81):
        passage = make_unpunctuated_words(length, length)
        for sentence_end in range(20, length - 10, 6 + length % 25):
            passage[sentence_end] += "."
        prefix = [*make_unpunctuated_words(100 + length, 6), "before"]
        suffix = ["after", f"{length}."]
        originals.append(" ".join(["First", *passage, "last."]))
        duplicates.append(" ".join([*prefix, *map(str.upper, passage), *suffix]))
        expected.append(" ".join(prefix + suffix))
    actual = sorted(
        find_repeated_spans(
            documents(spark, enumerate(originals + duplicates))
        ).collect()
    )
    assert [row.text for row in actual] == originals + expected


@pytest.mark.parametrize("width", [7, 51])
def test_removes_exactly_the_words_in_duplicate_windows(spark, width):
    rng = random.Random(2)
    pool = [
        *make_unpunctuated_words(0, 150),
        *["İ", "😀"] * 40,
        *make_unpunctuated_words(1, 150),
        *["same"] * 70,
    ]
    texts, expected, seen = [], [], set()
    for _ in range(80):
        starts = rng.choices(range(len(pool)), k=rng.randint(0, 3))
        words = [
            word for i in starts for word in pool[i : i + width + rng.randint(-6, 30)]
        ]
        removed = set()
        for i in range(len(words) - width + 1):
            window = " ".join(words[i : i + width]).lower()
            removed.update(range(i, i + width) if window in seen else ())
            seen.add(window)
        texts.append("".join(rng.choice([" ", "\n", " \t"]) + word for word in words))
        expected.append([word for i, word in enumerate(words) if i not in removed])
    windows_only_config = SpanConfig(
        min_words=1000, enough_words=1000, passage_words=width
    )
    df = documents(spark, [*enumerate(texts)] * 2)
    actual = sorted(find_repeated_spans(df, windows_only_config).collect())
    assert actual[::2] == actual[1::2]
    assert [row.text.split() for row in actual[::2]] == expected


def test_each_hash_dataframe_is_shuffled_once(spark, stored_plans):
    df = documents(spark, [(1, prose(1, 20)), (2, f"Before {prose(1, 20)} After.")])
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        find_repeated_spans(df)
    plans = "".join(plan for plan in stored_plans if "Sample" not in plan)
    # One shuffle each for anchored segments, word windows and sentence spans.
    assert plans.count("Exchange hashpartitioning(span#") == 3
    # One each to find shared anchors, their first segments, and the anchors those segments share.
    assert plans.count("Exchange hashpartitioning(anchor#") == 3


def test_skips_text_digest_when_ids_are_unique(spark, stored_plans):
    df = materialize(documents(spark, [(1, prose(1)), (None, prose(1))]))
    result_df = find_repeated_spans(df).select("doc_id", "text")
    assert "xxhash64(text" not in "".join(stored_plans)
    assert_rows(result_df, [(1, prose(1)), (None, "")])


def test_key_compaction_keeps_digest_for_duplicate_or_null_ids(spark):
    colliding_rows = [
        (2, "a"),
        (2, "b"),
        (2, None),
        (3, "c"),
        (3, "c"),
        (None, "d"),
        (2**63 - 1, "d"),
    ]
    df = documents(spark, [(1, "a"), (4, None), *colliding_rows])
    full_keys = collect_rows(documents(spark, colliding_rows).select(*document_key()))
    compact_keys_df = df.select(*make_key_compactor(df)(*document_key()))
    assert_rows(compact_keys_df, [(1, 0), (4, 0), *full_keys])


def test_combiner_deduplicates_hashes_and_merges_duplicate_ranges():
    def make_batch(rows):
        return pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    location_fields = {
        "key_id": "int64",
        "key_digest": "int64",
        "start": "int32",
        "end": "int32",
    }
    schema = pa.schema(location_fields | {"span": "binary"})
    first_occurrences = [(1, -1, 0, 9, b"a"), (1, -1, 2, 5, b"b"), (2, 0, 40, 45, b"c")]
    nested = [(2, 0, 10, 19, b"a"), (2, 0, 12, 15, b"b")]
    disjoint = [(1, -1, 20, 23, b"b"), (1, 7, 0, 9, b"a"), (2, 0, 20, 23, b"b")]
    combined = combine_duplicate_spans(
        make_batch([*nested, *disjoint, *first_occurrences] * 2)
    )
    merged_ranges = sorted(
        [(2, 0, 10, 19, None), *[(*row[:4], None) for row in disjoint]]
    )
    assert (
        combined.to_pylist()
        == make_batch(first_occurrences + merged_ranges).to_pylist()
    )


def test_known_duplicates_are_all_reported_without_partition_skew(spark):
    rows = [(i, 0, 0, 9, None) for i in range(40_000)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicates_df = find_duplicate_occurrences(
            materialize(create_dataframe(spark, rows, SPAN_SCHEMA))
        )
        result_pdf = duplicates_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result_pdf["key_id"]) == list(range(40_000))
    assert result_pdf["task"].value_counts().max() < len(result_pdf) / 4


def test_duplicate_passage_spans_are_merged_into_one_range(spark):
    text = prose(1, 40)
    ranges_df = _find_duplicate_ranges(
        documents(spark, [(1, text), (2, text)]), SpanConfig()
    )
    expected = [(2, [[0, len(text)]], [[0, len(text.split())]])]
    assert_rows(ranges_df.select("key_id", "cuts", "word_cuts"), expected)


@pytest.mark.parametrize("ids", [2, 40_000])
def test_hot_span_keeps_first_occurrence_without_partition_skew(spark, ids):
    rows = [((i * 7919 + 1) % ids, 0, 0, 9, b"common") for i in range(40_000)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicates_df = find_duplicate_occurrences(
            materialize(create_dataframe(spark, rows, SPAN_SCHEMA))
        )
        result_pdf = duplicates_df.withColumn("task", spark_partition_id()).toPandas()
    assert set(result_pdf["key_id"]) == set(range(1, ids))
    assert result_pdf["task"].value_counts().max() < len(result_pdf) / 4


@pytest.mark.parametrize("sample_rate", [0.0, 0.2])
def test_handles_heavily_duplicated_rows_with_null_and_repeated_ids(
    spark, monkeypatch, sample_rate
):
    monkeypatch.setattr(groups, "MAX_SAMPLE_RATE", sample_rate)
    unchanged_rows = [
        *make_edge_case_rows(20),
        *make_duplicate_rows()[::2],
        (799, prose(801)),
    ]
    emptied_rows = [
        *make_duplicate_rows()[1::2],
        (801, prose(800)),
        (801, prose(800).upper()),
    ]
    expected = [(doc_id, text, 0) for doc_id, text, *_ in unchanged_rows]
    expected += [(doc_id, "", len(text)) for doc_id, text in emptied_rows]
    result_df = find_repeated_spans(documents(spark, unchanged_rows + emptied_rows))
    assert_rows(result_df.drop("removed_spans"), expected)


def test_handles_empty_input_and_documents_without_spans(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    result_df = find_repeated_spans(documents(spark, [(1, None), (2, "")]))
    assert_rows(result_df, [(1, None, 0, []), (2, "", 0, [])])
