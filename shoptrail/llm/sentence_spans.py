"""Deduplicate passages across the corpus by matching spans of consecutive sentences.

A sliding window over each text's sentences produces spans, which are hashed and joined across the
corpus. Every occurrence of a span after the first is removed. Long passages may start or end
mid-sentence, so they are also matched with word windows. Only hashes and offsets are joined; the
texts are shuffled to resolve the boundaries of those passages and to apply the removal ranges.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoptrail.llm.batches import (
    prepare_for_python_tasks,
    lengths_to_offsets,
    sentences,
    split_batches,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    make_key_compactor,
    with_document_key,
    text_or_empty,
    read_documents,
    repartition_if_small,
)
from shoptrail.llm.word_windows import (
    SPAN_SCHEMA,
    combine_duplicate_spans,
    find_duplicate_occurrences,
    repeated_windows,
)
from shoptrail.sources.scratch import materialize, stored_result

_BATCH_BYTES = 2**20
_WORD_AND_GAP = re.compile(r"(\S+)\s*")
# Target and maximum number of words per clause.
_CLAUSE_WORDS, _MAX_CLAUSE_WORDS = 4, 12


def split_clauses(sentence: str) -> list[str]:
    """Split a sentence by content-defined chunking, so repeated passages split consistently."""
    boundaries, n_words = [0], 0
    for word in _WORD_AND_GAP.finditer(sentence):
        n_words += 1
        is_boundary = xxh3_64_intdigest(word[1].lower().encode()) % _CLAUSE_WORDS == 0
        if is_boundary or n_words == _MAX_CLAUSE_WORDS:
            boundaries.append(word.end())
            n_words = 0
    return [
        sentence[start:end]
        for start, end in pairwise([*boundaries, len(sentence)])
        if start < end
    ]


@dataclass(frozen=True)
class SpanConfig:
    """Size thresholds for the spans used in deduplication.

    A span normally covers ``sentences`` sentences, but is extended to reach ``min_words`` because
    short sentences can repeat by chance. It ends early at ``enough_words`` so that passages of one
    or two long sentences are also detected. Sentences longer than ``run_on_words``, as in
    transcripts and keyword lists, go through ``split_clauses`` and each clause counts as a sentence.
    Any window of ``passage_words`` words is also a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 50
    passage_words: int = 51

    def split(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Yield each sentence's length in code points and its lowercased words."""
        for sentence in sentences(text):
            words = sentence.lower().split()
            if len(words) <= self.run_on_words:
                yield len(sentence), words
            else:
                yield from (
                    (len(clause), clause.lower().split())
                    for clause in split_clauses(sentence)
                )

    def ends(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the span starting at each sentence."""
        offsets = lengths_to_offsets(word_counts)
        default_ends = np.arange(len(word_counts)) + self.sentences
        extended_ends = np.maximum(
            default_ends, offsets.searchsorted(offsets[:-1] + self.min_words)
        )
        return np.minimum(
            extended_ends, offsets.searchsorted(offsets[:-1] + self.enough_words)
        )

    def spans(
        self, word_counts: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last indices of the spans that start or end at each sentence."""
        count = len(word_counts)
        indices = np.arange(len(word_counts))
        first = np.concatenate((indices, count - self.ends(word_counts[::-1])[::-1]))
        last = np.concatenate((self.ends(word_counts) - 1, indices))
        in_bounds = (first >= 0) & (last < count)
        first, last = np.divmod(
            np.unique((first * count + last)[in_bounds]), max(count, 1)
        )
        in_same_document = row_indices[first] == row_indices[last]
        return first[in_same_document], last[in_same_document]


def _hash_spans(
    shape: SpanConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        normalized_sentences, sentence_metadata = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            end = 0
            for length, words in shape.split(text):
                start, end = end, end + length
                if words:
                    normalized_sentences.append(" ".join(words).encode())
                    sentence_metadata += (row, start, end, len(words))
        row_indices, starts, ends, words = (
            np.array(sentence_metadata, np.int32).reshape(-1, 4).T
        )
        first, last = shape.spans(words, row_indices)
        bounds = zip(first.tolist(), (last + 1).tolist())
        hashes = [
            xxh3_128_digest(b" ".join(normalized_sentences[low:high]))
            for low, high in bounds
        ]
        columns = {
            name: batch[name].take(row_indices[first]) for name in DOCUMENT_KEY_COLUMNS
        }
        columns |= {
            "start": starts[first],
            "end": ends[last],
            "span": pa.array(hashes, "binary"),
        }
        yield combine_duplicate_spans(pa.record_batch(columns))


@stored_result
def _find_duplicate_ranges(
    documents: DataFrame, shape: SpanConfig, key: Sequence[Column] = ()
) -> DataFrame:
    """Return the ranges to remove for each document that repeats an earlier span.

    ``cuts`` holds sentence spans as code point offsets; ``word_cuts`` holds word offsets.
    A passage's overlapping spans are merged into one range before the join back to its text.
    """
    key = key or document_key()
    passages = repeated_windows(documents, shape.passage_words, key)
    texts = prepare_for_python_tasks(
        repartition_if_small(documents.select(*key, text_or_empty()))
    )
    spans = materialize(texts.mapInArrow(partial(_hash_spans, shape), SPAN_SCHEMA))
    span_range = array("start", "end")
    merge_ranges_udf = arrow_udf(_merge_range_batch, "array<array<int>>")
    return (
        find_duplicate_occurrences(spans)
        .select(*DOCUMENT_KEY_COLUMNS, span_range.alias("cuts"))
        .unionByName(
            passages.select(*DOCUMENT_KEY_COLUMNS, span_range.alias("word_cuts")),
            allowMissingColumns=True,
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            *[
                merge_ranges_udf(collect_set(name)).alias(name)
                for name in ("cuts", "word_cuts")
            ]
        )
    )


def _word_ranges_to_code_points(
    text: str | None, word_cuts: list[list[int]] | None
) -> list[list[int]]:
    if not word_cuts:
        return []
    word_offsets = [*(word.start() for word in _WORD_AND_GAP.finditer(text)), len(text)]
    return [[word_offsets[start], word_offsets[end]] for start, end in word_cuts]


def _merge_ranges(cuts: list[list[int]]) -> list[dict[str, int]]:
    merged = []
    for start, end in sorted(cuts):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _merge_range_batch(cuts: pa.Array) -> pa.Array:
    ranges_by_row = (
        ranges.values.flatten().to_numpy().reshape(-1, 2).tolist() for ranges in cuts
    )
    merged = [
        [[span["start"], span["end"]] for span in _merge_ranges(ranges)]
        for ranges in ranges_by_row
    ]
    return pa.array(merged, pa.list_(pa.list_(pa.int32())))


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    segments, position = [], 0
    for span in spans:
        segment = text[position : span["start"]]
        has_newline = "\n" in text[span["start"] : span["end"]]
        if has_newline and segment.strip() and not segment.endswith("\n"):
            segment = segment.rstrip() + "\n"
        segments.append(segment)
        position = span["end"]
    return (
        "".join(segments) + text[position:]
        if position < len(text)
        else "".join(segments).rstrip()
    )


def _remove_spans_batch(
    texts: pa.Array, cuts: pa.Array, word_cuts: pa.Array
) -> pa.Array:
    original_texts = texts.to_pylist()
    passage_ranges = map(
        _word_ranges_to_code_points, original_texts, word_cuts.to_pylist()
    )
    removed = [
        _merge_ranges((ranges or []) + extra_ranges)
        for ranges, extra_ranges in zip(cuts.to_pylist(), passage_ranges)
    ]
    cleaned_texts = [
        text and _remove_spans(text, spans)
        for text, spans in zip(original_texts, removed)
    ]
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    columns = [
        pa.array(cleaned_texts, pa.string()),
        pa.array(removed, pa.list_(span_type)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed"])


def _deduplicate_spans(documents: DataFrame, shape: SpanConfig) -> DataFrame:
    """Return each document as a ``row`` struct with its cleaned ``text`` and ``removed_spans``."""
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text string, removed array<struct<start:int,end:int>>"
    )
    # Prevent Spark from evaluating the UDF twice when the result is filtered.
    remove_spans_udf = remove_spans_udf.asNondeterministic()
    affected_text = when(col("cuts").isNotNull(), col("row.text"))
    # Compact the document key, since it is shuffled with every span hash.
    compact_key = make_key_compactor(documents)
    return (
        with_document_key(documents)
        .select(*compact_key(*map(col, DOCUMENT_KEY_COLUMNS)), "row")
        .join(
            _find_duplicate_ranges(documents, shape, compact_key(*document_key())),
            list(DOCUMENT_KEY_COLUMNS),
            "left",
        )
        .withColumn("cut", remove_spans_udf(affected_text, "cuts", "word_cuts"))
        .select(
            "row",
            coalesce("cut.text", "row.text").alias("text"),
            col("cut.removed").alias("removed_spans"),
        )
    )


def find_repeated_spans(
    documents: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed_spans`` per row.

    Spans are compared by their words, ignoring case and spacing. The earliest occurrence in the
    lowest ``doc_id`` is kept; null ids sort last, and ties are broken by a hash of the text. Rows
    with the same id and text count as one document and get the same result. Texts with nothing to
    remove, including null and empty ones, are unchanged. Offsets are zero-based, end-exclusive
    code point positions in the original text.
    """
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return _deduplicate_spans(documents.select("doc_id", "text"), shape).select(
        "row.doc_id",
        "text",
        removed_chars.cast("long").alias("removed_chars"),
        "removed_spans",
    )


def remove_repeated_spans(
    documents: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_spans`` and update ``n_chars`` if present.

    Documents that become empty after span removal are dropped.
    """
    has_removed_spans = size("removed_spans") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = when(has_removed_spans, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    deduplicated = _deduplicate_spans(documents, shape).filter(
        ~has_removed_spans | (col("text") != "")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def run_repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return each document's deduplicated text and removed spans."""
    return find_repeated_spans(read_documents(spark, data_dir))
