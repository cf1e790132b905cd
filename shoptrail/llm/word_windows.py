"""Find repeated fixed-width word windows without shuffling one hash per word.

A window's anchor is its n-gram with the lowest hash (its minimizer), so identical windows have
identical anchors. Consecutive windows that share an anchor form a span. If the anchor is unique,
none of its windows is a duplicate; if the whole span occurred earlier, all of them are. Windows
are compared individually only when an anchor appears in differing spans, such as at the
boundaries of a repeated passage.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    isnull,
    rank,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoptrail.llm.batches import (
    prepare_for_python_tasks,
    lengths_to_offsets,
    segment_sums,
    split_batches,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_or_empty,
    repartition_if_small,
)
from shoptrail.operators.groups import find_hot_keys, window_salt
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize, stored_result

SPAN_SCHEMA = "key_id long, key_digest long, start int, end int, span binary"
_ANCHORED_SPAN_SCHEMA = f"{SPAN_SCHEMA}, anchor long"
_LOCATION_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "start", "end")
_BATCH_BYTES = 2**18
# Shorter anchors produce fewer spans, but more coincidental anchor matches.
_ANCHOR_WORDS = 20
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_POSITION_MASK = np.uint64(2**32 - 1)


class _WordBuffer:
    """A contiguous buffer of a batch's lowercased words, each followed by a space."""

    def __init__(self, batch: pa.RecordBatch):
        encoded_texts, word_counts = [], []
        for text in batch["text"].to_pylist():
            words = text.lower().split()
            encoded_texts.append(" ".join([*words, ""]).encode())
            word_counts.append(len(words))
        self._batch = batch
        self._spelling = b"".join(encoded_texts)
        self._bytes = np.frombuffer(self._spelling, np.uint8)
        self._offsets = np.concatenate(
            ([0], np.flatnonzero(self._bytes == ord(" ")) + 1)
        )
        self.text_starts = lengths_to_offsets(word_counts)
        self.owners = np.repeat(np.arange(len(word_counts)), word_counts)

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a cheap rolling hash of each ``length``-word n-gram. Collisions only cost time."""
        word_hashes = _mix_hash_bits(
            segment_sums(_BYTE_HASHES.take(self._bytes), self._offsets)
        )
        prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
        return _mix_hash_bits(prefix_sums[length:] - prefix_sums[:-length])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Build the ``SPAN_SCHEMA`` columns for word ranges, with document-relative offsets."""
        doc_indices = self.owners[starts]
        byte_ranges = zip(self._offsets[starts].tolist(), self._offsets[ends].tolist())
        hashes = [
            xxh3_128_digest(self._spelling[low:high]) for low, high in byte_ranges
        ]
        start, end = (np.stack((starts, ends)) - self.text_starts[doc_indices]).astype(
            np.int32
        )
        columns = {
            name: self._batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS
        }
        return columns | {
            "start": start,
            "end": end,
            "span": pa.array(hashes, "binary"),
        }


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum, by upper 32 bits, in each ``width``-hash window."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).astype(np.int64)


def combine_duplicate_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Combine duplicate spans within a batch before the shuffle.

    Only a span's first occurrence in the batch can be its first in the corpus. Later occurrences
    need no further comparison, so overlapping ones merge into one row with a location and null
    hashes.
    """
    spans = spans.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    span_ids = spans["span"].dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(span_ids, return_index=True)
    locations = np.column_stack([spans[name].to_numpy() for name in _LOCATION_COLUMNS])
    # Duplicate input rows yield spans at identical locations, which are not later occurrences.
    repeats = np.flatnonzero(
        (locations != locations[first_indices[span_ids]]).any(axis=1)
    )
    if not len(repeats):
        return spans.take(first_indices)

    keys = locations[repeats, :-2]
    starts = locations[repeats, -2]
    ends = locations[repeats, -1]
    overlaps_previous = (keys[1:] == keys[:-1]).all(axis=1) & (starts[1:] <= ends[:-1])
    run_starts = np.flatnonzero(np.insert(~overlaps_previous, 0, True))
    merged = {
        field.name: pa.nulls(len(run_starts), field.type) for field in spans.schema
    }
    merged |= {
        name: spans[name].take(repeats[run_starts])
        for name in (*DOCUMENT_KEY_COLUMNS, "start")
    }
    merged["end"] = np.maximum.reduceat(ends, run_starts).astype(np.int32)
    return pa.concat_batches([spans.take(first_indices), pa.record_batch(merged)])


def _hash_anchored_spans(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(_ANCHOR_WORDS, width)
    for words in map(_WordBuffer, split_batches(batches, _BATCH_BYTES)):
        hashes = words.run_hashes(anchor_words)
        anchors = _sliding_argmin(hashes, width - anchor_words + 1)
        starts = np.flatnonzero(
            words.owners[: len(anchors)] == words.owners[width - 1 :]
        )
        anchors = anchors[starts]
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.flatnonzero(np.diff(anchors, append=-1))
        columns = words.spans(starts[first], starts[last] + width)
        columns["anchor"] = hashes[anchors[first]].view(np.int64)
        yield combine_duplicate_spans(pa.record_batch(columns))


def _hash_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        words, start_ranges = _WordBuffer(batch), []
        for text_start, spans in zip(words.text_starts, batch["stretches"].to_pylist()):
            start_ranges += (
                text_start + np.arange(start, end - width + 1) for start, end in spans
            )
        starts = np.concatenate(start_ranges)
        yield combine_duplicate_spans(
            pa.record_batch(words.spans(starts, starts + width))
        )


def _filter_duplicate_or_null(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows of the materialized ``df`` whose ``key_col`` is null or not unique."""
    return (
        df.join(broadcast(find_hot_keys(df, key_col)), key_col, "left")
        .select(*df.columns, window_salt(isnull(key_col) | (col("probes") > 1)))
        .withColumn(
            "occurrences", count("*").over(Window.partitionBy(key_col, "apart"))
        )
        .filter(col("apart").isNotNull() | (col("occurrences") > 1))
        .select(*df.columns)
    )


def find_duplicate_occurrences(spans: DataFrame) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of each span occurrence after the first.

    ``spans`` should be materialized. For a frequent span, nothing after the earliest sampled
    occurrence can be the first, so only the few rows up to that point are ranked together. A row
    with a null ``span`` is a known duplicate.
    """
    location = struct(*_LOCATION_COLUMNS)
    sampled = col("sampled")
    hot_spans = find_hot_keys(spans, "span", F.min(location).alias("sampled"))
    return (
        spans.join(broadcast(hot_spans), "span", "left")
        # Duplicate rows at the sampled location could cause skew, so replace them with one row.
        .filter(~location.eqNullSafe(sampled))
        .select(
            "span",
            *_LOCATION_COLUMNS,
            window_salt(isnull("span") | (location > sampled)),
        )
        .unionByName(hot_spans.select("span", "sampled.*"), allowMissingColumns=True)
        .withColumn(
            "rank",
            rank().over(
                Window.partitionBy("span", "apart").orderBy(*_LOCATION_COLUMNS)
            ),
        )
        .filter(col("apart").isNotNull() | (col("rank") > 1))
        .select(*_LOCATION_COLUMNS)
    )


@stored_result
def repeated_windows(
    documents: DataFrame, width: int, key: Sequence[Column] = ()
) -> DataFrame:
    """Find word ranges that together cover exactly the ``width``-word windows seen earlier.

    Returns ``DOCUMENT_KEY_COLUMNS`` and the zero-based word offsets ``start`` and ``end``
    (exclusive). The key columns come from ``document_key`` unless ``key`` is given.
    """
    texts = prepare_for_python_tasks(
        documents.select(*(key or document_key()), text_or_empty())
    )
    hashed = repartition_if_small(texts).mapInArrow(
        partial(_hash_anchored_spans, width), _ANCHORED_SPAN_SCHEMA
    )
    spans = materialize(_filter_duplicate_or_null(materialize(hashed), "anchor"))
    # A window's first occurrence is always within the first occurrence of some span.
    first_location = F.min(struct(*DOCUMENT_KEY_COLUMNS, "start", "end")).alias("first")
    span_groups = spans.filter(col("span").isNotNull()).groupBy("anchor", "span")
    first_spans = materialize(
        span_groups.agg(first_location).select("anchor", "first.*")
    )
    span_ranges = collect_list(array("start", "end")).alias("stretches")
    candidates = lookup_join(
        texts,
        _filter_duplicate_or_null(first_spans, "anchor")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(span_ranges),
        DOCUMENT_KEY_COLUMNS,
    )
    windows = materialize(
        candidates.mapInArrow(partial(_hash_windows, width), SPAN_SCHEMA)
    )
    return find_duplicate_occurrences(spans).union(find_duplicate_occurrences(windows))
