"""Encode texts as token ids using a vocabulary file for the ``tokenizers`` library.

Nearly all tokenization time is spent on previously seen words. Texts are therefore split into parts
at boundaries that no token can cross, and each worker tokenizes only the parts missing from its cache.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.batches import (
    ARROW_BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8_buffer,
)

# Each batch requires a full cache scan, so avoid splitting normal-sized batches.
ENCODE_BYTES = 2 * ARROW_BATCH_BYTES
MAX_VOCABULARY_BYTES = 64 * 2**20
CACHE_BYTES = 48 * 2**20

# If splitting changes how any of these is tokenized, the encoder falls back to whole texts.
_PROBE_TEXTS = [
    "It's the end of the line, isn't it? Yes: e.g. 12,345.6 km!! OK; see www.example.com.",
    "  Two  spaces \n\n\ta tab.\r\nno\u00a0 break\u3000 \u2003 (ΟΔΟΣ. été) e\u0301 \u0301 日本語 😀 ",
]


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_set(bytes([*range(65, 91), *range(97, 123)]))
_WHITESPACE = _byte_set(b" \n")
_WHITESPACE_OR_PUNCTUATION = _byte_set(b' \n.,!?;:"()*#$%&/-')
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = _byte_set(b"\xc2\x9a\xa0\x80\x81")
_PLAIN_WORD = r"^ \pL+$"
# Vocabularies use either a start-of-word prefix or an end-of-word suffix.
_OPENING_MARK, _CLOSING_MARK = "Ġ", "</w>"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _part_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, where whitespace starts, and at punctuation after a letter."""
    candidates = np.flatnonzero(_WHITESPACE_OR_PUNCTUATION[data[2:]]) + 2
    prev_bytes = data[candidates - 1]
    prev_is_visible = np.where(
        prev_bytes < 128, prev_bytes > 32, ~_IN_WIDE_SPACE[data[candidates - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _WHITESPACE[data[candidates]], prev_is_visible, _LETTER[prev_bytes]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer that caches the token ids of text parts, up to roughly ``memory_bytes``."""

    def __init__(self, tokenizer_json: str, memory_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word, self._closes_word = np.zeros(
            (2, max(vocabulary.values()) + 1), bool
        )
        for token, token_id in vocabulary.items():
            self._opens_word[token_id] = token.startswith(_OPENING_MARK)
            self._closes_word[token_id] = token.endswith(_CLOSING_MARK)
        self._memory_bytes = memory_bytes
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(_PROBE_TEXTS + added_tokens)
        self.works_in_parts = self._in_parts(probes).equals(self._whole(probes))

    def _whole(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for rows in slice_by_bytes(texts, 2**14):
            strings = texts[rows].fill_null("").to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values = np.fromiter(chain.from_iterable(ids), np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, ids))), values
                )
            )
        return pa.concat_arrays(chunks)

    def _joined(self, words: pa.StringArray) -> pa.ListArray:
        """Encode concatenated plain words and split at word markers, at half the cost of ``_whole``."""
        chunks = [self._ids[:0]]
        for rows in slice_by_bytes(words, 2**12):
            joined_text = str(to_utf8_buffer(words[rows])[0], "utf-8")
            (encoding,) = self._tokenizer.encode_batch_fast(
                [joined_text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            is_boundary = self._closes_word[ids[:-1]] | self._opens_word[ids[1:]]
            ids_by_word = pa.ListArray.from_arrays(
                np.flatnonzero(np.r_[True, is_boundary, True]), ids
            )
            chunks.append(
                ids_by_word
                if len(ids_by_word) == len(words[rows])
                else self._whole(words[rows])
            )
        return pa.concat_arrays(chunks)

    def _recall(self, parts: pa.StringArray) -> pa.ListArray:
        """Look up the token ids of distinct parts, tokenizing and caching any misses."""
        # Evict the newer half of the cache, since frequent parts tend to be seen early.
        while self._parts.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._parts
        ):
            n_retained = len(self._parts) // 2
            self._parts, self._ids = self._parts[:n_retained], self._ids[:n_retained]
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(pc.match_substring_regex(parts.take(misses), _PLAIN_WORD))
        words = parts.take(misses[is_word])
        other_parts = parts.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._parts
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._joined(words), self._whole(other_parts)]
        )
        self._parts, self._ids = (
            pa.concat_arrays([self._parts, words, other_parts]),
            ids,
        )
        return self._ids.take(cache_indices)

    def _in_parts(self, texts: pa.StringArray) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        part_offsets = _part_offsets(data, text_offsets)
        dict_encoded = to_binary_array(data, part_offsets).dictionary_encode()
        ids_by_part = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        offsets = ids_by_part.offsets.take(part_offsets.searchsorted(text_offsets))
        return pa.ListArray.from_arrays(offsets, ids_by_part.values)

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """Encode each text without truncating or adding special tokens, then append ``end_id``."""
        # Arrow's memory pool would otherwise retain stale copies of the growing cache.
        pa.default_memory_pool().release_unused()
        ids_by_text = (
            self._in_parts(texts) if self.works_in_parts else self._whole(texts)
        )
        offsets = ids_by_text.offsets.to_numpy()
        ids = np.insert(ids_by_text.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def make_task_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Wrap ``Encoder.encode`` for use in tasks. The file is broadcast, so only the driver needs it."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda texts: _get_worker_encoder(tokenizer_broadcast.value).encode(
        texts, end_id
    )
