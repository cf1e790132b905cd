"""Identify languages using multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts over all labelled documents. Feature hashing fixes the model size, so
the log probability matrix can be broadcast; scoring multiplies it by the sparse n-gram matrix of
each batch. Texts are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from shoptrail.llm.batches import (
    prepare_for_python_tasks,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8_buffer,
)
from shoptrail.llm.corpus import (
    in_fold,
    text_or_empty,
    read_documents,
    repartition_if_small,
)

UNDETERMINED = "und"
ORDERS = 4
HASH_BITS = 17
SMOOTHING = 0.1
MIN_SCORE = 0.65
# Limits the broadcast matrix to 128 MB.
MAX_LANGUAGES = 256

# An extra zero-weight bucket holds the n-grams that extend past the end of a text.
_BUCKETS = 2**HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 2**17


def hashed_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams as the column indices and row offsets of a sparse matrix of ones.

    Texts are lowercased and padded with spaces. Runs of ASCII digits, punctuation and whitespace
    collapse to a single space.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    code_points = np.frombuffer(
        str(to_utf8_buffer(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_separator = (code_points < ord("À")) & (
        (code_points < ord("a")) | (code_points > ord("z"))
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    code_points = np.where(is_separator, ord(" "), code_points)[keep_idx]
    offsets = keep_idx.searchsorted(offsets)

    buckets = np.empty((len(code_points), ORDERS), np.intp)
    hashes = np.zeros(len(code_points), np.uint32)
    for order in range(ORDERS):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -order)
        ) * _HASH_MULTIPLIER
        buckets[:, order] = hashes >> (32 - HASH_BITS)
        for offset_from_end in range(1, order + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, offsets[:-1]), order] = (
                _BUCKETS
            )
    return buckets.ravel(), offsets[:-1] * ORDERS


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted languages, each with a log prior and a log probability row."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.StringArray) -> np.ndarray:
        """Return the posterior probability of each language (column) for each text (row)."""
        buckets, offsets = hashed_ngrams(texts)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets), offsets)
            for row in self.log_probabilities
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's most likely language ``lang_pred`` and its probability ``score``."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts, _BATCH_BYTES) if self.languages else ():
            has_letter = np.asarray(pc.match_substring_regex(texts[row_slice], r"\pL"))
            posteriors = self.posteriors(texts[row_slice])
            lang_indices[row_slice] = np.where(
                has_letter, posteriors.argmax(axis=1), lang_indices[row_slice]
            )
            scores[row_slice] = has_letter * posteriors.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                np.add.at(
                    counts[language.as_py()], hashed_ngrams(texts[row_slice])[0], 1
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_BUCKETS])
        columns = {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "count": bucket_counts[buckets],
        }
        yield pa.record_batch(columns)


def train_language_model(
    documents: DataFrame, smoothing: float = SMOOTHING
) -> LanguageModel:
    """Train on the full text of rows with non-null ``text`` and ``lang``, including duplicates."""
    labelled_docs = documents.select("lang", "text").dropna()
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    totals = (
        prepare_for_python_tasks(repartition_if_small(labelled_docs))
        .mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS + 1))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    # N-grams unseen in training get zero weight, so they do not favour any language.
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, log_priors, log_probabilities)


def _with_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    prepared_docs = prepare_for_python_tasks(repartition_if_small(documents))
    # Mark the UDF nondeterministic so Spark cannot push a prediction filter below the repartition.
    prediction = predict.asNondeterministic()(text_or_empty())
    return prepared_docs.select(
        struct("*").alias("row"), prediction.alias("prediction")
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use only the text. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken by ascending language name.
    """
    predictions = _with_prediction(documents.select("doc_id", "text"), model)
    return predictions.select("row.doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language score is positive and at least ``min_score``.

    If the model has no languages, only rows whose text is null or has no letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    score = col("prediction.score")
    predictions = _with_prediction(documents, model)
    return predictions.filter((score >= min_score) & (score > 0)).select("row.*")


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding one of five folds out of training."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
