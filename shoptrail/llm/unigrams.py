"""A baseline unigram language model with add-one (Laplace) smoothing."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from shoptrail.llm.lookup import KeyExtractor, count_keys

# Uppercase so that it cannot collide with a lowercased word.
_END_TOKEN = "END"


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    with_end_token = pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_end_token))


# Extracts a text's ASCII-lowercased words, followed by one end token.
TOKEN_EXTRACTOR = KeyExtractor("token", "string", _tokenize, batch_bytes=8 * 2**20)


@dataclass(frozen=True)
class UnigramModel:
    """Training ``(token, count)`` frequencies, with the total token count and vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    def terms(self) -> DataFrame:
        """Return each token's contribution to a text's ``n_known`` and ``log_counts`` sums."""
        log_count = log10(col("count") + 1).alias("log_counts")
        return self.counts.select(
            "token", lit(1).cast("long").alias("n_known"), log_count
        )

    def score(self) -> Column:
        """Return a text's log10 probability, computed from the sums of its ``terms``."""
        log_normalizer = log10(lit(self.total + self.distinct + 1))
        return col("log_counts") - col("n_tokens") * log_normalizer


def train_unigrams(documents: DataFrame) -> UnigramModel:
    """Train a unigram model by counting tokens across all documents."""
    counts = count_keys(documents, TOKEN_EXTRACTOR)
    total_tokens, vocabulary_size = counts.agg(F.sum("count"), count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocabulary_size)
