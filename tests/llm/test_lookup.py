import pyarrow.compute as pc

from shoptrail.llm.lookup import KeyExtractor, count_keys, sum_over_keys
from tests.llm.support import make_duplicate_rows, documents, split_words
from tests.support import assert_rows


def test_duplicate_rows_are_distributed_across_blocks(spark):
    def tokenize_with_row_limit(texts):
        if len(texts) > 60:
            raise MemoryError(f"a block of {len(texts)} rows")
        return pc.ascii_split_whitespace(texts)

    rows = make_duplicate_rows()
    extractor = KeyExtractor(
        "word", "string", tokenize_with_row_limit, batch_bytes=2**30
    )
    counts = count_keys(documents(spark, rows[:2]), extractor)
    corpus_words = [word for _, text in rows[:2] for word in split_words(text)]
    sums = sum_over_keys(
        documents(spark, rows), {extractor: counts}, block_bytes=20_000
    )
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    assert_rows(
        sums,
        [
            (doc_id, len(words), sum(map(corpus_words.count, words)))
            for doc_id, words in tokenized_docs
        ],
    )
