import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from shoptrail.llm import language
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.language import (
    identify_languages,
    filter_by_language_score,
    run_language_identification,
    train_language_model,
)
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import assert_rows, collect_rows


def ngrams(text):
    normalized = re.sub(r"[\x00-`{-¿]+", " ", f" {text.lower()} ")
    return [
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    ]


def test_posteriors_equal_naive_bayes_without_hashing(spark):
    texts = {"aa": ["The cat, 12 mats.", "a hat", ""], "bb": ["¿Qué tal?", "El año 😀"]}
    rows = [(0, text, lang) for lang in texts for text in texts[lang]]
    rows += [(1, None, "cc"), (2, "zz")]
    model = train_language_model(documents(spark, rows))
    counts = {
        lang: sum(map(Counter, map(ngrams, texts[lang])), Counter()) for lang in texts
    }
    vocabulary = set().union(*counts.values())

    def compute_joint_score(lang, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        likelihoods = [
            (counts[lang][ngram] + 0.1) / total
            for ngram in ngrams(text)
            if ngram in vocabulary
        ]
        return len(texts[lang]) * math.prod(likelihoods)

    test_texts = ["a", "", "Tal, hat!", "t 1 l", "日本", "e"]
    assert model.languages == ["aa", "bb"]
    for text, actual in zip(test_texts, model.posteriors(pa.array(test_texts))):
        joint_scores = [compute_joint_score(lang, text) for lang in texts]
        assert actual == pytest.approx(
            [score / sum(joint_scores) for score in joint_scores], rel=1e-4
        )


def test_held_out_accuracy(spark, medium_dir):
    predictions = run_language_identification(spark, medium_dir).filter("held_out")
    rows = predictions.join(read_documents(spark, medium_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 100


def test_identifies_and_filters_edge_case_rows(spark):
    train_rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id in range(9)
        for lang in ("en", "de", "es")
    ]
    model = train_language_model(documents(spark, train_rows))
    rows = [
        *make_edge_case_rows(20_000),
        (1, "12 + 34 = ?"),
        (2, prose(50, lang="de"), "es"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }
    undetermined = {row.doc_id for row in predictions.values() if row[1:] == ("und", 0)}
    assert undetermined == {900, 901, 902, 1}
    assert [predictions[doc_id].lang_pred for doc_id in (2, 905, None)] == [
        "de",
        "en",
        "en",
    ]
    confident_rows = [row for row in rows if predictions[row[0]].score >= 0.65]
    assert_rows(
        filter_by_language_score(documents(spark, rows), model),
        collect_rows(documents(spark, confident_rows)),
    )


def test_ties_break_alphabetically_and_fall_below_score_threshold(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    model = train_language_model(docs)
    assert_rows(identify_languages(docs, model), [(1, "aa", 0.5), (2, "aa", 0.5)])
    assert filter_by_language_score(docs, model).collect() == []


def test_unlabelled_corpus_only_drops_texts_without_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "12"), (3, None)])
    model = train_language_model(docs)
    assert {row[1:] for row in identify_languages(docs, model).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(documents(spark, [(1, "x", lang) for lang in "abc"]))
