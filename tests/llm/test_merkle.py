import random
from collections import Counter

from shoptrail.llm.batches import sentences
from shoptrail.llm.merkle import (
    build_tree,
    find_changed_documents,
    diff_trees,
    fingerprint_documents,
)
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import assert_rows


def test_root_hashes_match_only_for_identical_texts(spark):
    variants = [
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "a b",
        "A\nb",
        "a\n# b",
        "a. b",
        "a.  b",
    ]
    rows = make_edge_case_rows() + list(enumerate(variants))
    result_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "fingerprint"
    )
    roots = {row[1] or "": build_tree(row[1] or "")[:16].hex() for row in rows}
    assert_rows(result_df, [(row[0], roots[row[1] or ""]) for row in rows])
    assert len(set(roots.values())) == len(roots)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_tree_diff_matches_brute_force_sentence_diff():
    rng = random.Random(0)
    for seed in range(200):
        original = sentences(prose(seed, rng.randint(0, 80)) + "\n")
        edited = list(original)
        for _ in range(rng.randint(0, 4)):
            index = rng.randint(0, len(edited))
            inserted = rng.choice([*original, "New. ", "# Head\n", "X\n\n"])
            edited[index : index + rng.randint(0, 3)] = [inserted]
        old, new = "".join(original), "".join(edited)
        diff = diff_trees(build_tree(old), build_tree(new))
        changed_chars = 0
        for text, other, spans in (
            (old, new, diff["removed"]),
            (new, old, diff["added"]),
        ):
            actual = [
                sentence
                for span in spans
                for sentence in sentences(text[span["start"] : span["end"]])
            ]
            assert Counter(actual) == Counter(sentences(text)) - Counter(
                sentences(other)
            )
            changed_chars += sum(map(len, actual))
        assert diff["likeness"] == 1 - changed_chars / (len(old) + len(new))


def test_finds_changed_documents_between_versions(spark):
    old = [
        (1, "Same."),
        (1, "Same."),
        (2, "Këpt. Old. End."),
        (3, "Gone."),
        (5, None),
        (None, "x"),
    ]
    new = [(1, "Same."), (2, "Këpt. New! End."), (4, "Fresh."), (5, "")]
    versions = [fingerprint_documents(documents(spark, rows)) for rows in (old, new)]
    edited_spans = [{"start": 6, "end": 11}]
    expected = [
        (2, 2 / 3, edited_spans, edited_spans),
        (3, 0.0, [{"start": 0, "end": 5}], []),
        (4, 0.0, [], [{"start": 0, "end": 6}]),
    ]
    assert_rows(find_changed_documents(*versions), expected)
    assert diff_trees(build_tree(""), build_tree(""))["likeness"] == 1
