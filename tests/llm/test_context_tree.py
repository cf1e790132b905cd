import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from shoptrail.llm.context_tree import (
    evaluate_context_tree,
    score_documents,
    train_context_tree,
)
from shoptrail.llm.corpus import in_fold
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import assert_rows, get_physical_plan


def get_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for position in range(8):
            yield bits[:position], data[offset - depth : offset][::-1], int(
                bits[position]
            )


class ReferenceContextTree:
    """Textbook sequential context tree weighting (CTW), which updates the nodes after each bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        # Per node: zero count, one count, and logs of the KT estimate, child product and mixture.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))
        for text in texts:
            for bit_context in get_bit_contexts(text, depth):
                self.nodes.update(self.after(*bit_context)[0])

    def after(self, prefix, context, bit):
        updates, log_delta = {}, 0.0
        for length in range(self.depth, -1, -1):
            *counts, log_kt, log_children, log_mixture = self.nodes[
                prefix, context[:length]
            ]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            log_children = log_kt if length == self.depth else log_children + log_delta
            new_log_mixture = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            updates[prefix, context[:length]], log_delta = (
                *counts,
                log_kt,
                log_children,
                new_log_mixture,
            ), new_log_mixture - log_mixture
        return updates, log_delta

    def score(self, text):
        return sum(
            self.after(*bit_context)[1]
            for bit_context in get_bit_contexts(text, self.depth)
        ) / math.log(10)


def test_scores_match_sequential_reference_and_unigram_baseline(spark):
    rows = [
        (doc_id, prose(doc_id, 3, "de" if doc_id % 3 else "en")) for doc_id in range(20)
    ] + make_edge_case_rows(100)
    is_held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in rows
    ]
    train_texts = [row[1] for row, held_out in zip(rows, is_held_out) if not held_out]
    tree = ReferenceContextTree(train_texts, depth=4)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    expected = []
    for (doc_id, text, *_), held_out in zip(rows, is_held_out):
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        baseline_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = tree.score(text)
        num_bytes = len(list(get_bit_contexts(text, 0))) // 8
        token_stats = (len(token_counts), sum(map(bool, token_counts)), counts.total())
        bits = score / math.log10(0.5)
        expected.append(
            (
                doc_id,
                held_out,
                *token_stats,
                baseline_score,
                score,
                num_bytes,
                bits / num_bytes,
            )
        )

    result = evaluate_context_tree(documents(spark, rows), in_fold(7, 2))
    assert any(is_held_out)
    assert_rows(result, expected)
    assert get_physical_plan(result).count("ReusedExchange") >= 2


def test_fluent_text_has_lower_bits_per_byte_than_noise_across_blocks(spark):
    model = train_context_tree(
        documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(60)]), depth=2
    )
    fluent = prose(100)
    shuffled = "".join(random.Random(0).sample(fluent, len(fluent)))
    texts = [
        fluent,
        shuffled,
        "日本語" * 50,
        fluent.upper(),
        fluent,
        "",
        prose(101, 80_000),
    ]
    scored = score_documents(
        documents(spark, enumerate(texts)), model, block_bytes=100_000
    )
    bits = [row.bits_per_byte for row in sorted(scored.collect())]
    assert bits[0] < 2.5 < 5 < bits[1] and bits[2] > 8
    assert bits[0] == bits[3] == bits[4] == pytest.approx(bits[6], rel=0.1)


def test_handles_empty_training_set_empty_input_and_invalid_depth(spark):
    model = train_context_tree(documents(spark, []), depth=1)
    scored = score_documents(documents(spark, [(1, "ab")]), model)
    assert_rows(scored, [(1, -24 * math.log10(2), 3, 8.0)])
    assert score_documents(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError):
        train_context_tree(documents(spark, []), depth=7)
