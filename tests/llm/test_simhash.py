import random

import pytest
import xxhash

from shoptrail.llm.simhash import (
    drop_near_duplicates,
    build_blocking_masks,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import assert_rows, create_dataframe, collect_rows


def compute_reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components_brute_force(fingerprints):
    """Return each fingerprint's connected component as a set of indices."""
    components = [{i} for i in range(len(fingerprints))]
    for a, b in ((a, b) for a in range(len(fingerprints)) for b in range(a)):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= 4 and components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    return components


def flip_random_bits(bits, count, rng):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**8, 10**11])
def test_similar_fingerprints_share_a_blocking_key_across_corpus_sizes(fingerprints):
    rng = random.Random(0)
    masks = build_blocking_masks(fingerprints, 4)
    for difference in (flip_random_bits(0, 4, rng) for _ in range(2000)):
        assert any(difference & mask == 0 for mask in masks)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 2


def test_linking_matches_brute_force_for_chains_and_hot_keys(spark):
    rng = random.Random(0)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 4, 4, 5]), rng))
    dense_cluster = [
        flip_random_bits(2**64 - 1, rng.randint(0, 6), rng) for _ in range(400)
    ]
    fingerprints = [
        bits - 2**63
        for bits in chain + dense_cluster + [rng.getrandbits(64) for _ in range(50)]
    ]
    df = create_dataframe(
        spark,
        [(bits, i) for i, bits in enumerate(fingerprints)],
        "bits long, first long",
    )
    expected = {
        (bits, min(group))
        for bits, group in zip(fingerprints, find_components_brute_force(fingerprints))
    }
    assert_rows(link_fingerprints(df, tile_size=40), expected)


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    original = prose(1, 150)
    near_duplicates = [
        (10 + i, original.replace(" ", f" edit{i} ", 1)) for i in range(6)
    ]
    rows = [
        (30, original),
        (3, original.upper()),
        *near_duplicates,
        (4, prose(2)),
        (5, "a b c"),
    ]
    rows += make_edge_case_rows(50)
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    canonical_indices = [
        min(group, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for group in find_components_brute_force(fingerprints)
    ]
    assert canonical_indices.count(1) > 4
    ids = [row[0] for row in rows]
    expected = zip(
        ids,
        [f"{bits:016x}" for bits in fingerprints],
        [ids[i] for i in canonical_indices],
    )
    assert_rows(find_near_duplicate_groups(documents(spark, rows)), expected)
    canonical_df = documents(spark, [rows[i] for i in set(canonical_indices)])
    assert_rows(
        drop_near_duplicates(documents(spark, rows)), collect_rows(canonical_df)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
