"""Group near-duplicate documents by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

If fingerprints are split into b blocks, two within Hamming distance k match in at least b - k blocks.
Each combination of b - k blocks is therefore a blocking key, and every near-duplicate pair shares
at least one. The block count grows with the number of fingerprints to limit false-positive candidates.

Fingerprints are deduplicated first, skewed keys are split across tasks, and each task emits only the
edges needed to connect its matches. This preserves connectivity without emitting all pairs in a group.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shoptrail.llm.batches import prepare_for_python_tasks
from shoptrail.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    deduplicate_by_document_key,
    document_key,
    text_or_empty,
    read_documents,
    repartition_if_small,
)
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize, stored_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Blocking keys with more fingerprints than this are split into tiles to limit skew.
TILE_SIZE = 2048
BITS = 64


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII is lowercased. Text shorter than ``shingle_words`` forms a single shingle, and text
    with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(fingerprints, pa.int64())
            )

    doc_id = col("doc_id").cast("long")
    text = text_or_empty().cast("binary").alias("text")
    texts = prepare_for_python_tasks(
        repartition_if_small(documents.select(doc_id, *document_key(), text))
    )
    schema = "doc_id long, key_id long, key_digest long, bits long"
    return materialize(texts.mapInArrow(hash_batches, schema))


def build_blocking_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches under at least one.

    More blocks mean more keys to shuffle, but the keys are longer and collide less often. The block
    count is chosen to minimize the estimated cost per fingerprint.
    """

    def estimate_cost(block_count: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            BITS * (block_count - max_distance) / block_count
        )
        return math.comb(block_count, max_distance) * (1 + expected_collisions)

    n_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        2 ** (BITS * (i + 1) // n_blocks) - 2 ** (BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_groups(
    distinct_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by blocking key, splitting skewed keys into one group per pair of tiles."""
    blocking_keys = array(*[col("bits").bitwiseAND(mask) for mask in masks])
    keyed = distinct_fingerprints.select(
        "bits", posexplode(blocking_keys).alias("mask", "key")
    )
    skewed_keys = (
        keyed.groupBy("mask", "key")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    tile_id = pmod(xxhash64("bits"), "tiles")
    return (
        lookup_join(keyed, skewed_keys, ["mask", "key"], "left")
        .fillna(1, ["tiles"])
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .groupBy("mask", "key", least(tile_id, "other"), greatest(tile_id, "other"))
        .agg(collect_list("bits").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


class _UnionFind:
    """Vectorized union-find over arrays of nodes."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        while ((parents := self._parent[nodes]) != nodes).any():
            self._parent[nodes] = self._parent[parents]
            nodes = self._parent[nodes]
        return nodes

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            self._parent[np.maximum(left, right)] = np.minimum(left, right)


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match candidates by Hamming distance and emit edges linking them to their union-find root."""
    for batch in batches:
        bits = batch["members"].flatten().to_numpy()
        group_sizes = batch["members"].value_lengths().to_numpy()
        group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
        distinct, node_ids = np.unique(bits, return_inverse=True)
        union_find = _UnionFind(len(distinct))
        indices = np.arange(len(bits))
        for offset in range(1, group_sizes.max(initial=0)):
            indices = indices[indices + offset < group_ends[indices]]
            distances = np.bitwise_count(
                (bits[indices] ^ bits[indices + offset]).view(np.uint64)
            )
            match_indices = indices[distances <= max_distance]
            union_find.unite(node_ids[match_indices], node_ids[match_indices + offset])
        roots = distinct[union_find.roots(np.arange(len(distinct)))]
        yield pa.record_batch(
            {"a": roots[roots != distinct], "b": distinct[roots != distinct]}
        )


@stored_result
def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Map each distinct ``bits`` value to the minimum ``first`` in its connected component."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    distinct = materialize(
        fingerprints.groupBy("bits").agg(F.min("first").alias("first"))
    )
    candidates = _build_candidate_groups(
        repartition_if_small(distinct),
        build_blocking_masks(distinct.count(), max_distance),
        tile_size,
    )
    edges = prepare_for_python_tasks(candidates).mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )
    components = connected_components(edges).withColumnRenamed("node", "bits")
    labelled = materialize(distinct.join(components, "bits", "left"))
    connected = labelled.filter(col("component").isNotNull())
    representatives = connected.groupBy("component").agg(F.min("first").alias("first"))
    singletons = labelled.filter(col("component").isNull())
    clustered = lookup_join(connected.drop("first"), representatives, ["component"])
    return singletons.unionByName(clustered).select("bits", "first")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    sort_key = struct(*DOCUMENT_KEY_COLUMNS, "doc_id").alias("first")
    return link_fingerprints(fingerprints.select("bits", sort_key), max_distance)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and the group's ``component_id`` for each row.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest id, and is null only if all its ids are null. Null and
    empty texts have fingerprint 0 and are matched normally. Rows match on text only, not on id.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    return fingerprints.join(
        _find_group_representatives(fingerprints, max_distance), "bits"
    ).select(
        "doc_id",
        lpad(lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representative_keys = (
        groups.select("first.*").select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    return (
        deduplicate_by_document_key(documents)
        .join(representative_keys, list(DOCUMENT_KEY_COLUMNS), "left_semi")
        .select("row.*")
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return each document's fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))
