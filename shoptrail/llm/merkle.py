"""Fingerprint documents with a Merkle tree over their sections and paragraphs.

Equal root digests mean equal texts. When roots differ, only the differing branches are traversed,
down to the sentences of a changed paragraph, so edits can be located from the stored trees alone.

A paragraph ends at a line break. A section ends at a blank line or before a Markdown heading. It
also ends after one in eight paragraphs, selected by digest (content-defined chunking), so that
plain text has sections too and inserting a paragraph does not shift later boundaries.
"""

import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, substring

from shoptrail.llm.batches import prepare_for_python_tasks, sentences
from shoptrail.llm.corpus import repartition_if_small

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

# Nodes are serialized in pre-order: digest, text length in code points, and subtree size in bytes.
_NODE = struct.Struct(f"<{DIGEST_BYTES}sII")
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON = pa.struct({"likeness": pa.float64(), "removed": _SPANS, "added": _SPANS})
_COMPARISON_SQL = (
    "likeness double, removed array<struct<start:int,end:int>>, "
    "added array<struct<start:int,end:int>>"
)


def _encode_leaf(sentence: str) -> bytes:
    return _NODE.pack(
        sha256(b"T" + sentence.encode()).digest(), len(sentence), _NODE.size
    )


def _encode_branch(level: bytes, children: list[bytes]) -> bytes:
    hasher = sha256(level)
    length = 0
    size = _NODE.size
    for child_digest, child_length, child_size in map(_NODE.unpack_from, children):
        hasher.update(child_digest)
        length = length + child_length
        size = size + child_size
    return b"".join([_NODE.pack(hasher.digest(), length, size), *children])


def _split_paragraphs(text: str) -> Iterator[list[str]]:
    paragraph = []
    for sentence in sentences(text):
        paragraph.append(sentence)
        if "\n" in sentence:
            yield paragraph
            paragraph = []
    if paragraph:
        yield paragraph


def build_tree(text: str) -> bytes:
    """Build the encoded Merkle tree of a text, hashing every code point including whitespace."""
    sections, is_section_closed = [], True
    for paragraph in _split_paragraphs(text):
        if is_section_closed or paragraph[0].startswith("#"):
            sections.append([])
        node = _encode_branch(b"P", list(map(_encode_leaf, paragraph)))
        sections[-1].append(node)
        is_section_closed = (
            paragraph[-1].count("\n") > 1 or node[0] % PARAGRAPHS_PER_SECTION == 0
        )
    return _encode_branch(b"D", [_encode_branch(b"S", section) for section in sections])


class _Frontier:
    """The nodes at one level of a tree that have no match in the other tree yet."""

    def __init__(self, tree: bytes):
        self._tree = tree
        digest, self.length, size = _NODE.unpack_from(tree)
        # Each node holds its digest, its text span and the byte range of its encoded children.
        self._nodes = [(digest, 0, self.length, _NODE.size, size)]

    def digests(self) -> Counter:
        return Counter([node[0] for node in self._nodes])

    def cancel(self, other_digests: Counter) -> None:
        unmatched = []
        for node in self._nodes:
            if other_digests.get(node[0]):
                other_digests[node[0]] -= 1
            else:
                unmatched.append(node)
        self._nodes = unmatched

    def descend(self) -> None:
        children = []
        for _, start, _, offset, end_offset in self._nodes:
            while offset < end_offset:
                digest, length, size = _NODE.unpack_from(self._tree, offset)
                children.append(
                    (digest, start, start + length, offset + _NODE.size, offset + size)
                )
                start, offset = start + length, offset + size
        self._nodes = children

    def spans(self) -> list[dict[str, int]]:
        spans = []
        for _, start, end, _, _ in self._nodes:
            if spans and spans[-1]["end"] == start:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
        return spans


def diff_trees(old_tree: bytes, new_tree: bytes) -> dict:
    """Return two encoded trees' similarity (``likeness``) and ``removed`` and ``added`` spans."""
    old = _Frontier(old_tree)
    new = _Frontier(new_tree)
    for level in ("document", "section", "paragraph", "sentence"):
        if level != "document":
            old.descend()
            new.descend()
        old_digests = old.digests()
        new_digests = new.digests()
        old.cancel(new_digests)
        new.cancel(old_digests)
    removed, added = old.spans(), new.spans()
    changed_length = sum(span["end"] - span["start"] for span in removed + added)
    similarity = 1 - changed_length / max(old.length + new.length, 1)
    return {"likeness": similarity, "removed": removed, "added": added}


def _build_trees(texts: pa.Array) -> pa.Array:
    return pa.array([build_tree(text.as_py() or "") for text in texts], pa.binary())


def _diff_tree_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    empty_tree = build_tree("")
    pairs = zip(
        old.fill_null(empty_tree).to_pylist(), new.fill_null(empty_tree).to_pylist()
    )
    return pa.array([diff_trees(*pair) for pair in pairs], _COMPARISON)


def with_trees(df: DataFrame, text_columns: Mapping[str, str]) -> DataFrame:
    """Add or replace a column of encoded trees for each ``{tree column: text column}`` entry.

    Null text is treated as empty. Rows are processed independently, without a shuffle.
    """
    build_udf = arrow_udf(_build_trees, "binary")
    return prepare_for_python_tasks(df).withColumns(
        {name: build_udf(column) for name, column in text_columns.items()}
    )


def root_digest(tree: Column | str) -> Column:
    """Return the root digest of an encoded tree as a hex string."""
    return lower(F.hex(substring(tree, 1, DIGEST_BYTES)))


def with_comparisons(
    df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a diff struct column for each ``{name: (old tree column, new tree column)}`` entry.

    ``removed`` and ``added`` are the zero-based, half-open code point spans found only in the old
    and only in the new text. ``likeness`` is the fraction of both texts outside those spans, or 1
    if both are empty. Moved content is not an edit. A null tree is treated as empty text.
    """
    diff_udf = arrow_udf(_diff_tree_batch, _COMPARISON_SQL)
    return prepare_for_python_tasks(df).withColumns(
        {name: diff_udf(*pair) for name, pair in column_pairs.items()}
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, root digest as ``fingerprint``, and ``tree`` for storage."""
    trees = with_trees(
        repartition_if_small(documents.select("doc_id", "text")), {"tree": "text"}
    )
    return trees.select("doc_id", root_digest("tree").alias("fingerprint"), "tree")


def find_changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two stored results of ``fingerprint_documents``, joined on non-null ``doc_id``.

    A document present on only one side is compared with empty text. If an id has several texts,
    the one with the smallest root digest is used.
    """

    def deduplicate_by_id(fingerprints: DataFrame, alias: str) -> DataFrame:
        return (
            fingerprints.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.min("tree").alias(alias))
        )

    joined = deduplicate_by_id(old, "old").join(
        deduplicate_by_id(new, "new"), "doc_id", "full"
    )
    changed = joined.filter(~root_digest("old").eqNullSafe(root_digest("new")))
    return with_comparisons(changed, {"edit": ("old", "new")}).select(
        "doc_id", "edit.*"
    )
