"""Train a Spark ML gradient-boosted tree classifier to identify main text blocks.

The fitted trees are copied into arrays, so a single task can parse, score and decode a page
without shuffling any blocks.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from shoptrail.llm.batches import prepare_for_python_tasks
from shoptrail.llm.corpus import bounded_sample, text_or_empty
from shoptrail.llm.extraction.dom import parse_blocks
from shoptrail.llm.extraction.features import block_features
from shoptrail.llm.extraction.labels import composed_page, main_text_by_markup
from shoptrail.sources.scratch import materialize, scratch_scope

# Maximum number of corpus pages sampled for training, and number of synthetic pages generated.
SAMPLE_PAGES = 200
SYNTHETIC_PAGES = 2400
GBT_PARAMS = {
    "maxIter": 16,
    "maxDepth": 8,
    "stepSize": 0.3,
    "minInstancesPerNode": 10,
    "seed": 0,
}

_PAGE_GENERATION_TASKS = 4
_LABELLED_SCHEMA = "html string, main_text string"
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BlockModel:
    """Boosted trees, one per array row, each padded to a complete binary tree rooted at index 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, gbt_model: GBTClassificationModel) -> "BlockModel":
        """Parse the trees from a fitted model's debug string, which lists nodes in pre-order."""
        weights = gbt_model.treeWeights
        num_leaves = 2 ** gbt_model.getMaxDepth()
        shape = (len(weights), num_leaves)
        model = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape))
        matches = _TREE_LINE.finditer(gbt_model.toDebugString)
        for tree, weight in enumerate(weights):
            stack = [1]
            while stack:
                node, (feature, threshold, value) = stack.pop(), next(matches).groups()
                if value is None:
                    model.features[tree, node] = int(feature)
                    model.thresholds[tree, node] = float(threshold)
                    stack += (2 * node + 1, 2 * node)
                else:
                    leftmost_leaf = node << (
                        num_leaves.bit_length() - node.bit_length()
                    )
                    model.leaves[tree, leftmost_leaf - num_leaves] = weight * float(
                        value
                    )
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the log odds that the block contains main text."""
        num_leaves = self.leaves.shape[1]
        row_indices = np.arange(len(rows))
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - num_leaves]
        return 2 * margins


def _generate_synthetic_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [composed_page(seed) for seed in batch["id"].to_pylist()]
        )


def _label_by_markup(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text_by_markup(html) for html in batch["html"].to_pylist()]
        yield batch.append_column("main_text", pa.array(texts, pa.string()))


def build_training_pages(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    synthetic_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Return ``(html, main_text)`` for synthetic pages and up to ``sample_pages`` corpus pages."""
    seeds = prepare_for_python_tasks(
        pages.sparkSession.range(synthetic_pages, numPartitions=_PAGE_GENERATION_TASKS)
    )
    sample = bounded_sample(pages.select("page_id", "html"), sample_pages).select(
        text_or_empty("html")
    )
    labelled_pages = sample.sortWithinPartitions("html").mapInArrow(
        _label_by_markup, _LABELLED_SCHEMA
    )
    return materialize(
        seeds.mapInArrow(_generate_synthetic_pages, _LABELLED_SCHEMA).union(
            labelled_pages
        )
    )


def _label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        blocks, main_lines = parse_blocks(page["html"]), set(
            page["main_text"].split("\n")
        ) - {""}
        labels = np.array([block.text in main_lines for block in blocks], np.float64)
        for idx in range(len(blocks) - 1, 0, -1):
            labels[blocks[idx].parent] = max(labels[blocks[idx].parent], labels[idx])
        rows = block_features(blocks)
        features = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )
        yield pa.record_batch({"features": features, "label": labels})


def build_labelled_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return each block's ``features``, with ``label`` 1 if it contains a ``main_text`` line."""
    pages = prepare_for_python_tasks(
        labelled_pages.select("html", "main_text").dropna()
    )
    blocks = pages.mapInArrow(_label_blocks, "features array<double>, label double")
    return blocks.withColumn("features", array_to_vector("features"))


def train_block_model(labelled_pages: DataFrame) -> BlockModel:
    """Train on ``html`` and ``main_text`` (one block per line), skipping rows with nulls."""
    with scratch_scope():
        return BlockModel.of(
            GBTClassifier(**GBT_PARAMS).fit(
                materialize(build_labelled_blocks(labelled_pages))
            )
        )
