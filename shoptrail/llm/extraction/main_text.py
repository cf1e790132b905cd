"""Apply a block model to a DataFrame of pages, in one pass and without a shuffle."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shoptrail.llm.batches import (
    prepare_for_python_tasks,
    lengths_to_offsets,
    slice_by_bytes,
)
from shoptrail.llm.corpus import text_or_empty, read_pages, repartition_if_small
from shoptrail.llm.extraction.dom import parse_blocks
from shoptrail.llm.extraction.features import block_features
from shoptrail.llm.extraction.model import (
    BlockModel,
    train_block_model,
    build_training_pages,
)
from shoptrail.sources.scratch import scratch_scope

_BATCH_BYTES = 2**19


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the most likely node mask in which every selected node's parent is also selected.

    Parents must precede their children. A node's score is its log odds plus its children's positive
    scores, so high-scoring paragraphs can retain a low-scoring wrapper, and a strongly negative
    sidebar is pruned along with its borderline text. Nodes that score exactly zero are excluded.
    """
    scores = list(log_odds)
    for node in range(len(scores) - 1, 0, -1):
        scores[parents[node]] += max(scores[node], 0)
    selected = []
    for node, parent in enumerate(parents):
        selected.append(scores[node] > 0 and (node == 0 or selected[parent]))
    return selected


def predict_main_texts(model: BlockModel, htmls: Sequence[str]) -> list[str]:
    """Return the main text of each page, scoring all blocks in a single batch."""
    pages = [parse_blocks(html) for html in htmls]
    log_odds = model.log_odds(
        np.concatenate([block_features(blocks) for blocks in pages])
    )
    texts = []
    for blocks, page_log_odds in zip(
        pages, np.split(log_odds, lengths_to_offsets(list(map(len, pages)))[1:])
    ):
        selected = decode([block.parent for block in blocks], page_log_odds.tolist())
        lines = [
            block.text
            for block, is_selected in zip(blocks, selected)
            if is_selected and block.text
        ]
        texts.append("\n".join(lines))
    return texts


def _extract_text_batches(
    model: BlockModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"], _BATCH_BYTES):
            texts = pa.array(
                predict_main_texts(model, batch["html"][row_slice].to_pylist()),
                pa.string(),
            )
            yield batch[row_slice].drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars`` per row.

    Pages are parsed in full, regardless of length or nesting depth. Null or empty HTML, or a page
    without an article, yields an empty string. Rows are processed independently, so duplicates are
    preserved.
    """
    columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html"),
    )
    return (
        prepare_for_python_tasks(repartition_if_small(pages.select(*columns)))
        .mapInArrow(
            partial(_extract_text_batches, model),
            "page_id long, url string, text string",
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def run_main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block model for the corpus and extract the main text of each page."""
    pages = read_pages(spark, data_dir)
    with scratch_scope():
        model = train_block_model(build_training_pages(pages))
    return extract_main_text(pages, model)
