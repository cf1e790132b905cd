"""Utilities for processing Arrow batches of text on executors."""

import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame

# Texts are long, so the default batch size would use too much off-heap executor memory.
ARROW_BATCH_BYTES = 6 * 2**20

# Match ASCII end punctuation followed by optional closing quotes or brackets and whitespace,
# full-width end punctuation, or a newline.
_SENTENCE_END = re.compile(
    r"""[.!?。！？\n](?:(?<=[.!?])["')\]”’»]*\s+|(?<![.!?])\s*)"""
)


@lru_cache(maxsize=1)
def _ship_package(sc: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    # Spark serves the archive to the executors and removes this directory on shutdown.
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    sc.addPyFile(str(archive_path))


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Configure the session for Python text processing and return ``df`` unchanged.

    Limits the Arrow batch size and ships this package, so executors do not need it installed.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    _ship_package(df.sparkSession.sparkContext)
    return df


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into slices of about ``target_bytes`` to bound the size of derived arrays."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(texts)])
        if bounds[0] < bounds[1]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating null as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from ``data``, delimited by consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def sentences(text: str) -> list[str]:
    """Split text after each sentence or line. Concatenating the parts restores the original."""
    boundaries = [
        0,
        *[match.end() for match in _SENTENCE_END.finditer(text)],
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]
