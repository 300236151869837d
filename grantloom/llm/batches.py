"""Helpers for processing Arrow string arrays within a task, in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits short rows. Long texts fill a batch, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_row_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges whose total size, excluding the last row, is less than ``limit``."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1).tolist(), len(sizes)]
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting any text. Nulls become empty strings."""
    # Use the system allocator so Arrow and NumPy can reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    texts = texts.fill_null("") if texts.null_count else texts
    for start, end in iter_row_ranges(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end].cast(pa.string())


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps ``func`` over ``iter_text_slices``, so its memory use is independent of batch size."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    limit_batch_bytes(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)


def get_byte_view(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within its segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def split_lowercase_words(texts: pa.StringArray) -> Iterator[list[bytes]]:
    """Split each text on ASCII whitespace into UTF-8 encoded words, lowercasing ASCII letters only."""
    return (text.lower().split() for text in texts.cast(pa.binary()).to_pylist())
