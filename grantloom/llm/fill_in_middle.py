"""Apply and invert the fill-in-the-middle (FIM) transform for autoregressive model training (Bavarian et al., 2022).

The transform is vectorized rather than slicing each text. A batch is one byte buffer in which each part shifts by a
constant offset. A difference array stores the change in shift at each split point, its cumulative sum gives the
per-byte shift, and one scatter builds all outputs. The inverse derives the same shifts from the markers in an output
and gathers the original text.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    greatest,
    lit,
    sha2,
    substring,
    when,
)

from grantloom.llm.batches import (
    get_byte_view,
    limit_batch_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from grantloom.llm.tables import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Output order of the prefix (0), middle (1) and suffix (2) for each form.
PART_ORDER = {PLAIN: (0, 1, 2), PSM: (0, 2, 1), SPM: (2, 0, 1)}
# Chunk size in bytes for scanning and copying, which avoids allocating a full-length index array for a long text.
STRIDE = 1 << 16


@dataclass(frozen=True)
class SentinelTokens:
    """Markers that precede each part. They must not overlap, or a false match could span a part boundary."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        has_nested = any(
            inner in outer for inner, outer in permutations(astuple(self), 2)
        )
        pairs = product(astuple(self), repeat=2)
        if has_nested or any(
            right.startswith(left[n:])
            for left, right in pairs
            for n in range(1, len(left))
        ):
            raise ValueError(
                "no marker may contain another, or end as any of them begins"
            )


def apply_fill_in_middle(
    docs: DataFrame,
    *,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply FIM, adding the columns ``output``, ``form``, ``n_chars``, ``prefix_chars`` and ``middle_chars``.

    About ``percent`` percent of texts are split at two code point offsets. Of those, ``spm_percent`` percent use
    suffix-prefix-middle order (``spm``) and the rest prefix-suffix-middle (``psm``). Sampling uses a SHA-256 of
    ``seed`` and ``doc_id``, so it is deterministic across partitionings and retries. Unsampled texts, empty texts and
    texts containing a marker are ``plain``: unchanged, with null part lengths.

    Null texts and IDs are treated as empty strings. Duplicate rows get identical results, and empty input returns no
    rows. A task holds a few copies of a long text in memory. Existing columns are preserved unless an added column
    has the same name.
    """

    def rearrange(
        texts: pa.Array,
        forms: pa.Array,
        first_hashes: pa.Array,
        second_hashes: pa.Array,
    ) -> pa.Array:
        slices = _iter_aligned_slices(texts, forms, first_hashes, second_hashes)
        return pa.concat_arrays([_scatter(markers, *columns) for columns in slices])

    limit_batch_bytes(docs.sparkSession)
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    hashes = [
        conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    ]
    text = text_or_empty()
    is_plain = greatest(
        text == "", hashes[2] % 100 >= percent, *map(text.contains, astuple(markers))
    )
    form = when(is_plain, PLAIN).when(hashes[3] % 100 < spm_percent, SPM).otherwise(PSM)
    fields = {
        "n_chars": "bigint",
        "form": "string",
        "prefix_chars": "bigint",
        "middle_chars": "bigint",
    }
    fields["output"] = "string"
    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    result = arrow_udf(rearrange, f"struct<{result_type}>")(text, form, *hashes[:2])
    return docs.withColumns({name: result[name] for name in fields})


def restore_text(
    output: Column | str, form: Column | str, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Return the original text of a FIM ``output``, or null if ``output`` is null or does not match ``form``."""

    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        restored = pa.concat_arrays(
            [
                _gather(markers, *columns)
                for columns in _iter_aligned_slices(outputs, forms)
            ]
        )
        return (
            pc.if_else(outputs.is_valid(), restored, None)
            if outputs.null_count
            else restored
        )

    return arrow_udf(restore, "string")(output, form)


def _iter_aligned_slices(
    texts: pa.Array, *columns: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    start = 0
    for text_slice in iter_text_slices(texts):
        yield text_slice, *(column.slice(start, len(text_slice)) for column in columns)
        start += len(text_slice)


def _scatter(
    markers: SentinelTokens, texts: pa.Array, forms: pa.Array, *split_hashes: pa.Array
) -> pa.StructArray:
    data, offsets = get_byte_view(texts)
    n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    char_splits = np.sort(
        np.column_stack([h.to_numpy() for h in split_hashes]) % (n_chars[:, None] + 1),
        axis=1,
    )
    byte_splits = _char_to_byte_offsets(
        data, (lengths_to_offsets(n_chars)[:-1, None] + char_splits).ravel()
    ).reshape(-1, 2)
    sizes = np.diff(np.column_stack([offsets[:-1], byte_splits, offsets[1:]]), axis=1)

    order, marker_sizes = _get_part_layout(markers, forms)
    ordered_sizes = np.take_along_axis(marker_sizes + sizes, order, axis=1)
    marker_starts = np.empty_like(sizes)
    np.put_along_axis(
        marker_starts,
        order,
        lengths_to_offsets(ordered_sizes.ravel())[:-1].reshape(-1, 3),
        axis=1,
    )
    output = np.empty(ordered_sizes.sum(), np.uint8)
    for chunk, indices in _iter_target_indices(
        sizes.ravel(), (marker_starts + marker_sizes).ravel()
    ):
        output[indices] = data[chunk]
    is_plain = ~marker_sizes.any(axis=1)
    for part_idx, marker in enumerate(astuple(markers)):
        marker_bytes = np.frombuffer(marker.encode(), np.uint8)
        output[
            marker_starts[~is_plain, part_idx, None] + np.arange(len(marker_bytes))
        ] = marker_bytes

    columns = {
        "n_chars": pa.array(n_chars),
        "form": forms,
        "prefix_chars": pa.array(char_splits[:, 0], mask=is_plain),
        "middle_chars": pa.array(char_splits[:, 1] - char_splits[:, 0], mask=is_plain),
        "output": _build_string_array(output, ordered_sizes.sum(axis=1)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _gather(markers: SentinelTokens, outputs: pa.Array, forms: pa.Array) -> pa.Array:
    data, offsets = get_byte_view(outputs)
    order, marker_sizes = _get_part_layout(markers, forms)
    match_offsets = np.column_stack(
        [pc.find_substring(outputs, marker).to_numpy() for marker in astuple(markers)]
    )
    marker_starts = np.where(marker_sizes > 0, match_offsets, 0).astype(np.int64)
    ordered_starts = np.take_along_axis(marker_starts, order, axis=1)
    sizes = np.empty_like(marker_starts)
    np.put_along_axis(
        sizes,
        order,
        np.diff(ordered_starts, append=np.diff(offsets)[:, None], axis=1),
        axis=1,
    )
    sizes -= marker_sizes
    is_known_form = pc.is_in(forms, pa.array(PART_ORDER)).to_numpy(zero_copy_only=False)
    is_valid = is_known_form & (ordered_starts[:, 0] == 0) & (sizes >= 0).all(axis=1)
    sizes[~is_valid] = 0

    restored = np.empty(sizes.sum(), np.uint8)
    for chunk, indices in _iter_target_indices(
        sizes.ravel(), (offsets[:-1, None] + marker_starts + marker_sizes).ravel()
    ):
        restored[chunk] = data[indices]
    return pc.if_else(is_valid, _build_string_array(restored, sizes.sum(axis=1)), None)


def _get_part_layout(
    markers: SentinelTokens, forms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's part order and marker lengths in bytes. Unknown forms are treated as plain."""
    form_idx = pc.index_in(forms, pa.array(PART_ORDER)).fill_null(0).to_numpy()
    marker_sizes = np.array([len(marker.encode()) for marker in astuple(markers)])
    return np.array(list(PART_ORDER.values()))[form_idx], np.outer(
        form_idx > 0, marker_sizes
    )


def _iter_target_indices(
    sizes: np.ndarray, target_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (source slice, target byte indices) per chunk, mapping consecutive parts to their target offsets."""
    offsets = lengths_to_offsets(sizes)
    shift_deltas = np.diff(target_offsets - offsets[:-1], prepend=0)
    prev_shift = 0
    for chunk_start in range(0, offsets[-1], STRIDE):
        chunk_end = min(chunk_start + STRIDE, offsets[-1])
        first, end = np.searchsorted(offsets[:-1], (chunk_start, chunk_end))
        differences = np.zeros(chunk_end - chunk_start, np.int64)
        np.add.at(
            differences, offsets[first:end] - chunk_start, shift_deltas[first:end]
        )
        shifts = prev_shift + np.cumsum(differences)
        prev_shift = shifts[-1]
        yield slice(chunk_start, chunk_end), shifts + np.arange(chunk_start, chunk_end)


def _char_to_byte_offsets(data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Convert sorted code point offsets to UTF-8 byte offsets. One past the last code point maps to ``len(data)``."""
    byte_offsets = np.full(len(char_offsets), len(data))
    chars_seen = 0
    for chunk_start in range(0, len(data), STRIDE):
        char_starts = np.flatnonzero(
            data[chunk_start : chunk_start + STRIDE] & 0xC0 != 0x80
        )
        first, end = np.searchsorted(
            char_offsets, (chars_seen, chars_seen + len(char_starts))
        )
        byte_offsets[first:end] = (
            chunk_start + char_starts[char_offsets[first:end] - chars_seen]
        )
        chars_seen += len(char_starts)
    return byte_offsets


def _build_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(sizes),
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    )
