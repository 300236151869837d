"""Counts keyed by 64-bit hash, aggregated by Spark into sorted arrays on shared storage and memory-mapped by workers.

Shards are range-partitioned by hash, so they stay balanced regardless of key skew. A shard stores one sorted 64-bit
entry per key, followed by a small dictionary of distinct count rows. An entry's high bits encode the key's position
within the shard's hash range, and its low bits hold the row index. The false positive rate is about one in a billion.

A task aggregates one shard at a time, so shards are kept small and their number grows with the corpus. To keep the
per-batch cost from growing too, consecutive shards share a file and are searched together, and each batch shuffles
its entries to a bounded number of shard ranges, which later stages split further.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantloom.llm.batches import BATCH_BYTES, limit_batch_bytes, iter_text_slices
from grantloom.storage.files import qualified_uri

# Keys and their value columns. Values may be fractional as long as they sum to integers for each key.
Entries = tuple[np.ndarray, Sequence[np.ndarray]]

# Values are shuffled as float32, which represents counts up to this size exactly.
COMBINE_BATCH_SIZE = 1 << 24
# Maximum number of shard ranges that a task sends runs to.
FAN_OUT = 4_096
# Target file count, exceeded only when files reach the maximum number of shards that one task should write.
FILES, MAX_SHARDS_PER_FILE = 128, 1_024
MAX_OPEN_FILES = 8_192
# After an initial estimate and this many interpolations, these binary search steps locate nearly every key.
INTERPOLATIONS, LAST_STEPS = 2, (16, 8, 4, 2, 1)
RUN_SCHEMA = "shard bigint, lot bigint, size bigint, run binary"
FILE_SCHEMA = "number bigint, path string, summary array<bigint>"


class HashArrays(NamedTuple):
    """Sharded lookup table of counts. ``files`` holds one path per hash range, or None if the range is empty.

    Each file has a zero-filled header and a footer index with every shard's offset, key count and row index mask.
    """

    files: list[str | None]
    shards_per_file: int
    width: int

    def share(self, spark: SparkSession) -> "HashArrays":
        """Prepare for lookups by distributing files that cannot be memory-mapped in place to every executor."""
        for path in self.files:
            if path and not _is_mounted(path):
                spark.sparkContext.addFile(path)
        return self

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a small table of count rows and each key's row index. Missing keys map to the all-zero row 0."""
        unique_keys, inverse = _unique_with_inverse(keys)
        row_indices = np.zeros(len(unique_keys), np.int32)
        tables = [np.zeros((1, self.width))]
        n_rows = 1
        for file_id, key_slice in _iter_shard_ranges(unique_keys, len(self.files)):
            if path := self.files[file_id]:
                words = _memory_map_file(_resolve_local_path(path))
                row_offsets, slots = _approx_deduplicate(
                    self._row_starts(words, unique_keys[key_slice] * len(self.files))
                )
                used_slots = np.flatnonzero(row_offsets > 0)
                slot_to_row = np.zeros(len(row_offsets), np.int32)
                slot_to_row[used_slots] = np.arange(n_rows, n_rows + len(used_slots))
                row_indices[key_slice] = slot_to_row.take(slots)
                row_view = np.ndarray(
                    (len(words) - self.width, self.width), "<f8", words, strides=(8, 8)
                )
                tables.append(row_view[row_offsets.take(used_slots)])
                n_rows += len(used_slots)
        return np.concatenate(tables), row_indices.take(inverse)

    def _row_starts(self, words: np.ndarray, file_keys: np.ndarray) -> np.ndarray:
        """Return each key's row offset in the file, or 0 if missing. Keys are relative to the file's hash range."""
        footer = words[-3 * self.shards_per_file :].view("<i8").reshape(3, -1)
        offsets = _find_shard_offsets(
            file_keys, self.shards_per_file, range(self.shards_per_file)
        )
        first, size, row_mask = footer.repeat(offsets[1:] - offsets[:-1], axis=1)
        mask = row_mask.view(np.uint64)
        targets = file_keys * self.shards_per_file | mask
        nearest = words.take(
            _interpolation_search(words, first, first + size - 1, targets)
        )
        return (first + size + (nearest & mask).view(np.intp) * self.width) * (
            nearest | mask == targets
        )


def build_hash_arrays(
    texts: DataFrame,
    extract_entries: Callable[[pa.StringArray], Entries],
    summarize: Callable[[np.ndarray, np.ndarray], list[int]],
    width: int,
    min_shards: int,
    folder: str,
) -> tuple[HashArrays, list[int]]:
    """Apply ``extract_entries`` to all texts, sum the values by key, and write them to new files in ``folder``.

    Returns the lookup table and the sum of ``summarize`` over all shards. ``summarize`` receives a shard's distinct
    count rows and the number of keys per row. Tasks combine entries map-side and shuffle them as sorted runs. Each
    task attempt writes to a unique file name, and only files from successful attempts are included.
    """
    folder = qualified_uri(texts.sparkSession, folder)
    shards_per_file = min(math.ceil(min_shards / FILES), MAX_SHARDS_PER_FILE)
    n_files = math.ceil(min_shards / shards_per_file)
    shards = n_files * shards_per_file

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, runs in groupby(
            _read_runs(batches, width), key=lambda run: run[0] // shards_per_file
        ):
            path = f"{folder}/shards-{file_id:06d}-{uuid.uuid4().hex}.bin"
            summaries = []
            # Empty shards point to the zero-filled header, which acts as one dummy entry and its row.
            footer = np.tile([[0], [1], [0]], shards_per_file)
            offset = 1 + width
            with _open_output_stream(path) as file:
                file.write(np.zeros(offset))
                for shard, shard_runs in groupby(
                    runs, key=lambda run: run[0] % shards_per_file
                ):
                    keys, sums = _sum_by_key(*_concat_runs(shard_runs), np.float64)
                    rows, row_indices = _dictionary_encode_rows(sums)
                    row_mask = 2 ** (len(rows) - 1).bit_length() - 1
                    file.write(
                        keys * shards & ~np.uint64(row_mask)
                        | row_indices.astype(np.uint64)
                    )
                    file.write(rows)
                    footer[:, shard] = offset, len(keys), row_mask
                    offset += len(keys) + rows.size
                    summaries.append(summarize(rows, np.bincount(row_indices)))
                file.write(footer)
            yield pa.record_batch(
                [[file_id], [path], [np.sum(summaries, axis=0)]],
                FILE_SCHEMA.split()[::2],
            )

    runs = _partition_runs_by_shard(
        texts, extract_entries, width, shards
    ).repartitionById(n_files, expr(f"int(shard div {shards_per_file})"))
    manifest_rdd = (
        runs.sortWithinPartitions("shard").mapInArrow(write_files, FILE_SCHEMA).rdd
    )
    manifest = {row.number: row for row in manifest_rdd.collect()}
    # The shuffle files are about as large as the output and would otherwise stay on disk until the next GC.
    manifest_rdd.cleanShuffleDependencies(blocking=True)
    files = [
        manifest[file_id].path if file_id in manifest else None
        for file_id in range(n_files)
    ]
    summaries = [
        summarize(np.zeros((0, width)), np.zeros(0)),
        *(row.summary for row in manifest.values()),
    ]
    return (
        HashArrays(files, shards_per_file, width).share(texts.sparkSession),
        np.sum(summaries, axis=0).tolist(),
    )


def _partition_runs_by_shard(
    texts: DataFrame,
    extract_entries: Callable[[pa.StringArray], Entries],
    width: int,
    shards: int,
) -> DataFrame:
    """Return the entries as a ``RUN_SCHEMA`` DataFrame in which each run belongs to a single shard.

    In intermediate stages, a run covers ``span`` shards and the ``shard`` column holds that range's ID. The ``lot``
    column salts each range into as many groups as it has shards, so a group is about the size of one shard. The salt
    is derived from the input partition ID, so it is stable across task retries.
    """

    def emit_runs(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch.column(0), BATCH_BYTES):
                for keys, sums in _combine_in_batches(*extract_entries(text_slice)):
                    yield _split_into_runs(
                        keys, sums, shards, span, TaskContext.get().partitionId()
                    )

    def repartition_runs(runs: DataFrame, span: int) -> DataFrame:
        def split_group(group: pa.Table) -> pa.Table:
            # Do not combine duplicate keys here, since their sums might no longer be exact in float32.
            keys, values = _concat_runs(_read_runs(group.to_batches(), width))
            order = np.argsort(keys)
            columns = [column.take(order) for column in values]
            return pa.table(
                _split_into_runs(
                    keys.take(order), columns, shards, span, group["lot"][0].as_py()
                )
            )

        return runs.groupBy("shard", "lot").applyInArrow(split_group, RUN_SCHEMA)

    limit_batch_bytes(texts.sparkSession)
    span = math.ceil(shards / FAN_OUT)
    runs = texts.mapInArrow(partial(emit_runs, span), RUN_SCHEMA)
    while span > 1:
        span = math.ceil(span / FAN_OUT)
        runs = repartition_runs(runs, span)
    return runs


@lru_cache(16)
def _get_shard_lower_bounds(shards: int, numbers: range) -> np.ndarray:
    """Return the smallest possible key for each shard in ``numbers``.

    In ``key * shards``, the low 64 bits are the position within the shard's range and the rest are the shard ID.
    """
    return np.uint64([-(-shard_id * 2**64 // shards) for shard_id in numbers])


def _find_shard_offsets(
    sorted_keys: np.ndarray, shards: int, numbers: range
) -> np.ndarray:
    return np.concatenate(
        [
            sorted_keys.searchsorted(_get_shard_lower_bounds(shards, numbers)),
            [len(sorted_keys)],
        ]
    )


def _iter_shard_ranges(
    sorted_keys: np.ndarray, shards: int, span: int = 1
) -> Iterator[tuple[int, slice]]:
    """Yield (range ID, slice of ``sorted_keys``) for each non-empty range of ``span`` shards."""
    if len(sorted_keys):
        first, last = (
            int(key) * shards // 2**64 // span for key in sorted_keys[[0, -1]]
        )
        offsets = _find_shard_offsets(
            sorted_keys, shards, range(first * span, last * span + 1, span)
        ).tolist()
        yield from (
            (range_id, slice(a, b))
            for range_id, (a, b) in enumerate(pairwise(offsets), first)
            if a < b
        )


def _interpolation_search(
    words: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """For each target, return the last index in ``[first, last]`` with a value <= ``wanted``, or ``first`` if none.

    Interpolation touches few pages on uniformly distributed hashes. Rare misses fall back to a per-shard binary search.
    """
    key_density = (last - first) * 2.0**-64
    targets = wanted.astype(float)
    pos = first + (targets * key_density).astype(np.intp)
    for _ in range(INTERPOLATIONS):
        pos += ((targets - words.take(pos)) * key_density).astype(np.intp)
        pos = np.minimum(np.maximum(pos, first), last)
    pos -= LAST_STEPS[0]
    for step in LAST_STEPS:
        pos += step * (words.take(pos + step, mode="clip") <= wanted)
    pos = np.minimum(np.maximum(pos, first), last)
    misses = np.flatnonzero(
        (words[1:].take(pos) <= wanted) & (pos < last)
        | (words.take(pos) > wanted) & (pos > first)
    )
    for start in set(first[misses].tolist()):
        shard_misses = misses[first[misses] == start]
        pos[shard_misses] = start + words[
            start + 1 : last[shard_misses[0]] + 1
        ].searchsorted(wanted[shard_misses], "right")
    return pos


def _approx_deduplicate(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash table of the values, with zeros in empty slots, and each value's slot index.

    Values evicted by a collision are appended to the table, and only those may appear more than once.
    """
    table = np.zeros(2 ** len(values).bit_length(), values.dtype)
    slots = values & (len(table) - 1)
    table[slots] = values
    evicted = np.flatnonzero(table.take(slots) != values)
    slots[evicted] = len(table) + np.arange(len(evicted))
    return np.concatenate([table, values[evicted]]), slots


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that reconstruct ``keys``.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of its key before
    sorting. A second sort runs only if that leaves any keys out of order.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.intp)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(np.argsort(sorted_keys, kind="stable"))
        sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse


def _sum_by_key(keys: np.ndarray, values: Iterator[np.ndarray], dtype) -> Entries:
    unique_keys, inverse = _unique_with_inverse(keys)
    return unique_keys, [
        np.bincount(inverse, column).astype(dtype, copy=False) for column in values
    ]


def _dictionary_encode_rows(
    sums: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.stack(sums, axis=1)
    buffer = pa.py_buffer(np.rint(counts, out=counts))
    encoded = pa.Array.from_buffers(
        pa.binary(counts.strides[0]), len(counts), [None, buffer]
    ).dictionary_encode()
    rows = np.frombuffer(
        encoded.dictionary.buffers()[1],
        counts.dtype,
        len(encoded.dictionary) * len(sums),
    )
    return rows.reshape(-1, len(sums)), encoded.indices.to_numpy()


def _combine_in_batches(
    keys: np.ndarray, values: Sequence[np.ndarray]
) -> Iterator[Entries]:
    for start in range(0, len(keys), COMBINE_BATCH_SIZE):
        batch_slice = slice(start, start + COMBINE_BATCH_SIZE)
        yield _sum_by_key(
            keys[batch_slice], (column[batch_slice] for column in values), np.float32
        )


def _split_into_runs(
    keys: np.ndarray, values: Sequence[np.ndarray], shards: int, span: int, salt: int
) -> pa.RecordBatch:
    """Split sorted entries into one run per range of ``span`` shards."""
    runs = [
        (
            range_id,
            salt % span,
            len(keys[key_slice]),
            _serialize_run(keys[key_slice], [column[key_slice] for column in values]),
        )
        for range_id, key_slice in _iter_shard_ranges(keys, shards, span)
    ]
    return pa.record_batch(
        list(map(pa.array, zip(*runs, strict=True))), RUN_SCHEMA.split()[::2]
    )


def _read_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, Entries]]:
    for batch in batches:
        for shard, size, run in zip(
            batch["shard"].to_pylist(),
            batch["size"].to_pylist(),
            batch["run"],
            strict=True,
        ):
            yield shard, _deserialize_run(run.as_buffer(), size, width)


def _concat_runs(
    runs: Iterable[tuple[int, Entries]],
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    keys, values = zip(*(entries for _, entries in runs), strict=True)
    return np.concatenate(keys), map(np.concatenate, zip(*values, strict=True))


def _serialize_run(keys: np.ndarray, values: Sequence[np.ndarray]) -> bytes:
    """Serialize a run with zstd. Sorted keys are delta-encoded and byte-shuffled, as the deltas' high bytes are zero."""
    deltas = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(
        deltas.T.tobytes() + np.stack(values, axis=1).tobytes(), "zstd", asbytes=True
    )


def _deserialize_run(run: pa.Buffer, size: int, width: int) -> Entries:
    payload = np.frombuffer(
        pa.decompress(run, size * (8 + 4 * width), "zstd", asbytes=True), np.uint8
    )
    deltas = np.stack(payload[: 8 * size].reshape(8, size), axis=1).view(np.uint64)
    return (
        np.cumsum(deltas),
        payload[8 * size :].view(np.float32).reshape(size, width).T,
    )


def _is_mounted(path: str) -> bool:
    return path.startswith("file:")


def _resolve_local_path(path: str) -> str:
    return (
        fs.FileSystem.from_uri(path)[1]
        if _is_mounted(path)
        else SparkFiles.get(path.rpartition("/")[2])
    )


@lru_cache(MAX_OPEN_FILES)
def _memory_map_file(location: str) -> np.ndarray:
    """Memory-map a file as 64-bit words. File names are never reused, so workers can cache the mapping across tasks."""
    with pa.memory_map(location) as file:
        return np.frombuffer(file.read_buffer(), "<u8")


def _open_output_stream(path: str) -> pa.NativeFile:
    # Arrow recognizes the s3:// scheme but not Hadoop's s3a://.
    file_system, location = fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location)
