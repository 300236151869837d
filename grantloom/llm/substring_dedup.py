"""Remove duplicate substrings from a corpus using a depth-limited radix sort of all suffixes.

Substring deduplication (Lee et al., "Deduplicating training data makes language models better", 2022) only needs
suffixes sorted by their first ``window`` bytes: groups that are still equal at that depth are the duplicate windows.
The sort starts at the most significant digit and drops a suffix as soon as it is the only one in its group.

1. The leading digit is the window's minimizer (see ``find_minimizer_runs``) rather than its first bytes. Dozens of
   consecutive suffixes share it, so they are shuffled as one *run* with their overlapping bytes stored once.
2. Spark counts the leading digits. Runs with a unique digit are pruned, and their text is never shuffled.
3. Groups that are too large for a task are split on further digits in Spark, after identical runs are deduplicated.
4. Tasks finish the sort on the raw window bytes, so hash collisions cannot cause false matches.

The sort emits only the first suffix of each group. Every other suffix in its input is a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, octet_length, pmod, struct

from grantloom.llm.batches import (
    get_byte_view,
    lengths_to_offsets,
    get_segment_positions,
)
from grantloom.llm.suffix_radix import (
    Runs,
    find_minimizer_runs,
    find_covered_intervals,
    sort_suffixes,
)
from grantloom.llm.tables import text_or_empty
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.session import get_shuffle_partitions
from grantloom.storage.buckets import BucketSpec, get_max_buckets, write_bucketed
from grantloom.storage.scratch import (
    materialize,
    materialize_measuring,
    new_scratch_path,
)

# Target size of a block of whole texts, and a per-row overhead so that empty texts also count toward it.
BLOCK_BYTES, ROW_BYTES = 4 << 20, 64
# Number of blocks per task when counting leading digits.
BLOCKS_PER_COUNT = 8
# Approximate number of runs a task sorts at a time. Larger groups are split first.
MAX_RUNS_PER_BUCKET = 20_000
BUCKETS_PER_TASK = 4

_RUN_SCHEMA = "digit bigint, lead int, bytes binary, doc_id bigint, tie bigint, block bigint, start bigint"
_CORPUS_ORDER = ("doc_id", "tie", "block", "start")
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    pile_runs: int = MAX_RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``window`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings are
    matched against the original input, may overlap their earlier occurrence, and never span documents. Each input row
    produces one row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets, and the ``kept``
    bytes, which may contain a partial character at a span boundary. ``block_bytes`` and ``pile_runs`` (runs per sort
    bucket) control task size and do not affect the result.

    Null text is treated as empty, and text shorter than the window is unchanged. A task holds several copies of a long
    text in memory. Null IDs sort last. Rows with the same ID are ordered by a checksum of their text, and a duplicate
    row is treated like any other later occurrence. Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    blocks = _bucket_by_block(docs, block_bytes)
    shared_digits, stats = materialize_measuring(
        _find_shared_digits(blocks, window),
        runs="coalesce(sum(runs), 0)",
        largest="coalesce(max(group_runs), 0)",
    )

    def get_runs(digits: DataFrame) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(
            digits.select("block", "digit").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda texts, wanted: _extract_runs(window, texts, wanted), _RUN_SCHEMA
        )

    run_dfs = [get_runs(shared_digits.filter(f"group_runs <= {pile_runs}"))]
    if stats["largest"] > pile_runs:
        run_dfs += _split_large_groups(
            get_runs(shared_digits.filter(f"group_runs > {pile_runs}")),
            window,
            pile_runs,
        )
    num_buckets = max(1, math.ceil(stats["runs"] / pile_runs))
    bucketed_runs = union_all(run_dfs).withColumn(
        "pile", pmod("digit", lit(num_buckets))
    )
    by_bucket = bucketed_runs.repartition(
        _num_partitions(docs, num_buckets / BUCKETS_PER_TASK), "pile"
    ).groupBy("pile")
    first_spans = by_bucket.applyInArrow(
        lambda pile: _first_suffixes(window, pile),
        "block bigint, start bigint, end bigint",
    )
    sort_results = union_all([first_spans, shared_digits.select("block", "digit")])
    cogrouped = blocks.groupBy("block").cogroup(sort_results.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda texts, results: _remove_duplicate_spans(window, texts, results),
        _RESULT_SCHEMA,
    )


def _num_partitions(rows: DataFrame, min_partitions: float) -> int:
    return max(
        math.ceil(min_partitions),
        min(get_shuffle_partitions(rows.sparkSession), math.ceil(8 * min_partitions)),
        1,
    )


def _bucket_by_block(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Write the texts to a table bucketed by ``block`` so that later cogroups do not shuffle them."""

    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_block_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for sizes in batches:
            offsets = total_bytes + lengths_to_offsets(
                sizes.to_numpy().astype(np.int64) + ROW_BYTES
            )
            total_bytes = offsets[-1]
            yield pa.array(first_block_id + offsets[:-1] // block_bytes)

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    block_id = arrow_udf(assign_block_ids, "bigint").asNondeterministic()(
        octet_length("text")
    )
    tiebreaker = expr(
        "shiftrightunsigned(xxhash64(text), 2) + if(doc_id IS NULL, shiftleft(1L, 62), 0L)"
    )
    blocks = texts.select(
        block_id.alias("block"),
        "doc_id",
        tiebreaker.alias("tie"),
        col("text").cast("binary"),
    )
    bucket_spec = BucketSpec(
        ["block"], min(get_max_buckets(spark), max(1, texts.rdd.getNumPartitions()))
    )
    return write_bucketed(
        blocks, new_scratch_path(spark, "blocks"), bucket_spec, compression="zstd"
    )


def _find_shared_digits(blocks: DataFrame, window: int) -> DataFrame:
    """Find the leading digits shared by multiple runs in the corpus, returning one row per block and digit."""
    digit_counts = blocks.groupBy("block").applyInArrow(
        lambda texts: _count_digits(window, texts),
        "digit bigint, block bigint, runs bigint",
    )
    num_tasks = _num_partitions(
        blocks, blocks.select("block").distinct().count() / BLOCKS_PER_COUNT
    )
    group_runs = F.sum("runs").over(Window.partitionBy("digit"))
    return (
        digit_counts.repartition(num_tasks, "digit")
        .withColumn("group_runs", group_runs)
        .filter("group_runs > 1")
    )


def _split_large_groups(
    runs: DataFrame, window: int, pile_runs: int
) -> Iterator[DataFrame]:
    """Split skewed groups on longer digits, yielding runs as soon as their group fits in a sort bucket.

    Each pass deduplicates identical runs, keeping the earliest, and splits the runs of groups that are still too large
    into narrower stripes. Once a stripe is a single suffix, each group is a single window.
    """
    width = window
    while True:
        earliest = runs.groupBy("digit", "lead", "bytes").agg(
            F.min(struct(*_CORPUS_ORDER)).alias("first")
        )
        runs = materialize(earliest.select("digit", "lead", "bytes", "first.*"))
        skewed_digits = (
            runs.groupBy("digit").count().filter(f"count > {pile_runs}").select("digit")
        )
        skewed_digits, stats = materialize_measuring(skewed_digits, groups="count(*)")
        if width == 1 or not stats["groups"]:
            yield runs
            return
        yield lookup_join(runs, skewed_digits, "digit", "left_anti")
        width = math.ceil(width / 4)
        runs = _split_into_stripes(
            lookup_join(runs, skewed_digits, "digit", "left_semi"), window, width
        )


def _split_into_stripes(runs: DataFrame, window: int, width: int) -> DataFrame:
    """Split runs by suffix distance to the minimizer, hashing the bytes a stripe's windows share into its digit."""
    last_suffix = f"(length(bytes) - {window})"
    striped = runs.selectExpr(
        "*",
        f"explode(sequence((lead - {last_suffix}) div {width}, lead div {width})) AS stripe",
    )
    overlap_start = f"int(lead - stripe * {width})"
    low = f"greatest(0, {overlap_start} - {width - 1})"
    high = f"least({last_suffix}, {overlap_start})"
    return striped.selectExpr(
        f"xxhash64(digit, stripe, substring(bytes, {overlap_start} + 1, {window - width + 1})) AS digit",
        f"lead - {low} AS lead",
        f"substring(bytes, {low} + 1, {high} - {low} + {window}) AS bytes",
        *_CORPUS_ORDER[:-1],
        f"start + {low} AS start",
    )


class _Block:
    """A block's texts concatenated in corpus order, so that byte offsets are the same in every task."""

    def __init__(self, texts: pa.Table):
        self.texts = texts.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
        self.number = texts["block"][0].as_py()
        self.data, offsets = get_byte_view(
            self.texts["text"].combine_chunks().cast(pa.binary())
        )
        self.borders = offsets.astype(np.int64)

    def runs(self, window: int, digits: pa.ChunkedArray | None = None) -> Runs:
        """Return the block's runs, optionally filtered to the given leading digits."""
        runs = find_minimizer_runs(self.data, self.borders, window)
        return (
            runs
            if digits is None
            else runs.take(np.isin(runs.digit, digits.to_numpy()))
        )

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the row that contains each byte offset."""
        return np.searchsorted(self.borders, offsets, "right") - 1


def _count_digits(window: int, texts: pa.Table) -> pa.Table:
    block = _Block(texts)
    digits, run_counts = np.unique(block.runs(window).digit, return_counts=True)
    return pa.table(
        {
            "digit": digits,
            "block": np.full(len(digits), block.number),
            "runs": run_counts,
        }
    )


def _extract_runs(window: int, texts: pa.Table, wanted: pa.Table) -> pa.Table:
    """Extract the runs with a digit in ``wanted``, with their bytes, keeping the first of identical runs per batch."""
    block = _Block(texts)
    runs = block.runs(window, wanted["digit"])
    runs = runs.take(np.argsort(runs.digit, kind="stable"))
    attach_bytes = partial(_attach_run_bytes, block, window)
    return pa.concat_tables(
        attach_bytes(runs.take(slice(n, n + MAX_RUNS_PER_BUCKET)))
        for n in range(0, len(runs.start) + 1, MAX_RUNS_PER_BUCKET)
    )


def _attach_run_bytes(block: _Block, window: int, runs: Runs) -> pa.Table:
    lengths = runs.count + window - 1
    run_idx, pos_in_run = get_segment_positions(lengths)
    key_cols = {
        "digit": runs.digit,
        "lead": runs.lead.astype(np.int32),
        "bytes": _to_binary_array(
            block.data[runs.start[run_idx] + pos_in_run], lengths_to_offsets(lengths)
        ),
    }
    deduped = pa.table({**key_cols, "start": runs.start}).group_by(
        list(key_cols), use_threads=False
    )
    deduped = deduped.aggregate([("start", "min")])
    source = block.texts.select(["doc_id", "tie", "block"]).take(
        block.text_at(deduped["start_min"].to_numpy())
    )
    order_cols = {
        "doc_id": source["doc_id"].fill_null(2**63 - 1),
        "tie": source["tie"],
        "block": source["block"],
    }
    return pa.table(
        {
            **{name: deduped[name] for name in key_cols},
            **order_cols,
            "start": deduped["start_min"],
        }
    )


def _first_suffixes(window: int, pile: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and return the offset ranges of those that occur first in their group."""
    pile = pile.sort_by([(name, "ascending") for name in _CORPUS_ORDER])
    data, offsets = get_byte_view(pile["bytes"].combine_chunks().cast(pa.binary()))
    run_idx, pos_in_run = get_segment_positions(np.diff(offsets) - window + 1)
    _, digit_rank = np.unique(pile["digit"].to_numpy(), return_inverse=True)
    leading_digits = (digit_rank * window + pile["lead"].to_numpy())[
        run_idx
    ] - pos_in_run
    starts = offsets[run_idx] + pos_in_run
    order, is_group_start = sort_suffixes(data, starts, leading_digits, window)

    first_idx = np.sort(order[is_group_start])
    span_start_idx = np.flatnonzero(
        (np.diff(first_idx, prepend=-2) > 1) | (pos_in_run[first_idx] == 0)
    )
    span_run_idx = run_idx[first_idx[span_start_idx]]
    start = (
        pile["start"].to_numpy()[span_run_idx] + pos_in_run[first_idx[span_start_idx]]
    )
    end = start + np.diff(span_start_idx, append=len(first_idx))
    return pa.table(
        {"block": pile["block"].take(span_run_idx), "start": start, "end": end}
    )


def _remove_duplicate_spans(
    window: int, texts: pa.Table, sort_results: pa.Table
) -> pa.Table:
    """Remove duplicate spans from a block's texts, given the candidate digits and the first-occurrence ranges."""
    block = _Block(texts)
    candidates = block.runs(window, sort_results["digit"].drop_null())
    first_starts, first_ends = (
        sort_results[name].drop_null().to_numpy() for name in ("start", "end")
    )
    starts = np.concatenate([candidates.start, first_starts])
    ends = np.concatenate([candidates.start + candidates.count, first_ends])
    # Pad the offsets by one position between texts so that spans never merge across a document boundary.
    shifts = block.text_at(starts)
    padded_offsets = block.borders + np.arange(len(block.borders))
    starts, ends = find_covered_intervals(
        starts + shifts,
        ends + shifts,
        np.repeat([1, -1], [len(candidates.start), len(first_starts)]),
    )
    starts, ends = find_covered_intervals(starts, ends + window - 1)

    row = np.searchsorted(padded_offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row], ends - padded_offsets[row]], ["start", "end"]
    )
    list_offsets = np.searchsorted(starts, padded_offsets)
    boundaries = np.column_stack([starts - row, ends - row]).ravel()
    is_kept = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(block.data)),
    )
    return pa.table(
        {
            "doc_id": block.texts["doc_id"],
            "n_bytes": np.diff(block.borders),
            "removed": pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans),
            "kept": _to_binary_array(
                block.data[is_kept],
                block.borders - lengths_to_offsets(ends - starts)[list_offsets],
            ),
        }
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
