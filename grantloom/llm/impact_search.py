"""Exact score-at-a-time top-k search by integer inner product on an impact-ordered index (Anh and Moffat, 2006).

The index is partitioned into shards of bounded size. Within a shard, a segment is the posting list of rows that share
a quantized value (the impact) in one dimension. Each query block scans the segments in descending impact order and
accumulates partial scores. By the Cauchy-Schwarz inequality, a row's residual (unscanned segments plus quantization
error) can add at most its norm times the query norm to a score. A query terminates early once this upper bound prunes
all but a few top-k candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    transform,
    when,
)

from grantloom.llm.batches import lengths_to_offsets, get_segment_positions
from grantloom.operators.ordered import top_per_key
from grantloom.session import get_shuffle_partitions
from grantloom.storage.scratch import materialize, materialize_measuring

SHARD_SCHEMA = """
    shard int, vec_ids array<bigint>, components array<bigint>,
    impacts array<bigint>, dimensions array<bigint>, sizes array<bigint>, postings array<int>"""
# An inner product fits in 64 bits if the product of the two vector norms is at most this value.
SAFE_NORM_PRODUCT = 9e18
# Up to this norm product, partial scores and their bounds stay finite in float32.
MAX_NORM_PRODUCT = 5e37
QUERY_BATCH_SIZE = 128
COMPONENT_BATCH_SIZE = 1 << 20
# Keep scanning while a query has more than this many candidates per requested result, since rescoring costs more.
RESCORED_PER_RESULT = 10


class ImpactIndex(NamedTuple):
    """A DataFrame with one row per non-empty shard, and the total shard count."""

    shards: DataFrame
    shard_count: int


class _SegmentBatch(NamedTuple):
    """Segments as (impact, dimension, rows), and an upper bound on each row's residual norm after scanning them."""

    segments: list[tuple[int, int, np.ndarray]]
    unread: np.ndarray


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def build_index(
    vectors_df: DataFrame, shard_rows: int = 8_192, impact_levels: int = 32
) -> ImpactIndex:
    """Build an index from ``vec_id`` and integer ``vector`` columns, with about ``shard_rows`` rows per shard.

    Rows with a null ID, vector or component are dropped. Every other row is a separate candidate, even if its ID is
    duplicated. Shorter vectors are right-padded with zeros. Other columns are ignored.
    """
    sharded_df, shard_count = _hash_partition_vectors(vectors_df, "shard", shard_rows)

    def index_shard(table: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(table)
        step = max(1, -(-int(np.abs(matrix).max()) // impact_levels))
        quantized = np.sign(matrix) * (
            (np.abs(matrix) + (step - 1) // 2) // step * step
        )
        rows, dimensions = np.nonzero(quantized)
        impacts = quantized[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        impacts = impacts[order]
        dimensions = dimensions[order]
        segment_starts = np.flatnonzero(
            np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
        )
        arrays = {
            "vec_ids": ids,
            "components": matrix.ravel(),
            "impacts": impacts[segment_starts],
            "dimensions": dimensions[segment_starts],
            "sizes": np.diff(segment_starts, append=len(order)),
            "postings": rows[order].astype(np.int32),
        }
        return pa.table(
            {
                "shard": table["shard"][:1],
                **{name: pa.array([values]) for name, values in arrays.items()},
            }
        )

    return ImpactIndex(
        materialize(
            sharded_df.groupBy("shard").applyInArrow(index_shard, SHARD_SCHEMA)
        ),
        shard_count,
    )


def search(
    index: ImpactIndex,
    queries_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` rows (or all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the input schema and rules of ``build_index``. Ties are broken by ascending ID. ``exclude_self``
    skips rows with the query's own ID. Queries with the same ID share one ranking. The search fails if a score
    overflows 64 bits, or if the product of a query norm and a row norm exceeds ``MAX_NORM_PRODUCT``.

    Each task holds one shard and one block of about ``block_rows`` queries. Empty input produces empty output.
    """
    blocks_df, block_count = _hash_partition_vectors(queries_df, "block", block_rows)
    partition_count = get_shuffle_partitions(queries_df.sparkSession)

    def replicate_and_group(df: DataFrame, replica_col: str, replica_count: int):
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(replica_count - 1)))
        )
        return replicated_df.repartition(partition_count, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(shard) and len(block):
            searcher = ShardSearcher(
                {
                    name: shard[name][0].values.to_numpy()
                    for name in shard.column_names[1:-1]
                }
            )
            ids, matrix = _as_matrix(block, searcher.matrix.shape[1])
            for start in range(0, len(ids), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                results.extend(searcher.top(ids[batch], matrix[batch], k, exclude_self))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    cogrouped = replicate_and_group(index.shards, "block", block_count).cogroup(
        replicate_and_group(blocks_df, "shard", index.shard_count)
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k_df = top_per_key(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class ShardSearcher:
    """Searches a single shard, given the array columns of its index row."""

    def __init__(self, shard: dict[str, np.ndarray]):
        self.ids = shard["vec_ids"]
        self.matrix = shard["components"].reshape(len(self.ids), -1)
        self.lengths = np.linalg.norm(self.matrix, axis=1)
        postings = np.split(
            shard["postings"].astype(np.intp), lengths_to_offsets(shard["sizes"])[1:]
        )
        self.stretches = list(
            self._stretches(
                zip(shard["impacts"].tolist(), shard["dimensions"].tolist(), postings)
            )
        )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` as soon as it is final, in three-row arrays (query ID, vector ID, score)."""
        self._refuse_overflow(query_ids, queries, exclude_self)
        scores = np.zeros((len(self.ids), len(queries)), np.float32)
        if exclude_self:
            scores[self.ids[:, None] == query_ids] = -np.inf
        for batch in self.stretches:
            weights = np.ascontiguousarray(queries.T, np.float32)
            for impact, dimension, rows in batch.segments:
                scores[rows] += impact * weights[dimension]

            upper_bounds = scores + np.outer(
                batch.unread, np.linalg.norm(queries, axis=1).astype(np.float32)
            )
            candidate_mask = upper_bounds >= self._thresholds(scores, queries, k)
            done = (candidate_mask.sum(axis=0) <= RESCORED_PER_RESULT * k) | (
                batch is self.stretches[-1]
            )
            if done.any():
                yield self._rescored(
                    candidate_mask[:, done], query_ids[done], queries[done], k
                )
                query_ids = query_ids[~done]
                queries = queries[~done]
                scores = scores.compress(~done, axis=1)
            if not len(queries):
                return

    def _refuse_overflow(
        self, query_ids: np.ndarray, queries: np.ndarray, exclude_self: bool
    ) -> None:
        """Raise ``OverflowError`` if a score might overflow, checking large-norm pairs with arbitrary precision.

        Intermediate wraparound is harmless as long as the final sum fits in 64 bits.
        """
        norms = np.linalg.norm(queries, axis=1)
        at_risk = norms * self.lengths.max() > SAFE_NORM_PRODUCT
        for query_id, query, norm in zip(
            query_ids[at_risk], queries[at_risk], norms[at_risk], strict=True
        ):
            for row in np.flatnonzero(norm * self.lengths > SAFE_NORM_PRODUCT):
                vec_id = self.ids[row]
                score = math.sumprod(query.tolist(), self.matrix[row].tolist())
                in_range = (
                    -(2**63) < score < 2**63
                    and norm * self.lengths[row] <= MAX_NORM_PRODUCT
                )
                if not in_range and (not exclude_self or vec_id != query_id):
                    raise OverflowError(
                        f"the score of query {query_id} and vector {vec_id} might not fit in 64 bits"
                    )

    def _stretches(
        self, segments: Iterator[tuple[int, int, np.ndarray]]
    ) -> Iterator[_SegmentBatch]:
        """Batch segments so that early termination is checked each time the mean residual norm halves.

        The residual norm bounds include a margin for floating-point error.
        """
        residuals = self.matrix.astype(float)
        norms = self.lengths
        margin = 4 * (residuals.shape[1] + 4) * np.finfo(np.float32).eps * norms
        pending, flush_threshold = [], norms.mean() / 2
        for _, level_segments in groupby(segments, key=lambda segment: abs(segment[0])):
            if pending and norms.mean() <= flush_threshold:
                yield _SegmentBatch(pending, (norms + margin).astype(np.float32))
                pending, flush_threshold = [], norms.mean() / 2
            for impact, dimension, rows in level_segments:
                pending.append((impact, dimension, rows))
                residuals[rows, dimension] -= impact
            norms = np.linalg.norm(residuals, axis=1)
        yield _SegmentBatch(pending, (norms + margin).astype(np.float32))

    def _thresholds(
        self, scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its current top ``k``."""
        if len(self.ids) <= k:
            return np.full(len(queries), np.finfo(np.float32).min)
        top_k_rows = np.argpartition(scores.T.copy(), -k)[:, -k:]
        exact_scores = self._exact(
            top_k_rows.ravel(), np.repeat(np.arange(len(queries)), k), queries
        )
        return exact_scores.reshape(-1, k).min(axis=1).astype(np.float32)

    def _rescored(
        self,
        candidate_mask: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> np.ndarray:
        query_indices, rows = np.nonzero(candidate_mask.T)
        exact_scores = self._exact(rows, query_indices, queries)
        order = np.lexsort((self.ids[rows], -exact_scores, query_indices))
        top_k = order[get_segment_positions(np.bincount(query_indices))[1] < k]
        return np.stack(
            [
                query_ids[query_indices[top_k]],
                self.ids[rows[top_k]],
                exact_scores[top_k],
            ]
        )

    def _exact(
        self, rows: np.ndarray, query_indices: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        batch_size = max(1, COMPONENT_BATCH_SIZE // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", self.matrix[rows[batch]], queries[query_indices[batch]]
            )
        return scores


def _hash_partition_vectors(
    vectors_df: DataFrame, bucket_col: str, size: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into buckets of about ``size`` rows. Return the bucketed DataFrame and the bucket count."""
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    # Hash on a unique row ID so that a heavily duplicated vec_id does not skew one bucket.
    numbered_df = valid_df.withColumn("row_no", monotonically_increasing_id())
    materialized_df, metrics = materialize_measuring(numbered_df, n_rows="count(*)")
    bucket_count = max(1, math.ceil(metrics["n_rows"] / size))
    return (
        materialized_df.withColumn(
            bucket_col, expr(f"int(pmod(xxhash64(row_no), {bucket_count}))")
        ).drop("row_no"),
        bucket_count,
    )


def _as_matrix(
    table: pa.Table, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return IDs and zero-padded vectors, truncated to ``width`` since extra components would only multiply zeros."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), max(width or 1, lengths.max())), np.int64)
    matrix[get_segment_positions(lengths)] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix[:, :width]
