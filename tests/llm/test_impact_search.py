"""Tests for top-k search against brute-force scoring of every pair."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.errors import PythonException

from grantloom.llm import queries
from grantloom.llm.duckdb_sql import NEAREST_VECTORS
from grantloom.llm.impact_search import (
    ShardSearcher,
    build_index,
    quantize_vector,
    search,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, make_df, rows


def make_vectors_df(spark, records):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, vector array<bigint>", records), "shard", "score"
    )


def brute_force_top_k(vectors, query_vectors, k, skip_own=True):
    results = []
    for query_id in sorted({n for n, _ in query_vectors}):
        queries_for_id = [query for n, query in query_vectors if n == query_id]
        candidates = [
            (n, vector) for n, vector in vectors if not skip_own or n != query_id
        ]
        scored = [
            (-sum(map(mul, query, vector)), n)
            for query in queries_for_id
            for n, vector in candidates
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_query_matches_reference_sql(spark, corpus, corpus_duck):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus).toArrow(), corpus_duck, NEAREST_VECTORS
    )


@pytest.mark.parametrize(("spread", "impact_levels"), [(2, 32), (10, 3), (10**8, 32)])
def test_results_are_exact_across_many_shards_and_blocks(spark, spread, impact_levels):
    rng = np.random.default_rng(spread)
    matrix = np.rint(rng.normal(0, spread, (900, 12))).astype(np.int64)
    matrix[::3] = matrix[0] + rng.integers(-1, 2, (300, 12)) * (
        rng.random((300, 1)) < 0.5
    )
    matrix[[7, 14]] = 0
    vectors = dict(zip(range(-20, 880), matrix.tolist(), strict=True))
    query_vectors = {n: vector for n, vector in vectors.items() if n % 7 == 1}
    index = build_index(make_vectors_df(spark, vectors.items()), 250, impact_levels)
    actual_df = search(
        index, make_vectors_df(spark, query_vectors.items()), 5, block_rows=50
    )
    assert rows(actual_df) == brute_force_top_k(
        vectors.items(), query_vectors.items(), 5
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, skip_own):
    valid_records = [
        (1, [3, -4]),
        (2, []),
        (3, [1, 2, 3, 4, 5]),
        (4, [-1]),
        (5, [0, 0, 0]),
        (1, [3, -4]),
        (4, [8]),
    ]
    invalid_records = [(None, [9]), (6, None), (7, [1, None])]
    vectors_df = make_vectors_df(spark, [*valid_records, *invalid_records])
    actual_df = search(build_index(vectors_df, shard_rows=2), vectors_df, 20, skip_own)
    assert rows(actual_df) == brute_force_top_k(
        valid_records, valid_records, 20, skip_own
    )


def test_large_norm_vector_works_as_candidate_and_query(spark):
    records = [(0, [2**40, 1]), *((n, [n - 5, n % 3]) for n in range(1, 40))]
    vectors_df = make_vectors_df(spark, records)
    assert rows(search(build_index(vectors_df), vectors_df, 3)) == brute_force_top_k(
        records, records, 3
    )


def test_large_norm_vectors_are_searchable_when_scores_fit_in_int64(spark):
    records = [
        (1, [2**40, 2**40]),
        (2, [2**40, 3 - 2**40]),
        (3, [0, 0, 192 * 10**15]),
        (4, [64, 0]),
        (5, [-1, 2, 1]),
    ]
    vectors_df = make_vectors_df(spark, records)
    assert rows(search(build_index(vectors_df), vectors_df, 2)) == brute_force_top_k(
        records, records, 2
    )


def test_raises_on_possible_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [3, -4]), (8, [2**62])])
    with pytest.raises(PythonException, match="might not fit in 64 bits"):
        search(build_index(vectors_df), vectors_df, 3).collect()


def test_non_finite_components_quantize_to_null(spark):
    vectors_df = make_df(
        spark,
        "x array<float>",
        [([0.99, -0.001, None, math.nan, math.inf, -math.inf],), (None,)],
    )
    assert rows(vectors_df.select(quantize_vector("x", 64))) == [
        (None,),
        ([63, -1, None, None, None, None],),
    ]


def test_search_terminates_early_when_top_k_scores_dominate(spark):
    matrix = np.random.default_rng(0).integers(-8, 9, (500, 16))
    matrix[:3, :4] = 30
    shard = (
        build_index(make_vectors_df(spark, enumerate(matrix.tolist())))
        .shards.first()
        .asDict()
    )
    searcher = ShardSearcher({name: np.array(values) for name, values in shard.items()})
    assert len(searcher.stretches) > 2
    searcher.stretches[1:] = [None] * (len(searcher.stretches) - 1)
    (result,) = searcher.top(np.array([0]), matrix[:1], 2, True)
    assert sorted(result[1]) == [1, 2]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        search(build_index(empty_df), single_row_df, 3).isEmpty()
        and search(build_index(single_row_df), empty_df, 3).isEmpty()
    )
