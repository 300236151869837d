"""Tests that sequence packing places every token exactly once with little padding."""

import time
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantloom.llm import queries
from grantloom.llm.cutting_stock import (
    generate_best_patterns,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from grantloom.llm.packing import (
    TextTokenizer,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


def token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def sequence_sizes(packed_df, capacity):
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) and 0 < length <= capacity - offset
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return [sum(lengths) for lengths in sequences.values()]


def test_query_packs_every_token_once_with_little_padding(
    spark, corpus, corpus_texts, tokenizer
):
    expected = token_ids(tokenizer, corpus_texts)
    packed_df = queries.packed_pieces(spark, corpus)
    token_counts = defaultdict(int)
    for doc_id, start, length, checksum, total in rows(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ):
        assert (start, total) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(expected[doc_id][start : start + length])
        assert length == min(4096, total - start)
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert np.mean(sequence_sizes(packed_df, 4096)) > 0.985 * 4096


def test_edge_case_texts_round_trip_through_padded_sequences(
    spark, like_a_cluster, tokenizer
):
    texts = {
        None: "no ID",
        **dict(enumerate(EDGE_CASE_TEXTS)),
        100: "a " * 599,
        101: "a " * 600,
    }
    docs_df = with_clashing_columns(
        documents(spark, [*texts.items()] * 2), "ids", "offset", "sequence_id"
    )
    chunks_by_doc = defaultdict(dict)
    for _, chunks, n_tokens, ids in assemble_sequences(
        pack_documents(docs_df, tokenizer, 2, 600), 7, 600
    ).collect():
        tokens = np.frombuffer(ids, "<u4").tolist()
        assert tokens[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 600 - n_tokens
        )
        for chunk, end in zip(
            chunks, accumulate(chunk.length for chunk in chunks), strict=True
        ):
            assert chunk.start not in chunks_by_doc[chunk.doc_id]
            chunks_by_doc[chunk.doc_id][chunk.start] = tokens[end - chunk.length : end]
    actual = {
        doc_id: [n for start in sorted(parts) for n in parts[start]]
        for doc_id, parts in chunks_by_doc.items()
    }
    assert actual == {
        doc_id: ids.tolist() for doc_id, ids in token_ids(tokenizer, texts).items()
    }


def test_per_word_encoding_matches_reference_on_full_texts(tokenizer):
    word_tokenizer = TextTokenizer(Path(tokenizer).read_bytes())
    reference = Tokenizer.from_file(tokenizer)
    fragments = [
        *"  \n\x1c\xa0..,,'sSJIaéÉßΣ1\u030c\u0307\u1100\u1161",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), max_size=9
        )
    )
    @example([f"A{char}." for char in map(chr, range(0x3000))])
    def assert_encodings_match(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            word_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
        )

    assert word_tokenizer._is_wordwise
    assert_encodings_match()


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    texts = dict(enumerate(EDGE_CASE_TEXTS[:-1]))
    chunks_df = chunk_documents(documents(spark, texts.items()), path, 2)
    assert rows(chunks_df, "doc_id", "ids") == [
        (n, ids.tobytes()) for n, ids in token_ids(path, texts).items()
    ]


def test_frequent_lengths_are_packed_without_padding(spark, like_a_cluster):
    chunks_df = spark.range(3_000).selectExpr(
        "id div 2 AS tied", "array(51, 26, 23)[id % 3] AS length", "0 AS offset"
    )
    assert (
        sequence_sizes(assign_chunks_to_sequences(chunks_df, ["tied"], 100), 100)
        == [100] * 1_000
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        assign_chunks_to_sequences(
            make_df(spark, "length bigint", [(length,)]), ["length"], 100
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert assemble_sequences(
        pack_documents(documents(spark, []), tokenizer, 2), 0
    ).isEmpty()


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11 bins for every 9 that these sizes fill exactly.
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = np.array([6, 6, 6, 12]) * 10**10
    assert sum(bins for _, bins in solve_cutting_stock(demand)) <= 9 * 10**10 + 1


@pytest.mark.parametrize("items", [2_000, 1_000_000])
def test_uniformly_distributed_sizes_are_solved_quickly(items):
    demand = np.bincount(
        np.random.default_rng(0).integers(512, size=items), minlength=512
    )
    start_time = time.monotonic()
    assert (
        sum(bins for _, bins in solve_cutting_stock(demand))
        < 1.02 * demand @ np.arange(1, 513) / 512
    )
    assert time.monotonic() - start_time < 30


def test_solves_lp_relaxation_when_bins_cannot_be_filled():
    demand = np.zeros(10, np.int64)
    demand[[6, 3]] = 10, 7
    assert solve_lp_relaxation(demand, 0)[1].sum() == pytest.approx(13.5, abs=1e-4)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**9), min_size=1, max_size=30))
def test_plan_meets_demand_exactly(counts):
    demand = np.array(counts)
    sizes = np.arange(1, len(counts) + 1)
    plan = solve_cutting_stock(demand)
    assert all(
        0 < pattern @ sizes <= len(demand) and bins > 0 for pattern, bins in plan
    )
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.floats(0.01, 1), min_size=1, max_size=7))
def test_knapsack_finds_highest_value_pattern(prices):
    sizes = np.arange(1, len(prices) + 1)
    patterns = np.array(
        list(product(*(range(len(prices) // size + 1) for size in sizes)))
    )
    best_value = (patterns[patterns @ sizes <= len(prices)] @ prices).max()
    assert next(generate_best_patterns(np.array(prices), 1)) @ prices == pytest.approx(
        best_value
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=7))
def test_plan_is_within_one_bin_of_optimal(demand):
    sizes = np.arange(1, len(demand) + 1)
    feasible = [
        np.array(p)
        for p in product(*(range(n + 1) for n in demand))
        if 0 < sizes @ p <= len(demand)
    ]

    @cache
    def min_bins(remaining):
        if not any(remaining):
            return 0
        largest = np.flatnonzero(remaining)[-1]
        return 1 + min(
            min_bins(tuple(remaining - p))
            for p in feasible
            if p[largest] and (p <= remaining).all()
        )

    assert (
        0
        <= sum(bins for _, bins in solve_cutting_stock(np.array(demand), 1e-4))
        - min_bins(tuple(demand))
        <= 1
    )
