"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import substring_dedup
from grantloom.llm.queries import repeated_passages
from grantloom.llm.substring_dedup import remove_duplicate_substrings
from grantloom.llm.suffix_radix import find_minimizer_runs, sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import in_order, rows


def brute_force_dedup(records, window):
    """Remove every byte window that has already occurred. ``records`` must be in corpus order."""
    seen, results = set(), []
    for doc_id, text in records:
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for byte, removed in zip(data, is_removed, strict=True) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", is_removed)],
                deduplicated,
            )
        )
    return in_order(results)


def run_substring_dedup(docs_df, window, **size_options):
    results = remove_duplicate_substrings(docs_df, window, **size_options).collect()
    return in_order(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


def random_text(rng, length, alphabet="abcdefghijklmnopqrstuvwxyz é"):
    return "".join(rng.choices(alphabet, k=length))


@settings(deadline=None)
@given(st.text("ab\0", max_size=150), st.integers(1, 20))
def test_radix_sort_orders_suffixes_by_window_prefix_only(text, window):
    data = text.encode()
    starts = np.arange(max(0, len(text) - window + 1))
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), window
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: data[start : start + window]
    )
    windows = [data[start : start + window] for start in order]
    assert is_group_start.tolist() == [
        n == 0 or windows[n] != windows[n - 1] for n in range(len(windows))
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=60), min_size=1, max_size=5), st.integers(1, 25)
)
def test_each_window_is_in_one_run_and_equal_windows_share_a_minimizer(texts, window):
    data = "".join(texts).encode()
    boundaries = np.cumsum([0, *map(len, texts)])
    minimizers, starts = {}, []
    for start, count, offset, minimizer in zip(
        *find_minimizer_runs(np.frombuffer(data, np.uint8), boundaries, window),
        strict=True,
    ):
        for n in range(count):
            assert minimizers.setdefault(
                data[start + n : start + n + window], (minimizer, offset - n)
            ) == (minimizer, offset - n)
            starts.append(start + n)
    assert starts == [
        n
        for low, high in zip(boundaries, boundaries[1:], strict=False)
        for n in range(low, high - window + 1)
    ]


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            corpus_texts.items(), 100
        )
    ]
    assert rows(repeated_passages(spark, corpus)) == expected
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)


def test_handles_edge_case_texts_document_boundaries_and_duplicate_rows(
    spark, like_a_cluster
):
    rng = random.Random(1)
    short, exact, split_text, duplicate_text, null_id_text = (
        random_text(rng, size, "abcdefgh") for size in (99, 100, 160, 120, 130)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        f"7{exact}8",
        exact,
        exact,
        "é😀" * 40,
    ]
    texts += [split_text[:80], split_text[80:], split_text]
    records = [*enumerate(texts, -5), (90, duplicate_text), (90, duplicate_text)]
    records += [(2**63 - 1, null_id_text), (None, f"x{null_id_text}"), (None, None)]
    docs_df = with_clashing_columns(
        documents(spark, records[::-1]), "block", "tie", "kept", "removed", "digit"
    )
    assert run_substring_dedup(docs_df, 100) == brute_force_dedup(records, 100)


@pytest.mark.parametrize("window", [1, 7, 24])
def test_small_blocks_and_buckets_match_brute_force(spark, window):
    rng = random.Random(window)
    passages = [random_text(rng, rng.randint(3, 60), "ab") for _ in range(8)]
    records = [
        (n, "".join(rng.choices(passages, k=n % 5)) + random_text(rng, n % 9, "ab"))
        for n in range(80)
    ]
    docs_df = documents(spark, rng.sample(records, len(records))).repartition(3)
    assert run_substring_dedup(
        docs_df, window, block_bytes=2_000, pile_runs=6
    ) == brute_force_dedup(records, window)


def test_frequent_substrings_do_not_skew_buckets(spark, monkeypatch):
    sort_bucket = substring_dedup._first_suffixes
    limit = 100

    def sort_with_size_check(window, bucket):
        assert (
            np.unique(bucket["digit"].to_numpy(), return_counts=True)[1].max() <= limit
            and len(bucket) < 8 * limit
        )
        return sort_bucket(window, bucket)

    monkeypatch.setattr(substring_dedup, "_first_suffixes", sort_with_size_check)
    rng = random.Random(2)
    boilerplate = [random_text(rng, 90, "abcdefgh"), random_text(rng, 300)]
    records = [
        (n, random_text(rng, 80) + boilerplate[n % 2] + random_text(rng, 80))
        for n in range(2_000)
    ]
    assert run_substring_dedup(
        documents(spark, records).repartition(4), 100, pile_runs=limit
    ) == brute_force_dedup(records, 100)


def test_texts_sharing_an_id_are_ordered_deterministically(spark):
    passage = random_text(random.Random(3), 150)
    records = [(1, f"a{passage}"), (1, f"bb{passage}")]
    actual = run_substring_dedup(documents(spark, records).coalesce(1), 100)
    assert actual == run_substring_dedup(
        documents(spark, records[::-1]).repartition(2), 100
    )
    assert actual in (
        brute_force_dedup(records, 100),
        brute_force_dedup(records[::-1], 100),
    )


def test_empty_input_returns_no_rows_and_zero_window_is_rejected(spark):
    assert run_substring_dedup(documents(spark, []), 100) == []
    with pytest.raises(ValueError, match="window"):
        remove_duplicate_substrings(documents(spark, []), 0)
