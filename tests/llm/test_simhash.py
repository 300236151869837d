"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import regex
import xxhash

from grantloom.llm import queries
from grantloom.llm.simhash import (
    assign_anchor_buckets,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import make_df, physical_plan, rows


def fingerprint(text):
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in sorted(
            reference_connected_components(fingerprints, edges).items()
        )
    ]


def make_fingerprints_df(spark, fingerprints):
    return make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(corpus_texts)
    ]
    assert (
        rows(
            queries.near_copies(spark, corpus), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert len({component_id for *_, component_id in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_edge_case_texts_match_brute_force(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "two words", "ONE"]))
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts.items()), "fingerprint")
    )
    unsigned_rows = [
        (n, value % 2**64, component_id)
        for n, value, component_id in rows(
            groups_df, "doc_id", "fingerprint", "component_id"
        )
    ]
    assert unsigned_rows == expected_groups(texts)


@pytest.mark.parametrize(("max_distance", "block"), [(1, 1_000), (3, 4), (6, 50)])
def test_spanning_edges_preserve_components_with_skewed_buckets(
    spark, max_distance, block
):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        *base_values,
        *(
            flip_bits(base, max_distance + n % 3 // 2)
            for n, base in enumerate(base_values)
        ),
    }
    fingerprints |= {flip_bits(base_values[5], rng.randint(1, 4)) for _ in range(400)}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_spanning_edges(
            make_fingerprints_df(spark, fingerprints), max_distance, block
        ).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)
    assert len(edges) < 3 * len(fingerprints)


def test_each_fingerprint_half_has_one_home_bucket_and_at_most_sixteen_anchors(spark):
    rng = random.Random(3)
    assignments_df = assign_anchor_buckets(
        make_fingerprints_df(spark, [0, *(rng.getrandbits(64) for _ in range(200))]), 3
    )
    counts_df = assignments_df.groupBy("fingerprint", "is_home").count()
    assert set(rows(counts_df, "is_home", "count")) <= {
        (True, 2),
        (False, 15),
        (False, 30),
    }


def test_deduplication_keeps_one_full_row_per_group(spark):
    long_text = " ".join(f"word{n}" for n in range(2_000))
    records = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, "no ID"),
        (None, "nor here"),
    ]
    records += [(7, "twice"), (7, "twice"), (7, "same ID"), (9, None), (8, " ")]
    docs_df = with_clashing_columns(documents(spark, records))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == [(None,), (None,), (3,), (7,), (7,), (8,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_bucket_assignments_are_not_broadcast_for_small_input_file(spark, tmp_path):
    make_fingerprints_df(spark, range(100)).write.parquet(f"{tmp_path}/prints")
    assert "Broadcast" not in physical_plan(
        build_spanning_edges(spark.read.parquet(f"{tmp_path}/prints"), 3, 1_000)
    )


def test_documents_join_to_groups_without_broadcast(spark):
    plan = physical_plan(
        find_near_duplicate_groups(
            documents(spark, [(n, f"text number {n % 3}") for n in range(50)])
        )
    )
    assert regex.search(r"\w+Join", plan)[0] == "SortMergeJoin"
