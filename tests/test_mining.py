"""Tests for set similarity, closed itemsets, edit-distance joins and role models against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from grantloom.mining import queries
from grantloom.operators import similarity as set_similarity
from grantloom.operators.edits import join_on_single_edit
from grantloom.operators.itemsets import mine_closed_itemsets
from grantloom.operators.similarity import find_one_match_per_set, find_similar_pairs
from grantloom.storage.store import TableStore
from tests.support import (
    connect_duckdb,
    make_df,
    role_sets,
    rows,
    collect_with_shuffle_count,
    write_holdings,
    write_tables,
)


@pytest.fixture(scope="module")
def sets():
    """Generate clusters of identical or near-duplicate sets from base sets of 1 to 30 elements."""
    rng = random.Random(5)
    sets_by_id = {}
    for cluster in range(60):
        base = set(rng.sample(range(70), cluster // 2 + 1))
        for member in range(rng.randint(1, 5)):
            variant = base ^ set(
                rng.sample([*base, *rng.sample(range(70), 6)], rng.randrange(5))
            )
            sets_by_id[f"{cluster}-{member}"] = frozenset(map(str, variant or base))
    return sets_by_id


def members(spark, sets):
    return make_df(
        spark,
        "set_id string, element string",
        [(set_id, element) for set_id in sets for element in sets[set_id]],
    )


def jaccard(a, b):
    return len(a & b) / len(a | b)


def assert_every_matchable_set_has_a_peer(matches, sets):
    max_similarity = {
        set_id: max(
            jaccard(sets[set_id], sets[peer_id])
            for peer_id in sets
            if peer_id != set_id
        )
        for set_id in sets
    }
    assert [set_id for set_id, *_ in matches] == sorted(
        set_id for set_id in sets if max_similarity[set_id] >= 0.75
    )
    for set_id, size, peer_id, similarity in matches:
        assert peer_id != set_id and size == len(sets[set_id])
        assert (
            similarity
            == jaccard(sets[set_id], sets[peer_id])
            >= (1 if max_similarity[set_id] == 1 else 0.75)
        )


def test_all_similar_pairs_are_found(spark, sets):
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if jaccard(sets[a], sets[b]) >= 0.8 and min(len(sets[a]), len(sets[b])) >= 5
    ]
    assert (
        rows(find_similar_pairs(members(spark, sets), Fraction(4, 5), min_size=5))
        == expected
    )


def test_finds_one_match_per_matchable_set(spark, sets):
    assert_every_matchable_set_has_a_peer(
        rows(find_one_match_per_set(members(spark, sets), Fraction(3, 4))), sets
    )


def test_finds_access_peers_in_exact_and_approximate_modes(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    exact_matches = rows(queries.nearest_access_peer(spark, data_dir, exact=True))
    user_roles = role_sets(connect_duckdb(data_dir))
    assert_every_matchable_set_has_a_peer(exact_matches, user_roles)

    approx_matches = rows(queries.nearest_access_peer(spark, data_dir))
    assert len(approx_matches) >= 0.95 * len(exact_matches)
    assert all(
        similarity == jaccard(user_roles[user], user_roles[peer]) >= 0.75
        for user, _, peer, similarity in approx_matches
    )
    assert [row for row in approx_matches if row[3] == 1] == [
        row for row in exact_matches if row[3] == 1
    ]


def test_oversized_buckets_do_not_change_peers(spark, sets, monkeypatch):
    def find_peers():
        return rows(
            find_one_match_per_set(members(spark, sets), Fraction(3, 4), exact=False)
        )

    expected = find_peers()
    monkeypatch.setattr(set_similarity, "CROWDED_BUCKET", 4)
    monkeypatch.setattr(set_similarity, "COUNTED_ONE_IN", 2)
    assert find_peers() == expected


def test_dissimilar_accounts_are_pruned_before_role_comparison(
    spark, like_a_cluster, tmp_path
):
    rng = random.Random(8)
    user_roles = {
        f"U{n}": [*"abcde", *map(str, rng.sample(range(500), 5))] for n in range(300)
    }
    user_roles["TWIN"] = user_roles["U0"][1:]
    actual, shuffled_rows = collect_with_shuffle_count(
        queries.nearest_access_peer, spark, write_holdings(tmp_path, user_roles)
    )
    assert actual == [("TWIN", 9, "U0", 0.9), ("U0", 10, "TWIN", 0.9)]
    assert shuffled_rows < 12 * 10 * len(user_roles)


def test_closed_itemsets_including_one_too_large_to_enumerate(spark):
    rng = random.Random(6)
    large_itemset = {f"large-{n}" for n in range(70)}
    sets = {
        str(n): frozenset(
            {"all", *rng.sample("abcde", 2), *(large_itemset if n % 3 == 0 else ())}
        )
        for n in range(45)
    }
    intersections = set(sets.values())
    while (
        new_intersections := {a & b for a in intersections for b in sets.values()}
        - intersections
    ):
        intersections |= new_intersections
    supports = [
        (sorted(itemset), sum(itemset <= transaction for transaction in sets.values()))
        for itemset in intersections
    ]
    assert rows(mine_closed_itemsets(members(spark, sets), 4)) == sorted(
        pair for pair in supports if pair[1] >= 4
    )


def test_closed_itemsets_scale_to_many_frequent_elements(spark):
    memberships = spark.range(21_000 * 2).selectExpr(
        "struct(id div 4, id % 2) AS set_id", "string(id div 2) AS element"
    )
    itemsets = mine_closed_itemsets(memberships, 2)
    assert rows(itemsets.groupBy("support", F.size("elements")).count()) == [
        (2, 2, 10_500)
    ]


def test_single_edit_join_matches_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("a😀", repeat=length)
    ]

    def is_one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    joined = join_on_single_edit(
        make_df(spark, "a string", zip(texts)), make_df(spark, "b string", zip(texts))
    )
    assert rows(joined) == sorted(
        pair for pair in product(texts, texts) if is_one_edit(*pair)
    )


@pytest.mark.parametrize(
    ("profiles", "cheapest"),
    [
        (["bjoxyz", "bjouvé"] * 3, ["bjouvé", "bjoxyz"]),
        (
            [job + team for job in ("abc", "def") for team in ("rst", "uvé", "xyz")],
            ["abc", "def", "rst", "uvé", "xyz"],
        ),
    ],
)
def test_role_model_splits_job_and_team_bundles_only_when_cheaper(
    spark, tmp_path, profiles, cheapest
):
    user_roles = {f"U{n}": profile for n, profile in enumerate(profiles)} | {
        "": [""],
        "IDLE": [],
    }
    bundles = defaultdict(set)
    for _, role, bundle in queries.compact_role_model(
        spark, write_holdings(tmp_path, user_roles)
    ).collect():
        bundles[bundle].add(role)
    assert sorted("".join(sorted(roles)) for roles in bundles.values()) == [
        "",
        *cheapest,
    ]


def test_role_model_is_lossless_and_smaller_than_input(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    assignments = sorted(
        (user, role)
        for user, roles in role_sets(connect_duckdb(data_dir)).items()
        for role in roles
    )
    actual = rows(queries.compact_role_model(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in actual] == assignments

    bundles = defaultdict(list)
    for user, role, bundle in actual:
        bundles[bundle].append((user, role))
    costs = (
        min(len(pairs), sum(len(set(values)) for values in zip(*pairs, strict=True)))
        for pairs in bundles.values()
    )
    assert sum(costs) <= 0.75 * len(assignments)

    store = TableStore(spark, tmp_path)
    stored_assignments = store.read("user_bundles").join(
        store.read("bundle_roles"), "bundle_id"
    )
    assert rows(stored_assignments, "username", "granted_role") == assignments


def test_role_model_shuffle_volume_is_bounded(spark, like_a_cluster, tmp_path):
    grants = [
        (f"U{n}", f"R{n % 3}-{role_index}")
        for n in range(300)
        for role_index in range(10)
    ]
    data_dir = write_tables(
        tmp_path, dba_users=[(f"U{n}", n) for n in range(300)], dba_role_privs=grants
    )
    actual, shuffled_rows = collect_with_shuffle_count(
        queries.compact_role_model, spark, data_dir
    )
    assert len(actual) == 3_000 and len({bundle for *_, bundle in actual}) == 3
    assert shuffled_rows < 7 * len(actual)
