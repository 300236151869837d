"""Tests for chain covers and the role reports built on them, against pure-Python graph traversal."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from grantloom.operators.chains import build_chain_cover
from grantloom.operators.walks import find_reachable_chains
from grantloom.roles import queries
from tests.support import START, make_df, parquet_row_counts, rows, write_tables


def find_reachable_nodes(sources, edges):
    """Return the source nodes and all nodes reachable from them."""
    visited = set(sources)
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def test_chains_are_paths_and_chain_suffixes_match_reachable_nodes(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(55)}
    edges |= {
        *pairwise([*range(40, 76), 40]),
        *pairwise(range(76, 120)),
        (100, 50),
        (60, 3),
        (120, 120),
    }
    starts = [*((node, None) for node in range(122)), (80, 110), (45, 7)]
    edges_df = make_df(spark, "source int, target int", edges)
    singletons_df = make_df(spark, "node int", [(7,), (110,), (None,)])
    cover_df = build_chain_cover(
        make_df(spark, "node int", zip(range(122))), edges_df, singletons_df
    )

    reversed_chains = defaultdict(list)
    for chain, suffix_length, node in rows(cover_df, "chain", "rest", "node"):
        reversed_chains[chain].append(node)
        assert (reversed_chains[chain][0], len(reversed_chains[chain])) == (
            chain,
            suffix_length,
        )
    assert sorted(node for nodes in reversed_chains.values() for node in nodes) == list(
        range(122)
    )
    assert all(
        set(pairwise(reversed(nodes))) <= edges for nodes in reversed_chains.values()
    )
    assert (reversed_chains[7], reversed_chains[110]) == ([7], [110])

    reachable = defaultdict(list)
    for source, excluded, chain, suffix_length in rows(
        find_reachable_chains(
            edges_df, make_df(spark, "source int, avoid int", starts), cover_df
        )
    ):
        reachable[source, excluded] += reversed_chains[chain][:suffix_length]
    for source, excluded in starts:
        assert sorted(reachable[source, excluded]) == sorted(
            find_reachable_nodes(
                [source], [edge for edge in edges if excluded not in edge]
            )
        )


def test_reports_match_brute_force_on_cyclic_role_graph(spark, tmp_path):
    rng = random.Random(6)
    users = [f"U{n}" for n in range(25)]
    roles = [f"R{n}" for n in range(40)]
    edges = {
        *pairwise(roles[:15]),
        *pairwise([*roles[15:24], "R15"]),
        ("R9", "U1"),
        ("U2", "U2"),
        ("U3", "U4"),
    }
    edges |= {(rng.choice(roles), rng.choice(roles)) for _ in range(20)}
    edges |= {
        (user, role) for user in users for role in rng.sample(roles, rng.randint(1, 7))
    } | {("U1", "R2")}
    privilege_grants = [
        (rng.choice(users + roles), f"P{rng.randrange(12)}") for _ in range(50)
    ]
    accounts = [(user, 1, "OPEN", START) for user in users]
    data_dir = write_tables(
        tmp_path,
        dba_users=accounts,
        dba_role_privs=2 * sorted(edges),
        dba_sys_privs=privilege_grants,
    )

    def count_effective_access(user, role_grants):
        grantees = find_reachable_nodes([user], role_grants)
        return len(grantees), len(
            {
                privilege
                for grantee, privilege in privilege_grants
                if grantee in grantees
            }
        )

    expected_impacts, expected_redundant = [], []
    for user, role in sorted(edge for edge in edges if edge[0] in users):
        before = count_effective_access(user, edges)
        after = count_effective_access(user, edges - {(user, role)})
        expected_impacts.append(
            (user, role, before[0] - after[0], before[1] - after[1])
        )
        if covering_roles := [
            other
            for grantee, other in edges
            if grantee == user
            and other != role
            and role in find_reachable_nodes([other], edges)
        ]:
            expected_redundant.append(
                (user, role, min(covering_roles), len(covering_roles), False)
            )
    assert rows(queries.revocation_impact(spark, data_dir)) == expected_impacts
    assert rows(queries.redundant_role_grants(spark, data_dir)) == expected_redundant


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            queries.revocation_impact,
            lambda n: [(f"U{n}", "BASE", 0, 0), (f"U{n}", f"R{n}", n + 1, 1)],
        ),
        (
            queries.redundant_role_grants,
            lambda n: [(f"U{n}", "BASE", f"R{n}", 1, False)],
        ),
    ],
    ids=["revocation_impact", "redundant_role_grants"],
)
def test_long_role_chain_does_not_materialize_transitive_closure(
    spark, scratch, tmp_path, report, expected
):
    """Each role is granted to a user, so the closure has two million (granted role, inherited role) pairs."""
    indices = range(1, 2_001)
    accounts = [(f"U{n}", n, "OPEN", START) for n in indices]
    grants = [
        grant for n in indices for grant in pairwise([f"U{n}", f"R{n}", f"R{n - 1}"])
    ]
    grants += [(grantee, "BASE") for grantee, _ in grants]
    data_dir = write_tables(
        tmp_path, dba_users=accounts, dba_role_privs=grants, dba_sys_privs=[("R0", "P")]
    )
    assert rows(report(spark, data_dir)) == sorted(
        row for n in indices for row in expected(n)
    )
    assert sum(parquet_row_counts(scratch).values()) < 10 * len(grants)


@pytest.mark.parametrize(
    "report", [queries.revocation_impact, queries.redundant_role_grants]
)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(
        spark, write_tables(tmp_path, dba_users=[], dba_role_privs=[], dba_sys_privs=[])
    ).isEmpty()
