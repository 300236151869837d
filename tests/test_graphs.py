"""Tests for path, component and hierarchy operators against pure-Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from grantloom.operators.graphs import (
    connected_components,
    cycle_members,
    shortest_paths,
)
from grantloom.operators.hierarchy import find_roots, sum_over_descendants
from grantloom.operators.walks import (
    propagate_downstream,
    shortest_paths_between,
    shortest_paths_from,
)
from grantloom.roles import duckdb_sql, queries
from tests.support import (
    START,
    assert_matches_sql,
    make_df,
    parquet_row_counts,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def edges():
    """Return a graph with random edges, a long cycle, a self-loop, a hub and a chain of three small cycles."""
    rng = random.Random(3)
    return [
        *((rng.randrange(40), rng.randrange(40)) for _ in range(45)),
        *pairwise([*range(100, 125), 100]),
        (200, 200),
        *((300, n) for n in range(301, 340)),
        *pairwise([400, 401, 400, 402, 403, 404, 403, 405, 406, 405]),
    ]


def shortest_path_lengths(start, edges):
    """Return the length of the shortest path of at least one edge from ``start`` to each reachable node."""
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in depths
        }
        depths |= dict.fromkeys(frontier, depth)
    return depths


def groups(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in rows(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == components_df.count()
    return set(map(frozenset, nodes_by_component.values()))


def graph(spark, edges):
    return make_df(spark, "source int, target int", edges)


def expected_paths(sources, edges):
    return sorted(
        (a, b, depth)
        for a in sources
        for b, depth in shortest_path_lengths(a, edges).items()
        if a != b
    )


def test_shortest_paths(spark, edges):
    assert rows(shortest_paths(graph(spark, edges))) == expected_paths(
        {source for source, _ in edges}, edges
    )


def test_shortest_paths_from_selected_sources_include_routes(spark, edges):
    sources = [*range(0, 40, 3), 100, 117, 200, 400]
    sources_df = make_df(spark, "source int", zip(sources))
    paths = rows(
        shortest_paths_from(graph(spark, edges), sources_df, with_routes=True).filter(
            "depth > 0"
        )
    )
    assert [path[:3] for path in paths] == expected_paths(sources, edges)
    for source, target, depth, route in paths:
        assert (len(route), route[-1]) == (depth, target) and set(
            pairwise([source, *route])
        ) <= set(edges)


def test_paths_do_not_pass_through_excluded_node(spark, edges):
    start_rows = [(100, 120), (100, None), (400, 403)]
    actual = rows(
        shortest_paths_from(
            graph(spark, edges), make_df(spark, "source int, avoid int", start_rows)
        ).filter("depth > 0")
    )
    for source, excluded_node in start_rows:
        expected = expected_paths(
            [source], [edge for edge in edges if excluded_node not in edge]
        )
        assert [
            (a, b, depth)
            for a, avoid, b, depth in actual
            if (a, avoid) == (source, excluded_node)
        ] == expected


def test_shortest_paths_to_few_targets_use_reverse_traversal(spark, edges):
    sources, targets = range(130), [7, 101]
    paths_df = shortest_paths_between(
        graph(spark, edges),
        *(make_df(spark, "node int", zip(nodes)) for nodes in (sources, targets)),
    )
    assert rows(paths_df.filter("depth > 0")) == [
        path for path in expected_paths(sources, edges) if path[1] in targets
    ]


def test_values_propagate_to_all_reachable_nodes(spark, edges):
    bit_by_node = {
        node: 1 << n for n, node in enumerate([*range(0, 40, 3), 100, 117, 402])
    }
    expected = defaultdict(int)
    for node, bit in bit_by_node.items():
        for reachable_node in {node, *shortest_path_lengths(node, edges)}:
            expected[reachable_node] |= bit
    result_df = propagate_downstream(
        graph(spark, edges),
        make_df(spark, "node int, value int", bit_by_node.items()),
        "bit_or(value)",
    )
    assert rows(result_df) == sorted(expected.items())


@pytest.mark.parametrize(
    ("report", "size", "a_row"),
    [
        (queries.duty_conflicts, 1, ("ANN", "T", 4_999, 5_000, True)),
        (queries.effective_privileges, 1, ("ANN", "P", 1, 5_000, False)),
        (queries.redundant_role_grants, 1, ("ANN", "SIDE", "R0", 1, False)),
        (queries.revocation_impact, 2, ("ANN", "R0", 5_000, 1)),
        (queries.approx_role_reach, 5_000, ("T_APPROVE", 0, 1)),
    ],
)
def test_reports_on_large_role_cycle_do_not_materialize_all_pairs(
    spark, scratch, tmp_path, report, size, a_row
):
    cycle = [*(f"R{n}" for n in range(4_998)), "T_SUBMIT", "T_APPROVE"]
    data_dir = write_tables(
        tmp_path,
        dba_users=[("ANN", 1, "OPEN", START)],
        dba_roles=zip(cycle),
        dba_role_privs=[
            *pairwise(["ANN", *cycle, "R0"]),
            ("R77", "SIDE"),
            ("ANN", "SIDE"),
        ],
        dba_sys_privs=[(role, "P") for role in cycle],
    )
    actual = rows(report(spark, data_dir))
    assert len(actual) == size and a_row in actual
    assert sum(parquet_row_counts(scratch).values()) < 30 * len(cycle)


def test_paths_in_role_cycle_are_materialized_only_from_granted_role(
    spark, scratch, tmp_path
):
    cycle = [f"R{n}" for n in range(300)]
    grants = pairwise(["ANN", *cycle, "R0"])
    data_dir = write_tables(
        tmp_path, dba_users=[("ANN", 1, "OPEN", START)], dba_role_privs=grants
    )
    actual = rows(queries.inherited_role_paths(spark, data_dir), "depth", "role_chain")
    assert actual == [(depth, " > ".join(cycle[:depth])) for depth in range(2, 301)]
    assert sum(parquet_row_counts(scratch).values()) < 30 * len(cycle)


def test_connected_components(spark, edges):
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    expected = {
        frozenset(shortest_path_lengths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    assert groups(connected_components(graph(spark, edges))) == expected


def test_cycle_members(spark, edges):
    reachable = defaultdict(
        dict, {node: shortest_path_lengths(node, edges) for node, _ in edges}
    )
    expected = {
        frozenset(b for b in reachable[a] if a in reachable[b])
        for a, _ in edges
        if a in reachable[a]
    }
    assert groups(cycle_members(graph(spark, edges))) == expected


@pytest.mark.parametrize(
    "operator", [shortest_paths, connected_components, cycle_members]
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(graph(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents for a random forest with dangling references, a long chain and a long cycle with a long tail."""
    rng = random.Random(4)
    forest = {
        node: rng.choice([None, -node - 1, *rng.choices(range(60), k=8)])
        for node in range(60)
    }
    chain = [*range(100, 135), None]
    cycle = [*range(200, 219), 200]
    tail = [*range(300, 310), 205]
    return forest | dict(
        [*pairwise(chain), *pairwise(cycle), *pairwise(tail), (400, 400), (401, 400)]
    )


def get_ancestor_chain(node, parents):
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


def test_roots_and_depths(spark, parents):
    expected = []
    for node in sorted(parents):
        *non_root_nodes, root = get_ancestor_chain(node, parents)
        has_cycle = parents[root] in parents
        expected.append(
            (node, None, None, None)
            if has_cycle
            else (node, root, len(non_root_nodes), parents[root] is not None)
        )
    assert (
        rows(find_roots(make_df(spark, "node int, parent int", parents.items())))
        == expected
    )


def test_sum_over_descendants_counts_each_node_once(spark, parents):
    nodes_df = make_df(
        spark,
        "node int, parent int, amount bigint",
        [(n, parent, n + 1) for n, parent in parents.items()],
    )
    expected = [
        (
            node,
            sum(n + 1 for n in parents if node in get_ancestor_chain(n, parents)[1:]),
        )
        for node in sorted(parents)
    ]
    assert rows(sum_over_descendants(nodes_df, ["amount"])) == expected


def test_inherited_role_paths_are_valid_shortest_paths(spark, tables, duck):
    paths_df = queries.inherited_role_paths(spark, tables)
    assert_matches_sql(
        paths_df.drop("role_chain").toArrow(), duck, duckdb_sql.INHERITED_ROLE_DEPTHS
    )
    grants = set(
        duck.sql("SELECT grantee, granted_role FROM dba_role_privs").fetchall()
    )
    for username, role, depth, chain in paths_df.collect():
        path = [username, *chain.split(" > ")]
        assert (len(set(path)), path[-1]) == (depth + 1, role) and set(
            pairwise(path)
        ) <= grants


def test_redundancy_check_skips_traversal_for_single_role_users(
    spark, scratch, tmp_path
):
    accounts = [(f"U{n}", n, "OPEN", START) for n in range(400)]
    grants = [
        grant
        for n in range(400)
        for grant in ((f"U{n}", f"R{n}"), (f"R{n}", f"R{n + 1}"))
    ] + [("U398", "R400")]
    data_dir = write_tables(tmp_path, dba_users=accounts, dba_role_privs=grants)
    assert rows(queries.redundant_role_grants(spark, data_dir)) == [
        ("U398", "R400", "R398", 1, False)
    ]
    assert sum(parquet_row_counts(scratch).values()) < 10 * len(grants)
