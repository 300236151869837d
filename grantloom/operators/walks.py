"""Reachability from given nodes in a graph of ``source`` and ``target`` rows, without a full transitive closure.

A traversal keeps one row per start and reached node. Each iteration advances a few hops along every edge, and also
follows one *shortcut edge* per node, whose length doubles each iteration (pointer jumping). Long chains and cycles thus
converge in a logarithmic number of iterations, at the cost of one extra row per node. The result is exact for any
choice of shortcuts, since a traversal ends only when no edge changes it. All rows take an iteration's first hop, which
includes the new shortcuts. After that, only the frontier of newly changed rows is expanded.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, xxhash64

from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import first_per_key
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize, materialize_measuring

STEPS_PER_PASS = 4


def shortest_paths_from(
    edges: DataFrame, starts: DataFrame, *, with_routes: bool = False
) -> DataFrame:
    """For each distinct row of ``starts``, return every ``target`` its ``source`` reaches, with the minimum ``depth``.

    The source itself has depth 0. If ``starts`` has an ``avoid`` column, the traversal never visits that node.
    ``with_routes`` adds the ``route`` of one shortest path: the nodes after the source.
    """
    start_cols = starts.columns
    has_avoid = "avoid" in starts.columns
    cost_cols = ["depth", "route"] if with_routes else ["depth"]

    def merge_paths(expanded: DataFrame) -> DataFrame:
        allowed = expanded.filter("NOT target <=> avoid" if has_avoid else "true")
        min_cost = (
            F.min(struct(*cost_cols))
            if with_routes
            else struct(F.min("depth").alias("depth"))
        )
        changed = expr("NOT min(depth) <=> min(depth) FILTER (WHERE stayed) AS changed")
        merged = allowed.groupBy(*start_cols, "target").agg(
            min_cost.alias("best"), changed
        )
        return merged.select(*start_cols, "target", "best.*", "changed")

    seeds = starts.selectExpr(
        "*", "source AS target", "0 AS depth", "slice(array(source), 1, 0) AS route"
    )
    steps = _edges_with_self_loops(edges, starts.select("source")).withColumn(
        "depth", expr("int(source <> target)")
    )
    steps = steps.withColumn("route", expr("slice(array(target), 1, depth)"))
    excluded = starts.selectExpr("avoid AS target").distinct() if has_avoid else None
    initial = seeds.select(*start_cols, "target", *cost_cols)
    return _iterate_to_fixpoint(
        initial,
        steps.select("source", "target", *cost_cols),
        _extend_paths,
        merge_paths,
        excluded,
    )


def find_reachable_chains(
    edges: DataFrame, starts: DataFrame, cover: DataFrame
) -> DataFrame:
    """For each distinct row of ``starts``, return every ``chain`` its ``source`` is on or reaches, with a ``rest``.

    ``cover`` comes from ``build_chain_cover``, and the last ``rest`` nodes of each chain are the reachable ones. A long
    chain or cycle thus takes one row per start. The traversal never visits a node named in an ``avoid`` column of
    ``starts``; such nodes must be on single-node chains.
    """
    start_cols = starts.columns
    has_avoid = "avoid" in starts.columns

    def with_position(df: DataFrame, node_col: str) -> DataFrame:
        return lookup_join(
            df,
            cover.selectExpr(
                f"node AS {node_col}", f"struct(chain, rest) AS at_{node_col}"
            ),
            node_col,
        )

    def expand(reached: DataFrame, steps: DataFrame) -> DataFrame:
        exit_edges = steps.filter(
            "source.chain <> target.chain OR source.rest < target.rest"
        )
        exits = exit_edges.selectExpr("source.chain", "source.rest AS needed", "target")
        self_loops = cover.filter("rest = 1").selectExpr(
            "chain", "rest AS needed", "NULL AS target"
        )
        joined = lookup_join(reached, exits.union(self_loops), "chain").filter(
            "rest >= needed"
        )
        expanded = joined.withColumns(
            {name: coalesce(f"target.{name}", name) for name in ("chain", "rest")}
        )
        return expanded.selectExpr(*reached.columns, "target IS NULL AS stayed")

    def merge(expanded: DataFrame) -> DataFrame:
        allowed = expanded.filter("NOT chain <=> avoid" if has_avoid else "true")
        changed = expr("NOT max(rest) <=> max(rest) FILTER (WHERE stayed) AS changed")
        return allowed.groupBy(*start_cols, "chain").agg(
            F.max("rest").alias("rest"), changed
        )

    # Keep only the last edge from a chain to a given node: any path that reaches an earlier one also reaches it.
    parallel_edges = with_position(with_position(edges, "source"), "target").groupBy(
        "at_source.chain", "at_target"
    )
    steps = parallel_edges.agg(F.min("at_source.rest").alias("rest"))
    steps = steps.selectExpr("struct(chain, rest) AS source", "at_target AS target")
    excluded = (
        starts.selectExpr("struct(avoid AS chain, 1L AS rest) AS target").distinct()
        if has_avoid
        else None
    )
    return _iterate_to_fixpoint(
        with_position(starts, "source").select(*start_cols, "at_source.*"),
        steps,
        expand,
        merge,
        excluded,
    )


def shortest_paths_between(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the minimum ``depth`` from each of the distinct ``sources`` to each of the distinct ``targets`` it reaches.

    Both DataFrames have a single column. The traversal starts from the side with fewer nodes.
    """
    source_count, target_count = run_concurrently(
        edges.sparkSession, [sources.count, targets.count]
    )
    reverse = target_count < source_count
    start_nodes, end_nodes = (targets, sources) if reverse else (sources, targets)
    endpoint_exprs = (
        ("target AS source", "source AS target") if reverse else ("source", "target")
    )
    paths = shortest_paths_from(
        edges.selectExpr(*endpoint_exprs), start_nodes.toDF("source")
    )
    return lookup_join(
        paths, end_nodes.toDF("target"), "target", "left_semi"
    ).selectExpr(*endpoint_exprs, "depth")


def propagate_downstream(
    edges: DataFrame, values: DataFrame, agg_expr: str
) -> DataFrame:
    """Given ``node`` and ``value`` rows, aggregate each node's value with those of all its upstream nodes.

    ``agg_expr`` is a SQL aggregate over ``value`` that must be insensitive to input order and duplicates.
    """

    def merge_values(expanded: DataFrame) -> DataFrame:
        # At most two rows per node have ``stayed`` set: the previous state, and the one built in this iteration.
        propagated = expr(
            "collect_list(struct(value)) FILTER (WHERE stayed) AS passed_on"
        )
        merged = expanded.groupBy("target").agg(
            expr(agg_expr).alias("value"), propagated
        )
        return merged.selectExpr(
            "target", "value", "NOT array_contains(passed_on, struct(value)) AS changed"
        )

    initial = values.selectExpr("node AS target", "value")
    steps = _edges_with_self_loops(edges, values.select("node"))
    return _iterate_to_fixpoint(
        initial, steps, _extend_paths, merge_values
    ).withColumnRenamed("target", "node")


def _edges_with_self_loops(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the edges plus a self-loop for every node that a traversal can visit."""
    nodes = starts.toDF("target").union(edges.select("target"))
    return (
        edges.select("source", "target")
        .union(nodes.select("target", "target"))
        .distinct()
    )


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend each path along every outgoing edge of its ``target``, flagging self-loops as ``stayed``."""
    outgoing = steps.selectExpr("source AS target", "struct(*) AS onward")
    update_exprs = {
        "target": "onward.target",
        "depth": "depth + onward.depth",
        "route": "concat(route, onward.route)",
    }
    columns = (f"{update_exprs.get(name, name)} AS {name}" for name in paths.columns)
    return lookup_join(paths, outgoing, "target").selectExpr(
        *columns, "target = onward.target AS stayed"
    )


def _iterate_to_fixpoint(
    state: DataFrame,
    steps: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Repeatedly ``expand`` rows along ``steps`` and ``merge`` them, until none differs from its ``stayed`` row."""
    steps = materialize(steps)
    shortcuts = _generate_shortcut_edges(steps.filter("source <> target"), excluded)
    augmented_steps = steps
    while True:
        expanded = expand(state, augmented_steps)
        for hop in range(1, STEPS_PER_PASS):
            frontier = merge(expanded).filter("changed" if hop == 1 else "true")
            expanded = (
                expand(frontier, steps).filter("changed OR stayed").drop("changed")
            )
        state = merge(expanded.unionByName(state.withColumn("stayed", lit(True))))
        jobs = [
            partial(materialize_measuring, state, changes="count_if(changed)"),
            partial(next, shortcuts),
        ]
        (state, metrics), next_shortcuts = run_concurrently(steps.sparkSession, jobs)
        state = state.drop("changed")
        augmented_steps = steps.unionByName(next_shortcuts)
        if not metrics["changes"]:
            return state


def _generate_shortcut_edges(
    steps: DataFrame, excluded: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield shortcuts of 2, 4, 8, ... hops along one chosen edge per node, never through an ``excluded`` target.

    The length resets to 2 once too few shortcuts remain for a longer one to be useful.
    """

    def double_length(shortcuts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        extended = _extend_paths(shortcuts, shortcuts).filter("source <> target")
        return materialize_measuring(extended.drop("stayed"), left="count(*)")

    extendable = lookup_join(
        steps, steps.selectExpr("source AS target").distinct(), "target", "left_semi"
    )
    allowed = (
        extendable
        if excluded is None
        else lookup_join(extendable, excluded, "target", "left_anti")
    )
    two_hop = double_length(
        first_per_key(allowed, ["source"], [xxhash64("source", "target")])
    )
    while True:
        (shortcuts, metrics), length = two_hop, 2
        yield shortcuts
        while metrics["left"] > length:
            (shortcuts, metrics), length = double_length(shortcuts), 2 * length
            yield shortcuts
