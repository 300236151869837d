"""Traversal of hierarchies stored as ``node`` and ``parent`` rows, which may contain dangling references or cycles.

Both operators use pointer jumping: each iteration doubles the number of edges a node's pointer spans. They keep one
row per node and never enumerate a node's ancestors or descendants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize_measuring


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` (the last node in its parent chain) and its ``depth`` below that root.

    ``is_broken`` is true if the root references a missing parent. All three are null if the chain enters a cycle.
    """
    # Follow each chain until its pointer is null or references a missing parent.
    chains = nodes.selectExpr(
        "node",
        "node AS root",
        "0 AS depth",
        "parent AS pointer",
        "parent IS NULL AS ended",
    )
    resolved = []
    while True:
        resolved.append(chains.filter("ended"))
        unresolved = chains.filter("NOT ended")
        targets = union_all([*resolved, unresolved]).selectExpr(
            "node AS pointer", "struct(*) AS ahead"
        )
        advanced = lookup_join(unresolved, targets, "pointer", "left").selectExpr(
            "node",
            "coalesce(ahead.root, root) AS root",
            "depth + coalesce(ahead.depth + 1, 0) AS depth",
            "if(ahead IS NULL, pointer, ahead.pointer) AS pointer",
            "coalesce(ahead.ended, true) AS ended",
        )
        chains, metrics = materialize_measuring(
            advanced, ended="count_if(ended)", walking="count_if(NOT ended)"
        )
        # An acyclic chain contains shorter acyclic chains, so if an iteration resolves none, only cyclic ones remain.
        if not (metrics["ended"] and metrics["walking"]):
            return union_all([*resolved, chains]).selectExpr(
                "node",
                "if(ended, root, NULL) AS root",
                "if(ended, depth, NULL) AS depth",
                "if(ended, pointer IS NOT NULL, NULL) AS is_broken",
            )


def sum_over_descendants(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum the integer columns ``value_cols`` over each node's descendants, excluding the node itself.

    For a node in a cycle, every other node in or leading into that cycle is a descendant and is counted once.
    """
    state = nodes.selectExpr("node", "parent AS pointer", "node AS lowest", *value_cols)
    prev_reached_count = None
    while True:
        state, metrics = materialize_measuring(
            _propagate_sums(state, value_cols),
            reached="count_if(reached)",
            lowered="count_if(lowered)",
            walking="count(pointer)",
        )
        # The set of pointer targets shrinks until only cycle nodes remain.
        if not metrics["walking"] or (
            metrics["reached"] == prev_reached_count and not metrics["lowered"]
        ):
            break
        prev_reached_count = metrics["reached"]

    # Sums propagated around a cycle are overcounted. Recompute them by ``lowest``, which all nodes in a cycle share.
    is_in_cycle = "reached AND pointer IS NOT NULL"
    cycles = state.filter(is_in_cycle).select("node", "lowest")
    upstream = lookup_join(
        state.select("node", "pointer"),
        cycles.withColumnRenamed("node", "pointer"),
        "pointer",
    )
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    cycle_totals = upstream.join(nodes, "node").groupBy("lowest").agg(*sum_exprs)
    partial_sums = (
        state.filter(f"NOT ({is_in_cycle})").select("node", *value_cols),
        lookup_join(cycles, cycle_totals, "lowest").select("node", *value_cols),
        nodes.selectExpr("node", *(f"-{name} AS {name}" for name in value_cols)),
    )
    return union_all(partial_sums).groupBy("node").agg(*sum_exprs)


def _propagate_sums(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add each node's sums to its pointer target, then advance its pointer to the target's pointer."""
    active = state.filter("pointer IS NOT NULL")
    current = state.selectExpr("node", "lowest", "lowest AS old_lowest", *value_cols)
    messages = active.selectExpr(
        "pointer AS node", "lowest", "true AS reached", *value_cols
    )
    next_pointers = active.selectExpr("node AS pointer", "pointer AS next")
    jumps = lookup_join(active.select("node", "pointer"), next_pointers, "pointer")
    return (
        union_all([current, messages, jumps.select("node", "next")])
        .groupBy("node")
        .agg(
            F.max("next").alias("pointer"),
            F.min("lowest").alias("lowest"),
            expr("count(reached) > 0 AS reached"),
            expr("min(lowest) < min(old_lowest) AS lowered"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
        .filter("lowered IS NOT NULL")
    )
