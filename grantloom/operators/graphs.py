"""Path and component algorithms for graphs given as (``source``, ``target``) edge lists.

None of the algorithms has a depth limit. Each pass runs a few joins and materializes the result to shared storage,
and the number of passes is logarithmic rather than linear in the length of the longest path.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize, materialize_measuring

# Dead-end pruning continues while a pass leaves at most this fraction of the edges.
PRUNE_REMAINING_RATIO = 0.9


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each pair of distinct nodes connected by a path, with ``depth``, the edge count of the shortest path."""
    paths = (
        edges.filter("source <> target")
        .select("source", "target")
        .distinct()
        .withColumn("depth", lit(1))
    )
    search_depth = 1
    while True:
        paths, metrics = materialize_measuring(paths, longest="coalesce(max(depth), 0)")
        if metrics["longest"] < search_depth:
            return paths
        frontier = paths.filter(f"depth = {search_depth}").selectExpr(
            "source AS target", "target AS onward"
        )
        extended = lookup_join(paths, frontier, "target").filter("source <> onward")
        new_paths = extended.selectExpr("source", "onward", f"depth + {search_depth}")
        paths = (
            paths.union(new_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        search_depth *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` adjacent to another node, with its ``component``, identified by one of its members.

    Each pass contracts every node into the minimum of itself and its neighbours in a new pseudo-random order, so the
    graph shrinks by a constant factor (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    label_history = []
    edges = edges.filter("source <> target")
    for iteration in count():
        undirected = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        ranked = (
            f"named_struct('rank', xxhash64({iteration}, {col}), 'node', {col})"
            for col in ("node", "neighbour")
        )
        labels = materialize(
            undirected.groupBy("node").agg(
                expr(f"min(least({', '.join(ranked)})).node component")
            )
        )
        label_history.append(labels)
        contracted = _join_endpoint_attributes(edges, labels).selectExpr(
            "least(at_source.component, at_target.component) AS source",
            "greatest(at_source.component, at_target.component) AS target",
        )
        edges, metrics = materialize_measuring(
            contracted.filter("source <> target").distinct(), left="count(*)"
        )
        if not metrics["left"]:
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = lookup_join(labels, final_labels, "component", "left")
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def cycle_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its strongly connected ``component``, identified by one of its members.

    Each node is labelled with the minimum node, in a pseudo-random order, reachable forward and backward. If the two
    labels match, they identify its component. Edges whose endpoints have different labels are on no cycle and are
    dropped, and the rest are processed again. Node pairs are never enumerated, so cost scales with the edge count.
    """
    edges = edges.select("source", "target").distinct()
    member_dfs = [edges.selectExpr("source AS node", "source AS component").limit(0)]
    edges, metrics = materialize_measuring(edges, left="count(*)")
    while metrics["left"]:
        edges = _prune_dead_ends(edges, metrics["left"])
        bidirected = edges.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (forward, start, end)"
        )
        min_reachable = _find_min_reachable_node(
            bidirected.selectExpr(
                "struct(forward, start AS id) AS source",
                "struct(forward, end AS id) AS target",
            )
        )
        labels = min_reachable.groupBy(F.col("node.id").alias("node")).agg(
            expr("max(first.node.id) FILTER (WHERE node.forward) AS ahead"),
            expr("max(first.node.id) FILTER (WHERE NOT node.forward) AS behind"),
        )
        same_label_edges = (
            _join_endpoint_attributes(edges, labels)
            .filter("at_source = at_target")
            .selectExpr("source", "target", "at_source.*")
        )
        same_label_edges, metrics = materialize_measuring(
            same_label_edges, left="count_if(ahead <> behind)"
        )
        member_dfs.append(
            same_label_edges.filter("ahead = behind").selectExpr(
                "source AS node", "ahead AS component"
            )
        )
        edges = same_label_edges.filter("ahead <> behind").select("source", "target")
    return union_all(member_dfs).distinct()


def _join_endpoint_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the attribute columns of ``nodes`` to both endpoints of each edge, as ``at_source`` and ``at_target``."""
    attributes = struct(*(name for name in nodes.columns if name != "node"))
    for col in ("source", "target"):
        edges = lookup_join(
            edges,
            nodes.select(F.col("node").alias(col), attributes.alias(f"at_{col}")),
            col,
        )
    return edges


def _prune_dead_ends(edges: DataFrame, size: int) -> DataFrame:
    """Drop edges with no predecessor or no successor, repeating while each pass removes enough to justify its cost."""
    while True:
        with_incoming = lookup_join(
            edges,
            edges.selectExpr("target AS source").distinct(),
            "source",
            "left_semi",
        )
        pruned = lookup_join(
            with_incoming,
            edges.selectExpr("source AS target").distinct(),
            "target",
            "left_semi",
        )
        edges, metrics = materialize_measuring(pruned, left="count(*)")
        if not 0 < metrics["left"] <= size * PRUNE_REMAINING_RATIO:
            return edges
        size = metrics["left"]


def _find_min_reachable_node(edges: DataFrame) -> DataFrame:
    """Label each node with ``first``: the ``rank`` and ``node`` of its minimum reachable node, including itself.

    Nodes are ranked by a hash of ``id``. Each node also reads the label of its current minimum (pointer jumping),
    which speeds up label propagation along long paths.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    labels = nodes.selectExpr(
        "node", "struct(xxhash64(node.id) AS rank, node) AS first"
    )
    while True:
        augmented_edges = edges.unionByName(
            labels.selectExpr("node AS source", "first.node AS target")
        )
        messages = lookup_join(
            augmented_edges, labels.selectExpr("node AS target", "first"), "target"
        )
        updated_labels = (
            union_all(
                [
                    messages.selectExpr("source AS node", "first"),
                    labels.selectExpr("node", "first", "first AS old"),
                ]
            )
            .groupBy("node")
            .agg(
                F.min("first").alias("first"), expr("min(first) <> min(old) AS changed")
            )
        )
        labels, metrics = materialize_measuring(
            updated_labels, changes="count_if(changed)"
        )
        if not metrics["changes"]:
            return labels
