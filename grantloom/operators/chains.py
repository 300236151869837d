"""Chain decomposition of a graph, which encodes reachability without enumerating node pairs (Jagadish, 1990).

A chain is a directed path, and every node belongs to exactly one. Reaching a node implies reaching the rest of its
chain, so a single position per chain describes all reachable nodes on it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import first_per_key
from grantloom.storage.scratch import materialize, materialize_measuring

# Factor by which the lookahead distance along a chain grows in each pointer-jumping pass.
LOOKAHEAD_PER_PASS = 6


def build_chain_cover(
    nodes: DataFrame, edges: DataFrame, singletons: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its ``chain`` (the chain's last node) and ``rest`` (the node count from it to the end).

    ``nodes`` has one column of distinct names, including the ``source`` and ``target`` of all ``edges``. Each node in
    the single column of ``singletons`` gets its own chain. A cycle is broken after its minimum node. The number of
    passes is logarithmic in the length of the longest chain.
    """
    linked = nodes.toDF("node").join(_links(edges, singletons), "node", "left")
    tails = materialize(
        linked.selectExpr(
            "*", "struct(next IS NOT NULL AS goes_on, node AS chain, 1L AS rest) AS end"
        )
    )
    lookahead = 1
    while True:
        jump_table = tails.selectExpr("node AS next", "struct(next, end.*) AS seen")
        for offset in range(lookahead, lookahead * LOOKAHEAD_PER_PASS, lookahead):
            candidate_tail = f"nvl2(seen, struct(seen.goes_on, seen.chain, seen.rest + {offset} AS rest), NULL)"
            tails = lookup_join(tails, jump_table, "next", "left")
            tails = tails.selectExpr(
                "node", "seen.next", f"least(end, {candidate_tail}) AS end"
            )
        lookahead *= LOOKAHEAD_PER_PASS
        tails, metrics = materialize_measuring(
            tails, longest="coalesce(max(end.rest), 0)"
        )
        if metrics["longest"] < lookahead:
            return tails.select("node", "end.chain", "end.rest")


def _links(edges: DataFrame, singletons: DataFrame | None) -> DataFrame:
    """Select (``node``, ``next``) edges so that each node has at most one incoming and one outgoing edge.

    Any such selection is valid. Edges that can be extended are preferred, since they produce fewer chains.
    """
    edges = edges.select("source", "target").filter("source <> target")
    if singletons is not None:
        for endpoint in ("source", "target"):
            edges = lookup_join(edges, singletons.toDF(endpoint), endpoint, "left_anti")
    has_incoming = edges.selectExpr("target AS source", "true AS is_entered").distinct()
    has_outgoing = edges.selectExpr("source AS target", "true AS leads_on").distinct()
    flagged_edges = lookup_join(
        lookup_join(edges, has_incoming, "source", "left"),
        has_outgoing,
        "target",
        "left",
    )
    tiebreaker = xxhash64("source", "target")
    candidates = first_per_key(
        flagged_edges, ["target"], [desc("is_entered"), tiebreaker]
    )
    return first_per_key(
        candidates, ["source"], [desc("leads_on"), tiebreaker]
    ).selectExpr("source AS node", "target AS next")
