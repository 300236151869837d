"""Build a trie of conversation turns to measure the savings from a shared prefix cache or tree-structured batching.

Nodes are sorted in preorder and split into shards of bounded size. Each shard is encoded as balanced parentheses:
matching parentheses delimit a subtree, rank queries on ``()`` count its leaves, and prefix sums give its savings.
Nodes left open by a shard form a spine whose subtrees extend into later shards, so those shards' totals are merged in.

Texts are read once and shuffled only when needed as a tiebreaker. No single task collects a whole conversation, or all
members or children of a node, so heavy skew in any of these is tolerated.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    max_by,
    shiftright,
    sort_array,
    zeroifnull,
)

from grantloom.llm.batches import lengths_to_offsets
from grantloom.llm.parentheses import NOT_FOUND, BalancedParentheses
from grantloom.llm.tables import text_or_empty, flag_duplicate_candidates
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import (
    running_sum,
    running_xor,
    with_running_aggregates,
)
from grantloom.storage.scratch import materialize

SHARD_NODES = 1 << 19
# Member IDs that differ only in this many low bits are collected into the same bucket before hashing.
LISTED_ID_BITS = 12

_NODE_KEY = ["node_high", "node_low"]
_COUNT_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children"]
_SUM_COLUMNS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """A prefix trie. ``nodes`` has one row per node; ``ends`` maps each conversation (``member``) to its terminal node.

    A node is keyed by ``conv_id`` (its smallest member ID) and ``depth``, which can also be used to look up its text.
    It has ``parent_conv_id``, ``n_convs`` and ``n_children``. Over the subtree rooted at the node, ``n_leaves`` counts
    the leaves and ``saved_tokens`` sums each node's token count multiplied by ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(turns: DataFrame, shard_nodes: int = SHARD_NODES) -> Trie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. See ``build_turn_paths``."""
    return build_trie_from_paths(build_turn_paths(turns), shard_nodes)


def build_turn_paths(turns: DataFrame) -> DataFrame:
    """Convert conversations to ``conv_id``, ``depth``, ``symbol`` and ``tokens`` rows, with an empty root at depth 0.

    ``symbol`` is a SHA-256 of role and text, and ``tokens`` is the text's full length in UTF-8 bytes. A null role or
    text is treated as empty. Turns are ordered by ``turn`` (nulls first), then role and text. Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    key_expr = "xxhash64(conv_id, turn)"
    duplicate_keys = (
        valid_turns.groupBy(expr(key_expr).alias("slot"))
        .count()
        .filter("count > 1")
        .select("slot")
    )
    symbols = flag_duplicate_candidates(
        valid_turns, key_expr, duplicate_keys
    ).selectExpr(
        "conv_id",
        "turn",
        "if(is_suspect, struct(role, text), NULL) AS tie",
        "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS symbol",
        "bigint(octet_length(text)) AS tokens",
    )
    with_depth = with_running_aggregates(
        materialize(symbols), ["conv_id"], ["turn", "tie"], depth=running_sum("1")
    )
    with_root = with_depth.withColumn(
        "depth", expr("explode(if(depth = 1, array(0, 1), array(depth)))")
    )
    return with_root.selectExpr(
        "conv_id",
        "depth",
        "if(depth > 0, symbol, X'') symbol",
        "if(depth > 0, tokens, 0) tokens",
    )


def build_trie_from_paths(paths: DataFrame, shard_nodes: int = SHARD_NODES) -> Trie:
    """Build a trie from ``build_turn_paths`` output, or any paths whose depths are contiguous from 0.

    Prefixes are identified by a 128-bit fingerprint. ``shard_nodes`` controls task size and does not affect the result.
    An empty input produces an empty trie with no root.
    """
    prefixes = materialize(_fingerprint_prefixes(paths))
    nodes = materialize(_aggregate_nodes(prefixes))
    sorted_nodes = (
        _with_preorder_key(nodes, prefixes)
        .repartitionByRange("place")
        .sortWithinPartitions("place")
    )
    columns = [
        *_COUNT_COLUMNS,
        "fork",
        "branch",
        "shard",
        *_SUM_COLUMNS,
        *(f"{name}_before" for name in _SUM_COLUMNS),
    ]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in columns),
            "is_open boolean, closes_spine boolean",
        ]
    )
    shard_sums = sorted_nodes.drop("place").mapInArrow(
        partial(_aggregate_shards, shard_nodes), schema
    )

    terminal_keys = prefixes.groupBy(col("conv_id").alias("member")).agg(
        *(max_by(name, "depth").alias(name) for name in _NODE_KEY)
    )
    ends = lookup_join(
        terminal_keys, nodes.select(*_NODE_KEY, "conv_id", "depth"), _NODE_KEY
    ).select("conv_id", "depth", "member")
    return Trie(_merge_cross_shard_sums(materialize(shard_sums)), ends)


def compute_member_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per terminal node from the sorted, comma-separated IDs of conversations ending there.

    Partial SHA-256 digests cannot be merged, so ID lists are built in parallel and streamed through the hash in order.
    """
    member_lists = ends.groupBy(
        "conv_id", "depth", shiftright("member", LISTED_ID_BITS).alias("stretch")
    ).agg(
        expr(
            "array_join(cast(sort_array(collect_list(member)) AS array<string>), ',') AS members"
        )
    )
    sorted_lists = member_lists.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "stretch"
    )
    return sorted_lists.mapInArrow(
        _hash_member_lists, "conv_id bigint, depth bigint, ends_sha256 string"
    )


def _fingerprint_prefixes(paths: DataFrame) -> DataFrame:
    """Compute each path step's node and parent fingerprints as a running XOR of (depth, symbol) hashes."""
    hashed = paths.selectExpr(
        "conv_id",
        "depth",
        "tokens",
        "sha2(concat(binary(depth || ':'), symbol), 256) AS step",
    )
    hash_exprs = (
        f"bigint(conv(substr(step, {start}, 16), 16, -10)) AS {name}"
        for name, start in (("high", 1), ("low", 17))
    )
    steps = hashed.selectExpr(
        "conv_id", "bigint(depth) AS depth", "bigint(tokens) AS tokens", *hash_exprs
    )
    prefixes = with_running_aggregates(
        steps,
        ["conv_id"],
        ["depth"],
        node_high=running_xor("high"),
        node_low=running_xor("low"),
    )
    return prefixes.selectExpr(
        "* EXCEPT (high, low)",
        "node_high ^ high AS parent_high",
        "node_low ^ low AS parent_low",
    )


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into nodes with counts. The child with the most members is *heavy*; the rest are *light*."""
    nodes = materialize(
        prefixes.groupBy(
            *_NODE_KEY, "parent_high", "parent_low", "depth", "tokens"
        ).agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    )
    by_parent = nodes.groupBy(
        col("parent_high").alias("node_high"), col("parent_low").alias("node_low")
    )
    child_stats = by_parent.agg(
        count("*").alias("n_children"), expr("max((n_convs, conv_id)).conv_id AS heavy")
    )
    nodes = nodes.join(child_stats, _NODE_KEY, "left").fillna(0, ["n_children"])
    parents = nodes.selectExpr(
        "node_high parent_high",
        "node_low parent_low",
        "conv_id parent_conv_id",
        "heavy",
    )
    return lookup_join(
        nodes.drop("heavy"), parents, ["parent_high", "parent_low"], "left"
    ).selectExpr(
        *_NODE_KEY,
        *_COUNT_COLUMNS,
        "(n_convs - 1) * tokens AS saved",
        "depth > 0 AND conv_id <> heavy AS is_light",
    )


def _with_preorder_key(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``place``, a sort key for a preorder traversal that visits each node's heavy child last.

    The key lists the light nodes on the path from the root, followed by the depth. A light node has at most half of its
    parent's members, so the key stays short at any depth. Nodes that share their last light node form a heavy path,
    identified by ``fork`` and ``branch``, and their subtrees all end at that path's leaf.
    """
    light_nodes = nodes.filter("is_light").selectExpr(
        *_NODE_KEY, "array(depth - 1, conv_id) AS turn_off"
    )
    light_edges = lookup_join(
        prefixes.select(*_NODE_KEY, "conv_id"), light_nodes, _NODE_KEY
    ).groupBy("conv_id")
    light_edges = light_edges.agg(sort_array(collect_list("turn_off")).alias("route"))
    ancestors_expr = "concat(array(-1L, 0L), flatten(filter(coalesce(route, array()), turn_off -> turn_off[0] < depth)))"
    with_ancestors = lookup_join(nodes, light_edges, "conv_id", "left").withColumn(
        "above", expr(ancestors_expr)
    )
    heavy_path_key = (
        "element_at(above, -2) AS fork",
        "element_at(above, -1) AS branch",
    )
    return with_ancestors.selectExpr(
        *_COUNT_COLUMNS, *heavy_path_key, "saved", "array_append(above, depth) AS place"
    )


def _aggregate_shards(
    shard_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, nodes in enumerate(
        _split_into_shards(batches, shard_nodes), first_shard_id
    ):
        yield from _compute_shard_sums(nodes, shard_id).to_batches()


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_nodes: int
) -> Iterator[pa.Table]:
    """Split nodes into shards every ``2 * shard_nodes`` parentheses, which also bounds runs of closing parentheses."""

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        row_offset = 0
        for batch in batches:
            positions = (
                2 * (row_offset + np.arange(len(batch))) - batch["depth"].to_numpy()
            )
            shard_ids, starts, sizes = np.unique(
                positions // (2 * shard_nodes), return_index=True, return_counts=True
            )
            yield from zip(shard_ids, map(batch.slice, starts, sizes), strict=True)
            row_offset += len(batch)

    for _, shard_slices in groupby(iter_shard_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in shard_slices])


def _compute_shard_sums(nodes: pa.Table, shard_id: int) -> pa.Table:
    """Compute each node's subtree sums within the shard, and prefix sums over the shard's preceding nodes."""
    depths = nodes["depth"].to_numpy()
    is_leaf = nodes["n_children"].to_numpy() == 0
    tree = BalancedParentheses(depths, bool(is_leaf[-1]))
    close_positions = tree.find_close(tree.opens)
    subtree_ends = np.where(close_positions == NOT_FOUND, tree.size, close_positions)
    leaves_before = tree.rank_leaf(tree.opens)
    saved_before = lengths_to_offsets(nodes["saved"].to_numpy())
    columns = {
        "shard": np.full(len(nodes), shard_id),
        "n_leaves": tree.rank_leaf(subtree_ends) - leaves_before,
        "saved_tokens": saved_before[tree.rank_open(subtree_ends)] - saved_before[:-1],
        "n_leaves_before": leaves_before,
        "saved_tokens_before": saved_before[:-1],
        "is_open": close_positions == NOT_FOUND,
        "closes_spine": is_leaf
        & np.append(depths[1:] < np.minimum.accumulate(depths)[:-1], True),
    }
    return pa.table(
        {name: nodes[name] for name in nodes.column_names if name != "saved"} | columns
    )


def _merge_cross_shard_sums(shard_sums: DataFrame) -> DataFrame:
    """Extend each open node's subtree sums through the leaf ending its heavy path, using cumulative shard totals."""
    totals = shard_sums.groupBy("shard").agg(
        *(expr(f"max({name}_before + {name}) AS {name}") for name in _SUM_COLUMNS)
    )
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "shard",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_offset")
            for name in _SUM_COLUMNS
        ),
    )
    spine_nodes = materialize(
        shard_sums.filter("is_open OR closes_spine").join(offsets, "shard")
    )
    cumulative_exprs = (
        f"{name}_offset + {name}_before + {name} AS {name}_through"
        for name in _SUM_COLUMNS
    )
    closing_leaves = spine_nodes.filter("closes_spine").selectExpr(
        "fork", "branch", *cumulative_exprs
    )
    merged = lookup_join(
        spine_nodes.filter("is_open"), closing_leaves, ["fork", "branch"]
    ).selectExpr(
        *_COUNT_COLUMNS,
        *(
            f"{name}_through - {name}_offset - {name}_before AS {name}"
            for name in _SUM_COLUMNS
        ),
    )
    return union_all(
        [
            shard_sums.filter("NOT is_open").select(*_COUNT_COLUMNS, *_SUM_COLUMNS),
            merged,
        ]
    )


def _hash_member_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        member_lists = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), buckets in groupby(
            member_lists, itemgetter("conv_id", "depth")
        ):
            digest = hashlib.sha256(next(buckets)["members"].encode())
            for bucket in buckets:
                digest.update(f",{bucket['members']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), 10_000)
    )
