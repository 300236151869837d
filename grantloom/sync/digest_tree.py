"""Detect inserted, updated and deleted rows by comparing a table with the digests saved by the previous run.

The digests form a Merkle tree over the row key hashes: a root, hash ranges, and one leaf per hash. Each node is the
sum of the digests below it, so every level is a plain aggregation that supports map-side partial aggregation. Equal
roots end the comparison after one scan, and only ranges that differ are shuffled and compared leaf by leaf.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    conv,
    count,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    xxhash64,
)

from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize, materialize_measuring
from grantloom.storage.store import TableStore

# Number of leading bits of a leaf hash that identify its range. Also bounds the size of the broadcast range list.
RANGE_BITS = 16

_DIGEST = ("n_rows", "high", "low")
# The default JSON timestamp formats would drop microseconds.
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class TreeDiff(NamedTuple):
    """The changed ``leaves`` and the current ``rows`` under them. Both have a ``_leaf`` column."""

    leaves: DataFrame
    rows: DataFrame


def update_tree(
    store: TableStore, tree_name: str, df: DataFrame, key_cols: Sequence[str] = ()
) -> TreeDiff | None:
    """Update the tree stored as ``tree_name`` from ``df`` and return the diff, or None if nothing changed.

    Rows with the same ``key_cols`` values count as changed together, so the key need not be unique. Without key
    columns, the whole row is the key. Without a stored tree, all rows are new. Row order and partitioning do not matter.
    """
    row_json = to_json(struct("*"), _EXACT_JSON | {"timeZone": "UTC"})
    key_hash = xxhash64(*key_cols or [row_json])
    row_digest = sha2(row_json, 256)
    hashed_df = df.select("*", key_hash.alias("_leaf"), row_digest.alias("_digest"))
    hashed_df = hashed_df.withColumn(
        "_range", shiftrightunsigned("_leaf", 64 - RANGE_BITS)
    )
    root_exprs = {column: f"string(coalesce(sum({column}), 0))" for column in _DIGEST}
    ranges, root = materialize_measuring(
        _aggregate_digests(hashed_df, "_range"), **root_exprs
    )

    roots = store.state.setdefault("roots", {})
    ranges_table = f"{tree_name}/ranges"
    leaves_table = f"{tree_name}/leaves"
    if ranges_table not in store:
        store.replace_by_key(
            leaves_table,
            _aggregate_digests(hashed_df, "_range", "_leaf"),
            ["_range"],
            int(root["n_rows"]),
        )
        changed_leaves = store.read(leaves_table).select("_leaf")
    elif roots[tree_name] == root:
        return None
    else:
        changed_ranges = materialize(
            _find_changed_nodes(store.read(ranges_table), ranges, "_range")
        )
        hashed_df = hashed_df.join(broadcast(changed_ranges), "_range", "left_semi")
        current_leaves = materialize(_aggregate_digests(hashed_df, "_range", "_leaf"))
        previous_leaves = store.read_keys(leaves_table, changed_ranges).join(
            broadcast(changed_ranges), "_range", "left_semi"
        )
        changed_leaves = materialize(
            _find_changed_nodes(previous_leaves, current_leaves, "_leaf")
        )
        store.upsert(leaves_table, current_leaves, ["_range"], changed_ranges)
        hashed_df = lookup_join(hashed_df, changed_leaves, "_leaf", "left_semi")
    store.replace(ranges_table, ranges)
    roots[tree_name] = root
    return TreeDiff(changed_leaves, hashed_df.drop("_range", "_digest"))


def _aggregate_digests(hashed_df: DataFrame, *node_cols: str) -> DataFrame:
    """Compute each node's digest: its row count and the sums of two 60-bit slices of its rows' SHA-256 hashes."""
    high, low = (
        conv(substring("_digest", pos, 15), 16, 10).cast("decimal(28)")
        for pos in (1, 16)
    )
    return hashed_df.groupBy(*node_cols).agg(
        count("*").alias("n_rows"), F.sum(high).alias("high"), F.sum(low).alias("low")
    )


def _find_changed_nodes(
    previous_df: DataFrame, current_df: DataFrame, node_col: str
) -> DataFrame:
    join_sides = (
        df.select(node_col, struct(*_DIGEST).alias(alias))
        for df, alias in ((previous_df, "was"), (current_df, "now"))
    )
    return (
        next(join_sides)
        .join(next(join_sides), node_col, "full")
        .filter("was IS DISTINCT FROM now")
        .select(node_col)
    )
