"""Closed frequent itemset mining over sets stored as distinct rows of ``set_id`` and a string ``element``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, collect_list, expr, sort_array

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import with_row_numbers
from grantloom.storage.scratch import materialize, materialize_measuring

# A search tree node is identified by a closed itemset (``parent``) and the item that extends it (``core``).
_NODE_KEYS = ["parent", "core"]


def mine_closed_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return the sorted ``elements`` and ``support`` of each frequent itemset with no superset of equal support.

    Enumerates closed itemsets directly by prefix-preserving closure extension (Uno et al., "LCM", 2004), one search
    tree level per iteration. Forty elements that always co-occur therefore produce one result in one step, whereas
    mining all frequent itemsets first would enumerate every subset. Each basket is pruned to the items that are still
    frequent below its node, and identical baskets are merged.
    """
    frequent = materialize(
        members.groupBy("element").count().filter(col("count") >= min_support)
    )
    items, _ = with_row_numbers(frequent, ["count", "element"], "item")
    encoded = (
        lookup_join(members, items, "element")
        .groupBy("set_id")
        .agg(collect_list("item").alias("basket"))
    )
    root_exprs = ("CAST(array() AS array<bigint>) AS parent", "0L AS last_core")
    baskets = encoded.selectExpr(
        *root_exprs, "sort_array(basket) AS basket", "1L AS weight"
    )
    levels = []
    while True:
        merged = materialize(
            baskets.groupBy("parent", "last_core", "basket").agg(
                F.sum("weight").alias("weight")
            )
        )
        occurrences = merged.selectExpr("*", "explode(basket) AS core").filter(
            "core > last_core"
        )
        nodes, metrics = materialize_measuring(
            _closed_nodes(occurrences, min_support),
            extensible="count_if(array_max(open_items) > core)",
        )
        levels.append(nodes)
        if not metrics["extensible"]:
            break
        baskets = (
            lookup_join(
                occurrences, nodes.filter("array_max(open_items) > core"), _NODE_KEYS
            )
            .withColumn("basket", array_intersect("basket", "open_items"))
            .selectExpr("itemset AS parent", "core AS last_core", "basket", "weight")
            .filter("array_max(basket) > last_core")
        )

    decoded = lookup_join(
        union_all(levels).selectExpr(
            *_NODE_KEYS, "support", "explode(itemset) AS item"
        ),
        items,
        "item",
    )
    itemsets = decoded.groupBy(*_NODE_KEYS, "support").agg(
        sort_array(collect_list("element")).alias("elements")
    )
    return itemsets.select("elements", "support")


def _closed_nodes(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent nodes whose closure adds no item before the core item, with their candidate extensions."""
    item_counts = (
        occurrences.selectExpr(*_NODE_KEYS, "weight", "explode(basket) AS item")
        .groupBy(*_NODE_KEYS, "item")
        .agg(F.sum("weight").alias("count"))
        .filter(col("count") >= min_support)
        .groupBy(*_NODE_KEYS)
        .agg(
            F.max("count").alias("support"),
            expr("sort_array(collect_list(struct(item, count))) AS counts"),
        )
    )
    closures = item_counts.withColumn(
        "added", expr("filter(counts, seen -> seen.count = support).item")
    )
    return closures.filter("added[0] = core").selectExpr(
        *_NODE_KEYS,
        "support",
        "concat(parent, added) AS itemset",
        "array_except(counts.item, added) AS open_items"
    )
