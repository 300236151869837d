"""Skew-resistant joins that keep tasks balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

from grantloom.session import get_shuffle_partitions
from grantloom.storage.scratch import materialize_measuring

# Expected number of right-side rows per block in a blocked cross join.
PAIRING_BLOCK_ROWS = 1_000
# Number of narrow rows a task can sort or group without spilling.
ROWS_PER_TASK = 1_000_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``lookup`` on identically named columns.

    Spark broadcasts a side only if its estimated size is below the broadcast threshold. Otherwise it shuffles both,
    and adaptive query execution (AQE) splits skewed partitions across tasks. However, AQE skips the split when an
    upstream or downstream aggregation shares the join's partitioning, which is typical for access data, such as
    holdings joined to a count per role. Adding a hash of the key to the join keys gives the join its own
    partitioning, so the skew optimization always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_exprs = [f"`{key}`" for key in keys]
    fact_types, lookup_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (facts, lookup)
    )
    if any(
        fact_types.get(key.lower()) != lookup_types.get(key.lower()) for key in keys
    ):
        # Equal values of different types hash differently, so cast both sides to a common type first.
        common_types = facts.select(*key_exprs).union(lookup.select(*key_exprs)).dtypes
        key_exprs = [f"CAST(`{name}` AS {dtype})" for name, dtype in common_types]
    left, right = (
        df.selectExpr("*", f"hash({', '.join(key_exprs)}) AS _key_hash")
        for df in (facts, lookup)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def partitioned_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str, num_tasks: int, salt_by: Column
) -> DataFrame:
    """Left-join materialized ``facts`` to a ``lookup`` of wide rows, with ``num_tasks`` chosen to suit their size.

    AQE does not split this join's partitions, so skew is handled by salting. Keys with more rows than the per-task
    average are salted with a hash of ``salt_by``, and their lookup rows are replicated. There are fewer hot keys than
    tasks, so their list is broadcast. Facts are the build side of the hash join; lookup rows are streamed unsorted.
    """
    rows_per_task = max(1, math.ceil(facts.count() / num_tasks))
    salt_counts = facts.groupBy(col(on).alias("_busy")).agg(
        ceil(count("*") / rows_per_task).alias("_ways")
    )
    hot_keys, metrics = materialize_measuring(
        salt_counts.filter("_ways > 1"), keys="count(*)"
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), col(on).eqNullSafe(col("_busy")), "left"
        ).fillna(1, ["_ways"])
        return joined.withColumn("_way", salt).drop("_busy", "_ways")

    keys = [on]
    if metrics["keys"]:
        facts = with_salt(facts, pmod(xxhash64(salt_by), "_ways"))
        lookup = with_salt(lookup, expr("explode(sequence(0, _ways - 1))"))
        keys.append("_way")
    left, right = (df.repartition(num_tasks, *keys) for df in (facts, lookup))
    return left.hint("shuffle_hash").join(right, keys, "left").drop("_way")


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with ``expected_rows``.

    Downstream aggregations and windows within the keys reuse this shuffle, and an upstream fan-out join need not buffer
    its output. Each key goes to a single task, so use keys with few rows each, such as an account.
    """
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(expected_rows / ROWS_PER_TASK),
    )
    return rows.repartition(num_tasks, *keys)


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys`` on all columns of ``keys``, treating nulls as equal."""
    aliases = {name: f"_key_{i}" for i, name in enumerate(keys.columns)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(keys.toDF(*aliases.values()), conditions, "left_anti")


def blocked_cross_join(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Cross-join ``rows`` with ``other_rows``, for results that require the full Cartesian product.

    Both sides are hashed into blocks, and each pair of blocks becomes an equi-join key. The block count scales with
    the row count of ``other_rows``, so no task has to hold either side in full.
    """
    right_blocks = max(1, math.ceil(other_rows.count() / PAIRING_BLOCK_ROWS))
    left_blocks = math.ceil(get_shuffle_partitions(rows.sparkSession) / right_blocks)

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        block_count: int,
        other_col: str,
        other_count: int,
    ) -> DataFrame:
        hashable_cols = [
            f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
        ]
        blocked = df.selectExpr(
            "*",
            f"pmod(hash({', '.join(hashable_cols) or 0}), {block_count}) AS {block_col}",
        )
        return blocked.selectExpr(
            "*", f"explode(sequence(0, {other_count - 1})) AS {other_col}"
        )

    left = assign_blocks(rows, "_row_block", left_blocks, "_other_block", right_blocks)
    right = assign_blocks(
        other_rows, "_other_block", right_blocks, "_row_block", left_blocks
    )
    return left.join(right, ["_row_block", "_other_block"]).drop(
        "_row_block", "_other_block"
    )
