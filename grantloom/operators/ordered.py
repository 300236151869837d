"""Row numbers, running aggregates and top-N rows, without shuffling all rows of a key to one task.

A standard window processes each key (or the whole table, if there is no key) in a single task. These operators instead
range-partition on both key *and* sort order, so a hot key spans many partitions. Each partition is processed
independently, and a summary of at most two rows per partition supplies the offsets from preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from grantloom.operators.frames import typed_literal
from grantloom.storage.scratch import materialize, materialize_measuring

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` whose partial results over two row ranges can be merged."""

    value: str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(expr: str) -> RunningAggregate:
    """Define a running sum that treats nulls as zero."""
    return RunningAggregate(
        f"coalesce({expr}, 0)", F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def running_min(expr: str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(expr, F.min, least)


def running_max(expr: str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(expr, F.max, greatest)


def running_xor(expr: str) -> RunningAggregate:
    """Define a running bitwise XOR. ``expr`` must never be null."""
    return RunningAggregate(expr, bit_xor, lambda acc, x: zeroifnull(acc).bitwiseXOR(x))


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, each over the rows up to and including the current row.

    ``order`` must be unique within each key.
    """
    hashed = rows.select("*", xxhash64(*keys).alias("_hash"))
    shuffled = hashed.repartitionByRange("_hash", *keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned, metrics = materialize_measuring(shuffled, last_slice="max(_slice)")

    window = (
        Window.partitionBy("_hash", "_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = partitioned.withColumns(
        {name: c.aggregate(F.expr(c.value)).over(window) for name, c in columns.items()}
    )
    if not metrics["last_slice"]:
        return partials.drop("_hash", "_slice")

    preceding_totals = broadcast(
        _aggregate_preceding_slices(partitioned, keys, columns)
    )
    joined = partials.withColumn("_key", struct(*keys)).join(
        preceding_totals, ["_slice", "_key"], "left"
    )
    merged_cols = (
        c.merge(col(f"_carried_{name}"), col(name)).alias(name)
        for name, c in columns.items()
    )
    return joined.select(*rows.columns, *merged_cols)


def _aggregate_preceding_slices(
    df: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate preceding partitions for each partition's first and last key, as only those can span a boundary."""
    hash_bounds = df.groupBy("_slice").agg(
        F.expr("array(min(_hash), max(_hash)) AS _ends")
    )
    boundary_rows = df.join(broadcast(hash_bounds), "_slice").filter(
        "array_contains(_ends, _hash)"
    )
    totals = boundary_rows.groupBy("_slice", struct(*keys).alias("_key")).agg(
        *(c.aggregate(F.expr(c.value)).alias(name) for name, c in columns.items())
    )
    window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        "_slice",
        "_key",
        *(
            c.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, c in columns.items()
        ),
    )


def with_row_numbers(
    rows: DataFrame, order: Order, output_col: str = "row_no"
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers in ``order``. Return the numbered rows and the total row count."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned = materialize(sorted_rows.withColumns(id_cols))
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )

    offsets, total = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_id
        total += row_count
    offset_array = typed_literal(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)], "array<bigint>"
    )
    return (
        partitioned.select(
            *rows.columns, (col("_id") + get(offset_array, "_slice")).alias(output_col)
        ),
        total,
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    Spark also applies this form of rank filter before the shuffle, so each task shuffles at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in ``order``."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")
