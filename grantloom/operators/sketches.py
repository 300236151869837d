"""Fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hll_sketch_agg, xxhash64

from grantloom.storage.scratch import materialize_measuring

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is close to exact for small sets.
SKETCH_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are hashed first so that empty strings are counted."""
    return hll_sketch_agg(xxhash64(column), SKETCH_PRECISION)


def frequent_items(
    counts: DataFrame, keys: Sequence[str], capacity: int
) -> tuple[DataFrame, int]:
    """Merge rows of ``keys`` and ``count`` into a Misra-Gries summary of at most ``capacity`` rows.

    Also return the decrement applied to every count. Over any sequence of merges, the decrements sum to at most
    the total count divided by ``capacity + 1`` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    top_items, metrics = materialize_measuring(
        totals.orderBy(desc("count"), *keys).limit(capacity + 1),
        size="count(*)",
        least="min(count)",
    )
    decrement = metrics["least"] if metrics["size"] > capacity else 0
    return (
        top_items.withColumn("count", col("count") - decrement).filter("count > 0"),
        decrement,
    )
