"""Helpers for building DataFrames and columns."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode_outer,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or null if none match."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literal rows. Reading it does not require a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def explode_non_null(df: DataFrame, name: str, array_col: Column) -> DataFrame:
    """Explode an array into the column ``name``, producing one row per non-null element.

    With a plain ``explode``, the optimizer would push down a non-empty filter that evaluates the array a second time.
    """
    with_array = df.withColumn("_elements", array_col)
    return (
        with_array.withColumn(name, explode_outer("_elements"))
        .drop("_elements")
        .filter(isnotnull(name))
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    The optimizer inlines a column's expression into each filter and join condition that uses it. A generator acts as
    an optimization barrier, so its output columns are not recomputed.
    """
    computed = df.withColumn(
        "_computed", struct(*(value.alias(name) for name, value in columns.items()))
    )
    return (
        computed.drop(*columns)
        .selectExpr("*", "inline(array(_computed))")
        .drop("_computed")
    )
