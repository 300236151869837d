"""Expose a ``resource`` struct to mapping expressions, joining query rows to resources where needed."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    expr,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from grantloom.functions.coercion import ExpressionCoercer, coerce_to_string
from grantloom.functions.helpers import register_helpers
from grantloom.operators.frames import union_all, explode_non_null
from grantloom.operators.intervals import Bound, overlap_join, range_join
from grantloom.operators.joins import lookup_join, blocked_cross_join
from grantloom.operators.patterns import (
    prefix_join,
    substring_join,
    suffix_join,
    wildcard_join,
)
from grantloom.plans.spec import (
    DynamicEntitlement,
    GrantMapping,
    Match,
    ResourceMapping,
)

logger = logging.getLogger(__name__)

RowMapping = TypeVar("RowMapping", DynamicEntitlement, GrantMapping)

_TEXT_JOINS = {
    "contains": substring_join,
    "starts_with": prefix_join,
    "ends_with": suffix_join,
    "like": wildcard_join,
}


def resource_context(resources: DataFrame) -> DataFrame:
    """Project resources into the single ``resource`` struct column that expressions reference."""
    register_helpers(resources.sparkSession)
    fields = "resource_id AS ID, resource_type AS Type, display_name AS DisplayName"
    return resources.selectExpr(f"struct({fields}) AS resource")


def derive_with_resource(
    rows: DataFrame,
    resource_type: str,
    mapping: ResourceMapping,
    columns: Mapping[str, str],
) -> DataFrame:
    """Evaluate named SQL expressions against each row and the ``resource`` that ``mapping`` builds from it."""
    register_helpers(rows.sparkSession)
    expressions = ExpressionCoercer(rows)
    resource = struct(
        expressions.text(mapping.id).alias("ID"),
        lit(resource_type).alias("Type"),
        expressions.text(mapping.display_name).alias("DisplayName"),
    )
    return rows.withColumn("resource", resource).select(
        *(expr(sql).alias(name) for name, sql in columns.items())
    )


def map_rows_on_resources(
    rows: DataFrame,
    resources: DataFrame,
    mappings: Sequence[RowMapping],
    match: Match | None,
    build_fields: Callable[[ExpressionCoercer, RowMapping], Column],
) -> DataFrame:
    """Join query rows to resources and return one row per joined pair and mapping that does not skip it.

    The result has the query's columns, ``resource``, and a ``mapped`` struct produced by ``build_fields``.
    """
    context = resource_context(resources)
    if match:
        join = (
            _join_on_predicate
            if match.text_test() or any(match.bounds())
            else _join_on_match
        )
        return _apply_mappings(join(rows, context, match), mappings, build_fields)
    return union_all(
        _apply_mappings(
            _join_on_skip_condition(rows, context, m.skip_if), [m], build_fields
        )
        for m in mappings
    )


def _apply_mappings(
    pairs: DataFrame,
    mappings: Sequence[RowMapping],
    build_fields: Callable[[ExpressionCoercer, RowMapping], Column],
) -> DataFrame:
    """Apply all mappings in a single pass over the pairs. Fields are never evaluated for skipped pairs."""
    expressions = ExpressionCoercer(pairs)
    conditions = [expressions.not_skipped(mapping.skip_if) for mapping in mappings]
    results = array(
        *(
            when(cond, build_fields(expressions, m))
            for cond, m in zip(conditions, mappings, strict=True)
        )
    )
    return explode_non_null(pairs.filter(reduce(or_, conditions)), "mapped", results)


def _join_on_match(rows: DataFrame, context: DataFrame, match: Match) -> DataFrame:
    left = _with_match_key(rows, match.row, "_row_keys")
    right = _with_match_key(context, match.resource, "_resource_keys")
    pairs = lookup_join(left, right, "_match_key")
    if {"_row_keys", "_resource_keys"} <= set(pairs.columns):
        # Two arrays may share several join keys; keep only the smallest to avoid duplicate pairs.
        pairs = pairs.filter(
            "_match_key = array_min(array_intersect(_row_keys, _resource_keys))"
        )
    return pairs.drop("_match_key", "_row_keys", "_resource_keys")


def _join_on_predicate(rows: DataFrame, context: DataFrame, match: Match) -> DataFrame:
    on = "_within" if match.within else None
    if on:
        rows = _with_text(rows, match.within.row, on)
        context = _with_text(context, match.within.resource, on)
    subject_df, subject, operand_df = (
        (rows, match.row, context) if match.row else (context, match.resource, rows)
    )
    if predicate := match.text_test():
        subject_df = _with_text(subject_df, subject, "_subject")
        operand_df = _with_text(operand_df, getattr(match, predicate), "_operand")
        pairs = _TEXT_JOINS[predicate](
            subject_df, "_subject", operand_df, "_operand", on
        ).drop("_operand")
    else:
        pairs = _join_on_range(subject_df, subject, operand_df, match, on)
    return pairs.drop("_subject", "_within")


def _join_on_range(
    subject_df: DataFrame,
    subject: str,
    operand_df: DataFrame,
    match: Match,
    on: str | None,
) -> DataFrame:
    endpoints = Bound("_from_bound", strict=bool(match.above)), Bound(
        "_to_bound", strict=bool(match.below)
    )
    bounds = {
        endpoint.column: expr(sql)
        for endpoint, sql in zip(endpoints, match.bounds(), strict=True)
        if sql
    }
    ranges = operand_df.withColumns(bounds)

    def coerce_to_bound_type(expression: str) -> Column:
        if not isinstance(
            ExpressionCoercer(subject_df).type_of(expression), StringType
        ):
            return expr(expression)
        return expr(expression).try_cast(
            ExpressionCoercer(ranges).type_of(f"coalesce({', '.join(bounds)})")
        )

    points = subject_df.withColumn("_subject", coerce_to_bound_type(subject))
    if match.overlaps:
        intervals = points.withColumn("_through", coerce_to_bound_type(match.through))
        return overlap_join(
            intervals, ("_subject", "_through"), ranges, tuple(bounds), on
        ).drop("_through", *bounds)
    low, high = (
        endpoint if endpoint.column in bounds else None for endpoint in endpoints
    )
    return range_join(points, "_subject", ranges, low, high, on).drop(*bounds)


def _with_text(df: DataFrame, expression: str, name: str) -> DataFrame:
    return df.filter(expr(expression).isNotNull()).withColumn(
        name, ExpressionCoercer(df).text(expression)
    )


def _with_match_key(df: DataFrame, expression: str, array_column: str) -> DataFrame:
    """Add the expression as the string join key ``_match_key``, exploding arrays and dropping null keys."""
    value = expr(expression)
    data_type = ExpressionCoercer(df).type_of(expression)
    if not isinstance(data_type, ArrayType):
        return df.filter(value.isNotNull()).withColumn(
            "_match_key", coerce_to_string(value, data_type)
        )
    keys = transform(
        array_compact(array_column),
        lambda element: coerce_to_string(element, data_type.elementType),
    )
    keyed = df.withColumn(array_column, value).withColumn(
        array_column, array_distinct(keys)
    )
    return explode_non_null(keyed, "_match_key", col(array_column))


def _join_on_skip_condition(
    rows: DataFrame, context: DataFrame, skip_if: str | None
) -> DataFrame:
    """Join on the negated skip condition when no match is configured.

    If that is an equality between a column and the resource, the optimizer plans a hash or sort-merge join.
    """
    if not re.search(r"\bresource\b", skip_if or "", re.IGNORECASE):
        return blocked_cross_join(
            rows.filter(ExpressionCoercer(rows).not_skipped(skip_if)), context
        )
    logger.warning(
        "unless %r is an equality, every row is tested against every resource; prefer a match",
        skip_if,
    )
    schema_df = rows.withColumn(
        "resource", lit(None).cast(context.schema["resource"].dataType)
    )
    return rows.join(context, ExpressionCoercer(schema_df).not_skipped(skip_if))
