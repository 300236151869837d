"""Map query rows to grants, each of which links a principal to an entitlement on a resource."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.identifiers import (
    ENTITLEMENT_PARTS,
    GRANT_PARTS,
    entitlement_id,
    grant_id,
)
from grantloom.mapping import schemas
from grantloom.mapping.context import map_rows_on_resources
from grantloom.operators.frames import constant_table, union_all
from grantloom.plans.spec import GrantMapping, Match


class GrantRows(NamedTuple):
    """The result of one grant query, with the mappings that apply to it."""

    rows: DataFrame
    mappings: Sequence[GrantMapping]
    match: Match | None = None


def map_grants(
    rows: DataFrame,
    resources: DataFrame,
    mappings: Sequence[GrantMapping],
    match: Match | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one grant per row, matching resource and non-skipped mapping, appending the ``keep`` columns.

    The rows are read once, regardless of the number of resources. Duplicates are preserved, and principals and
    entitlements are not checked for existence.
    """
    if not mappings:
        return constant_table(resources.sparkSession, schemas.GRANTS_SCHEMA)
    mapped = map_rows_on_resources(rows, resources, mappings, match, _fields)
    flattened = mapped.selectExpr(
        "resource.Type AS resource_type",
        "resource.ID AS resource_id",
        "mapped.*",
        *keep
    )
    return _with_grant_ids(flattened)


def union_grants(resources: DataFrame, queries: Iterable[GrantRows]) -> DataFrame:
    """Union the grants from zero or more queries, preserving duplicates."""
    grants = [
        map_grants(query.rows, resources, query.mappings, query.match)
        for query in queries
    ]
    return (
        union_all(grants)
        if grants
        else constant_table(resources.sparkSession, schemas.GRANTS_SCHEMA)
    )


def deduplicate_grants(grants: DataFrame) -> DataFrame:
    """Remove duplicate grants. IDs are rebuilt afterwards to keep them out of the shuffle."""
    return _with_grant_ids(grants.select(*GRANT_PARTS).distinct())


def count_grant_sources(query: GrantRows, resources: DataFrame) -> DataFrame:
    """Count ``source_rows`` per distinct grant. Identical rows are pre-aggregated so they are joined only once."""
    row_counts = query.rows.groupBy(*query.rows.columns).agg(count("*").alias("copies"))
    grants = map_grants(row_counts, resources, query.mappings, query.match, ["copies"])
    return grants.groupBy(*ENTITLEMENT_PARTS, "principal_id").agg(
        F.sum("copies").alias("source_rows")
    )


def _fields(expressions: ExpressionCoercer, mapping: GrantMapping) -> Column:
    return struct(
        expressions.text(mapping.entitlement_key).alias("entitlement_key"),
        lit(mapping.principal_type).alias("principal_type"),
        expressions.text(mapping.principal_id).alias("principal_id"),
    )


def _with_grant_ids(grants: DataFrame) -> DataFrame:
    return grants.select(grant_id(), entitlement_id(), "*")
