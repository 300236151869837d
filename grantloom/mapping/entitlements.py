"""Build resource entitlements from static templates or query rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct

from grantloom.functions import vocabulary
from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.identifiers import entitlement_id
from grantloom.mapping import schemas
from grantloom.mapping.context import map_rows_on_resources, resource_context
from grantloom.operators.frames import typed_literal, constant_table, explode_non_null
from grantloom.plans.spec import DynamicEntitlement, Match, StaticEntitlement


def expand_templates(
    resources: DataFrame,
    templates: Sequence[StaticEntitlement],
    known_types: Collection[str],
) -> DataFrame:
    """Build one entitlement per resource and template without a shuffle, limiting grantee types to ``known_types``."""
    if not templates:
        return constant_table(resources.sparkSession, schemas.ENTITLEMENTS_SCHEMA)
    context = resource_context(resources)
    expressions = ExpressionCoercer(context)
    entitlements = array(
        *(_fields(expressions, template, known_types) for template in templates)
    )
    return _to_entitlements(explode_non_null(context, "mapped", entitlements))


def map_entitlements(
    rows: DataFrame,
    resources: DataFrame,
    mappings: Sequence[DynamicEntitlement],
    known_types: Collection[str],
    match: Match | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one entitlement per row, matching resource and non-skipped mapping, appending the ``keep`` columns."""
    if not mappings:
        return constant_table(resources.sparkSession, schemas.ENTITLEMENTS_SCHEMA)
    mapped = map_rows_on_resources(
        rows,
        resources,
        mappings,
        match,
        lambda expressions, mapping: _fields(expressions, mapping, known_types),
    )
    return _to_entitlements(mapped, keep)


def _fields(
    expressions: ExpressionCoercer,
    entitlement: StaticEntitlement,
    known_types: Collection[str],
) -> Column:
    to_column = expressions.text if isinstance(entitlement, DynamicEntitlement) else lit
    grantable_to = [
        type_id for type_id in entitlement.grantable_to if type_id in known_types
    ]
    return struct(
        to_column(entitlement.key).alias("entitlement_key"),
        expressions.text(entitlement.display_name).alias("display_name"),
        expressions.text(entitlement.description).alias("description"),
        to_column(entitlement.slug or entitlement.key).alias("slug"),
        vocabulary.purpose(to_column(entitlement.purpose or "")).alias("purpose"),
        typed_literal(grantable_to, "array<string>").alias("grantable_to"),
        lit(entitlement.immutable).alias("immutable"),
    )


def _to_entitlements(mapped: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    flattened = mapped.selectExpr(
        "resource.Type AS resource_type",
        "resource.ID AS resource_id",
        "mapped.*",
        *keep
    )
    return flattened.select(entitlement_id(), "*")
