"""Read and compare saved snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from grantloom.functions.identifiers import GRANT_PARTS
from grantloom.mapping import schemas
from grantloom.operators.frames import constant_table, union_all
from grantloom.operators.joins import lookup_join
from grantloom.storage.buckets import BucketSpec
from grantloom.storage.store import TableStore

TABLE_SCHEMAS = {
    "resource_types": schemas.RESOURCE_TYPES_SCHEMA,
    "resources": schemas.RESOURCES_SCHEMA,
    "entitlements": schemas.ENTITLEMENTS_SCHEMA,
    "grants": schemas.GRANTS_SCHEMA,
    "quarantine": schemas.QUARANTINE_SCHEMA,
}

# Each table's unique key within one app and resource type. Bucketed snapshots can be joined on it without a shuffle.
TABLE_KEYS = {
    "resources": ("resource_id",),
    "entitlements": ("entitlement_id",),
    "grants": GRANT_PARTS,
}

# A re-sync stores its change-tracking state under this prefix, followed by the app name.
TRACKING_PREFIX = "tracking/"

PRIMARY_EMAIL = "get(filter(emails, email -> email.is_primary), 0).address"


class Snapshot:
    """Access data for the apps synced into ``folder``, at the latest or an earlier ``version``.

    Only completed syncs are visible; in-progress and interrupted syncs are not.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self._store = TableStore(spark, folder, version)
        self.version = self._store.version

    def apps(self) -> list[str]:
        """Return the names of the apps with a completed sync."""
        return [name.split("/")[1] for name in self._store.names("resource_types/")]

    def read(
        self, table: str, app_name: str | None = None, resource_type: str | None = None
    ) -> DataFrame:
        """Read a ``TABLE_SCHEMAS`` table with ``app_name`` as its first column, pruning files of other apps and types."""
        path_filters = (table, app_name, resource_type)
        names = [
            name
            for name in self._store.names(f"{table}/")
            if all(
                expected in (None, segment)
                for expected, segment in zip(
                    path_filters, name.split("/"), strict=False
                )
            )
        ]
        if not names:
            return constant_table(
                self._store.spark, f"app_name string, {TABLE_SCHEMAS[table]}"
            )
        df = self._store.read(*names)
        return df.filter(col("resource_type") == resource_type) if resource_type else df

    def layouts(self, table: str) -> dict[tuple[str, ...], BucketSpec | None]:
        """Map the app and type of each saved partition of a table to its bucket spec, or None if it is not bucketed."""
        return {
            tuple(name.split("/")[1:]): self._store.layout(name)
            for name in self._store.names(f"{table}/")
        }

    def objects(self) -> DataFrame:
        """Return the union of resources, entitlements and grants, identified by ``record_kind`` and ``object_id``."""
        object_specs = (
            ("resources", "resource", "concat(resource_type, ':', resource_id)"),
            ("entitlements", "entitlement", "entitlement_id"),
            ("grants", "grant", "grant_id"),
        )
        return union_all(
            self.read(table).selectExpr(
                f"'{kind}' AS record_kind", f"{id_expr} AS object_id", "*"
            )
            for table, kind, id_expr in object_specs
        )

    def inventory(self) -> DataFrame:
        """Return each app's resource types with their traits and their resource, entitlement and grant counts."""
        record_kinds = ("resource", "entitlement", "grant")
        counts = (
            self.objects()
            .groupBy("app_name", "resource_type")
            .agg(
                *(
                    expr(f"count_if(record_kind = '{kind}') AS {kind}_count")
                    for kind in record_kinds
                )
            )
        )
        return (
            self.read("resource_types")
            .selectExpr(
                "app_name",
                "resource_type",
                "display_name",
                "array_join(traits, ',') AS traits",
            )
            .join(counts, ["app_name", "resource_type"], "left")
            .fillna(0)
        )

    def unresolved_grants(self) -> DataFrame:
        """Return the grants that fail integrity checks within their app. Syncs do not enforce these checks.

        ``problem`` is the first match among ``unknown_principal``, ``unknown_entitlement`` and ``not_grantable``.
        """
        principals = self.read("resources").selectExpr(
            "app_name",
            "resource_type AS principal_type",
            "resource_id AS principal_id",
            "true AS is_listed",
        )
        entitlements = self.read("entitlements").select(
            "app_name", "entitlement_id", "grantable_to"
        )
        grants = lookup_join(
            self.read("grants"),
            principals,
            ["app_name", "principal_type", "principal_id"],
            "left",
        )
        problem_expr = """CASE WHEN is_listed IS NULL THEN 'unknown_principal'
            WHEN grantable_to IS NULL THEN 'unknown_entitlement'
            WHEN size(grantable_to) > 0 AND NOT array_contains(grantable_to, principal_type) THEN 'not_grantable' END"""
        return (
            lookup_join(grants, entitlements, ["app_name", "entitlement_id"], "left")
            .selectExpr(
                "app_name",
                "entitlement_id",
                "principal_type",
                "principal_id",
                f"{problem_expr} AS problem",
            )
            .filter("problem IS NOT NULL")
        )


def diff_grants(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the grants present in only one of two snapshots, with ``change`` set to ``added`` or ``removed``.

    Snapshots with the same bucket count are compared bucket by bucket, without a shuffle.
    """
    key_columns = ["app_name", *GRANT_PARTS]
    layouts = [*before.layouts("grants").items(), *after.layouts("grants").items()]
    if layouts and all(layout and layout == layouts[0][1] for _, layout in layouts):
        return union_all(
            _diff_grants_by_bucket(before, after, *partition)
            for partition in sorted(dict(layouts))
        )
    signed_grants = union_all(
        snapshot.read("grants").selectExpr(*key_columns, f"{sign} AS sign")
        for snapshot, sign in ((before, -1), (after, 1))
    )
    net_changes = (
        signed_grants.groupBy(*key_columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net <> 0")
    )
    return net_changes.selectExpr(
        *key_columns, "if(net > 0, 'added', 'removed') AS change"
    )


def _diff_grants_by_bucket(
    before: Snapshot, after: Snapshot, app_name: str, resource_type: str
) -> DataFrame:
    before_df = before.read("grants", app_name, resource_type).selectExpr(
        *GRANT_PARTS, "true AS was_held"
    )
    after_df = after.read("grants", app_name, resource_type).selectExpr(
        *GRANT_PARTS, "true AS is_held"
    )
    diff_df = before_df.join(after_df, list(GRANT_PARTS), "full").filter(
        "was_held IS NULL OR is_held IS NULL"
    )
    change_expr = expr("if(is_held, 'added', 'removed') AS change")
    return diff_df.select(lit(app_name).alias("app_name"), *GRANT_PARTS, change_expr)


def diff_objects(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every object in either snapshot with its ``change``: ``added``, ``removed``, ``updated`` or ``unchanged``.

    An object is updated if its display name or description differs. The ``earlier`` and ``later`` structs hold the old
    and new values of these fields.
    """
    key_columns = ["app_name", "record_kind", "object_id"]
    compared_fields = struct("display_name", "description")
    before_df = before.objects().select(*key_columns, compared_fields.alias("earlier"))
    change_expr = """CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
        WHEN earlier = later THEN 'unchanged' ELSE 'updated' END AS change"""
    return before_df.join(
        after.objects().select(*key_columns, compared_fields.alias("later")),
        key_columns,
        "full",
    ).selectExpr("*", change_expr)
