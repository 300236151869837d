"""Sync jobs for the bundled systems. Each writes to ``output`` or a new scratch folder and returns the saved data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx

from grantloom.functions.identifiers import ENTITLEMENT_PARTS
from grantloom.identity.inventory import save_inventory
from grantloom.mapping.connector import Connector
from grantloom.plans.loader import bundled_mapping, load_mapping
from grantloom.provisioning.jobs import provision, provisioned_source, run_cycle
from grantloom.session import get_shuffle_partitions
from grantloom.sources.tables import SYSTEM_TABLES, folder_source, read_table
from grantloom.storage.scratch import new_scratch_path
from grantloom.storage.store import TableStore
from grantloom.sync.full import SyncRun, sync
from grantloom.sync.history import SyncHistory
from grantloom.sync.incremental import sync_new_rows
from grantloom.sync.resync import resync
from grantloom.sync.snapshot import PRIMARY_EMAIL, Snapshot, diff_grants, diff_objects

_PRIMARY_EMAIL = f"{PRIMARY_EMAIL} AS primary_email"


def _sync_bundled(
    spark: SparkSession, folder: str, output: str | None, *app_names: str
) -> Snapshot:
    return sync(
        [Connector.bundled(spark, folder, name) for name in app_names],
        output or new_scratch_path(spark, "snapshot"),
    )


def sync_cms_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the CMS and return its users, roles, entitlements and grants.

    A user's role is the first key, in sort order, of their serialized capability row. Rows that are null or malformed
    go to the snapshot's quarantine table.
    """
    objects = _sync_bundled(spark, folder, output, "cms").objects()
    return objects.select("record_kind", "object_id", "display_name", "description")


def sync_database_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the database catalog and return its accounts, roles and privileges with their entitlements and grants.

    Each role and privilege has ``assigned`` and ``admin`` entitlements. Only direct assignments to listed accounts
    become grants; ``roles.queries`` resolves nested roles.
    """
    objects = _sync_bundled(spark, folder, output, "database").objects()
    return objects.select(
        "record_kind",
        "object_id",
        "display_name",
        "status",
        "status_details",
        "purpose",
    )


def sync_app_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the in-house application and return each active user with their entitlement and its grant, if any.

    A user is granted their own account's entitlement if any of their access rows has the level ``basic``.
    """
    snapshot = _sync_bundled(spark, folder, output, "app")
    users = snapshot.read("resources").selectExpr(
        "resource_id",
        "display_name",
        "description",
        _PRIMARY_EMAIL,
        "get(emails, 1).address AS second_email",
        "status",
        "profile['joined_date'] AS joined_date",
        "profile['full_name'] AS full_name",
    )
    entitlements = snapshot.read("entitlements").select(
        "resource_id", "entitlement_id", "purpose"
    )
    grants = snapshot.read("grants").select("resource_id", "grant_id")
    return users.join(entitlements, "resource_id").join(grants, "resource_id", "left")


def sync_hr_directory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the HR directory and return each employee as a user with login, email and profile.

    The directory has no grants, but including it in the snapshot lets other systems' accounts be linked to employees.
    """
    users = _sync_bundled(spark, folder, output, "hr").read("resources")
    profile_columns = (
        f"profile['{key}'] AS {key}"
        for key in ("hire_date", "manager_id", "department_id", "job_id")
    )
    identity_columns = (
        "resource_id",
        "display_name",
        "description",
        "login",
        _PRIMARY_EMAIL,
    )
    return users.selectExpr(
        *identity_columns, "status", "status_details", "account_type", *profile_columns
    )


def sync_all_systems(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync four systems into one snapshot and return its resource types with their traits and object counts.

    Entitlements and grants are counted under their resource's type. Types without resources have zero counts.
    """
    return _sync_bundled(
        spark, folder, output, "cms", "database", "app", "hr"
    ).inventory()


def sync_custom_mapping(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    mapping_file: str | None = None,
) -> DataFrame:
    """Sync any source using a mapping file (the catalog mapping by default) and return all saved objects.

    Reads from the database configured in the mapping or, if there is none, from the Parquet tables in ``folder``.
    """
    app = load_mapping(mapping_file) if mapping_file else bundled_mapping("catalog")
    connector = Connector.open(spark, app, None if app.connect else folder)
    return (
        sync([connector], output or new_scratch_path(spark, "snapshot"))
        .objects()
        .select(
            "app_name",
            "record_kind",
            "object_id",
            "resource_type",
            "resource_id",
            "display_name",
            "principal_id",
        )
    )


def unresolved_grants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the catalog and return the grants that reference an unknown principal or entitlement."""
    return _sync_bundled(spark, folder, output, "catalog").unresolved_grants()


def sync_resume_after_stop(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Interrupt a database catalog sync, resume it from saved state only, and return its grants.

    The first run stops before its last unit of work, simulating a job timeout. The result matches that of an
    uninterrupted sync.
    """
    output = output or new_scratch_path(spark, "snapshot")
    interrupted_run = SyncRun([Connector.bundled(spark, folder, "database")], output)
    interrupted_run.advance(len(interrupted_run.pending()) - 1)
    snapshot = sync([Connector.bundled(spark, folder, "database")], output, resume=True)
    return snapshot.read("grants").select(
        "resource_type", "resource_id", "entitlement_key", "principal_id", "grant_id"
    )


def sync_incremental_cursor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the CMS user metadata in two incremental batches and return the stored role grants.

    Each batch reads only the rows after the saved ``umeta_id`` cursor. Each grant records its first and last source
    row and its source row count.
    """
    output = output or new_scratch_path(spark, "grants")
    source = folder_source(spark, folder, *SYSTEM_TABLES["cms"])
    median_cursor = (
        source.tables["wp_usermeta"].agg(percentile_approx("umeta_id", 0.5)).first()[0]
    )
    for max_cursor in (median_cursor, None):
        sync_new_rows(
            bundled_mapping("cms"), "role", source, "umeta_id", output, up_to=max_cursor
        )
    return stored_role_grants(TableStore(spark, output)).drop("first_run", "last_run")


def stored_role_grants(store: TableStore) -> DataFrame:
    """Return the grants stored by incremental CMS syncs, using CMS column names."""
    return store.read("grants").selectExpr(
        "resource_id AS role_id",
        "bigint(principal_id) AS user_id",
        "first_cursor AS first_umeta_id",
        "last_cursor AS last_umeta_id",
        "source_rows",
        "first_run",
        "last_run",
    )


def sync_history_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sync_dates: tuple[date, ...] = (date(2025, 2, 1), date(2025, 3, 1)),
) -> DataFrame:
    """Sync the database before any requests, on each of ``sync_dates`` and after all requests; return the history.

    Each row is a grant with the first and last sync of a consecutive range that contains it. Access granted and revoked
    between two syncs is not recorded.
    """
    output = output or new_scratch_path(spark, "history")
    app = bundled_mapping("database")
    source = folder_source(spark, folder, *SYSTEM_TABLES["database"])
    requests = read_table(spark, folder, "access_requests").filter(
        col("target_system") == app.app_name
    )
    next_sync = sum(
        (expr(f"int(ts >= TIMESTAMP_NTZ '{sync_date}')") for sync_date in sync_dates),
        lit(2),
    )
    history = SyncHistory(spark, f"{output}/history")
    for sync_no in range(history.last_sync + 1, len(sync_dates) + 3):
        if sync_no > 1:
            provision(
                requests.filter(next_sync == sync_no),
                source.tables,
                app.rules(),
                f"{output}/tables",
                app.targets,
            )
        current_source = provisioned_source(
            source, TableStore(spark, f"{output}/tables")
        )
        history.add(
            sync([Connector(app, current_source)], f"{output}/snapshot"), sync_no
        )
    return history.runs().select(
        *ENTITLEMENT_PARTS, "principal_id", "first_sync", "last_sync", "is_current"
    )


def person_access_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync four systems and link each saved grant to the employee who owns the account, by email and then by login.

    Shows each person's access across all systems. Grants of orphaned accounts are kept, with no employee.
    """
    output = output or new_scratch_path(spark, "inventory")
    snapshot = _sync_bundled(
        spark, folder, f"{output}/snapshot", "cms", "database", "app", "hr"
    )
    return save_inventory(snapshot, "hr", f"{output}/people")


def sync_bucketed_diff(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the catalog grants added and removed by access requests, diffing two snapshots without a shuffle.

    An access row applies to every app under its scope, so this shows a request's full impact. Both snapshots use the
    session's shuffle partition count as their bucket count.
    """
    cycle = run_cycle(
        bundled_mapping("catalog"),
        folder_source(spark, folder, *SYSTEM_TABLES["catalog"]),
        read_table(spark, folder, "access_requests"),
        output or new_scratch_path(spark, "cycle"),
        provisioning=True,
        buckets=get_shuffle_partitions(spark),
    )
    return diff_grants(cycle.before, cycle.after).select(
        "resource_id", "entitlement_key", "principal_id", "change"
    )


def resync_report(connector: Connector, folder: str) -> DataFrame:
    """Re-sync the snapshot in ``folder`` and return each of the app's objects with its change type.

    Name and description hold the new values, or the old ones for removed objects. ``old_description`` is set only for
    updated objects.
    """
    before, after, _ = resync(connector, folder)
    changes = diff_objects(before, after).filter(
        col("app_name") == connector.app.app_name
    )
    old_description = (
        "if(change = 'updated', earlier.description, NULL) AS old_description"
    )
    latest = changes.withColumn("latest", coalesce("later", "earlier"))
    return latest.selectExpr(
        "record_kind", "object_id", "change", "latest.*", old_description
    )
