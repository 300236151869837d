"""Queries for individual aspects of the bundled connectors' resources, entitlements and grants."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit

from grantloom.functions.vocabulary import normalize_account_type
from grantloom.mapping.connector import Connector
from grantloom.mapping.context import derive_with_resource
from grantloom.mapping.entitlements import map_entitlements
from grantloom.mapping.grants import (
    GrantRows,
    union_grants,
    count_grant_sources,
    map_grants,
)
from grantloom.mapping.resources import map_resources
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.plans.loader import bundled_mapping
from grantloom.plans.spec import GrantMapping, Match, ResourceMapping, Trait
from grantloom.session import run_concurrently
from grantloom.sources.tables import folder_source, read_table
from grantloom.storage.scratch import materialize, new_scratch_path
from grantloom.storage.store import save_table

DEPARTMENTS_QUERY = """
    SELECT department_id, count(*) AS headcount, count(DISTINCT manager_id) AS managers, min(hire_date) AS first_hire
    FROM employees WHERE department_id IS NOT NULL GROUP BY department_id
"""
DEPARTMENT_MAPPING = ResourceMapping(
    id="department_id",
    display_name="concat('Department ', department_id)",
    group=Trait(
        profile={
            "headcount": "headcount",
            "managers": "managers",
            "first_hire": "first_hire",
        }
    ),
)

EMPLOYEE_COLUMNS = {
    "employee_id": "employee_id",
    "label": "concat(resource.Type, '/', resource.ID, ' ', resource.DisplayName)",
    "is_top": "manager_id IS NULL",
    "outside_head_office": "department_id IS DISTINCT FROM 10",
    "hire_month": "100 * year(hire_date) + month(hire_date)",
    "tier": "if(endswith(job_id, '_LEAD'), if(year(hire_date) < 2020, 'senior_lead', 'lead'), 'staff')",
    "mailbox": "get(split(email, '@'), 0)",
}


def cms_role_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CMS user-role assignments with display names and the holder count of each role.

    Runs the CMS mapping without saving a snapshot. A user's role is the first key of their capability row.
    """
    cms = Connector.bundled(spark, folder, "cms")
    roles = materialize(cms.resources("role"))
    grants = materialize(
        cms.grants("role", roles).selectExpr("resource_id AS role_id", "principal_id")
    )
    names = cms.entitlements("role", roles).selectExpr(
        "resource_id AS role_id", "display_name AS entitlement_name"
    )
    holder_counts = (
        grants.groupBy("role_id")
        .agg(count("*").alias("role_holders"))
        .join(names, "role_id")
    )
    users = cms.resources("user").selectExpr(
        "resource_id AS principal_id",
        "display_name AS principal_name",
        "description AS email",
    )
    return lookup_join(
        lookup_join(grants, users, "principal_id"), holder_counts, "role_id"
    ).selectExpr(
        "role_id",
        "bigint(principal_id) AS user_id",
        "entitlement_name",
        "principal_name",
        "email",
        "role_holders",
    )


def scan_query_groups(
    spark: SparkSession,
    folder: str,
    query: str = DEPARTMENTS_QUERY,
    mapping: ResourceMapping = DEPARTMENT_MAPPING,
) -> DataFrame:
    """Run a SQL query on ``employees`` and map its rows to group resources, with one column per profile key.

    By default, returns each department with its headcount, manager count and earliest hire date.
    """
    groups = map_resources(
        folder_source(spark, folder, "employees").query(query), "group", mapping
    )
    profile_cols = (
        col("profile")[key].alias(key)
        for key in (mapping.group.profile if mapping.group else ())
    )
    return groups.select(
        "resource_id", "display_name", "description", "trait", *profile_cols
    )


def derive_columns(
    spark: SparkSession, folder: str, columns: Mapping[str, str] = EMPLOYEE_COLUMNS
) -> DataFrame:
    """Evaluate expressions against each employee row and the user resource mapped from it.

    Useful for testing expressions before adding them to a mapping. ``columns`` maps output names to Spark SQL.
    """
    user_mapping = ResourceMapping(id="employee_id", display_name="last_name")
    return derive_with_resource(
        read_table(spark, folder, "employees"), "user", user_mapping, columns
    )


def user_emails_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application user's emails, login and aliases with their positions, flagging the primary address.

    Empty emails and aliases are dropped, so a user whose first email is empty has no primary address.
    """
    users = Connector.bundled(spark, folder, "catalog").resources("user")
    to_contact = "name -> named_struct('address', name, 'is_primary', boolean(NULL))"
    contacts_by_kind = users.selectExpr(
        "resource_id",
        f"""explode(map('email', emails, 'login', transform(array(login), {to_contact}),
                        'alias', transform(login_aliases, {to_contact}))) AS (contact_kind, entries)""",
    )
    return contacts_by_kind.selectExpr(
        "*", "posexplode(entries) AS (entry_no, entry)"
    ).selectExpr(
        "resource_id",
        "contact_kind",
        "entry_no",
        "entry.address AS contact",
        "entry.is_primary",
    )


def user_status_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application user's normalized status and account type, flagging defaulted account types."""
    catalog = Connector.bundled(spark, folder, "catalog")
    listing = catalog.app.resource_types["user"].listing
    is_defaulted = (
        normalize_account_type("account_type").isNull().alias("type_defaulted")
    )
    users = map_resources(catalog.rows(listing), "user", listing.map, is_defaulted)
    return users.select(
        "resource_id", "status", "status_details", "account_type", "type_defaulted"
    )


def catalog_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog's distinct apps, groups and folders, with their type-level and resource-level traits.

    The catalog repeats an entry on each of its permission rows; deduplication keeps the row with the lowest ID.
    """
    catalog = Connector.bundled(spark, folder, "catalog")
    resources = union_all(
        catalog.resources(type_id).withColumn(
            "type_traits", lit(",".join(spec.listing.map.traits()))
        )
        for type_id, spec in catalog.app.resource_types.items()
        if type_id != "user"
    )
    output_cols = (
        "resource_type",
        "resource_id",
        "display_name",
        "type_traits",
        "trait",
        "help_url",
    )
    return resources.selectExpr(*output_cols, "profile['owner'] AS profile_owner")


def static_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog's static entitlements. Apps get an empty template list, which disables their dynamic ones."""
    bundled = Connector.bundled(spark, folder, "catalog")
    types = {
        **bundled.app.resource_types,
        "app": replace(bundled.app.resource_types["app"], static_entitlements=()),
    }
    catalog = Connector(replace(bundled.app, resource_types=types), bundled.source)
    static_type_ids = [
        type_id
        for type_id, spec in types.items()
        if spec.static_entitlements is not None
    ]
    entitlements = union_all(
        catalog.entitlements(type_id, catalog.resources(type_id))
        for type_id in static_type_ids
    )
    grantable_to = array_join("grantable_to", ",").alias("grantable_to")
    return entitlements.select(
        "entitlement_id", "display_name", "slug", "purpose", grantable_to, "immutable"
    )


def dynamic_entitlements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one entitlement per permission row of each app that is not retired.

    Rows whose ``retired`` value is not a valid boolean are written to the ``quarantine`` table in ``output``.
    """
    catalog = Connector.bundled(spark, folder, "catalog")
    query = catalog.app.resource_types["app"].entitlements
    save_table(
        catalog.quarantine(),
        output or new_scratch_path(spark, "entitlements"),
        "quarantine",
    )
    entitlements = map_entitlements(
        catalog.rows(query),
        catalog.resources("app"),
        query.map,
        known_types=catalog.app.resource_types,
        match=query.match,
        keep=["catalog_id"],
    )
    return entitlements.select(
        "catalog_id", "entitlement_id", "display_name", "slug", "purpose"
    )


def grants_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return grants on every app at or below an access row's scope, with the source row count of each grant.

    Each app is expanded to one row per ancestor, which turns the prefix match into an equi-join.
    """
    return _grants_of_type(Connector.bundled(spark, folder, "catalog"), "app").drop(
        "resource_type"
    )


def grants_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return grants derived from name patterns, with the source row count of each grant.

    An application user owns every database account whose name contains their login, such as a personal test or admin
    account. An access row applies to every catalog entry whose path matches its scope as a wildcard pattern.
    """
    source = folder_source(
        spark, folder, "app_users", "dba_users", "user_access", "app_catalog"
    )
    connector = Connector(bundled_mapping("naming"), source)
    tasks = (
        partial(_grants_of_type, connector, type_id)
        for type_id in connector.app.resource_types
    )
    return union_all(run_concurrently(spark, tasks))


def grants_on_account_ranges(ranges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return delegated grants: each range gives ``user_id`` its ``access_level`` on accounts ``low`` to ``high``.

    ``source_rows`` counts the ranges that produce each grant. Ranges may overlap, nest or span all accounts.
    """
    resources = map_resources(
        accounts, "user", ResourceMapping(id="id", display_name="username")
    )
    mapping = GrantMapping(
        principal_type="user", principal_id="user_id", entitlement_key="access_level"
    )
    query = GrantRows(ranges, [mapping], Match(between=("low", "high")))
    return count_grant_sources(query, resources).drop("resource_type")


def grants_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Return certifier grants for each team lead on their department's cohorts hired in a later year than the lead.

    A cohort's ID is ``department/year``. The match is a range join within the department, with one exclusive bound.
    """
    connector = Connector(
        bundled_mapping("delegation"), folder_source(spark, folder, "employees")
    )
    return _grants_of_type(connector, "cohort").drop("resource_type", "source_rows")


def grants_by_role_family(spark: SparkSession, folder: str) -> DataFrame:
    """Return steward grants for each ``TEAM_OWNER`` holder on the other listed roles that start with ``TEAM_``.

    Uses a literal prefix match, since an underscore in a pattern would match any character.
    """
    source = folder_source(spark, folder, "dba_roles", "dba_role_privs", "dba_users")
    return _grants_of_type(
        Connector(bundled_mapping("delegation"), source), "role"
    ).drop("resource_type")


def _grants_of_type(connector: Connector, type_id: str) -> DataFrame:
    (query,) = connector.app.resource_types[type_id].grants
    return count_grant_sources(
        GrantRows(connector.rows(query), query.map, query.match),
        connector.resources(type_id),
    )


def grants_every_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Return a grant of each public privilege to each open database account.

    Privileges granted to ``PUBLIC`` apply to everyone, but the catalog does not list them per account.
    """
    database = Connector.bundled(spark, folder, "database")
    public = database.source.query(
        "SELECT DISTINCT privilege resource_id FROM dba_sys_privs WHERE grantee = 'PUBLIC'"
    )
    open_account_mapping = GrantMapping(
        principal_type="user",
        principal_id="username",
        entitlement_key="'assigned'",
        skip_if="account_status <> 'OPEN'",
    )
    privileges = database.resources("privilege").join(
        public, "resource_id", "left_semi"
    )
    accounts = database.source.query("SELECT username, account_status FROM dba_users")
    grants = map_grants(accounts, privileges, [open_account_mapping])
    return grants.select("resource_id", "principal_id", "grant_id")


def grants_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the role grants to database accounts with the role grants to other roles, keeping duplicates.

    Each of the two grant queries has its own mappings and principal type.
    """
    database = Connector.bundled(spark, folder, "database")
    (user_query,) = database.app.resource_types["role"].grants
    nested = database.source.query(
        "SELECT * FROM dba_role_privs WHERE grantee IN (SELECT role_name FROM dba_roles)"
    )
    role_mapping = GrantMapping(
        principal_type="role", principal_id="grantee", entitlement_key="'assigned'"
    )
    queries = [
        GrantRows(database.rows(user_query), user_query.map, user_query.match),
        GrantRows(nested, [role_mapping], user_query.match),
    ]
    grants = union_grants(database.resources("role"), queries)
    return grants.select("entitlement_id", "principal_type", "principal_id")
