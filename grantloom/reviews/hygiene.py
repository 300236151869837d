"""Checks for source data quality issues that the sync silently ignores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from grantloom.functions.identifiers import normalize_contact, mailbox
from grantloom.functions.memberships import filter_capability_rows, explode_memberships
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.sources.tables import read_table, read_tables
from grantloom.storage.scratch import materialize


def hidden_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return CMS role assignments that the sync misses because it reads only the first key of each array.

    ``synced_role`` is the user's first role, and ``role_is_synced`` indicates whether the hidden role is synced for
    any user.
    """
    users = read_table(spark, folder, "wp_users").selectExpr("id AS user_id")
    capabilities = lookup_join(
        filter_capability_rows(read_table(spark, folder, "wp_usermeta")),
        users,
        "user_id",
        "left_semi",
    )
    grants = materialize(
        explode_memberships(capabilities, "meta_value")
        .filter("role_name IS NOT NULL")
        .groupBy("user_id", "role_name")
        .agg(expr("min(entry_no) = 0 AS is_synced"))
    )
    first_roles = (
        grants.filter("is_synced")
        .groupBy("user_id")
        .agg(F.min("role_name").alias("synced_role"))
    )
    synced_roles = grants.groupBy("role_name").agg(
        bool_or("is_synced").alias("role_is_synced")
    )
    hidden = lookup_join(
        lookup_join(grants.filter("NOT is_synced"), first_roles, "user_id"),
        synced_roles,
        "role_name",
    )
    return hidden.select("user_id", "role_name", "synced_role", "role_is_synced")


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return nonexistent principals and resources referenced by access rows, with a row count for each.

    The sync either drops these rows or passes them through unvalidated. ``PUBLIC`` is treated as a valid grantee.
    """

    def read_keys(table: str, column: str) -> DataFrame:
        return read_table(spark, folder, table).selectExpr(f"{column} AS value")

    grantees = read_keys("dba_users", "username").union(
        read_keys("dba_roles", "role_name")
    )
    checks = {
        "cms_user": (read_keys("wp_usermeta", "user_id"), read_keys("wp_users", "id")),
        "app_user": (read_keys("user_access", "user_id"), read_keys("app_users", "id")),
        "role_grantee": (
            read_keys("dba_role_privs", "grantee").filter("value <> 'PUBLIC'"),
            grantees,
        ),
        "privilege_grantee": (
            read_keys("dba_sys_privs", "grantee").filter("value <> 'PUBLIC'"),
            grantees,
        ),
        "role": (
            read_keys("dba_role_privs", "granted_role"),
            read_keys("dba_roles", "role_name"),
        ),
        "privilege": (
            read_keys("dba_sys_privs", "privilege"),
            read_keys("system_privilege_map", "privilege_name"),
        ),
    }
    return union_all(
        foreign_keys.groupBy("value")
        .count()
        .join(parent_keys, "value", "left_anti")
        .selectExpr(
            f"'{check_name}' AS check_name",
            "string(value) AS missing_value",
            "count AS row_count",
        )
        for check_name, (foreign_keys, parent_keys) in checks.items()
    )


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts in any system that match no current employee, flagging those that still have access.

    Accounts are matched to employees by email (by username for the database), ignoring case and leading or trailing
    spaces. Orphan accounts with access should be closed first.
    """
    employees = read_table(spark, folder, "employees")
    emails = employees.select(normalize_contact("email").alias("contact")).distinct()
    mailboxes = employees.select(
        mailbox(normalize_contact("email")).alias("contact")
    ).distinct()
    capabilities = filter_capability_rows(
        read_table(spark, folder, "wp_usermeta")
    ).filter("meta_value NOT IN ('', 'a:0:{}')")
    grantees = union_all(
        read_tables(spark, folder, "dba_role_privs", "dba_sys_privs").values()
    ).select("grantee")

    cms_orphans = _find_unowned_accounts(
        read_table(spark, folder, "wp_users"), emails, "user_email"
    )
    app_orphans = _find_unowned_accounts(
        _find_unowned_accounts(read_table(spark, folder, "app_users"), emails, "email"),
        emails,
        "alt_email",
    )
    database_orphans = _find_unowned_accounts(
        read_table(spark, folder, "dba_users"), mailboxes, "username"
    )
    return union_all(
        [
            _with_access_flag(
                "cms", cms_orphans.select("id"), capabilities.select("user_id")
            ),
            _with_access_flag(
                "app",
                app_orphans.select("id"),
                read_table(spark, folder, "user_access").select("user_id"),
            ),
            _with_access_flag(
                "database", database_orphans.select("username"), grantees
            ),
        ]
    )


def _find_unowned_accounts(
    accounts: DataFrame, staff_contacts: DataFrame, contact_col: Column | str
) -> DataFrame:
    return lookup_join(
        accounts.withColumn("contact", normalize_contact(contact_col)),
        staff_contacts,
        "contact",
        "left_anti",
    )


def _with_access_flag(
    app_name: str, account_ids: DataFrame, holder_ids: DataFrame
) -> DataFrame:
    holders = holder_ids.toDF("id").distinct().selectExpr("id", "true AS holds")
    return (
        account_ids.toDF("id")
        .join(holders, "id", "left")
        .selectExpr(
            f"'{app_name}' AS app_name",
            "string(id) AS account_id",
            "holds IS NOT NULL AS has_access",
        )
    )
