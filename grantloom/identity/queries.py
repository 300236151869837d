"""Reports on identities, account ownership and the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from grantloom.functions.identifiers import mailbox
from grantloom.identity.owners import read_accounts_with_owners, suggest_owners
from grantloom.identity.resolution import (
    extract_account_identifiers,
    resolve_identities,
)
from grantloom.operators.frames import union_all
from grantloom.operators.hierarchy import find_roots, sum_over_descendants
from grantloom.roles.holdings import role_holdings
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize


def _read_reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees").selectExpr(
        "employee_id AS node", "manager_id AS parent"
    )


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth and chain status (complete, broken or cycle).

    A complete chain is a valid escalation path. A broken chain ends at an employee whose manager ID is unknown.
    """
    return find_roots(_read_reporting_lines(spark, folder)).selectExpr(
        "node AS employee_id",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN is_broken THEN 'broken' ELSE 'complete' END AS chain_status",
        "root AS top_id",
        "depth",
    )


def org_access_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each manager's direct and indirect reports, along with their database accounts and role holdings.

    The manager's own accounts are excluded. In a reporting cycle, each member counts once toward every other member.
    """
    owned_accounts = (
        read_accounts_with_owners(spark, folder)
        .selectExpr("username", "employee_id AS node")
        .dropna()
    )
    holdings = role_holdings(
        owned_accounts, read_table(spark, folder, "dba_role_privs")
    )
    access_counts = (
        union_all([owned_accounts, holdings])
        .groupBy("node")
        .agg(
            expr("count_if(granted_role IS NULL) AS accounts"),
            count("granted_role").alias("holdings"),
            count_if("is_admin").alias("admin_holdings"),
        )
    )
    metric_cols = ["reports", "accounts", "holdings", "admin_holdings"]
    nodes = (
        _read_reporting_lines(spark, folder)
        .selectExpr("*", "1L AS reports")
        .join(access_counts, "node", "left")
    )
    totals = sum_over_descendants(
        materialize(nodes.fillna(0, metric_cols)), metric_cols
    )
    return totals.filter("reports > 0").withColumnRenamed("node", "manager_id")


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts from all four systems into identities, linking them transitively by shared emails and logins.

    Each cluster uses its smallest account key as the identity ID and shows one person's access across systems.
    """
    systems = (
        ("employees", "hr", "employee_id", ["email"], [mailbox("email")]),
        ("wp_users", "cms", "id", ["user_email"], ["user_login"]),
        ("app_users", "app", "id", ["email", "alt_email"], ["username", "login_alias"]),
        ("dba_users", "database", "username", [], ["username"]),
    )
    account_dfs = (
        extract_account_identifiers(read_table(spark, folder, table), *args)
        for table, *args in systems
    )
    return resolve_identities(union_all(account_dfs))


def fuzzy_account_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest owners for CMS accounts whose email has no exact match but is one edit from an employee's email.

    An edit inserts, deletes or substitutes one character. ``candidates`` counts the matching employees per account.
    """
    accounts = read_table(spark, folder, "wp_users").selectExpr(
        "id AS user_id", "user_email AS email"
    )
    return suggest_owners(accounts, read_table(spark, folder, "employees"))
