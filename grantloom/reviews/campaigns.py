"""Database entitlement reports for access certification campaigns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    nullif,
    xxhash64,
)

from grantloom.identity.owners import read_accounts_with_owners
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import top_per_key
from grantloom.roles.holdings import direct_holdings, read_role_holdings, role_holdings
from grantloom.sources.tables import read_table, read_tables
from grantloom.storage.scratch import new_scratch_path
from grantloom.storage.store import save_table


def _read_direct_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return direct_holdings(
        read_table(spark, folder, "dba_role_privs"),
        read_table(spark, folder, "dba_sys_privs"),
    )


def access_review_worklist(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List each account's roles with the account owner and the manager who must certify them.

    The result is saved to ``output``, range-partitioned and sorted with ``reviewer_id`` as the leading key. This
    enables file skipping when filtering by manager, while a manager with many reports can still span several files.
    """
    employees = read_table(spark, folder, "employees")
    managers = employees.selectExpr(
        "employee_id AS manager_id", "employee_id AS reviewer_id"
    )
    accounts = lookup_join(
        read_accounts_with_owners(spark, folder), managers, "manager_id", "left"
    )
    # Employees must not certify their own access.
    accounts = accounts.withColumn("reviewer_id", nullif("reviewer_id", "employee_id"))
    review_items = role_holdings(
        accounts, read_table(spark, folder, "dba_role_privs")
    ).selectExpr(
        "username",
        "granted_role",
        "is_admin",
        "account_status = 'OPEN' AS account_open",
        "employee_id",
        "reviewer_id",
    )
    sort_cols = ("reviewer_id", "username", "granted_role")
    worklist = review_items.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return save_table(
        worklist, output or new_scratch_path(spark, "campaign"), "worklist"
    )


def entitlement_holder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holder count, closed-account count and latest holder login for each database entitlement.

    Unassigned entitlements are included with zero counts, as candidates for removal.
    """
    key_cols = ["resource_type", "resource_id", "entitlement_key"]
    roles = read_table(spark, folder, "dba_roles").selectExpr(
        "'role' AS resource_type", "role_name AS resource_id"
    )
    privileges = read_table(spark, folder, "system_privilege_map").selectExpr(
        "'privilege'", "privilege_name"
    )
    entitlements = roles.union(privileges).selectExpr(
        "*", "explode(array('assigned', 'admin')) AS entitlement_key"
    )
    counts = (
        lookup_join(
            _read_direct_holdings(spark, folder),
            read_table(spark, folder, "dba_users"),
            "username",
        )
        .selectExpr(
            "*",
            "explode(if(is_admin, array('assigned', 'admin'), array('assigned'))) AS entitlement_key",
        )
        .groupBy(key_cols)
        .agg(
            count("*").alias("holders"),
            expr("count_if(account_status <> 'OPEN') AS closed_holders"),
            F.max("last_login").alias("last_holder_login"),
        )
    )
    return entitlements.join(counts, key_cols, "left").fillna(0)


def dormant_admins(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2025, 1, 1),
    min_idle_days: int = 90,
) -> DataFrame:
    """Return open accounts with admin rights and no login for at least ``min_idle_days`` before ``as_of``.

    Idle time is measured from creation if the account has never logged in. Misuse of dormant accounts is easy to miss.
    """
    idle_days_sql = f"(TIMESTAMP_NTZ '{as_of.isoformat()}' - coalesce(last_login, created)) div INTERVAL 1 DAY"
    dormant = (
        read_table(spark, folder, "dba_users")
        .filter("account_status = 'OPEN'")
        .selectExpr(
            "username",
            f"{idle_days_sql} AS idle_days",
            "last_login IS NULL AS never_logged_in",
        )
        .filter(col("idle_days") >= min_idle_days)
    )
    catalog = read_tables(spark, folder, "dba_role_privs", "dba_sys_privs")
    admin_grants = (df.filter("admin_option = 'YES'") for df in catalog.values())
    admin_counts = (
        direct_holdings(*admin_grants)
        .groupBy("username")
        .agg(
            *(
                expr(f"count_if(resource_type = '{kind}') AS admin_{kind}s")
                for kind in ("role", "privilege")
            )
        )
    )
    return dormant.join(admin_counts, "username")


def top_privileged_accounts(
    spark: SparkSession, folder: str, per_department: int = 3
) -> DataFrame:
    """Return the accounts with the most admin grants in each department, for priority review."""
    counts = (
        _read_direct_holdings(spark, folder)
        .groupBy("username")
        .agg(count_if("is_admin").alias("admin_holdings"), count("*").alias("holdings"))
        .filter("admin_holdings > 0")
    )
    admins = (
        read_accounts_with_owners(spark, folder)
        .filter("department_id IS NOT NULL")
        .join(counts, "username")
    )
    sort_cols = [desc("admin_holdings"), desc("holdings"), "username"]
    ranked = top_per_key(admins, ["department_id"], sort_cols, per_department)
    return ranked.select(
        "department_id", "rank_no", "username", "admin_holdings", "holdings"
    )


def access_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count owned accounts and their role grants by department and job, with subtotals and a grand total.

    ``grouped_by`` gives the aggregation level, distinguishing subtotals from accounts whose owner has no department.
    """
    owned_accounts = read_accounts_with_owners(spark, folder).filter(
        "employee_id IS NOT NULL"
    )
    owned_accounts = owned_accounts.select("username", "department_id", "job_id")
    # Pre-aggregate at the finest grain so the cube does not expand individual grant rows.
    base_counts = (
        union_all(
            [
                owned_accounts,
                role_holdings(
                    owned_accounts, read_table(spark, folder, "dba_role_privs")
                ),
            ]
        )
        .groupBy("department_id", "job_id", "granted_role")
        .agg(count("*").alias("size"), count_if("is_admin").alias("admins"))
    )
    totals = base_counts.cube("department_id", "job_id").agg(
        expr(
            "array('department_job', 'department', 'job', 'all')[int(grouping_id())] AS grouped_by"
        ),
        expr("sum(if(granted_role IS NULL, size, 0)) AS accounts"),
        expr("sum(if(granted_role IS NULL, 0, size)) AS holdings"),
        F.sum("admins").alias("admin_holdings"),
        count_distinct("granted_role").alias("distinct_roles"),
    )
    return totals.select(
        "grouped_by", *(name for name in totals.columns if name != "grouped_by")
    )


def audit_sample(
    spark: SparkSession, folder: str, seed: int = 0, per_role: int = 5
) -> DataFrame:
    """Return a random sample of role holders, stratified by role, with sampling weights.

    Holders are ranked by a hash of seed, role and username, so the sample is deterministic.
    """
    grants = read_role_holdings(spark, folder).select("granted_role", "username")
    hashed = grants.withColumn(
        "lot", xxhash64(lit(seed).cast("bigint"), "granted_role", "username")
    )
    sampled = top_per_key(hashed, ["granted_role"], ["lot", "username"], per_role)
    return sampled.join(
        grants.groupBy("granted_role").count(), "granted_role"
    ).selectExpr(
        "granted_role",
        "username",
        "count AS holders",
        f"count / least(count, {per_role}) AS weight",
    )
