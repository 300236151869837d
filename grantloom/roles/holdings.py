"""Deduplicated direct role and privilege grants from the database catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from grantloom.operators.joins import lookup_join, repartition_by_keys
from grantloom.sources.tables import read_table

_IS_ADMIN = "bool_or(admin_option <=> 'YES') AS is_admin"


def role_holdings(accounts: DataFrame, role_privs: DataFrame) -> DataFrame:
    """Return one row per account ``username`` and ``granted_role``, with ``is_admin`` and the account's columns."""
    # Joins would infer these null filters for only some consumers. Filtering up front lets all reuse one shuffle.
    non_null_privs = role_privs.filter(
        "grantee IS NOT NULL AND granted_role IS NOT NULL"
    )
    grants = non_null_privs.groupBy(
        col("grantee").alias("username"), "granted_role"
    ).agg(expr(_IS_ADMIN))
    return lookup_join(grants, accounts, "username")


def read_role_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the direct role grants of all database accounts in ``folder``."""
    return role_holdings(
        read_table(spark, folder, "dba_users"),
        read_table(spark, folder, "dba_role_privs"),
    )


def aggregate_grants_by_grantee(role_privs: DataFrame) -> DataFrame:
    """Return one row per ``username`` (any grantee) and ``granted_role``, with ``is_admin``, partitioned by grantee."""
    partitioned = repartition_by_keys(
        role_privs.withColumnRenamed("grantee", "username"),
        ["username"],
        role_privs.count(),
    )
    return partitioned.groupBy("username", "granted_role").agg(expr(_IS_ADMIN))


def read_holdings_partitioned_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same rows as ``read_role_holdings``, with one shuffle reused by per-account aggregations and windows."""
    grants = aggregate_grants_by_grantee(
        read_table(spark, folder, "dba_role_privs").filter("granted_role IS NOT NULL")
    )
    return grants.join(read_table(spark, folder, "dba_users"), "username")


def privilege_holdings(sys_privs: DataFrame) -> DataFrame:
    """Return one row per ``grantee`` (of any type) and ``privilege``, with ``is_admin``."""
    return sys_privs.groupBy("grantee", "privilege").agg(expr(_IS_ADMIN))


def direct_holdings(role_privs: DataFrame, sys_privs: DataFrame) -> DataFrame:
    """Union roles and privileges as ``username`` (any grantee), ``resource_type``, ``resource_id``, ``is_admin``."""
    roles = role_privs.selectExpr(
        "grantee AS username",
        "'role' AS resource_type",
        "granted_role AS resource_id",
        "admin_option",
    )
    privileges = sys_privs.selectExpr(
        "grantee", "'privilege'", "privilege", "admin_option"
    )
    return (
        roles.union(privileges)
        .groupBy("username", "resource_type", "resource_id")
        .agg(expr(_IS_ADMIN))
    )
