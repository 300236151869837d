"""Compare each account's roles with those of its peer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from grantloom.identity.owners import read_accounts_with_owners
from grantloom.operators.joins import lookup_join
from grantloom.roles.holdings import role_holdings
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize


def role_prevalence(
    accounts: DataFrame, grants: DataFrame, group_col: str
) -> DataFrame:
    """Count ``holders`` per ``group_col`` value and role, along with the group's total ``accounts``."""
    sizes = accounts.groupBy(group_col).agg(count("*").alias("accounts"))
    return lookup_join(
        grants.groupBy(group_col, "granted_role").agg(count("*").alias("holders")),
        sizes,
        group_col,
    )


def peer_outlier_grants(
    spark: SparkSession, folder: str, max_percent: int = 5
) -> DataFrame:
    """Return grants of roles held by at most ``max_percent`` of the accounts in the grantee's department.

    These are often left over from a previous job. In a small department, even one holder can exceed the threshold.
    """
    accounts = materialize(
        read_accounts_with_owners(spark, folder)
        .select("username", "department_id")
        .dropna()
    )
    grants = role_holdings(accounts, read_table(spark, folder, "dba_role_privs"))
    rare_roles = role_prevalence(accounts, grants, "department_id").filter(
        f"100 * holders <= {max_percent} * accounts"
    )
    return lookup_join(
        grants, rare_roles, ["department_id", "granted_role"]
    ).selectExpr(
        "username",
        "granted_role",
        "department_id",
        "holders AS peer_holders",
        "accounts AS peers",
    )


def job_baseline_gaps(
    spark: SparkSession, folder: str, min_percent: int = 80
) -> DataFrame:
    """Return roles missing from an open account but held by at least ``min_percent`` of those with the same job.

    Gaps suggest incomplete onboarding, and baseline roles are candidates for automatic provisioning.
    """
    open_accounts = read_accounts_with_owners(spark, folder).filter(
        "account_status = 'OPEN' AND employee_id IS NOT NULL"
    )
    accounts = materialize(open_accounts.select("username", "job_id"))
    grants = role_holdings(accounts, read_table(spark, folder, "dba_role_privs"))
    baseline = role_prevalence(accounts, grants, "job_id").filter(
        f"100 * holders >= {min_percent} * accounts"
    )
    # Join fan-out is limited: most accounts hold each baseline role, so expected grants barely outnumber actual ones.
    expected_grants = lookup_join(accounts, baseline, "job_id")
    return expected_grants.join(
        grants, ["username", "granted_role"], "left_anti"
    ).selectExpr(
        "username",
        "granted_role AS missing_role",
        "job_id",
        "holders AS job_holders",
        "accounts AS job_accounts",
    )
