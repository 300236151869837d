"""Match accounts to the employees who own them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lower

from grantloom.functions.identifiers import normalize_contact, mailbox
from grantloom.operators.edits import join_on_single_edit
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import first_per_key
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize


def with_owners(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the owner's employee, manager, department and job IDs to each database account, or nulls if unmatched.

    The owner is the employee with the lowest ID whose email local part matches the username, ignoring case.
    """
    employee_logins = employees.select(
        lower(mailbox("email")).alias("login"),
        "employee_id",
        "manager_id",
        "department_id",
        "job_id",
    )
    owners = first_per_key(employee_logins, ["login"], ["employee_id"])
    return lookup_join(
        accounts.withColumn("login", lower("username")), owners, "login", "left"
    ).drop("login")


def read_accounts_with_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Read all database accounts from ``folder`` and join them to their owners."""
    return with_owners(
        read_table(spark, folder, "dba_users"), read_table(spark, folder, "employees")
    )


def suggest_owners(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Fuzzy-match accounts (``user_id``, ``email``) with no exact email match to employees at edit distance 1."""
    account_emails = accounts.select(
        "user_id", normalize_contact("email").alias("account_email")
    ).dropna()
    employee_emails = employees.select(
        "employee_id", normalize_contact("email").alias("employee_email")
    ).dropna()
    known_emails = employee_emails.select("employee_email").distinct()
    distinct_account_emails = account_emails.select("account_email").distinct()
    unmatched = distinct_account_emails.join(
        known_emails.toDF("account_email"), "account_email", "left_anti"
    )

    fuzzy_matches = materialize(
        lookup_join(
            employee_emails,
            join_on_single_edit(materialize(unmatched), known_emails),
            "employee_email",
        )
    )
    counts = fuzzy_matches.groupBy("account_email").agg(count("*").alias("candidates"))
    suggestions = lookup_join(
        lookup_join(account_emails, counts, "account_email"),
        fuzzy_matches,
        "account_email",
    )
    return suggestions.select(
        "user_id", "employee_id", "account_email", "employee_email", "candidates"
    )
