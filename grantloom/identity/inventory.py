"""Per-employee access inventory, built from a saved multi-system snapshot that includes the employee directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from grantloom.functions.identifiers import normalize_contact, mailbox
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.storage.scratch import materialize
from grantloom.storage.store import save_table
from grantloom.sync.snapshot import PRIMARY_EMAIL, Snapshot

_ACCOUNT_KEY = ["app_name", "principal_type", "principal_id"]


def save_inventory(snapshot: Snapshot, directory_app: str, folder: str) -> DataFrame:
    """Save all grants, enriched with the account owner's employee ID and their grant and system counts.

    Accounts are matched to ``directory_app`` users by primary email, falling back to matching the login to the email
    local part. Ties go to the lowest user ID. Unmatched grants are kept with null owner columns. The ``inventory``
    table is sorted by employee to enable file skipping on single-employee reads.
    """
    if directory_app not in snapshot.apps():
        raise KeyError(f"the snapshot has no app {directory_app!r}")
    email = expr(PRIMARY_EMAIL)
    employees = snapshot.read("resources", directory_app).filter("trait = 'user'")
    accounts = snapshot.read("resources").select(
        "app_name",
        col("resource_type").alias("principal_type"),
        col("resource_id").alias("principal_id"),
        col("status").alias("account_status"),
        normalize_contact(email).alias("email"),
        normalize_contact("login").alias("login"),
    )
    for join_key, key_expr in (("email", email), ("login", mailbox(email))):
        min_owner_id = expr(f"min(try_cast(resource_id AS bigint)) AS by_{join_key}")
        accounts = lookup_join(
            accounts,
            employees.groupBy(normalize_contact(key_expr).alias(join_key)).agg(
                min_owner_id
            ),
            join_key,
            "left",
        )
    grants = materialize(
        lookup_join(snapshot.read("grants"), accounts, _ACCOUNT_KEY, "left").selectExpr(
            "app_name",
            "entitlement_id",
            "principal_id",
            "account_status",
            "coalesce(by_email, by_login) AS employee_id",
            "CASE WHEN by_email IS NOT NULL THEN 'email' WHEN by_login IS NOT NULL THEN 'login' END AS matched_by",
        )
    )
    matched = grants.filter("employee_id IS NOT NULL")
    totals = matched.groupBy("employee_id").agg(
        count("*").alias("person_grants"),
        count_distinct("app_name").alias("person_systems"),
    )
    inventory = union_all(
        [
            grants.filter("employee_id IS NULL"),
            lookup_join(matched, totals, "employee_id"),
        ]
    )
    sort_cols = ("employee_id", "app_name", "principal_id", "entitlement_id")
    return save_table(
        inventory.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        folder,
        "inventory",
    )
