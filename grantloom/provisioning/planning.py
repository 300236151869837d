"""Plan the requests needed to reconcile access with account status."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit

from grantloom.functions.identifiers import normalize_contact
from grantloom.functions.vocabulary import normalize_user_status
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import with_row_numbers
from grantloom.storage.store import TableStore


def plan_offboarding(
    app_users: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Plan revokes for all ``grants`` of database accounts whose application accounts are all disabled or deleted."""
    inactive_users = (
        app_users.groupBy(normalize_contact("username").alias("login"))
        .agg(
            F.min("id").alias("app_user_id"),
            bool_and(normalize_user_status("status").isin("disabled", "deleted")).alias(
                "has_left"
            ),
        )
        .filter("has_left")
    )
    logins = accounts.select(
        "username", normalize_contact("username").alias("login"), "account_status"
    )
    return lookup_join(
        grants, lookup_join(logins, inactive_users, "login"), "username"
    ).selectExpr(
        "username AS principal_id",
        "concat(resource_type, ':', resource_id, ':assigned') AS entitlement_id",
        "'revoke' AS action",
        "app_user_id",
        "account_status = 'OPEN' AS account_open",
    )


def plan_reconciliation(app_users: DataFrame, user_access: DataFrame) -> DataFrame:
    """Plan the minimal set of requests that leaves enabled users with basic access and all other users with none.

    A revoke is ``blocked`` if the user has multiple rows, since a statement may affect at most one.
    """
    desired = app_users.select(
        col("id").alias("user_id"),
        (normalize_user_status("status") == "enabled").alias("desired"),
    )
    actual = user_access.groupBy("user_id").agg(
        F.count("*").alias("current_rows"),
        expr("bool_or(access_level = 'basic') AS has_basic"),
    )
    mismatches = desired.join(actual, "user_id", "full").filter(
        "if(desired, has_basic IS NOT TRUE, current_rows > 0)"
    )
    return mismatches.selectExpr(
        "user_id",
        "if(desired, 'grant', 'revoke') AS action",
        "CASE WHEN desired THEN 'missing' WHEN NOT desired THEN 'not_enabled' ELSE 'unknown_user' END AS reason",
        "coalesce(current_rows, 0) AS current_rows",
        "desired IS NOT TRUE AND current_rows > 1 AS blocked",
    )


def plan_to_requests(
    plan: DataFrame, target_system: str, created_at: datetime, id_folder: str
) -> DataFrame:
    """Convert a plan of ``principal_id``, ``entitlement_id`` and ``action`` rows into requests with new, unique IDs.

    The ID high-water mark is persisted in ``id_folder``. IDs start above ``created_at`` (UTC) in epoch microseconds,
    which avoids collisions with IDs assigned by a request queue.
    """
    numbered, count = with_row_numbers(
        plan, ["principal_id", "entitlement_id", "action"], "_number"
    )
    store = TableStore(plan.sparkSession, id_folder)
    last_id = max(
        store.state.get("highest_id", 0),
        (created_at - datetime(1970, 1, 1)) // timedelta(microseconds=1),
    )
    store.state["highest_id"] = last_id + count
    store.commit()
    request_ts = lit(created_at.isoformat()).cast("timestamp_ntz")
    return numbered.select(
        (col("_number") + last_id).alias("request_id"),
        request_ts.alias("ts"),
        request_ts.alias("received_at"),
        lit(target_system).alias("target_system"),
        lit("user").alias("principal_type"),
        *plan.columns,
    )
