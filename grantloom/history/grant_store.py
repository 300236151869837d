"""Persisted role grants table, updated incrementally from access requests between syncs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grantloom.functions.identifiers import split_entitlement_id
from grantloom.operators.frames import with_columns_evaluated_once
from grantloom.storage.scratch import materialize
from grantloom.storage.store import TableStore

ROLE_GRANTS = "role_grants"
_MERGE_KEY = ["role_id", "principal_id"]


def init_grant_store(role_privs: DataFrame, folder: str) -> None:
    """Overwrite the table with one active row per synced (role, principal) pair, with null request metadata."""
    pairs = role_privs.selectExpr(
        "granted_role AS role_id", "grantee AS principal_id"
    ).distinct()
    defaults = (
        "true AS active",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS request_id",
    )
    store = TableStore(role_privs.sparkSession, folder)
    store.replace_by_key(
        ROLE_GRANTS, pairs.selectExpr("*", *defaults), _MERGE_KEY, role_privs.count()
    )
    store.commit()


def merge_requests(requests: DataFrame, folder: str) -> None:
    """Upsert a batch of role requests. Revoked grants are soft-deleted by marking them inactive.

    A request overwrites a stored row only if it is newer, so late, out-of-order and replayed batches are safe.
    """
    role_requests = with_columns_evaluated_once(
        requests, split_entitlement_id("entitlement_id")
    ).filter(
        """action IN ('grant', 'revoke') AND principal_id <> ''
           AND resource_type = 'role' AND entitlement_key = 'assigned'"""
    )
    latest = materialize(
        role_requests.groupBy(col("resource_id").alias("role_id"), "principal_id").agg(
            expr("max(struct(ts, request_id, action = 'grant' AS active)) AS newest")
        )
    )
    store = TableStore(requests.sparkSession, folder)
    stored = (
        store.read_keys(ROLE_GRANTS, latest)
        .filter("request_id IS NOT NULL")
        .join(latest, _MERGE_KEY, "left_semi")
    )
    new_requests = latest.join(stored, _MERGE_KEY, "left").filter(
        "request_id IS NULL OR newest.ts > changed_at OR (newest.ts = changed_at AND newest.request_id > request_id)"
    )
    updates = new_requests.selectExpr(
        *_MERGE_KEY, "newest.active", "newest.ts AS changed_at", "newest.request_id"
    )
    store.upsert(ROLE_GRANTS, updates, _MERGE_KEY)
    store.commit()
