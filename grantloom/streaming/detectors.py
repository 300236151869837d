"""Streaming jobs that detect risky patterns in access requests."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from grantloom.functions.time_slots import get_slot_start, get_time_slot
from grantloom.history.bursts import PRINCIPAL_KEY, with_burst_start
from grantloom.history.periods import (
    ACCESS_KEY,
    IS_ACCESS_CHANGE,
    find_short_lived_grants,
)
from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize
from grantloom.storage.store import TableStore
from grantloom.streaming.runner import REQUEST_LOG, build_exactly_once_writer

ALERTS = "alerts"
SHORT_LIVED = "short_lived"
_BURSTS = "bursts"
_BURST_ENTITLEMENTS = "burst_entitlements"


def alert_on_risky_grants(
    requests: DataFrame, accounts: DataFrame, folder: str, dormant_after_days: int = 90
) -> DataStreamWriter:
    """Append an alert for each database grant to an account that is unknown, closed or dormant."""
    last_seen = coalesce("last_login", "created").alias("last_seen")
    account_lookup = accounts.select(
        col("username").alias("principal_id"), "account_status", last_seen
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        # Filter to the batch's accounts first so a small batch does not shuffle the whole accounts table.
        batch_accounts = account_lookup.join(
            batch_df.select("principal_id").distinct(), "principal_id", "left_semi"
        )
        classified_grants = lookup_join(
            batch_df, batch_accounts, "principal_id", "left"
        ).selectExpr(
            "request_id",
            "principal_id",
            "entitlement_id",
            "account_status",
            f"""CASE WHEN account_status IS NULL THEN 'unknown_account'
                     WHEN account_status <> 'OPEN' THEN 'closed_account'
                     WHEN ts > last_seen + INTERVAL {dormant_after_days} DAYS THEN 'dormant_account' END AS alert""",
        )
        store.append(ALERTS, classified_grants.filter("alert IS NOT NULL"))

    grants = requests.filter(
        "target_system = 'database' AND action = 'grant' AND principal_id <> ''"
    )
    return build_exactly_once_writer(
        grants.select("request_id", "ts", "principal_id", "entitlement_id"),
        folder,
        process_batch,
    )


def track_short_lived_access(
    requests: DataFrame,
    folder: str,
    within_minutes: int = 60,
    buckets: int | None = None,
) -> DataStreamWriter:
    """Track grants that were revoked within ``within_minutes``, regardless of arrival order.

    A new request can only create a grant/revoke pair or match a grant to an earlier revoke, and only nearby in time.
    Each batch therefore pairs just the logged requests in its own and adjacent time slots, and upserts the results.
    """

    def process_batch(store: TableStore, requests_df: DataFrame) -> None:
        if SHORT_LIVED in store:
            since = _get_previous_slot_start(requests_df, "ts", within_minutes)
            requests_df = _read_requests_in_slots(
                store,
                _get_neighboring_slots(requests_df, ACCESS_KEY, within_minutes),
                since,
                within_minutes,
            )
        store.upsert(
            SHORT_LIVED,
            materialize(find_short_lived_grants(requests_df, within_minutes)),
            ["grant_request_id"],
        )

    access_changes = requests.filter(IS_ACCESS_CHANGE).select(
        "request_id", "ts", "action", *ACCESS_KEY
    )
    return build_exactly_once_writer(access_changes, folder, process_batch, buckets)


def track_bursts(
    requests: DataFrame, folder: str, gap_minutes: int = 10, buckets: int | None = None
) -> DataStreamWriter:
    """Sessionize each principal's grants into bursts. A late-arriving grant may extend a burst or merge two.

    Each batch merges its grants with the summaries of adjacent stored bursts, without rereading earlier requests.
    Merged bursts take the ID of the one with the most entitlements, so only the others' entitlements are re-keyed.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        burst_exprs = (
            "request_id AS burst_id",
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS grants",
            "0L AS entitlements",
        )
        interval_dfs = [
            batch_df.selectExpr(*PRINCIPAL_KEY, *burst_exprs, "entitlement_id")
        ]
        interval_dfs += (
            [_find_bursts_within_gap(store, batch_df, gap_minutes)]
            if _BURSTS in store
            else []
        )
        intervals = materialize(with_burst_start(union_all(interval_dfs), gap_minutes))
        merged_bursts = intervals.groupBy(*PRINCIPAL_KEY, "burst_start").agg(
            expr("max(struct(entitlements, burst_id)) AS leader"),
            expr("struct(max(last_ts) AS last_ts, sum(grants) AS grants) AS total"),
            count("entitlement_id").alias("arrivals"),
        )
        _upsert_bursts(
            store,
            materialize(
                lookup_join(
                    intervals,
                    merged_bursts.filter("arrivals > 0"),
                    [*PRINCIPAL_KEY, "burst_start"],
                )
            ),
        )

    grants = requests.filter(f"{IS_ACCESS_CHANGE} AND action = 'grant'").select(
        "request_id", "ts", *ACCESS_KEY
    )
    return build_exactly_once_writer(grants, folder, process_batch, buckets)


def get_large_bursts(store: TableStore, min_grants: int = 5) -> DataFrame:
    """Return the stored bursts with at least ``min_grants`` grants."""
    return store.read(_BURSTS).filter(col("grants") >= min_grants).drop("burst_id")


def _find_bursts_within_gap(
    store: TableStore, grants: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored bursts within ``gap_minutes`` of the time range of their principal's new grants."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    time_bounds = grants.groupBy(*PRINCIPAL_KEY).agg(
        expr(f"min(ts) - {gap} AS since"), expr(f"max(ts) + {gap} AS until")
    )
    recent_bursts = store.read(_BURSTS).filter(
        col("last_ts") >= _get_previous_slot_start(grants, "ts", gap_minutes)
    )
    adjacent_bursts = lookup_join(recent_bursts, time_bounds, PRINCIPAL_KEY).filter(
        "last_ts >= since AND first_ts <= until"
    )
    return adjacent_bursts.select(recent_bursts.columns)


def _upsert_bursts(store: TableStore, intervals: DataFrame) -> None:
    """Upsert merged bursts from ``intervals``: new grants and stored bursts with ``leader`` and ``total`` columns."""
    join_keys = ["burst_id", "entitlement_id"]
    stale_bursts = intervals.filter("entitlement_id IS NULL").drop("entitlement_id")
    superseded_bursts = stale_bursts.filter("burst_id <> leader.burst_id")
    new_entitlements = (
        intervals.filter("entitlement_id IS NOT NULL")
        .select("leader.burst_id", "entitlement_id")
        .distinct()
    )
    if _BURST_ENTITLEMENTS in store:
        stored_entitlements = store.read_keys(_BURST_ENTITLEMENTS, stale_bursts)
        rekeyed_entitlements = lookup_join(
            stored_entitlements, superseded_bursts, "burst_id"
        ).select("leader.burst_id", "entitlement_id")
        new_entitlements = (
            new_entitlements.union(rekeyed_entitlements)
            .distinct()
            .join(stored_entitlements, join_keys, "left_anti")
        )
    new_entitlements = materialize(new_entitlements)
    leaders = intervals.filter("burst_id = leader.burst_id").join(
        new_entitlements.groupBy("burst_id").count(), "burst_id", "left"
    )
    entitlement_count_expr = "entitlements + coalesce(count, 0) AS entitlements"
    bursts = leaders.selectExpr(
        *PRINCIPAL_KEY,
        "burst_id",
        "burst_start AS first_ts",
        "total.*",
        entitlement_count_expr,
    )
    changes = (
        (_BURSTS, bursts, stale_bursts),
        (_BURST_ENTITLEMENTS, new_entitlements, superseded_bursts),
    )
    run_concurrently(
        store.spark,
        (
            partial(store.upsert, table, upserts, ["burst_id"], deletes)
            for table, upserts, deletes in changes
        ),
    )


def _get_neighboring_slots(
    requests: DataFrame, key_cols: tuple[str, ...], slot_minutes: int
) -> DataFrame:
    """Return, per key, the time slots that contain a request and the slots adjacent to them."""
    slot = get_time_slot("ts", slot_minutes)
    return requests.select(
        *key_cols, explode(sequence(slot - 1, slot + 1)).alias("slot")
    ).distinct()


def _get_previous_slot_start(df: DataFrame, ts_col: str, slot_minutes: int) -> Column:
    """Return the start of the slot before the earliest in ``df`` as a literal for file skipping; null if empty."""
    first_slot = df.agg(F.min(get_time_slot(ts_col, slot_minutes))).first()[0]
    return get_slot_start(lit(first_slot).cast("bigint") - 1, slot_minutes)


def _read_requests_in_slots(
    store: TableStore, slots: DataFrame, since: Column, slot_minutes: int
) -> DataFrame:
    """Read the logged requests in each key's given time slots. No slot may start before ``since``."""
    recent_requests = (
        store.read(REQUEST_LOG)
        .filter(col("ts") >= since)
        .withColumn("slot", get_time_slot("ts", slot_minutes))
    )
    return lookup_join(recent_requests, slots, slots.columns, "left_semi").drop("slot")
