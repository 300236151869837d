"""Access validity periods derived solely from the request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, regexp_extract, struct

from grantloom.operators.ordered import (
    running_max,
    running_min,
    with_running_aggregates,
)
from grantloom.provisioning.requests import deduplicate_requests

# Composite key identifying a principal's entitlement in a target system.
ACCESS_KEY = ("target_system", "principal_id", "entitlement_id")

# Matches grant and revoke requests with every key column populated.
IS_ACCESS_CHANGE = "action IN ('grant', 'revoke') AND " + " AND ".join(
    f"{name} <> ''" for name in ACCESS_KEY
)

_DUTY_ROLE_PATTERN = r"\Arole:([^:]+)_(SUBMIT|APPROVE):assigned\z"


def get_access_changes(requests: DataFrame) -> DataFrame:
    """Return deduplicated grant and revoke requests that have a complete access key."""
    return deduplicate_requests(
        requests.filter(IS_ACCESS_CHANGE), *ACCESS_KEY, "ts", "action"
    )


def get_grants_with_next_revoke(changes: DataFrame) -> DataFrame:
    """Return grants with a ``revoke`` struct: the ``ts`` and ``request_id`` of the key's next revoke, or null."""
    newest_first = [desc("ts"), desc("request_id")]
    next_revoke = running_min(
        "CASE WHEN action = 'revoke' THEN struct(ts, request_id) END"
    )
    return with_running_aggregates(
        changes, ACCESS_KEY, newest_first, revoke=next_revoke
    ).filter("action = 'grant'")


def build_access_periods(changes: DataFrame) -> DataFrame:
    """Build one row per continuous access period. ``valid_to`` is null for open periods.

    Grants with the same next revoke form one period: the earliest opens it, and the rest count as ``repeat_grants``.
    """
    periods = (
        get_grants_with_next_revoke(changes)
        .groupBy(*ACCESS_KEY, "revoke")
        .agg(
            expr("min(struct(ts, request_id)) AS opening"),
            expr("count(*) - 1 AS repeat_grants"),
        )
    )
    return periods.selectExpr(
        "opening.request_id AS grant_request_id",
        *ACCESS_KEY,
        "opening.ts AS valid_from",
        "revoke.ts AS valid_to",
        "revoke.request_id AS revoke_request_id",
        "repeat_grants",
    )


def find_short_lived_grants(changes: DataFrame, within_minutes: int) -> DataFrame:
    """Return grants revoked within ``within_minutes``, each paired with its revoke request."""
    short_lived = get_grants_with_next_revoke(changes).filter(
        f"revoke.ts <= ts + INTERVAL {within_minutes} MINUTES"
    )
    return short_lived.selectExpr(
        "request_id AS grant_request_id",
        "revoke.request_id AS revoke_request_id",
        *ACCESS_KEY,
        "ts AS granted_at",
        "revoke.ts AS revoked_at",
    )


def compute_daily_growth(changes: DataFrame) -> DataFrame:
    """Count opened, closed and still-open periods per system for each day from its first request to its last."""
    period_events = build_access_periods(changes).selectExpr(
        "target_system",
        "stack(2, date(valid_from), 1, 0, date(valid_to), 0, 1) AS (access_date, opened, closed)",
    )
    date_spine = (
        changes.groupBy("target_system")
        .agg(expr("sequence(date(min(ts)), date(max(ts))) AS days"))
        .selectExpr(
            "target_system",
            "explode(days) AS access_date",
            "0 AS opened",
            "0 AS closed",
        )
    )
    daily_counts = (
        date_spine.unionByName(period_events.filter("access_date IS NOT NULL"))
        .groupBy("target_system", "access_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # Window partitions stay small because each system has only one row per day here.
    cumulative_window = Window.partitionBy("target_system").orderBy("access_date")
    return daily_counts.withColumn(
        "open_at_end", F.sum(expr("opened - closed")).over(cumulative_window)
    )


def find_duty_overlaps(changes: DataFrame) -> DataFrame:
    """Find intervals in which a principal held both the submit and approve roles for the same team.

    Periods of the same role never overlap, so at its start a period can overlap only the latest period of the other
    role. A single sweep ordered by start time therefore finds every pair without a self-join.
    """
    periods = (
        build_access_periods(
            changes.filter(col("entitlement_id").rlike(_DUTY_ROLE_PATTERN))
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
        .select(
            "target_system",
            "principal_id",
            regexp_extract("entitlement_id", _DUTY_ROLE_PATTERN, 1).alias("duty_scope"),
            regexp_extract("entitlement_id", _DUTY_ROLE_PATTERN, 2).alias("duty"),
            struct("valid_from", "grant_request_id", "valid_to").alias("period"),
        )
    )
    candidate_pairs = with_running_aggregates(
        periods,
        ["target_system", "principal_id", "duty_scope"],
        ["period"],
        submit=running_max("CASE WHEN duty = 'SUBMIT' THEN period END"),
        approve=running_max("CASE WHEN duty = 'APPROVE' THEN period END"),
    )
    return (
        candidate_pairs.filter("submit IS NOT NULL AND approve IS NOT NULL")
        .selectExpr(
            "submit.grant_request_id AS submit_request_id",
            "approve.grant_request_id AS approve_request_id",
            "principal_id",
            "duty_scope",
            "period.valid_from AS overlap_from",
            "least(submit.valid_to, approve.valid_to) AS overlap_to",
        )
        .filter("overlap_to IS NULL OR overlap_to > overlap_from")
    )
