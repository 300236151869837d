"""Independent DuckDB SQL reference implementations of the request log reports, used by the tests."""

from grantloom.provisioning.duckdb_sql import REQUESTS_CTE

CHANGES = """
    changes AS (
        SELECT DISTINCT * FROM access_requests
        WHERE action IN ('grant', 'revoke') AND target_system <> '' AND principal_id <> '' AND entitlement_id <> ''
    )"""

_ACCESS_WINDOW = "in_order AS (PARTITION BY target_system, principal_id, entitlement_id ORDER BY ts, request_id)"

# Keep only state transitions (requests whose action differs from the previous one), so grants and revokes alternate.
_PERIODS = f"""{CHANGES},
    turns AS (
        SELECT *, row_number() OVER in_order AS n,
               count(*) OVER (PARTITION BY target_system, principal_id, entitlement_id) AS total
        FROM changes WINDOW {_ACCESS_WINDOW} QUALIFY action <> lag(action, 1, 'revoke') OVER in_order
    ), periods AS (
        SELECT request_id AS grant_request_id, target_system, principal_id, entitlement_id, ts AS valid_from,
               lead(ts) OVER in_order AS valid_to, lead(request_id) OVER in_order AS revoke_request_id,
               coalesce(lead(n) OVER in_order - 1, total) - n AS repeat_grants
        FROM turns WINDOW {_ACCESS_WINDOW} QUALIFY action = 'grant'
    )"""

GRANT_HISTORY = f"WITH {_PERIODS} SELECT * FROM periods"

DAILY_ACCESS_GROWTH = f"""
    WITH {_PERIODS}, calendar AS (
        SELECT target_system, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS access_date
        FROM changes GROUP BY target_system
    )
    SELECT target_system, access_date, count(*) FILTER (valid_from::DATE = access_date) AS opened,
           count(*) FILTER (valid_to::DATE = access_date) AS closed,
           count(*) FILTER (valid_from::DATE <= access_date AND (valid_to::DATE > access_date) IS NOT FALSE) open_at_end
    FROM calendar LEFT JOIN periods USING (target_system) GROUP BY ALL"""

OVERLAPPING_DUTY_PERIODS = f"""
    WITH {_PERIODS}, duties AS (
        SELECT *, regexp_extract(entitlement_id, '^role:([^:]+)_(SUBMIT|APPROVE):assigned$', 1) AS duty_scope
        FROM periods WHERE target_system = 'database' AND duty_scope <> ''
    )
    SELECT s.grant_request_id AS submit_request_id, a.grant_request_id AS approve_request_id, principal_id, duty_scope,
           greatest(s.valid_from, a.valid_from) AS overlap_from, least(s.valid_to, a.valid_to) AS overlap_to
    FROM duties s JOIN duties a USING (principal_id, duty_scope)
    WHERE suffix(s.entitlement_id, '_SUBMIT:assigned') AND suffix(a.entitlement_id, '_APPROVE:assigned')
      AND (overlap_to > overlap_from) IS NOT FALSE"""

GRANT_STORE_MERGE = f"""
    WITH {REQUESTS_CTE}
    SELECT * FROM (
        SELECT resource_id AS role_id, principal_id, action = 'grant' AS active, ts AS changed_at, request_id
        FROM requests WHERE target_system = 'database' AND action IN ('grant', 'revoke') AND principal_id <> ''
                        AND resource_type = 'role' AND entitlement_key = 'assigned'
        UNION ALL SELECT granted_role, grantee, true, NULL, NULL FROM dba_role_privs
    ) QUALIFY row_number() OVER (
        PARTITION BY role_id, principal_id ORDER BY changed_at DESC NULLS LAST, request_id DESC) = 1"""

EXACT_ACTIVE_PRINCIPALS = """
    WITH addressed AS (
        SELECT *, ts::DATE AS made_on FROM access_requests WHERE target_system <> '' AND principal_id <> ''
    )
    SELECT target_system, request_date, count(DISTINCT request_id) FILTER (made_on = request_date) AS requests,
           count(DISTINCT principal_id) FILTER (made_on = request_date) AS principals_day,
           count(DISTINCT principal_id) AS principals_30d
    FROM (SELECT DISTINCT target_system, made_on AS request_date FROM addressed) JOIN addressed USING (target_system)
    WHERE request_date - made_on BETWEEN 0 AND 29 GROUP BY ALL"""

GRANTS_BY_REVIEW_WEEK = f"""
    WITH {_PERIODS}, weeks AS (
        SELECT target_system, unnest(generate_series(date_trunc('week', min(ts)), max(ts), INTERVAL 7 DAY))::DATE monday
        FROM changes GROUP BY target_system
    )
    SELECT monday || '/' || target_system AS resource_id, entitlement_id AS entitlement_key, principal_id,
           count(*) AS source_rows
    FROM weeks JOIN periods USING (target_system)
    WHERE valid_from::DATE <= monday + 6 AND (valid_to::DATE >= monday) IS NOT FALSE GROUP BY ALL"""
