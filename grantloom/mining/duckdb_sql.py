"""Independent DuckDB SQL reference queries that the tests use to verify role mining results."""

from grantloom.roles.duckdb_sql import HOLDINGS_CTE

IDENTICAL_ACCESS_PROFILES = f"""
    WITH {HOLDINGS_CTE}, profiles AS (
        SELECT username, list(granted_role ORDER BY granted_role) AS roles, count(granted_role) AS role_count
        FROM dba_users LEFT JOIN holdings USING (username) GROUP BY ALL
    )
    SELECT username, min(username) OVER alike AS profile_id, count(*) OVER alike AS profile_users, role_count
    FROM profiles WINDOW alike AS (PARTITION BY roles)"""

SIMILAR_ROLES = f"""
    WITH {HOLDINGS_CTE}, held AS (
        SELECT *, count(*) OVER (PARTITION BY granted_role) AS holders
        FROM holdings WHERE granted_role IN (FROM dba_roles) QUALIFY holders >= 5
    )
    SELECT a.granted_role AS role_a, b.granted_role AS role_b, count(*) AS shared_holders,
           count(*) / (a.holders + b.holders - count(*)) AS similarity
    FROM held a JOIN held b ON a.username = b.username AND a.granted_role < b.granted_role
    GROUP BY a.granted_role, b.granted_role, a.holders, b.holders HAVING 9 * count(*) >= 4 * (a.holders + b.holders)"""

ROLE_BUNDLES = f"""
    WITH RECURSIVE {HOLDINGS_CTE}, frequent(roles, username) AS (
        SELECT []::VARCHAR[], username FROM dba_users
        UNION ALL
        SELECT roles || [granted_role], username FROM frequent JOIN holdings USING (username)
        WHERE len(roles) = 0 OR granted_role > roles[-1]
        QUALIFY 50 * count(*) OVER (PARTITION BY roles, granted_role) >= greatest(500, (SELECT count(*) FROM dba_users))
    )
    SELECT array_to_string(roles, ',') AS bundle, len(roles)::INT AS role_count, len(users) AS holders,
           len(users) / (SELECT count(*) FROM dba_users) AS support
    FROM (SELECT roles, list(username ORDER BY username) AS users FROM frequent WHERE len(roles) > 1 GROUP BY ALL)
    QUALIFY len(roles) = max(len(roles)) OVER (PARTITION BY users)"""
