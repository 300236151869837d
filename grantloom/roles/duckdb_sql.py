"""Independent DuckDB reference queries that tests compare the nested role reports against."""

HOLDINGS_CTE = """
    holdings AS (
        SELECT username, granted_role, coalesce(bool_or(admin_option = 'YES'), false) AS is_admin
        FROM dba_role_privs JOIN dba_users ON grantee = username GROUP BY ALL
    )"""

CATALOG_ROWS_CTE = """
    catalog_rows AS (
        SELECT 'role' AS resource_type, granted_role AS resource_id, grantee, admin_option FROM dba_role_privs
        UNION ALL SELECT 'privilege', privilege, grantee, admin_option FROM dba_sys_privs
    )"""

LISTED_NAMES_CTE = """
    listed_names AS (
        SELECT 'role' AS resource_type, role_name AS resource_id FROM dba_roles
        UNION ALL SELECT 'privilege', privilege_name FROM system_privilege_map
    )"""


def _reachability_cte(origins_sql: str) -> str:
    """Build the ``reached`` CTE: roles reachable from each origin via one or more grants, by breadth-first search."""
    return f"""
    levels(origin, depth, frontier, seen) AS (
        SELECT origin, 0, [origin], []::VARCHAR[] FROM ({origins_sql}) starts(origin)
        UNION ALL
        SELECT origin, depth + 1, list(DISTINCT granted_role), any_value(seen) || list(DISTINCT granted_role)
        FROM (SELECT *, unnest(frontier) AS grantee FROM levels) JOIN dba_role_privs USING (grantee)
        WHERE NOT list_contains(seen, granted_role) GROUP BY origin, depth
    ), reached AS (SELECT origin, unnest(frontier) AS name, depth FROM levels WHERE depth > 0)"""


_USER_REACHABILITY_CTE = _reachability_cte("SELECT username FROM dba_users")

ROLE_CLOSURE = f"""
    WITH RECURSIVE {_reachability_cte("FROM dba_roles")}
    SELECT origin AS role_name, name AS included_role, depth FROM reached WHERE name <> origin"""

ROLE_CYCLES = """
    WITH RECURSIVE edges AS (
        SELECT grantee, granted_role FROM dba_role_privs
        WHERE grantee IN (FROM dba_roles) AND granted_role IN (FROM dba_roles)
    ), paths(origin, name) AS (
        FROM edges UNION SELECT origin, granted_role FROM paths JOIN edges ON grantee = name
    )
    SELECT there.origin AS role_name, min(there.name) AS cycle_id, count(*) AS cycle_size
    FROM paths there JOIN paths back ON back.origin = there.name AND back.name = there.origin GROUP BY ALL"""

EFFECTIVE_PRIVILEGES = f"""
    WITH RECURSIVE {_USER_REACHABILITY_CTE}
    SELECT origin AS username, privilege, min(depth) AS depth, count(DISTINCT name) AS source_count,
           coalesce(bool_or(admin_option = 'YES'), false) AS can_grant
    FROM (FROM reached UNION ALL SELECT username, username, 0 FROM dba_users) JOIN dba_sys_privs ON grantee = name
    GROUP BY ALL"""

# Any shortest path is valid, so this returns only the (user, role) pairs and their depths.
INHERITED_ROLE_DEPTHS = f"""
    WITH RECURSIVE {_USER_REACHABILITY_CTE}
    SELECT origin AS username, name AS inherited_role, depth FROM reached WHERE depth > 1 AND name <> origin"""

REDUNDANT_ROLE_GRANTS = f"""
    WITH RECURSIVE {HOLDINGS_CTE}, {_reachability_cte("SELECT DISTINCT granted_role FROM dba_role_privs")}
    SELECT held.username, held.granted_role, min(origin) AS via_role, count(*) AS via_count, held.is_admin AS has_admin
    FROM holdings via JOIN reached ON origin = via.granted_role AND name <> origin
    JOIN holdings held ON held.username = via.username AND held.granted_role = name GROUP BY ALL"""

DUTY_CONFLICTS = f"""
    WITH RECURSIVE {_USER_REACHABILITY_CTE},
    submits AS (SELECT origin, name[:-8] AS duty_scope, depth FROM reached WHERE suffix(name, '_SUBMIT'))
    SELECT username, duty_scope, submits.depth AS submit_depth, approves.depth AS approve_depth,
           account_status = 'OPEN' AS account_open
    FROM submits JOIN reached approves ON approves.origin = submits.origin AND name = duty_scope || '_APPROVE'
    JOIN dba_users ON username = submits.origin WHERE duty_scope <> ''"""

REVOCATION_IMPACT = f"""
    WITH RECURSIVE {HOLDINGS_CTE},
    scenarios AS (SELECT username, granted_role AS cut FROM holdings UNION ALL SELECT username, NULL FROM dba_users),
    kept(username, cut, name) AS (
        SELECT username, cut, username FROM scenarios
        UNION
        SELECT username, cut, granted_role FROM kept JOIN dba_role_privs ON grantee = name
        WHERE name <> username OR granted_role IS DISTINCT FROM cut
    ), sizes AS (
        SELECT username, cut, count(DISTINCT name) AS names, count(DISTINCT privilege) AS rights
        FROM kept LEFT JOIN dba_sys_privs ON grantee = name GROUP BY ALL
    )
    SELECT username, after_cut.cut AS granted_role, whole.names - after_cut.names AS roles_lost,
           whole.rights - after_cut.rights AS privileges_lost
    FROM sizes after_cut JOIN sizes whole USING (username) WHERE whole.cut IS NULL AND after_cut.cut IS NOT NULL"""

EXACT_ROLE_REACH = f"""
    WITH RECURSIVE {_USER_REACHABILITY_CTE}
    SELECT role_name, count(*) FILTER (depth = 1) AS direct_users, count(origin) AS users
    FROM dba_roles LEFT JOIN reached ON name = role_name GROUP BY ALL"""
