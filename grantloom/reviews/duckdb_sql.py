"""Independent DuckDB reference queries that tests compare the access review reports against."""

from grantloom.functions.duckdb_sql import CAPABILITIES
from grantloom.identity.duckdb_sql import ACCOUNTS, normalize_contact_sql
from grantloom.roles.duckdb_sql import CATALOG_ROWS_CTE, HOLDINGS_CTE, LISTED_NAMES_CTE
from grantloom.sync.duckdb_sql import database_grants

HIDDEN_ROLES = f"""
    WITH RECURSIVE {CAPABILITIES},
    taken AS (FROM capabilities WHERE len(names) > 0 AND user_id IN (SELECT id FROM wp_users))
    SELECT *, (SELECT min(names[1]) FROM taken WHERE taken.user_id = missed.user_id) AS synced_role,
           role_name IN (SELECT names[1] FROM taken) AS role_is_synced
    FROM (SELECT user_id, unnest(names) AS role_name FROM taken EXCEPT SELECT user_id, names[1] FROM taken) missed"""

DANGLING_REFERENCES = """
    WITH grantees AS (SELECT username FROM dba_users UNION ALL FROM dba_roles UNION ALL SELECT 'PUBLIC')
    SELECT *, count(*) AS row_count FROM (
        SELECT 'cms_user' AS check_name, user_id::VARCHAR AS missing_value
        FROM wp_usermeta WHERE user_id NOT IN (SELECT id FROM wp_users)
        UNION ALL SELECT 'app_user', user_id::VARCHAR FROM user_access WHERE user_id NOT IN (SELECT id FROM app_users)
        UNION ALL SELECT 'role_grantee', grantee FROM dba_role_privs WHERE grantee NOT IN (FROM grantees)
        UNION ALL SELECT 'privilege_grantee', grantee FROM dba_sys_privs WHERE grantee NOT IN (FROM grantees)
        UNION ALL SELECT 'role', granted_role FROM dba_role_privs WHERE granted_role NOT IN (FROM dba_roles)
        UNION ALL SELECT 'privilege', privilege FROM dba_sys_privs WHERE privilege NOT IN (FROM system_privilege_map)
    ) GROUP BY ALL"""

ORPHAN_ACCOUNTS = f"""
    WITH {CATALOG_ROWS_CTE}, staff AS (SELECT {normalize_contact_sql("email")} AS address FROM employees)
    SELECT 'cms' AS app_name, id::VARCHAR AS account_id, id IN (
        SELECT user_id FROM wp_usermeta WHERE meta_key = 'wp_capabilities' AND meta_value NOT IN ('', 'a:0:{{}}')
    ) AS has_access
    FROM wp_users WHERE ({normalize_contact_sql("user_email")} IN (FROM staff)) IS NOT TRUE
    UNION ALL
    SELECT 'app', id::VARCHAR, id IN (SELECT user_id FROM user_access) FROM app_users
    WHERE ({normalize_contact_sql("email")} IN (FROM staff) OR {normalize_contact_sql("alt_email")} IN (FROM staff)) IS NOT TRUE
    UNION ALL
    SELECT 'database', username, username IN (SELECT grantee FROM catalog_rows) FROM dba_users
    WHERE ({normalize_contact_sql("username")} IN (SELECT split_part(address, '@', 1) FROM staff)) IS NOT TRUE"""

ACCESS_REVIEW_WORKLIST = f"""
    WITH {ACCOUNTS}, {HOLDINGS_CTE}
    SELECT username, granted_role, is_admin, account_status = 'OPEN' AS account_open, employee_id,
           CASE WHEN manager_id <> employee_id AND manager_id IN (SELECT employee_id FROM employees)
                THEN manager_id END AS reviewer_id
    FROM holdings JOIN accounts USING (username)"""

ENTITLEMENT_HOLDER_COUNTS = f"""
    WITH {CATALOG_ROWS_CTE}, {LISTED_NAMES_CTE}
    SELECT resource_type, resource_id, entitlement_key, count(username) AS holders,
           count(*) FILTER (account_status <> 'OPEN') AS closed_holders, max(last_login) AS last_holder_login
    FROM (SELECT *, unnest(['assigned', 'admin']) AS entitlement_key FROM listed_names)
    LEFT JOIN ({database_grants("catalog_rows")}) USING (resource_type, resource_id, entitlement_key)
    LEFT JOIN dba_users ON username = principal_id GROUP BY ALL"""

DORMANT_ADMINS = f"""
    WITH {CATALOG_ROWS_CTE}, idle AS (
        SELECT username, date_sub('day', coalesce(last_login, created), TIMESTAMP '2025-01-01') AS idle_days,
               last_login IS NULL AS never_logged_in
        FROM dba_users WHERE account_status = 'OPEN' AND idle_days >= 90
    )
    SELECT idle.*, count(DISTINCT resource_id) FILTER (resource_type = 'role') AS admin_roles,
           count(DISTINCT resource_id) FILTER (resource_type = 'privilege') AS admin_privileges
    FROM idle JOIN catalog_rows ON grantee = username AND admin_option = 'YES' GROUP BY ALL"""

TOP_PRIVILEGED_ACCOUNTS = f"""
    WITH {ACCOUNTS}, {CATALOG_ROWS_CTE}, counted AS (
        SELECT department_id, username, count(DISTINCT (resource_type, resource_id)) AS holdings,
               count(DISTINCT (resource_type, resource_id)) FILTER (admin_option = 'YES') AS admin_holdings
        FROM accounts JOIN catalog_rows ON grantee = username WHERE department_id IS NOT NULL GROUP BY ALL
    )
    SELECT department_id,
           (row_number() OVER (PARTITION BY department_id ORDER BY -admin_holdings, -holdings, username))::INT rank_no,
           username, admin_holdings, holdings
    FROM counted WHERE admin_holdings > 0 QUALIFY rank_no <= 3"""

ACCESS_ROLLUP = f"""
    WITH {ACCOUNTS}, {HOLDINGS_CTE}
    SELECT CASE grouping(department_id, job_id) WHEN 0 THEN 'department_job' WHEN 1 THEN 'department'
                WHEN 2 THEN 'job' ELSE 'all' END AS grouped_by,
           department_id, job_id, count(DISTINCT username) AS accounts, count(granted_role) AS holdings,
           count(*) FILTER (is_admin) AS admin_holdings, count(DISTINCT granted_role) AS distinct_roles
    FROM accounts LEFT JOIN holdings USING (username) WHERE employee_id IS NOT NULL
    GROUP BY CUBE (department_id, job_id) HAVING count(*) > 0"""

PEER_OUTLIER_GRANTS = f"""
    WITH {ACCOUNTS}, {HOLDINGS_CTE}
    SELECT username, granted_role, department_id,
           count(*) OVER (PARTITION BY department_id, granted_role) AS peer_holders, peers
    FROM (SELECT *, count(*) OVER (PARTITION BY department_id) AS peers FROM accounts WHERE department_id IS NOT NULL)
    JOIN holdings USING (username) QUALIFY 20 * peer_holders <= peers"""

JOB_BASELINE_GAPS = f"""
    WITH {ACCOUNTS}, {HOLDINGS_CTE}, staffed AS (
        SELECT username, job_id, count(*) OVER (PARTITION BY job_id) AS job_accounts
        FROM accounts WHERE account_status = 'OPEN' AND employee_id IS NOT NULL
    ), baseline AS (
        SELECT job_id, granted_role, count(*) AS job_holders FROM staffed JOIN holdings USING (username)
        GROUP BY ALL HAVING 5 * count(*) >= 4 * max(job_accounts)
    )
    SELECT username, granted_role AS missing_role, job_id, job_holders, job_accounts
    FROM staffed JOIN baseline USING (job_id) ANTI JOIN holdings USING (username, granted_role)"""
