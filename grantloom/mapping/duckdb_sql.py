"""Independent DuckDB SQL reference implementations of the mapping queries, used for expected results in tests."""

from grantloom.functions.duckdb_sql import (
    CAPABILITIES,
    slug,
    text,
    format_timestamp_sql,
    title,
    upper,
)

CATALOG_ENTRIES_CTE = """
    entries AS (
        SELECT * REPLACE (coalesce(title, '') AS title) FROM app_catalog
        WHERE entry_kind IN ('app', 'group', 'folder') AND entry_path IS NOT NULL
        QUALIFY catalog_id = min(catalog_id) OVER (PARTITION BY entry_kind, entry_path)
    )"""

CMS_ROLE_HOLDERS = f"""
    WITH RECURSIVE {CAPABILITIES}
    SELECT role_id, user_id, {title("role_id")} || ' Role Member' AS entitlement_name, user_login AS principal_name,
           user_email AS email, count(*) OVER (PARTITION BY role_id) AS role_holders
    FROM (SELECT DISTINCT names[1] AS role_id, user_id FROM capabilities WHERE len(names) > 0)
    JOIN wp_users ON id = user_id"""

SCAN_QUERY_GROUPS = f"""
    SELECT department_id::VARCHAR AS resource_id, 'Department ' || department_id AS display_name, '' AS description,
           'group' AS trait, count(*)::VARCHAR AS headcount, count(DISTINCT manager_id)::VARCHAR AS managers,
           {format_timestamp_sql("min(hire_date)")} AS first_hire
    FROM employees WHERE department_id IS NOT NULL GROUP BY department_id"""

DERIVE_COLUMNS = """
    SELECT employee_id, 'user/' || employee_id || ' ' || last_name AS label, manager_id IS NULL AS is_top,
           coalesce(department_id <> 10, true) AS outside_head_office, strftime(hire_date, '%Y%m')::INT AS hire_month,
           CASE WHEN NOT suffix(job_id, '_LEAD') THEN 'staff'
                WHEN hire_date < '2020-01-01' THEN 'senior_lead' ELSE 'lead' END AS tier,
           split_part(email, '@', 1) AS mailbox
    FROM employees"""

USER_EMAILS_LOGINS = """
    SELECT id::VARCHAR AS resource_id, contact_kind,
           (row_number() OVER (PARTITION BY id, contact_kind ORDER BY place) - 1)::INT AS entry_no, contact, is_primary
    FROM (
        SELECT id, 'email' AS contact_kind, 1 AS place, email AS contact, true AS is_primary FROM app_users
        UNION ALL SELECT id, 'email', 2, alt_email, false FROM app_users
        UNION ALL SELECT id, 'login', 1, coalesce(username, ''), NULL FROM app_users
        UNION ALL SELECT id, 'alias', 1, login_alias, NULL FROM app_users
        UNION ALL SELECT id, 'alias', 2, email, NULL FROM app_users
    ) WHERE contact <> '' OR contact_kind = 'login'"""

USER_STATUS_ACCOUNT_TYPE = """
    SELECT id::VARCHAR AS resource_id,
           CASE WHEN lower(u.status) IN ('active', 'enabled') THEN 'enabled'
                WHEN lower(u.status) IN ('disabled', 'inactive', 'suspended', 'locked') THEN 'disabled'
                WHEN lower(u.status) = 'deleted' THEN 'deleted' ELSE 'unspecified' END AS status,
           coalesce(status_reason, '') AS status_details,
           if(lower(u.account_type) IN ('service', 'system'), lower(u.account_type), 'human') AS account_type,
           coalesce(lower(u.account_type) NOT IN ('user', 'human', 'service', 'system'), true) AS type_defaulted
    FROM app_users u"""

CATALOG_RESOURCES = f"""
    WITH {CATALOG_ENTRIES_CTE}
    SELECT entry_kind AS resource_type, entry_path AS resource_id, title AS display_name,
           CASE entry_kind WHEN 'app' THEN 'app' WHEN 'group' THEN 'group,role' ELSE '' END AS type_traits,
           nullif(entry_kind, 'folder') AS trait, if(entry_kind = 'app', {text("help_url")}, NULL) AS help_url,
           if(entry_kind = 'folder', NULL, {text("owner_id")}) AS profile_owner
    FROM entries"""

STATIC_ENTITLEMENTS = f"""
    WITH {CATALOG_ENTRIES_CTE}
    SELECT 'group:' || entry_path || ':member' AS entitlement_id, title || ' Member' AS display_name, 'member' AS slug,
           'assignment' AS purpose, 'user,group,user' AS grantable_to, false AS immutable
    FROM entries WHERE entry_kind = 'group'
    UNION ALL
    SELECT 'group:' || entry_path || ':owner', title || ' Owner', 'group-owner', 'unspecified', 'user', true
    FROM entries WHERE entry_kind = 'group'"""

DYNAMIC_ENTITLEMENTS = f"""
    WITH {CATALOG_ENTRIES_CTE}
    SELECT p.catalog_id, 'app:' || entry_path || ':' || p.perm_key AS entitlement_id,
           concat(e.title, ' ', p.perm_label) AS display_name, {slug(text("p.perm_label"))} AS slug,
           if(p.purpose IN ('assignment', 'permission'), p.purpose, 'unspecified') AS purpose
    FROM app_catalog p JOIN entries e USING (entry_path)
    WHERE e.entry_kind = 'app' AND p.perm_key <> '' AND p.retired IN ('0', 'f', 'F', 'false', 'False', 'FALSE')"""

GRANTS_BY_SCOPE = """
    SELECT entry_path AS resource_id, access_level AS entitlement_key, user_id::VARCHAR AS principal_id,
           count(*) AS source_rows
    FROM user_access JOIN (SELECT DISTINCT entry_path FROM app_catalog WHERE entry_kind = 'app')
      ON split_part(entry_path, '/', 1) = split_part(scope_path, '/', 1)
     AND prefix(entry_path || '/', scope_path || '/')
    WHERE scope_path <> '' AND access_level <> '' GROUP BY ALL"""

GRANTS_EVERY_RESOURCE = """
    SELECT resource_id, username AS principal_id, 'privilege:' || resource_id || ':assigned:user:' || username grant_id
    FROM (
        SELECT username, unnest((
            SELECT list(privilege_name) FROM system_privilege_map
            WHERE privilege_name IN (SELECT privilege FROM dba_sys_privs WHERE grantee = 'PUBLIC')
        )) AS resource_id
        FROM dba_users WHERE account_status = 'OPEN'
    )"""

GRANTS_UNION = """
    WITH listed AS (SELECT * FROM dba_role_privs WHERE granted_role IN (SELECT role_name FROM dba_roles))
    SELECT 'role:' || granted_role || ':assigned' AS entitlement_id, 'user' AS principal_type, grantee AS principal_id
    FROM listed JOIN dba_users ON grantee = username
    UNION ALL
    SELECT 'role:' || granted_role || ':admin', 'user', grantee
    FROM listed JOIN dba_users ON grantee = username WHERE admin_option = 'YES'
    UNION ALL
    SELECT 'role:' || granted_role || ':assigned', 'role', grantee FROM listed JOIN dba_roles ON grantee = role_name"""

GRANTS_BY_PATTERN = f"""
    SELECT 'account' AS resource_type, username AS resource_id, 'owner' AS entitlement_key, id::VARCHAR AS principal_id,
           count(*) AS source_rows
    FROM (SELECT id, {upper("trim(username, ' ')")} AS login FROM app_users)
    JOIN (SELECT username, {upper("username")} AS shouted FROM dba_users) ON contains(shouted, login)
    WHERE login <> '' GROUP BY ALL
    UNION ALL
    SELECT 'entry', entry_path, access_level, user_id::VARCHAR, count(*)
    FROM user_access JOIN (SELECT DISTINCT entry_path FROM app_catalog) ON entry_path LIKE scope_path
    WHERE scope_path <> '' AND access_level <> '' GROUP BY ALL"""

GRANTS_BY_SENIORITY = """
    SELECT DISTINCT hired.department_id || '/' || year(hired.hire_date) AS resource_id, 'certifier' AS entitlement_key,
           leads.employee_id::VARCHAR AS principal_id
    FROM employees leads JOIN employees hired ON hired.department_id = leads.department_id
    WHERE suffix(leads.job_id, '_LEAD') AND year(hired.hire_date) > year(leads.hire_date)"""

GRANTS_BY_ROLE_FAMILY = """
    SELECT role_name AS resource_id, 'steward' AS entitlement_key, grantee AS principal_id, count(*) AS source_rows
    FROM dba_role_privs JOIN dba_users ON grantee = username JOIN dba_roles ON starts_with(role_name, granted_role[:-6])
    WHERE suffix(granted_role, '_OWNER') AND role_name <> granted_role GROUP BY ALL"""
