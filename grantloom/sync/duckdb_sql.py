"""Independent DuckDB reference queries that tests compare sync results against."""

from grantloom.functions.duckdb_sql import (
    CAPABILITIES,
    text,
    format_timestamp_sql,
    title,
)
from grantloom.mapping.duckdb_sql import (
    CATALOG_RESOURCES,
    DYNAMIC_ENTITLEMENTS,
    GRANTS_BY_SCOPE,
)
from grantloom.roles.duckdb_sql import CATALOG_ROWS_CTE, LISTED_NAMES_CTE


def database_grants(catalog_relation: str) -> str:
    """Build SQL for the grants that a sync derives from a relation with the ``catalog_rows`` schema."""
    return f"""
        SELECT DISTINCT resource_type, resource_id,
               unnest(if(admin_option = 'YES', ['assigned', 'admin'], ['assigned'])) AS entitlement_key,
               grantee AS principal_id
        FROM {catalog_relation} JOIN listed_names USING (resource_type, resource_id) JOIN dba_users ON grantee = username"""


SYNC_CMS_SNAPSHOT = f"""
    WITH RECURSIVE {CAPABILITIES},
    held AS (SELECT DISTINCT names[1] AS role_id, user_id FROM capabilities WHERE len(names) > 0),
    roles AS (SELECT role_id, {title("role_id")} AS shown FROM held GROUP BY role_id)
    SELECT 'resource' AS record_kind, 'user:' || id AS object_id, user_login AS display_name, user_email AS description
    FROM wp_users
    UNION ALL SELECT 'resource', 'role:' || role_id, shown, 'Wordpress role for user' FROM roles
    UNION ALL SELECT 'entitlement', 'role:' || role_id || ':member', shown || ' Role Member',
                     'Member of the ' || shown || ' role' FROM roles
    UNION ALL SELECT 'grant', 'role:' || role_id || ':member:user:' || id, NULL, NULL
              FROM held JOIN wp_users ON id = user_id"""

SYNC_RESUME_AFTER_STOP = f"""
    WITH {CATALOG_ROWS_CTE}, {LISTED_NAMES_CTE}
    SELECT *, concat_ws(':', resource_type, resource_id, entitlement_key, 'user', principal_id) AS grant_id
    FROM ({database_grants("catalog_rows")})"""

SYNC_DATABASE_SNAPSHOT = f"""
    WITH {LISTED_NAMES_CTE}
    SELECT 'resource' AS record_kind, 'user:' || username AS object_id, username AS display_name,
           if(account_status = 'OPEN', 'enabled', 'disabled') AS status,
           if(account_status = 'OPEN', '', account_status) AS status_details, NULL::VARCHAR AS purpose
    FROM dba_users
    UNION ALL SELECT 'resource', resource_type || ':' || resource_id, resource_id, NULL, NULL, NULL FROM listed_names
    UNION ALL
    SELECT 'entitlement', concat_ws(':', resource_type, resource_id, kind), resource_id || ending, NULL, NULL, purpose
    FROM listed_names JOIN (VALUES
        ('role', 'assigned', ' Role Member', 'assignment'), ('role', 'admin', ' Role Admin', 'permission'),
        ('privilege', 'assigned', ' privileges', 'assignment'), ('privilege', 'admin', ' Privilege Admin', 'permission')
    ) templates(resource_type, kind, ending, purpose) USING (resource_type)
    UNION ALL SELECT 'grant', grant_id, NULL, NULL, NULL, NULL FROM ({SYNC_RESUME_AFTER_STOP})"""

SYNC_APP_SNAPSHOT = f"""
    SELECT id::VARCHAR AS resource_id, {text("username")} AS display_name,
           concat(department, ' department user') AS description, nullif(email, '') AS primary_email,
           lower(primary_email) AS second_email, 'enabled' AS status, {format_timestamp_sql("created_at")} AS joined_date,
           {title("first_name")} || ' ' || {title("last_name")} AS full_name,
           'user:' || id || ':access' AS entitlement_id, 'unspecified' AS purpose,
           if(user_id IS NULL, NULL, entitlement_id || ':user:' || id) AS grant_id
    FROM app_users u LEFT JOIN (SELECT DISTINCT user_id FROM user_access WHERE access_level = 'basic') ON user_id = id
    WHERE u.status = 'active'"""

SYNC_HR_DIRECTORY = f"""
    SELECT employee_id::VARCHAR AS resource_id, concat(first_name, ' ', last_name) AS display_name, '' AS description,
           email AS login, nullif(email, '') AS primary_email, 'enabled' AS status, 'detailed status' AS status_details,
           'human' AS account_type, {format_timestamp_sql("hire_date")} AS hire_date, {text("manager_id")} AS manager_id,
           {text("department_id")} AS department_id, job_id
    FROM employees"""

SYNC_ALL_SYSTEMS = f"""
    WITH objects AS (
        SELECT 'cms' AS app_name, record_kind, object_id FROM ({SYNC_CMS_SNAPSHOT})
        UNION ALL SELECT 'database', record_kind, object_id FROM ({SYNC_DATABASE_SNAPSHOT})
        UNION ALL SELECT 'app', unnest(['resource', 'entitlement', if(grant_id IS NULL, NULL, 'grant')]), 'user'
                  FROM ({SYNC_APP_SNAPSHOT})
        UNION ALL SELECT 'hr', 'resource', 'user' FROM employees
    )
    SELECT types.*, count(*) FILTER (record_kind = 'resource') AS resource_count,
           count(*) FILTER (record_kind = 'entitlement') AS entitlement_count,
           count(*) FILTER (record_kind = 'grant') AS grant_count
    FROM (VALUES
        ('cms', 'user', 'User', 'user'), ('cms', 'role', 'Role', 'role'), ('app', 'user', 'User', 'user'),
        ('hr', 'user', 'User', 'user'), ('database', 'user', 'User', 'user'), ('database', 'role', 'Role', 'role'),
        ('database', 'privilege', 'Privilege', '')
    ) types(app_name, resource_type, display_name, traits)
    LEFT JOIN objects ON objects.app_name = types.app_name AND split_part(object_id, ':', 1) = resource_type
    GROUP BY ALL"""

SYNC_CUSTOM_MAPPING = f"""
    WITH resources AS (
        SELECT resource_type, resource_id, display_name FROM ({CATALOG_RESOURCES})
        UNION ALL SELECT 'user', id::VARCHAR, {text("username")} FROM app_users
    )
    SELECT 'catalog' AS app_name, * FROM (
        SELECT 'resource' AS record_kind, resource_type || ':' || resource_id AS object_id, *, NULL AS principal_id
        FROM resources
        UNION ALL
        SELECT 'entitlement', 'group:' || resource_id || unnest([':member', ':owner']), 'group', resource_id,
               display_name || unnest([' Member', ' Owner']), NULL
        FROM resources WHERE resource_type = 'group'
        UNION ALL
        SELECT 'entitlement', entitlement_id, 'app', min(entry_path), arg_min(display_name, (entry_path, display_name)),
               NULL
        FROM ({DYNAMIC_ENTITLEMENTS}) JOIN app_catalog USING (catalog_id) GROUP BY entitlement_id
        UNION ALL
        SELECT 'grant', concat_ws(':', 'app', resource_id, entitlement_key, 'user', principal_id), 'app', resource_id,
               NULL, principal_id
        FROM ({GRANTS_BY_SCOPE})
    )"""

UNRESOLVED_GRANTS = f"""
    SELECT 'catalog' AS app_name, 'app:' || resource_id || ':' || entitlement_key AS entitlement_id,
           'user' AS principal_type, principal_id, if(id IS NULL, 'unknown_principal', 'unknown_entitlement') AS problem
    FROM ({GRANTS_BY_SCOPE}) LEFT JOIN app_users ON id::VARCHAR = principal_id
    WHERE id IS NULL
       OR entitlement_id NOT IN (SELECT offered.entitlement_id FROM ({DYNAMIC_ENTITLEMENTS}) offered)"""

SYNC_INCREMENTAL_CURSOR = f"""
    WITH RECURSIVE {CAPABILITIES}
    SELECT names[1] AS role_id, user_id, min(umeta_id) AS first_umeta_id, max(umeta_id) AS last_umeta_id,
           count(*) AS source_rows
    FROM capabilities JOIN wp_users ON id = user_id WHERE len(names) > 0 GROUP BY ALL"""

PERSON_ACCESS_INVENTORY = f"""
    WITH grants(app_name, entitlement_id, principal_id, account_status, email, login) AS (
        SELECT 'cms', 'role:' || role_id || ':member', id::VARCHAR, 'enabled', user_email, user_login
        FROM ({SYNC_INCREMENTAL_CURSOR}) JOIN wp_users ON id = user_id
        UNION ALL
        SELECT 'app', entitlement_id, resource_id, status, primary_email, NULL
        FROM ({SYNC_APP_SNAPSHOT}) WHERE grant_id IS NOT NULL
        UNION ALL
        SELECT 'database', concat_ws(':', resource_type, resource_id, entitlement_key), username,
               if(account_status = 'OPEN', 'enabled', 'disabled'), NULL, username
        FROM ({SYNC_RESUME_AFTER_STOP}) JOIN dba_users ON username = principal_id
    ), staff AS (
        SELECT employee_id AS id, nullif(lower(trim(email, ' ')), '') AS address,
               nullif(lower(trim(split_part(email, '@', 1), ' ')), '') AS mailbox FROM employees
    ), owned AS (
        SELECT *, (SELECT min(id) FROM staff WHERE address = lower(trim(email, ' '))) AS by_email,
               (SELECT min(id) FROM staff WHERE mailbox = lower(trim(login, ' '))) AS by_login FROM grants
    )
    SELECT app_name, entitlement_id, principal_id, account_status, employee_id, matched_by,
           if(employee_id IS NULL, NULL, count(*) OVER person) AS person_grants,
           if(employee_id IS NULL, NULL, count(DISTINCT app_name) OVER person) AS person_systems
    FROM (SELECT *, coalesce(by_email, by_login) AS employee_id,
                 CASE WHEN by_email IS NOT NULL THEN 'email' WHEN by_login IS NOT NULL THEN 'login' END AS matched_by
          FROM owned)
    WINDOW person AS (PARTITION BY employee_id)"""
