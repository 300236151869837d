"""Independent DuckDB SQL reference queries that tests compare with the output of the provisioning jobs.

The ``fold`` CTEs are recursive and apply each key's requests sequentially.
"""

from grantloom.functions.duckdb_sql import serialize_name_sql
from grantloom.mapping.duckdb_sql import GRANTS_BY_SCOPE
from grantloom.roles.duckdb_sql import CATALOG_ROWS_CTE, LISTED_NAMES_CTE
from grantloom.sync.duckdb_sql import database_grants

REQUESTS_CTE = """
    requests AS (
        SELECT *, if(len(pieces) > 2, pieces[1], NULL) AS resource_type,
               if(len(pieces) > 2, pieces[2], NULL) AS resource_id,
               if(len(pieces) > 2, array_to_string(pieces[3:], ':'), NULL) AS entitlement_key,
               if(regexp_full_match(principal_id, '[0-9]+'), try_cast(principal_id AS BIGINT), NULL) AS user_id
        FROM (SELECT DISTINCT *, split(entitlement_id, ':') AS pieces FROM access_requests)
    )"""

_IS_CHANGE = "action IN ('grant', 'revoke')"
_IS_APP_CHANGE = f"target_system = 'app' AND {_IS_CHANGE} AND resource_type = 'user' AND entitlement_key = 'access'"
_IS_CMS_CHANGE = f"target_system = 'cms' AND {_IS_CHANGE} AND resource_type = 'role' AND entitlement_key = 'member'"
_IS_DATABASE_CHANGE = f"""
    target_system = 'database' AND {_IS_CHANGE} AND entitlement_key IN ('assigned', 'admin')
    AND regexp_full_match(principal_id, '[A-Za-z0-9_$#]+')
    AND (resource_type = 'role' AND regexp_full_match(resource_id, '[A-Za-z0-9_$#]+')
         OR resource_type = 'privilege' AND regexp_full_match(resource_id, '[A-Za-z0-9_$# ]+'))"""


def app_fold(order_by: str) -> str:
    """Build the ``fold`` CTE: each valid application request with its user's row count before and after it."""
    return f"""{REQUESTS_CTE},
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {order_by}, request_id) AS turn
        FROM requests WHERE {_IS_APP_CHANGE} AND user_id IS NOT NULL
    ), fold(user_id, turn, request_id, action, had, has) AS (
        SELECT user_id, 0::BIGINT, NULL::BIGINT, '', 0::BIGINT,
               (SELECT count(*) FROM user_access a WHERE a.user_id = queue.user_id)
        FROM queue WHERE turn = 1
        UNION ALL
        SELECT q.user_id, q.turn, q.request_id, q.action, has,
               CASE WHEN q.action = 'grant' THEN has + 1 WHEN has > 1 THEN has ELSE 0 END
        FROM fold JOIN queue q ON q.user_id = fold.user_id AND q.turn = fold.turn + 1
    )"""


def app_access_after_requests(order_by: str) -> str:
    """Build the query for the access table after applying the application requests, sorted by ``order_by``."""
    return f"""
    WITH RECURSIVE {app_fold(order_by)},
    emptied AS (SELECT user_id, max(turn) AS last_turn FROM fold WHERE has = 0 GROUP BY ALL)
    SELECT * FROM user_access ANTI JOIN emptied USING (user_id)
    UNION ALL
    SELECT user_id, 'basic', NULL, NULL FROM fold LEFT JOIN emptied USING (user_id)
    WHERE action = 'grant' AND turn > coalesce(last_turn, 0)"""


def _database_fold(order_by: str, predicate: str = "true") -> str:
    key_cols = "resource_type, resource_id, grantee"
    return f"""{REQUESTS_CTE}, {CATALOG_ROWS_CTE},
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}, request_id) AS turn
        FROM (SELECT *, principal_id AS grantee FROM requests) WHERE {_IS_DATABASE_CHANGE} AND {predicate}
    ), initial AS (
        SELECT {key_cols}, if(bool_or(admin_option = 'YES'), 'admin', 'member') AS state FROM catalog_rows GROUP BY ALL
    ), fold({key_cols}, turn, request_id, refused, state_before, state_after) AS (
        SELECT {key_cols}, 1::BIGINT, NULL::BIGINT, false, '', coalesce(state, 'none')
        FROM initial FULL JOIN (SELECT DISTINCT {key_cols} FROM queue) USING ({key_cols})
        UNION ALL
        SELECT {key_cols}, turn + 1, q.request_id,
               action = 'revoke' AND entitlement_key = 'admin' AND state_after = 'none', state_after,
               CASE action || ' ' || entitlement_key
                    WHEN 'grant assigned' THEN if(state_after = 'none', 'member', state_after)
                    WHEN 'grant admin' THEN 'admin'
                    WHEN 'revoke assigned' THEN 'none'
                    ELSE if(state_after = 'none', 'none', 'member') END
        FROM fold JOIN queue q USING ({key_cols}, turn)
    )"""


def database_holdings_after_requests(order_by: str, predicate: str = "true") -> str:
    """Build the query for grants held after the database requests matching ``predicate``, sorted by ``order_by``."""
    return f"""
    WITH RECURSIVE {_database_fold(order_by, predicate)}
    SELECT resource_type, resource_id, grantee, if(arg_max(state_after, turn) = 'admin', 'YES', 'NO') AS admin_option
    FROM fold GROUP BY ALL HAVING arg_max(state_after, turn) <> 'none'"""


ROUTE_REQUESTS = f"""
    WITH {REQUESTS_CTE}, routed AS (
        SELECT *, CASE
            WHEN [target_system, resource_type, entitlement_key]::VARCHAR IN (
                '[cms, role, member]', '[app, user, access]', '[database, role, assigned]', '[database, role, admin]',
                '[database, privilege, assigned]', '[database, privilege, admin]', '[catalog, group, member]',
                '[catalog, group, owner]') THEN concat_ws('/', target_system, resource_type, entitlement_key)
            WHEN target_system = 'catalog' AND resource_type = 'app' THEN 'catalog/app/*' END AS rule_name
        FROM requests
    )
    SELECT request_id, resource_type, resource_id, entitlement_key, rule_name, CASE
        WHEN resource_type IS NULL THEN 'bad_id'
        WHEN rule_name IS NULL THEN 'no_rule'
        WHEN rule_name = 'catalog/group/owner' THEN 'immutable'
        WHEN (action = 'grant' OR action = 'revoke' AND rule_name <> 'catalog/group/member') IS NOT TRUE
            THEN 'no_statements'
        WHEN coalesce(principal_id, '') = '' THEN 'no_principal' END AS reason
    FROM routed"""

BIND_REQUEST_VARS = f"""
    WITH {REQUESTS_CTE},
    cms AS (SELECT * FROM requests WHERE {_IS_CMS_CHANGE} AND principal_id <> ''),
    app AS (SELECT * FROM requests WHERE {_IS_APP_CHANGE} AND principal_id <> '')
    SELECT request_id, 1 AS step_no, 1 AS value_no, 'principal_id' AS var_name, principal_id AS var_value FROM cms
    UNION ALL SELECT request_id, 2, 1, 'principal_id', principal_id FROM cms WHERE action = 'grant'
    UNION ALL SELECT request_id, 2, 2, 'role_string', {serialize_name_sql("resource_id")} FROM cms WHERE action = 'grant'
    UNION ALL SELECT request_id, 1, 1, 'user_id', principal_id FROM app
    UNION ALL SELECT request_id, 1, 2, 'access_level', 'basic' FROM app WHERE action = 'grant'"""

STATEMENT_TABLE = f"""
    WITH {REQUESTS_CTE}, accepted AS (SELECT * FROM requests WHERE {_IS_DATABASE_CHANGE})
    SELECT request_id, 1 AS step_no, 'REVOKE ' || resource_id || ' FROM ' || principal_id AS statement_text
    FROM accepted WHERE action = 'revoke'
    UNION ALL
    SELECT request_id, 2, 'GRANT ' || resource_id || ' TO ' || principal_id
    FROM accepted WHERE action = 'revoke' AND entitlement_key = 'admin'
    UNION ALL
    SELECT request_id, 1,
           'GRANT ' || resource_id || ' TO ' || principal_id || if(entitlement_key = 'admin', ' WITH ADMIN OPTION', '')
    FROM accepted WHERE action = 'grant'"""

PROVISION_APP_ACCESS = app_access_after_requests("ts")

PROVISION_CATALOG_ACCESS = f"""
    WITH RECURSIVE {REQUESTS_CTE},
    stored AS (SELECT *, [user_id::VARCHAR, scope_path, access_level] AS row_key FROM user_access),
    queue AS MATERIALIZED (
        SELECT *, [user_id::VARCHAR, resource_id, entitlement_key] AS row_key,
               row_number() OVER (PARTITION BY row_key ORDER BY ts, request_id) AS turn
        FROM requests WHERE target_system = 'catalog' AND {_IS_CHANGE} AND user_id IS NOT NULL
            AND (resource_type = 'app' OR resource_type = 'group' AND entitlement_key = 'member' AND action = 'grant')
    ), fold(row_key, turn, old_rows, new_rows) AS (
        SELECT row_key, turn, (SELECT count(*) FROM stored WHERE stored.row_key = queue.row_key), 0
        FROM queue WHERE turn = 1
        UNION ALL
        SELECT row_key, turn + 1, if(action = 'revoke' AND old_rows + new_rows = 1, 0, old_rows),
               CASE WHEN action = 'grant' THEN new_rows + 1 WHEN old_rows + new_rows = 1 THEN 0 ELSE new_rows END
        FROM fold JOIN queue USING (row_key, turn)
    ), ended AS (FROM fold QUALIFY turn = max(turn) OVER (PARTITION BY row_key))
    SELECT * EXCLUDE (row_key) FROM stored ANTI JOIN (FROM ended WHERE old_rows = 0) USING (row_key)
    UNION ALL SELECT row_key[1]::BIGINT, row_key[3], NULL, unnest(repeat([row_key[2]], new_rows)) FROM ended"""

CATALOG_GRANT_CHANGES = f"""
    WITH later_access AS ({PROVISION_CATALOG_ACCESS}),
    earlier AS (SELECT * EXCLUDE (source_rows) FROM ({GRANTS_BY_SCOPE})),
    later AS (SELECT * EXCLUDE (source_rows) FROM ({GRANTS_BY_SCOPE.replace("user_access", "later_access")}))
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

CMS_QUEUE_CTES = f"""{REQUESTS_CTE},
    stored AS (SELECT * FROM wp_usermeta WHERE meta_key = 'wp_capabilities'),
    queue AS (
        SELECT *, (SELECT count(*) FROM stored WHERE stored.user_id = requests.user_id) AS stored_rows
        FROM requests WHERE {_IS_CMS_CHANGE} AND user_id IS NOT NULL
    )"""

PROVISION_CMS_ROLES = f"""
    WITH {CMS_QUEUE_CTES}, deciding AS (
        SELECT * FROM queue WHERE stored_rows < 2
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) = 1
    )
    SELECT user_id, meta_value, umeta_id AS old_umeta_id, NULL::BIGINT AS request_id
    FROM stored ANTI JOIN deciding USING (user_id)
    UNION ALL SELECT user_id, {serialize_name_sql("resource_id")}, NULL, request_id FROM deciding WHERE action = 'grant'"""

PROVISION_WITHOUT_TRANSACTION = f"""
    WITH {CMS_QUEUE_CTES}, met AS (
        SELECT request_id, (action = 'grant')::INT AS inserts,
               CASE WHEN row_number() OVER in_order = 1 THEN stored_rows
                    WHEN row_number() OVER in_order = 2 AND stored_rows > 1 THEN 0
                    ELSE lag(inserts) OVER in_order END AS had
        FROM queue WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, request_id)
    )
    SELECT request_id, CASE WHEN had IS NULL THEN 'rejected' WHEN had > 1 THEN 'partial' ELSE 'applied' END AS status,
           coalesce(if(had > 1, 1, 1 + inserts), 0) AS steps_run,
           coalesce(if(had > 1, had, had + inserts), 0) AS rows_affected
    FROM requests LEFT JOIN met USING (request_id) WHERE target_system = 'cms'"""

PROVISION_DATABASE_GRANTS = database_holdings_after_requests("ts")

PROVISION_DATABASE_OUTCOMES = f"""
    WITH RECURSIVE {_database_fold("ts")}
    SELECT request_id, if(NOT refused, 'applied', 'rejected') AS status,
           CASE WHEN refused IS NULL THEN 'invalid' WHEN refused THEN 'not_held' END AS reason,
           state_before, state_after
    FROM requests LEFT JOIN fold USING (request_id) WHERE target_system = 'database'"""

PROVISION_THEN_SYNC_DIFF = f"""
    WITH provisioned AS ({PROVISION_DATABASE_GRANTS}), {CATALOG_ROWS_CTE}, {LISTED_NAMES_CTE},
    earlier AS ({database_grants("catalog_rows")}), later AS ({database_grants("provisioned")})
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

_GRANTS_BY_SYNC = " UNION ALL ".join(
    f"SELECT *, {sync_no} AS sync_no FROM ({database_grants(f'({database_holdings_after_requests('ts', predicate)})')})"
    for sync_no, predicate in enumerate(
        ("false", "ts < '2025-02-01'", "ts < '2025-03-01'", "true"), 1
    )
)

GRANT_RUNS_OVER_SYNCS = f"""
    WITH {LISTED_NAMES_CTE}, numbered AS (
        SELECT *, sync_no - row_number() OVER (
            PARTITION BY resource_type, resource_id, entitlement_key, principal_id ORDER BY sync_no) AS run
        FROM ({_GRANTS_BY_SYNC})
    )
    SELECT resource_type, resource_id, entitlement_key, principal_id, min(sync_no) AS first_sync,
           max(sync_no) AS last_sync, last_sync = 4 AS is_current
    FROM numbered GROUP BY resource_type, resource_id, entitlement_key, principal_id, run"""

OFFBOARDING_REQUESTS = f"""
    WITH {CATALOG_ROWS_CTE}, leavers AS (
        SELECT lower(trim(username, ' ')) AS login, min(id) AS app_user_id FROM app_users GROUP BY ALL
        HAVING count(*) = count(*) FILTER (lower(status) IN ('disabled', 'inactive', 'suspended', 'locked', 'deleted'))
    )
    SELECT DISTINCT username AS principal_id, resource_type || ':' || resource_id || ':assigned' AS entitlement_id,
           'revoke' AS action, app_user_id, account_status = 'OPEN' AS account_open
    FROM dba_users JOIN leavers ON login = lower(trim(username, ' ')) JOIN catalog_rows ON grantee = username
    WHERE login <> ''"""

RECONCILE_ACCESS_PLAN = """
    WITH wanted AS (SELECT id FROM app_users WHERE lower(status) IN ('active', 'enabled'))
    SELECT id AS user_id, 'grant' AS action, 'missing' AS reason,
           (SELECT count(*) FROM user_access a WHERE a.user_id = id) AS current_rows, false AS blocked
    FROM wanted WHERE id NOT IN (SELECT user_id FROM user_access WHERE access_level = 'basic')
    UNION ALL
    SELECT user_id, 'revoke', if(user_id IN (SELECT id FROM app_users), 'not_enabled', 'unknown_user'),
           count(*), count(*) > 1
    FROM user_access WHERE user_id NOT IN (FROM wanted) GROUP BY user_id"""
