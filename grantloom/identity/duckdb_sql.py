"""Independent DuckDB SQL implementations of the identity reports, used as reference results in tests."""

from grantloom.roles.duckdb_sql import HOLDINGS_CTE

ACCOUNTS = """
    accounts AS (
        SELECT username, account_status, employee_id, manager_id, department_id, job_id
        FROM dba_users LEFT JOIN employees ON lower(split_part(email, '@', 1)) = lower(username)
        QUALIFY row_number() OVER (PARTITION BY username ORDER BY employee_id) = 1
    )"""


def normalize_contact_sql(expr: str) -> str:
    """Return SQL that trims and lowercases an email or login, converting empty strings to null."""
    return f"nullif(lower(trim({expr}, ' ')), '')"


MANAGEMENT_CHAIN = """
    WITH RECURSIVE chains(employee_id, chain_status, top_id, depth) AS (
        SELECT employee_id, if(manager_id IS NULL, 'complete', 'broken'), employee_id, 0
        FROM employees WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
        UNION ALL
        SELECT e.employee_id, chain_status, top_id, depth + 1
        FROM chains c JOIN employees e ON manager_id = c.employee_id
    )
    SELECT employee_id, coalesce(chain_status, 'cycle') AS chain_status, top_id, depth
    FROM employees LEFT JOIN chains USING (employee_id)"""

ORG_ACCESS_ROLLUP = f"""
    WITH RECURSIVE {ACCOUNTS}, {HOLDINGS_CTE}, above(employee_id, boss) AS (
        SELECT employee_id, manager_id FROM employees
        UNION SELECT above.employee_id, manager_id FROM above JOIN employees e ON e.employee_id = boss
    )
    SELECT boss AS manager_id, count(DISTINCT employee_id) AS reports, count(DISTINCT username) AS accounts,
           count(granted_role) AS holdings, count(*) FILTER (is_admin) AS admin_holdings
    FROM above LEFT JOIN accounts USING (employee_id) LEFT JOIN holdings USING (username)
    WHERE boss <> employee_id AND boss IN (SELECT employee_id FROM employees) GROUP BY boss"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE described AS (
        SELECT 'hr:' || employee_id AS account_key, [email] AS emails, [split_part(email, '@', 1)] AS logins
        FROM employees
        UNION ALL SELECT 'cms:' || id, [user_email], [user_login] FROM wp_users
        UNION ALL SELECT 'app:' || id, [email, alt_email], [username, login_alias] FROM app_users
        UNION ALL SELECT 'database:' || username, [], [username] FROM dba_users
    ), uses AS (
        FROM (
            SELECT account_key, 'email' AS kind, {normalize_contact_sql("raw")} AS handle FROM described, unnest(emails) u(raw)
            UNION SELECT account_key, 'login', {normalize_contact_sql("raw")} FROM described, unnest(logins) u(raw)
        ) QUALIFY count(*) OVER (PARTITION BY kind, handle) <= 10
    ), links AS MATERIALIZED (
        SELECT DISTINCT a.account_key AS here, b.account_key AS there FROM uses a JOIN uses b USING (kind, handle)
    ), joined(account_key, other) AS (
        SELECT account_key, account_key FROM described
        UNION SELECT account_key, there FROM joined JOIN links ON here = other
    )
    SELECT account_key, min(other) AS identity_id, count(*) AS identity_size FROM joined GROUP BY ALL"""

FUZZY_ACCOUNT_OWNERS = f"""
    WITH staff AS (
        SELECT employee_id, {normalize_contact_sql("email")} AS employee_email FROM employees WHERE employee_email IS NOT NULL
    ), unmatched AS (
        SELECT id AS user_id, {normalize_contact_sql("user_email")} AS account_email FROM wp_users
        WHERE account_email NOT IN (SELECT employee_email FROM staff)
    ), staff_cuts AS (
        SELECT *, left(employee_email, n) AS head, substr(employee_email, n + 1 + gap) AS tail
        FROM (SELECT *, unnest([0, 1]) AS gap FROM (SELECT *, unnest(range(length(employee_email) + 1)) n FROM staff))
    ), account_cuts AS (
        SELECT *, left(account_email, n) AS head, substr(account_email, n + 1 + gap) AS tail
        FROM (SELECT *, unnest([0, 1]) gap FROM (SELECT *, unnest(range(length(account_email) + 1)) n FROM unmatched))
    )
    SELECT *, count(*) OVER (PARTITION BY user_id) AS candidates FROM (
        SELECT DISTINCT user_id, employee_id, account_email, employee_email
        FROM account_cuts JOIN staff_cuts USING (head, tail)
    )"""
