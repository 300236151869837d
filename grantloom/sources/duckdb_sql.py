"""Independent DuckDB reference queries that tests use to verify the listing results."""

SCAN_PARAMETERIZED = """
    SELECT run_no, held_name, count(*) AS row_count, count(DISTINCT grantee) AS grantees
    FROM (
        SELECT 1 AS run_no, granted_role AS held_name, grantee FROM dba_role_privs WHERE admin_option = 'YES'
        UNION ALL SELECT 2, privilege, grantee FROM dba_sys_privs WHERE admin_option = 'NO'
        UNION ALL SELECT 3, granted_role, grantee FROM dba_role_privs WHERE admin_option = 'YES'' OR ''1''=''1'
    ) GROUP BY ALL"""

SOURCE_SORT = """
    SELECT row_number() OVER (ORDER BY grantee, privilege, admin_option NULLS FIRST) AS row_no,
           grantee AS username, privilege, admin_option
    FROM dba_sys_privs WHERE grantee IN (SELECT username FROM dba_users)"""

PAGE_OFFSET = """
    SELECT id AS user_id, user_login AS username, if(n < 100, '', (n - n % 100)::VARCHAR) AS page_token,
           (n % 100 + 1)::INT AS row_no, if(n - n % 100 + 100 < total, (n - n % 100 + 100)::VARCHAR, '') AS next_token
    FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS n, count(*) OVER () AS total FROM wp_users)"""

PAGE_KEYSET = """
    WITH listed AS (
        SELECT id, username, row_number() OVER (ORDER BY id) - 1 AS n FROM app_users WHERE status = 'active'
    ), pages AS (
        SELECT n // 10 AS page, coalesce((lag(max(id)) OVER in_order)::VARCHAR, '') AS page_token,
               if(lead(max(id)) OVER in_order IS NULL, '', max(id)::VARCHAR) AS next_token
        FROM listed GROUP BY n // 10 WINDOW in_order AS (ORDER BY n // 10)
    )
    SELECT id, username, page_token, (n % 10 + 1)::INT AS row_no, next_token FROM listed JOIN pages ON page = n // 10"""

PAGE_BOUNDS = """
    WITH listed AS (SELECT username, row_number() OVER (ORDER BY username) AS n FROM dba_users WHERE username > 'M')
    SELECT requested_size, page_size, n::INT AS row_no, username,
           CASE WHEN (SELECT count(*) FROM listed) > page_size THEN max(username) OVER (PARTITION BY requested_size)
                ELSE '' END AS next_token
    FROM (VALUES (-1, 1), (0, 100), (10, 10), (1000, 1000), (1001, 1000)) sizes(requested_size, page_size)
    JOIN listed ON n <= page_size"""

PAGE_SEEK = """
    SELECT umeta_id, user_id, meta_key, (n % 100 + 1)::INT AS row_no,
           if(n // 100 < last_page, (n - n % 100 + 100)::VARCHAR, '') AS next_token,
           (n - n % 100)::VARCHAR AS page_token
    FROM (
        SELECT *, row_number() OVER (ORDER BY umeta_id) - 1 AS n, (count(*) OVER () - 1) // 100 AS last_page
        FROM wp_usermeta
    ) WHERE list_contains([last_page * jump // 4 FOR jump IN range(5)], n // 100)"""
