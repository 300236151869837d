"""Independent DuckDB SQL reference implementations of the column transformation jobs, used by the tests."""


def text(value: str) -> str:
    """Build SQL that casts a value to a string, replacing null with an empty string."""
    return f"coalesce(CAST({value} AS VARCHAR), '')"


def format_timestamp_sql(value: str) -> str:
    """Build SQL that formats a timestamp with second precision."""
    return text(f"strftime({value}, '%Y-%m-%d %H:%M:%S')")


def upper(value: str) -> str:
    """Build SQL that uppercases a value. DuckDB maps code points one-to-one, so sharp s is handled explicitly."""
    return f"upper(replace({value}, 'ß', 'SS'))"


def title(value: str) -> str:
    """Build SQL that title-cases text in alphabetic scripts."""
    words = rf"regexp_extract_all({value}, '(?:(?:\pL(?:[''’.:]\pL)+|[\pL\pN])_*)+|[^\pL\pN]+')"
    return f"coalesce(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ''), '')"


def slug(value: str) -> str:
    """Build SQL that slugifies a value."""
    hyphenated = f"regexp_replace(regexp_replace(lower({value}), '[^a-z0-9 _-]', '', 'g'), '[ _-]+', '-', 'g')"
    return f"trim({hyphenated}, '-')"


def serialize_name_sql(value: str) -> str:
    """Build SQL that serializes a single name as a PHP array."""
    return f"""'a:1:{{s:' || strlen({value}) || ':"' || {value} || '";b:1;}}'"""


# Defines the `capabilities` CTE: each capability row with `names`, its sorted keys or null. Values are parsed token by
# token, using a stack to track how many keys and values remain in each open array.
CAPABILITIES = r"""
    walk(meta_value, rest, stack, names) AS (
        SELECT DISTINCT meta_value, regexp_replace(meta_value, '^a:\d+:\{', ''),
               [2 * regexp_extract(meta_value, '^a:(\d+)', 1)::BIGINT], []::VARCHAR[]
        FROM wp_usermeta WHERE meta_key = 'wp_capabilities' AND regexp_matches(meta_value, '^a:\d{1,15}:\{')
        UNION ALL
        SELECT meta_value, substr(rest, length(token) + 1),
               CASE WHEN token = '}' THEN stack[:-2]
                    WHEN token LIKE 'a%' THEN stack[:-2] || [stack[-1] - 1, 2 * token[3:-3]::BIGINT]
                    ELSE stack[:-2] || [stack[-1] - 1] END,
               CASE WHEN len(stack) = 1 AND stack[1] % 2 = 0 AND token LIKE 's%' THEN names || [content] ELSE names END
        FROM (
            SELECT *, regexp_extract(rest, '^s:\d{1,9}:"') AS head, 2 * try_cast(head[3:-3] AS BIGINT) AS digits,
                   hex(substr(rest, length(head) + 1)) AS bytes,
                   CASE WHEN substr(bytes, digits + 1, 4) = '223B' THEN decode(unhex(left(bytes, digits))) END content,
                   CASE WHEN stack[-1] = 0 THEN regexp_extract(rest, '^\}')
                        WHEN head <> '' THEN head || content || '";'
                        WHEN stack[-1] % 2 = 0 THEN regexp_extract(rest, '^i:-?\d+;')
                        ELSE regexp_extract(rest, '^(i:-?\d+;|b:[01];|N;|d:-?[\d.]+([eE][+-]?\d+)?;|a:\d{1,15}:\{)')
                   END AS token
            FROM walk WHERE len(stack) > 0
        ) WHERE token <> ''
    ), capabilities AS (
        SELECT umeta_id, user_id, list_sort(list_distinct(names)) AS names
        FROM wp_usermeta LEFT JOIN (SELECT * FROM walk WHERE len(stack) = 0 AND rest = '') USING (meta_value)
        WHERE meta_key = 'wp_capabilities'
    )"""

NORMALIZE_NAMES = f"""
    SELECT id, {upper("username")} AS username_upper, lower(email) AS email_lower,
           {title("full_name")} AS name_title, {slug("full_name")} AS name_slug
    FROM (SELECT *, concat(first_name, ' ', last_name) AS full_name FROM app_users)"""

COERCE_TEXT = f"""
    SELECT {text("id")} AS id, {text("username")} AS username, {text("sso_enabled")} AS sso_enabled,
           {format_timestamp_sql("created_at")} AS created_at, {text("email_verified")} AS email_verified,
           rtrim(rtrim({text("quota_gb")}, '0'), '.') AS quota_gb
    FROM app_users"""

COERCE_FLAG = """
    SELECT id,
           CASE WHEN mfa_enabled IN ('1', 't', 'T', 'TRUE', 'true', 'True') THEN true
                WHEN mfa_enabled IN ('0', 'f', 'F', 'FALSE', 'false', 'False') THEN false END AS mfa,
           mfa_enabled IS NOT NULL AND mfa IS NULL AS mfa_invalid, sso_enabled <> 0 AS sso, email_verified AS verified
    FROM app_users"""

DECODE_MEMBERSHIPS = f"""
    WITH RECURSIVE {CAPABILITIES}
    SELECT umeta_id, user_id, (generate_subscripts(names, 1) - 1)::INT entry_no, unnest(names) role_name, 'ok' outcome
    FROM capabilities
    UNION ALL
    SELECT umeta_id, user_id, 0, NULL, if(names IS NULL, 'malformed', 'empty')
    FROM capabilities WHERE coalesce(len(names), 0) = 0"""

ENCODE_MEMBERSHIPS = """
    SELECT username, count(granted_role) AS role_count,
           concat('a:', role_count, ':{',
                  string_agg(printf('s:%d:"%s";b:1;', strlen(granted_role), granted_role), '' ORDER BY granted_role),
                  '}') AS serialized
    FROM dba_users LEFT JOIN (SELECT DISTINCT grantee, granted_role FROM dba_role_privs) ON grantee = username
    GROUP BY username"""

SQL_FUNCTIONS = f"""
    WITH RECURSIVE {CAPABILITIES}
    SELECT *, {upper("role_id")} AS role_upper, lower(role_id) AS role_lower, {title("role_id")} AS role_title,
           {slug("role_id")} AS role_slug, {serialize_name_sql("role_id")} AS role_encoded
    FROM (SELECT names[1] AS role_id, count(*) AS source_rows FROM capabilities WHERE len(names) > 0 GROUP BY ALL)"""
