"""Column transformation jobs on the identity tables: normalization, type coercion and (de)serialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.helpers import register_helpers
from grantloom.functions.memberships import (
    filter_capability_rows,
    serialize_memberships,
    explode_memberships,
)
from grantloom.sources.tables import folder_source, read_table


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application user's uppercase username, lowercase email, and title-cased and slugified full name."""
    register_helpers(spark)
    full_name = "concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))"
    return read_table(spark, folder, "app_users").selectExpr(
        "id",
        "to_upper(username) AS username_upper",
        "to_lower(email) AS email_lower",
        f"title_case({full_name}) AS name_title",
        f"slugify({full_name}) AS name_slug",
    )


def coerce_text(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce application user columns of each type to strings, using the same rules as mapped fields.

    Nulls become empty strings, timestamps are truncated to seconds, and decimals drop trailing fractional zeros.
    """
    users = read_table(spark, folder, "app_users")
    coercer = ExpressionCoercer(users)
    columns = (
        "id",
        "username",
        "sso_enabled",
        "created_at",
        "email_verified",
        "quota_gb",
    )
    return users.select(*(coercer.text(name).alias(name) for name in columns))


def coerce_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each application user's string, integer and boolean settings to booleans, flagging invalid strings.

    Values such as ``yes`` are reported as invalid, since interpreting them incorrectly could grant access.
    """
    users = read_table(spark, folder, "app_users")
    coercer = ExpressionCoercer(users)
    mfa = coercer.flag("mfa_enabled", strict=False)
    return users.select(
        "id",
        mfa.alias("mfa"),
        (col("mfa_enabled").isNotNull() & mfa.isNull()).alias("mfa_invalid"),
        coercer.flag("sso_enabled").alias("sso"),
        coercer.flag("email_verified").alias("verified"),
    )


def decode_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the content site's serialized capabilities into one row per role, retaining empty and malformed rows.

    Unlike the sync, which uses only the first key of each array, this returns all keys in sorted order.
    """
    return explode_memberships(
        filter_capability_rows(read_table(spark, folder, "wp_usermeta")), "meta_value"
    )


def encode_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each database account's roles as a PHP array that can be written to a content site."""
    accounts = read_table(spark, folder, "dba_users").select("username")
    roles = read_table(spark, folder, "dba_role_privs").withColumnRenamed(
        "grantee", "username"
    )
    return serialize_memberships(accounts, roles, "username", "granted_role")


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the case conversion, slug and serialization helpers to the content site's roles in a SQL query."""
    return folder_source(spark, folder, "wp_usermeta").query("""
        WITH stored AS (
            SELECT meta_value, count(*) AS copies FROM wp_usermeta
            WHERE meta_key = 'wp_capabilities' GROUP BY meta_value
        ), decoded AS (
            SELECT slice(try_php_keys(meta_value), 1, 1) AS first_role, copies FROM stored
        ), roles AS (
            SELECT role_id, sum(copies) AS source_rows
            FROM decoded LATERAL VIEW OUTER explode(first_role) AS role_id
            WHERE role_id IS NOT NULL GROUP BY role_id
        )
        SELECT role_id, source_rows, to_upper(role_id) AS role_upper, to_lower(role_id) AS role_lower,
               title_case(role_id) AS role_title, slugify(role_id) AS role_slug,
               php_array(array(role_id)) AS role_encoded
        FROM roles
    """)
