"""Identity tables used by the built-in queries, each stored as a Parquet file or directory named after the table."""

from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from grantloom.sources.sql import TableSource
from grantloom.storage import files

# Explicit schemas avoid inference on every read and are required for streaming. Timestamps are timezone-naive UTC.
SCHEMAS = {
    "wp_users": "id bigint, user_login string, user_email string, user_registered timestamp_ntz",
    "wp_usermeta": "umeta_id bigint, user_id bigint, meta_key string, meta_value string",
    "app_users": """
        id bigint, username string, email string, created_at timestamp_ntz, status string, department string,
        first_name string, last_name string, status_reason string, account_type string, alt_email string,
        login_alias string, last_login timestamp_ntz, mfa_enabled string, sso_enabled int, email_verified boolean,
        quota_gb decimal(12,4)""",
    "user_access": "user_id bigint, access_level string, granted_at timestamp_ntz, scope_path string",
    "app_catalog": """
        catalog_id bigint, entry_kind string, entry_path string, title string, help_url string, owner_id bigint,
        perm_key string, perm_label string, purpose string, retired string""",
    "dba_users": """
        username string, user_id bigint, account_status string, created timestamp_ntz, last_login timestamp_ntz""",
    "dba_roles": "role_name string",
    "dba_role_privs": "grantee string, granted_role string, admin_option string",
    "system_privilege_map": "privilege_name string",
    "dba_sys_privs": "grantee string, privilege string, admin_option string",
    "employees": """
        employee_id bigint, first_name string, last_name string, email string, hire_date timestamp_ntz,
        job_id string, manager_id bigint, department_id bigint""",
    "access_requests": """
        request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, target_system string, action string,
        principal_type string, principal_id string, entitlement_id string""",
}

# The tables that each bundled mapping reads.
SYSTEM_TABLES = {
    "cms": ("wp_users", "wp_usermeta"),
    "app": ("app_users", "user_access"),
    "catalog": ("app_users", "user_access", "app_catalog"),
    "database": (
        "dba_users",
        "dba_roles",
        "dba_role_privs",
        "system_privilege_map",
        "dba_sys_privs",
    ),
    "hr": ("employees",),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an identity table from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read identity tables from ``folder`` into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def folder_source(spark: SparkSession, folder: str, *names: str) -> TableSource:
    """Create a SQL source over the named identity tables in ``folder``."""
    return TableSource(
        spark, read_tables(spark, folder, *names), identity=str(folder).rstrip("/")
    )


def parquet_source(spark: SparkSession, folder: str) -> TableSource:
    """Create a SQL source over every ``NAME.parquet`` in ``folder``, inferring each schema."""
    entries = (entry.rpartition(".") for entry in files.list_names(spark, folder))
    names = [
        name
        for name, _, suffix in entries
        if suffix == "parquet" and name.isidentifier()
    ]
    tables = ParquetTables(spark, {name: f"{folder}/{name}.parquet" for name in names})
    return TableSource(spark, tables, identity=str(folder).rstrip("/"))


class ParquetTables(Mapping[str, DataFrame]):
    """A mapping of table names to lazily loaded DataFrames, so a missing table does not affect the others."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self._paths = dict(paths)
        self._open = cache(lambda path: spark.read.parquet(path))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(self._paths[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)
