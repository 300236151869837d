"""Limit DELETE statements to two rows, since a multi-row delete causes its transaction to roll back anyway.

Without the limit, every revoke for an account with many rows deletes and restores them all. For an account that keeps
gaining rows, the cost is quadratic in the number of requests.
"""

import re
import sys

from pyspark import cloudpickle

from grantloom.sources.dbapi import SqlTarget

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DELETE_PATTERN = re.compile(
    r"\s*DELETE\s+FROM\s+(\w+)\s+WHERE\s(.*)", re.ASCII | re.IGNORECASE | re.DOTALL
)
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(
    r";|--|/\*|\b(ORDER|LIMIT|RETURNING)\b", re.IGNORECASE
)

_ELIGIBLE_TABLES_SQL = """
    SELECT lower(name) FROM sqlite_master WHERE type = 'table' AND rootpage > 0 AND NOT instr(lower(sql), 'rowid')
    EXCEPT SELECT lower(tbl_name) FROM sqlite_master WHERE type = 'trigger'
    EXCEPT SELECT lower(tbl_name) FROM sqlite_temp_master
    EXCEPT SELECT lower("table") FROM sqlite_master, pragma_foreign_key_list(name) WHERE type = 'table'"""


def find_eligible_tables(target: SqlTarget, connection) -> set[str]:
    """Return the SQLite rowid tables where no trigger or foreign key can skip, block or cascade a delete."""
    if target.module != "sqlite3":
        return set()
    return {name for (name,) in connection.execute(_ELIGIBLE_TABLES_SQL)}


def limit_delete_to_two_rows(sql: str, tables: set[str]) -> str:
    """Rewrite a simple DELETE on one of ``tables`` to affect at most two rows. Return other statements unchanged."""
    match = _DELETE_PATTERN.fullmatch(sql)
    if (
        not match
        or match[1].lower() not in tables
        or _UNSUPPORTED_SYNTAX_PATTERN.search(match[2])
    ):
        return sql
    table, condition = match.groups()
    return f"DELETE FROM {table} WHERE rowid IN (SELECT rowid FROM {table} WHERE {condition} LIMIT 2)"
