"""Dialect-specific SQL generation for literals, parameters and pagination."""

import math
import re
import sys
from collections.abc import Callable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each dialect's expression for a random number between 0 and 1, evaluated per row.
RANDOM_SQL_BY_DIALECT = {
    "mysql": "RAND()",
    "mariadb": "RAND()",
    "oracle": "DBMS_RANDOM.VALUE",
    "sqlserver": "RAND(CHECKSUM(NEWID()))",
    "postgresql": "RANDOM()",
    "derby": "RANDOM()",
    "sqlite": "(RANDOM() / 18446744073709551616.0 + 0.5)",
}

PARAMETER_MARKER = r"(?<![:\w]):[A-Za-z_]\w*"

# Placeholder for the n-th positional value in each DB-API paramstyle.
_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{}",
    "named": ":{}",
}
# Hex-encoded binary literal formats for dialects that do not support X'...'.
_BINARY_LITERAL_FORMATS = {
    "oracle": "HEXTORAW('{}')",
    "sqlserver": "0x{}",
    "postgresql": "DECODE('{}', 'hex')",
}

_QUOTED_OR_COMMENT = r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*(?s:.*?)\*/"""


def replace_markers(sql: str, pattern: str, replacement: Callable[[str], str]) -> str:
    """Replace each match of ``pattern`` outside quotes and comments."""
    return re.sub(
        f"{_QUOTED_OR_COMMENT}|({pattern})",
        lambda m: replacement(m[1]) if m[1] else m[0],
        sql,
    )


def convert_paramstyle(sql: str, paramstyle: str) -> str:
    """Convert ``?`` placeholders to the given DB-API paramstyle. Use only for statements that have bind values."""
    placeholder = _PLACEHOLDERS[paramstyle]
    positions = count(1)
    escaped = sql.replace("%", "%%") if placeholder == "%s" else sql
    return replace_markers(
        escaped, r"\?", lambda _: placeholder.format(next(positions))
    )


def lowercase_parameter_names(parameters: Mapping[str, Any] | None) -> dict[str, Any]:
    """Return the parameters keyed by lowercase name."""
    normalized = {name.lower(): value for name, value in (parameters or {}).items()}
    if len(normalized) < len(parameters or {}):
        raise ValueError("parameter names must differ in more than case")
    return normalized


def sql_literal(value: object, kind: str) -> str:
    """Render a value as a SQL literal in the dialect ``kind``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return (
            str(int(value)) if kind in ("oracle", "sqlserver") else str(value).upper()
        )
    if isinstance(value, (bytes, bytearray)):
        return _BINARY_LITERAL_FORMATS.get(kind, "X'{}'").format(value.hex())
    if isinstance(value, (int, Decimal, float)):
        if not math.isfinite(value):
            raise ValueError(f"SQL has no literal for {value}")
        number = (
            format(value, ".16E")
            if isinstance(value, float)
            else format(Decimal(value), "f")
        )
        # Parenthesize negative numbers so that a preceding minus sign cannot form a "--" comment.
        return f"({number})" if number.startswith("-") else number
    if isinstance(value, date):
        data_type = "TIMESTAMP" if isinstance(value, datetime) else "DATE"
        text = f"'{value}'"
        dialect_literals = {
            "derby": f"{data_type}({text})",
            "sqlserver": f"CAST({text} AS DATETIME2)",
            "sqlite": text,
        }
        return dialect_literals.get(kind, f"{data_type} {text}")
    if not isinstance(value, str):
        raise TypeError(
            f"a key or parameter must be a number, flag, text, bytes or time, not {type(value).__name__}"
        )
    if kind in ("mysql", "mariadb"):
        # Backslash escaping depends on the server's SQL mode; hex literals parse the same way in every mode.
        return f"_utf8mb4 X'{value.encode().hex()}'"
    quoted = "'" + value.replace("'", "''") + "'"
    return {
        "sqlserver": f"N{quoted}",
        "postgresql": "E" + quoted.replace("\\", "\\\\"),
    }.get(kind, quoted)


def build_limit_sql(sql: str, predicate: str, size: int, kind: str) -> str:
    """Build a query for up to ``size`` rows matching ``predicate``, in no particular order."""
    top = ""
    limit = (
        f"LIMIT {size}"
        if kind in ("mysql", "mariadb", "sqlite")
        else f"FETCH FIRST {size} ROWS ONLY"
    )
    if kind == "sqlserver":
        top, limit = f"TOP {size} ", ""
    return f"SELECT {top}* FROM ({sql}\n) some_rows WHERE {predicate} {limit}"


def build_key_sample_sql(sql: str, key: str, size: int, stride: int, kind: str) -> str:
    """Build a query that samples the key and ``row_place`` every ``stride`` rows, from row 1 up to row ``size``."""
    mod_template = "({}) % {}" if kind in ("sqlserver", "sqlite") else "MOD({}, {})"
    numbered_sql = build_offset_page_sql(
        f"SELECT {key} FROM ({sql}\n) keyed_rows", key, 0, max(1, size), kind
    )
    return f"SELECT * FROM ({numbered_sql}) all_keys WHERE {mod_template.format('row_place - 1', stride)} = 0"


def build_offset_page_sql(sql: str, key: str, offset: int, size: int, kind: str) -> str:
    """Build a query for a page of ``size`` rows at ``offset``, ordered by ``key`` and numbered in ``row_place``."""
    limit = f"OFFSET {offset} ROWS FETCH NEXT {size} ROWS ONLY"
    if kind in ("mysql", "mariadb", "sqlite"):
        limit = f"LIMIT {size} OFFSET {offset}"
    order_by = "" if kind == "derby" else f"ORDER BY {key}"
    page_sql = f"SELECT * FROM ({sql}\n) listed_rows ORDER BY {key} {limit}"
    return f"SELECT page_rows.*, ROW_NUMBER() OVER ({order_by}) AS row_place FROM ({page_sql}) page_rows"
