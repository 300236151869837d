"""Run user-supplied SQL with named parameters against Spark tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from grantloom.functions.helpers import register_helpers
from grantloom.sources.dialects import lowercase_parameter_names

_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"


class Source(Protocol):
    """A SQL data source that returns DataFrames. ``identity`` uniquely identifies it and contains no secrets."""

    spark: SparkSession
    identity: str

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        *,
        split_on: str | None = None,
    ) -> DataFrame:
        """Return the result of ``sql``. ``split_on`` lists partition columns for parallel database reads."""

    def describe(
        self, sql: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return an empty DataFrame with the schema of the query result."""


@dataclass(frozen=True)
class SqlIdentifier:
    """A table or column name that is safe to interpolate into SQL. When bound, use ``IDENTIFIER(:parameter)``."""

    text: str

    def __post_init__(self):
        if not re.fullmatch(
            rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN})*", self.text
        ):
            raise ValueError(f"unsafe table or column name: {self.text!r}")


class TableSource:
    """A Spark SQL source over the session catalog and ``tables``, with the mapping helper functions registered.

    The given tables are scoped to this source's queries, so table names do not collide across sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame] | None = None,
        identity: str = "",
    ):
        self.spark = spark
        self.tables = tables or {}
        self.identity = identity
        register_helpers(spark)

    def describe(
        self, sql: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return an empty DataFrame with the schema of the query result."""
        return self.query(sql, parameters).limit(0)

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        *,
        split_on: str | None = None,
    ) -> DataFrame:
        """Return the result of ``sql``, binding each ``:name`` placeholder to its parameter case-insensitively.

        An unbound placeholder raises an error. ``split_on`` is ignored because Spark partitions its own tables.
        """
        identifiers = {token.lower() for token in re.findall(_IDENTIFIER_PATTERN, sql)}
        normalized = lowercase_parameter_names(parameters)
        identifiers |= {
            value.text.lower()
            for value in normalized.values()
            if isinstance(value, SqlIdentifier)
        }
        tables = {
            SqlIdentifier(name).text: self.tables[name]
            for name in self.tables
            if name.lower() in identifiers
        }

        values = {
            name: value.text if isinstance(value, SqlIdentifier) else value
            for name, value in normalized.items()
        }
        placeholders = re.findall(f":({_IDENTIFIER_PATTERN})", sql)
        bindings = {
            name: values[name.lower()]
            for name in placeholders
            if name.lower() in values
        }
        if not tables:
            return self.spark.sql(sql, bindings)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables
        )
        body = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        table_dfs = {f"table_{name}": df for name, df in tables.items()}
        return self.spark.sql(f"WITH {ctes} ({body}\n)", bindings, **table_dfs)
