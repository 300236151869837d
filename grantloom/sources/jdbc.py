"""Read query results from SQL databases over JDBC, in a single partition or in parallel key ranges."""

import re
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import convert_timezone, expr, lit

from grantloom.sources.dialects import (
    PARAMETER_MARKER,
    lowercase_parameter_names,
    replace_markers,
    sql_literal,
)
from grantloom.sources.ranges import (
    ConnectionLimiter,
    build_range_predicates,
    stage_reads,
)
from grantloom.sources.sql import SqlIdentifier

# Supported dialects, as they appear after "jdbc:" in a URL. The vendor's JDBC jar must be on Spark's classpath.
DATABASE_KINDS = ("mysql", "mariadb", "oracle", "sqlserver", "postgresql", "derby")

# Spark wraps every query in a subquery. These databases honor a subquery's ORDER BY only if it has a limit clause.
_SUBQUERY_ORDER_SUFFIXES = {
    "mysql": f" LIMIT {2**63}",
    "mariadb": f" LIMIT {2**63}",
    "sqlserver": " OFFSET 0 ROWS",
}


@dataclass(frozen=True, kw_only=True)
class Database:
    """JDBC connection settings. All reads of a database within one application share ``max_connections``."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 4
    rows_per_range: int = 5_000_000
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.kind not in DATABASE_KINDS:
            raise ValueError(
                f"unsupported kind of database; the address must be jdbc:KIND:, one of {DATABASE_KINDS}"
            )
        if min(self.max_connections, self.rows_per_range) < 1:
            raise ValueError("max_connections and rows_per_range must be at least 1")

    @property
    def kind(self) -> str:
        """The SQL dialect, parsed from the JDBC URL."""
        return self.url.split(":")[1] if self.url.startswith("jdbc:") else ""

    @property
    def address(self) -> str:
        """The JDBC URL with credentials removed."""
        return re.sub(
            r"(?i)(?<=password=)[^&;]*|(?<=//)[^/@;]*@|(?<=thin:)[^@]*@", "", self.url
        )


class JdbcSource:
    """Run queries over JDBC. Queries are pushed down to the database, so they must use its native SQL dialect."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.database = database
        self.identity = database.address
        self.kind = database.kind
        self._budget = ConnectionLimiter(database.address, database.max_connections)

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        *,
        split_on: str | None = None,
    ) -> DataFrame:
        """Eagerly read the result of ``sql``, over one connection or range-partitioned on the ``split_on`` columns.

        Each ``:name`` marker is matched to a parameter case-insensitively. A marker without a value raises an error.
        """
        database, sql = self.database, self._bound(sql, parameters)
        predicates = ["1 = 1"]
        if split_on:
            limits = (database.max_connections, database.rows_per_range)
            predicates = build_range_predicates(
                sql,
                split_on,
                self.kind,
                self._ask,
                *limits,
                partial(sql_literal, kind=self.kind),
            )
        ntz_columns = self._local_times(sql)
        readers = [
            partial(self._read_with_local_times, sql, predicate, ntz_columns)
            for predicate in predicates
        ]
        return stage_reads(self.spark, readers, self._budget, database.max_connections)

    def describe(
        self, sql: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return an empty DataFrame with the schema that ``query`` would return."""
        with self._budget.up_to(1):
            return self._read(
                self._bound(sql, parameters), preferTimestampNTZ="true"
            ).limit(0)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists and is readable."""
        try:
            self.describe(f"SELECT * FROM {SqlIdentifier(name).text}")
        except (Py4JJavaError, AnalysisException):
            return False
        return True

    def append(self, rows: DataFrame, table: str, **options: str) -> None:
        """Append rows to a table, creating it if needed. A retried task may write duplicate rows."""
        with self._budget.up_to(self.database.max_connections) as num_connections:
            properties = self._properties(numPartitions=str(num_connections), **options)
            rows.write.jdbc(
                self.database.url, SqlIdentifier(table).text, "append", properties
            )

    def transact(self, statements: Iterable[str]) -> None:
        """Execute statements that return no rows in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties())
        connect = java.sql.DriverManager.getConnection
        with self._budget.up_to(1), closing(
            connect(self.database.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _properties(self, **options: str) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "user": self.database.user,
            "password": self.database.password,
        }
        return (
            {name: value for name, value in defaults.items() if value is not None}
            | self.database.options
            | options
        )

    def _bound(self, sql: str, parameters: Mapping[str, Any] | None) -> str:
        """Inline parameters as literals escaped against SQL injection, since Spark's reader cannot bind values."""
        params = lowercase_parameter_names(parameters)

        def render_marker(marker: str) -> str:
            if (name := marker[1:].lower()) not in params:
                raise ValueError(f"the parameter {marker} has no value")
            return (
                params[name].text
                if isinstance(params[name], SqlIdentifier)
                else sql_literal(params[name], self.database.kind)
            )

        return replace_markers(
            sql.strip().removesuffix(";"), PARAMETER_MARKER, render_marker
        )

    def _ask(self, sql: str) -> list[Row]:
        has_order_by = "ORDER BY" in sql.rpartition("\n")[2]
        with self._budget.up_to(1):
            return self._read(
                sql
                + _SUBQUERY_ORDER_SUFFIXES.get(self.database.kind, "") * has_order_by
            ).collect()

    def _read(self, sql: str, predicate: str = "1 = 1", **options: str) -> DataFrame:
        subquery = f"({sql}\n) query_rows"
        properties = self._properties(**options)
        return self.spark.read.jdbc(
            self.database.url, subquery, predicates=[predicate], properties=properties
        )

    def _local_times(self, sql: str) -> list[str]:
        with self._budget.up_to(1):
            dtypes = self._read(sql, preferTimestampNTZ="true").dtypes
        return [name for name, data_type in dtypes if data_type == "timestamp_ntz"]

    def _read_with_local_times(
        self, sql: str, predicate: str, ntz_columns: list[str]
    ) -> DataFrame:
        """Read rows, preserving the wall-clock values of timestamps without a time zone.

        JDBC interprets these in the JVM time zone, and for most vendors Spark's own conversion leaves them shifted.
        """
        df = self._read(sql, predicate, preferTimestampNTZ="false")
        jvm_timezone = self.spark._jvm.java.util.TimeZone.getDefault().getID()
        utc_template = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros(`{}`)"
        converted_columns = {
            name: convert_timezone(
                lit("UTC"), lit(jvm_timezone), expr(utc_template.format(name))
            )
            for name, data_type in df.dtypes
            if data_type == "timestamp" and name in ntz_columns
        }
        return df.withColumns(converted_columns)
