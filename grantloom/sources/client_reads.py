"""Read query results through a Python DB-API driver, using bind parameters.

Spark's JDBC reader does not support bind parameters. This Python data source plans one partition per key range and
passes every value, including the range boundaries, separately from the SQL text.
"""

import base64
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from grantloom.operators.frames import constant_table
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.dialects import (
    PARAMETER_MARKER,
    lowercase_parameter_names,
    build_limit_sql,
    convert_paramstyle,
    replace_markers,
)
from grantloom.sources.ranges import ConnectionLimiter, build_range_predicates
from grantloom.sources.sql import SqlIdentifier
from grantloom.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 1_000_000
FETCH_SIZE = 10_000
# Sample size for schema inference, and the minimum scale for decimals whose scale is unknown.
TYPED_ROWS, DECIMAL_PLACES = 1_000, 10
# Spark redacts options with "secret" in their name from plans and logs.
_READER_OPTION = "secret_reader"

Statement = tuple[str] | tuple[str, list]


@dataclass
class _RangeReader(DataSourceReader):
    target: SqlTarget
    statements: list[Statement]
    columns: pa.Schema

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(index) for index in range(len(self.statements))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with closing(self.target.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(*self.statements[partition.value])
            while rows := cursor.fetchmany(FETCH_SIZE):
                columns = [pa.array(values) for values in zip(*rows, strict=True)]
                yield pa.record_batch(columns, self.columns.names).cast(self.columns)


class _BoundQueryDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "grantloom_bound_query"

    def reader(self, schema: StructType) -> _RangeReader:
        return cloudpickle.loads(base64.b64decode(self.options[_READER_OPTION]))


class ClientSource:
    """Run queries in a database's native dialect, binding ``:name`` parameters of any type the driver supports.

    Drivers do not report column types consistently, so the schema is inferred from the first rows. ``types`` is a DDL
    string that overrides inference for selected columns. The read fails if a later value does not fit its column type.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: SqlTarget,
        types: str = "",
        rows_per_range: int = ROWS_PER_RANGE,
    ):
        self.spark = spark
        self.identity = target.identity
        self.kind = target.dialect
        self._target = target
        self._rows_per_range = rows_per_range
        self._types = {
            field.name.lower(): field.dataType
            for field in (StructType.fromDDL(types) if types else ())
        }
        self._budget = ConnectionLimiter(target.identity, target.max_connections)
        spark.dataSource.register(_BoundQueryDataSource)

    def query(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        *,
        split_on: str | None = None,
    ) -> DataFrame:
        """Eagerly read the result of ``sql`` in a single job, range-partitioned on the ``split_on`` columns."""
        sql, params = sql.strip().removesuffix(";"), lowercase_parameter_names(
            parameters
        )
        schema = self._columns(sql, params)

        def bind_boundary(value: object) -> str:
            params[name := f"range_border_{len(params)}"] = value
            return f":{name}"

        def fetch_rows(planning_sql: str) -> Sequence[tuple]:
            return self._ask(planning_sql, params)[1]

        predicates = ["1 = 1"]
        if split_on:
            limits = (self._target.max_connections, self._rows_per_range)
            predicates = build_range_predicates(
                sql, split_on, self.kind, fetch_rows, *limits, bind_boundary
            )
        statements = [
            self._bound(f"SELECT * FROM ({sql}\n) query_rows WHERE {predicate}", params)
            for predicate in predicates
        ]
        pickled_reader = cloudpickle.dumps(
            _RangeReader(self._target, statements, to_arrow_schema(schema))
        )
        options = {_READER_OPTION: base64.b64encode(pickled_reader).decode()}
        df = self.spark.read.load(
            format=_BoundQueryDataSource.name(), schema=schema, **options
        )
        with self._budget.up_to(len(predicates)) as num_connections:
            return materialize(df.coalesce(num_connections))

    def describe(
        self, sql: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return an empty DataFrame with the schema that ``query`` would return."""
        schema = self._columns(
            sql.strip().removesuffix(";"), lowercase_parameter_names(parameters)
        )
        return constant_table(self.spark, schema.toDDL())

    def _bound(self, sql: str, params: Mapping[str, Any]) -> Statement:
        values = []

        def bind_marker(marker: str) -> str:
            if (name := marker[1:].lower()) not in params:
                raise ValueError(f"the parameter {marker} has no value")
            if isinstance(params[name], SqlIdentifier):
                return params[name].text
            values.append(params[name])
            return "?"

        qmark_sql = replace_markers(sql, PARAMETER_MARKER, bind_marker)
        return (
            (convert_paramstyle(qmark_sql, self._target.client.paramstyle), values)
            if values
            else (qmark_sql,)
        )

    def _ask(
        self, sql: str, params: Mapping[str, Any]
    ) -> tuple[Sequence[tuple], Sequence[tuple]]:
        """Execute a query with a small result set and return its cursor description and rows."""
        with self._budget.up_to(1), closing(self._target.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(*self._bound(sql, params))
            return cursor.description, cursor.fetchall()

    def _columns(self, sql: str, params: Mapping[str, Any]) -> StructType:
        description, sample = self._ask(
            build_limit_sql(sql, "1 = 1", TYPED_ROWS, self.kind), params
        )

        def infer_type(index: int, name: str, scale: int | None) -> DataType:
            rows = sample
            if (
                len(rows) == TYPED_ROWS
                and all(row[index] is None for row in rows)
                and re.fullmatch(r"\w+", name)
            ):
                _, rows = self._ask(
                    build_limit_sql(sql, f"{name} IS NOT NULL", TYPED_ROWS, self.kind),
                    params,
                )
            arrow_type = pa.array([row[index] for row in rows]).type
            if pa.types.is_decimal(arrow_type):
                return DecimalType(
                    38,
                    max(
                        arrow_type.scale,
                        scale if scale in range(39) else DECIMAL_PLACES,
                    ),
                )
            return (
                StringType()
                if pa.types.is_null(arrow_type)
                else from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
            )

        column_specs = [
            (index, column[0], column[5]) for index, column in enumerate(description)
        ]
        return StructType(
            [
                StructField(c[1], self._types.get(c[1].lower()) or infer_type(*c))
                for c in column_specs
            ]
        )


def extract_table(
    spark: SparkSession, target: SqlTarget, table: str, schema: str, split_on: str
) -> DataFrame:
    """Eagerly read the columns in ``schema`` from a table, range-partitioned on ``split_on``."""
    columns = ", ".join(
        SqlIdentifier(name).text for name in StructType.fromDDL(schema).names
    )
    return ClientSource(spark, target, schema).query(
        f"SELECT {columns} FROM {SqlIdentifier(table).text}", split_on=split_on
    )
