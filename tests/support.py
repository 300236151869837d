"""Helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantloom.sources.tables import SCHEMAS

START = datetime(2025, 1, 1)


@cache
def _columns(schema):
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, which may omit trailing nulls. ``schema`` is a DDL string or table name."""
    arrow_schema = to_arrow_schema(_columns(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows=()):
    """Build a DataFrame from tuples, with the same conventions as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), _columns(schema))


def write_tables(data_dir, **tables):
    """Write identity tables, given as lists of tuples, to Parquet and return the directory path."""
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_holdings(data_dir, roles_by_user):
    """Write a catalog with each given role grant duplicated, plus an orphaned grant to a dropped account."""
    accounts = [
        (name, -index, "OPEN", START) for index, name in enumerate(roles_by_user)
    ]
    grants = [
        (name, role, option)
        for name, roles in roles_by_user.items()
        for role in roles
        for option in ("YES", None)
    ]
    return write_tables(
        data_dir, dba_users=accounts, dba_role_privs=[*grants, ("DROPPED", "LEFT_OVER")]
    )


def make_request(
    request_id,
    action,
    principal,
    entitlement,
    *,
    system="app",
    minute=None,
    arrives=None,
):
    """Build a request row, by default created ``request_id`` minutes after ``START`` and received immediately."""
    requested_at = START + timedelta(minutes=request_id if minute is None else minute)
    received_at = (
        requested_at if arrives is None else START + timedelta(minutes=arrives)
    )
    return (
        request_id,
        requested_at,
        received_at,
        system,
        action,
        "user",
        principal,
        entitlement,
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(tuples):
    """Sort tuples, with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def column(df, expression):
    """Collect the values of a SQL expression in row order."""
    return [row[0] for row in df.selectExpr(expression).collect()]


def physical_plan(df):
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def parquet_row_counts(*directories):
    """Return the row count of each Parquet part file under the given directories."""
    paths = (
        path
        for directory in directories
        for path in Path(directory).rglob("part-*.parquet")
    )
    return {path: pq.read_metadata(path).num_rows for path in paths}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view on each identity table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(table, connection, sql):
    """Assert that the Arrow table is non-empty and matches the SQL result's column names, types and rows."""
    actual = connection.from_arrow(table)
    expected = connection.sql(sql)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    actual_rows = Counter(actual.fetchall())
    expected_rows = Counter(expected.fetchall())
    assert expected_rows
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def role_sets(connection):
    """Return the set of directly granted roles for each database account."""
    sql = "SELECT username, list(granted_role) FROM dba_users JOIN dba_role_privs ON grantee = username GROUP BY ALL"
    return {
        username: frozenset(roles) for username, roles in connection.sql(sql).fetchall()
    }


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


def collect_with_shuffle_count(query, spark, data_dir):
    """Run a query and return its rows and the number of shuffle records written."""
    with recorded_stages(spark) as stages:
        result_rows = rows(query(spark, data_dir))
    return result_rows, sum(stage.shuffleWriteRecords() for stage in stages)
