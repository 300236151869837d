"""Tests for SQL sources backed by Spark tables and by an embedded database."""

import threading
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from grantloom.mapping.connector import Connector
from grantloom.plans.loader import mapping_from_dict
from grantloom.sources import ranges
from grantloom.sources.dialects import sql_literal
from grantloom.sources.jdbc import Database, JdbcSource
from grantloom.sources.paging import fetch_database_page, index_database_listing
from grantloom.sources.sql import SqlIdentifier, TableSource
from grantloom.sync.full import sync
from tests.support import (
    column,
    make_df,
    in_order,
    parquet_row_counts,
    physical_plan,
    rows,
)

EDGE_CASE_PEOPLE = [(-(2**63), None), (2**63 - 1, ""), (-1, "o'brien"), (-2, "a ")]
PEOPLE = [*EDGE_CASE_PEOPLE, *((n, "ab"[n % 2] * (n % 9)) for n in range(60))]


@pytest.fixture(scope="module")
def source(spark):
    return TableSource(
        spark,
        {"people": make_df(spark, "id bigint, name string", [(1, "ann"), (2, "{b}")])},
    )


def test_parameters_are_case_insensitive_and_support_identifiers(source):
    parameters = {
        "TABLE": SqlIdentifier("People"),
        "wanted": SqlIdentifier("name"),
        "least": 2,
    }
    assert rows(
        source.query(
            "SELECT IDENTIFIER(:Wanted) FROM IDENTIFIER(:table) WHERE id >= :LEAST",
            parameters,
        )
    ) == [("{b}",)]


def test_parameter_binding_prevents_sql_injection(source):
    # The SQL injection payloads here and below are synthetic test data.
    assert source.query(
        "SELECT * FROM people WHERE name = :name", {"name": "x' OR '1'='1"}
    ).isEmpty()


def test_unbound_parameter_raises(source):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        source.query("SELECT * FROM people WHERE id = :id")


@pytest.mark.parametrize(
    "name", ["people; DROP TABLE people", "a b", "", "people\n", "`people`"]
)
def test_unsafe_identifiers_are_rejected(name):
    with pytest.raises(ValueError, match="unsafe"):
        SqlIdentifier(name)


def test_queries_support_braces_comments_and_ctes(spark, source):
    sql = "WITH odd AS (SELECT id FROM people WHERE name = '{b}') SELECT * FROM odd ORDER BY id -- only one"
    assert rows(source.query(sql)) == [(2,)]
    assert not spark.catalog.tableExists("people")


@pytest.fixture(scope="module")
def database_url(spark):
    url = "jdbc:derby:memory:sources"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    values = ", ".join(
        f"({n}, {'NULL' if name is None else sql_literal(name, 'derby')})"
        for n, name in PEOPLE
    )
    connection.createStatement().execute(
        "CREATE TABLE people (id BIGINT, name VARCHAR(20))"
    )
    connection.createStatement().execute(f"INSERT INTO people VALUES {values}")
    connection.close()
    return url


def test_jdbc_query_runs_in_native_dialect(spark, database_url):
    source = JdbcSource(spark, Database(url=database_url))
    result_df = source.query("SELECT id FROM people ORDER BY id FETCH FIRST ROW ONLY")
    assert rows(result_df) == [(-(2**63),)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "Europe/Berlin"])
def test_timestamps_are_not_shifted_by_jvm_time_zone(spark, database_url, zone):
    timestamps = ["1500-03-01 00:00:00", "2024-10-27 02:30:00.000001"]
    values = ", ".join(f"TIMESTAMP('{timestamp}')" for timestamp in timestamps)
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
    try:
        result_df = JdbcSource(spark, Database(url=database_url)).query(
            f'SELECT * FROM (VALUES {values}) AS t("moment")'
        )
        assert (result_df.dtypes, column(result_df, "string(moment)")) == (
            [("moment", "timestamp_ntz")],
            timestamps,
        )
    finally:
        time_zone_class.setDefault(original_zone)


@pytest.mark.parametrize("key", ["id", "name", "name, id", "id, name"])
def test_range_partitioned_read_returns_each_row_once_and_is_materialized(
    spark, database_url, key
):
    source = JdbcSource(
        spark, Database(url=database_url, max_connections=3, rows_per_range=5)
    )
    extracted_df = source.query("SELECT id, name FROM people", split_on=key)
    assert len(extracted_df.inputFiles()) > 3 and "JDBC" not in physical_plan(
        extracted_df
    )
    assert rows(extracted_df) == in_order(PEOPLE)


@pytest.mark.parametrize("key", ["id", "same, id", "missing, id"])
def test_range_partitions_are_balanced_with_skewed_keys(
    spark, scratch, database_url, key
):
    sql = "SELECT id, 'x' AS same, CAST(NULL AS INT) AS missing FROM people"
    JdbcSource(spark, Database(url=database_url, rows_per_range=16)).query(
        sql, split_on=key
    )
    assert list(filter(None, parquet_row_counts(scratch).values())) == [16] * 4


def test_full_sync_respects_connection_limit(
    spark, database_url, tmp_path, monkeypatch
):
    active_threads = set()
    connection_counts = []
    original_write_table = ranges.write_table

    def spy_write_table(extracted_df, path):
        active_threads.add(threading.get_ident())
        connection_counts.append(
            len(active_threads) * extracted_df.rdd.getNumPartitions()
        )
        result = original_write_table(extracted_df, path)
        active_threads.remove(threading.get_ident())
        return result

    monkeypatch.setattr(ranges, "write_table", spy_write_table)
    listing = {"split_on": "id", "map": {"id": "id", "display_name": "name"}}
    resource_types = {
        f"t{n}": {
            "name": "T",
            "listing": listing | {"sql": f"SELECT * FROM people p{n}"},
        }
        for n in range(3)
    }
    mapping = mapping_from_dict(
        {
            "connect": {"url": database_url, "max_connections": 2},
            "resource_types": resource_types,
        }
    )
    assert sync([Connector.open(spark, mapping)], str(tmp_path)).read(
        "resources"
    ).count() == 3 * len(PEOPLE)
    assert max(connection_counts) == 2


def test_jdbc_parameter_binding_prevents_sql_injection(spark, database_url):
    source = JdbcSource(spark, Database(url=database_url))
    sql = """SELECT id, ':name' AS kept FROM :Table -- :unset
             WHERE name IN (:NAME, :hostile) AND id = -2-:minus AND :moment < CURRENT_TIMESTAMP"""
    parameters = {
        "table": SqlIdentifier("people"),
        "name": "o'brien",
        "hostile": "' OR ''='",
        "minus": -1,
    }
    assert rows(source.query(sql, parameters | {"moment": datetime(2000, 1, 1)})) == [
        (-1, ":name")
    ]
    with pytest.raises(ValueError, match=":moment has no value"):
        source.query(sql, parameters)


@pytest.mark.parametrize("strategy", ["offset", "cursor"])
def test_pagination_fetches_page_size_plus_one_rows(
    spark, scratch, database_url, strategy
):
    source = JdbcSource(spark, Database(url=database_url))
    sql = "SELECT id FROM people WHERE id <> :unwanted"
    fetched_keys, page_token = [], ""
    for _ in range(3):
        page = rows(
            fetch_database_page(
                source, sql, "id", strategy, 25, page_token, {"unwanted": 5}
            )
        )
        assert [row_no for _, row_no, _ in page] == list(range(1, len(page) + 1))
        fetched_keys = fetched_keys + [key for key, *_ in page]
        page_token = page[0][2]
    assert (fetched_keys, page_token) == (
        sorted(key for key, _ in PEOPLE if key != 5),
        "",
    )
    assert sorted(parquet_row_counts(scratch).values()) == [13, 26, 26]


def test_range_partitioned_read_handles_empty_result(spark, database_url):
    source = JdbcSource(spark, Database(url=database_url))
    assert source.query("SELECT id FROM people WHERE 1 = 0", split_on="id").isEmpty()


def test_mapping_syncs_from_jdbc_source(spark, database_url, tmp_path):
    listing = {
        "sql": "SELECT * FROM people",
        "split_on": "id",
        "map": {"id": "id", "display_name": "title_case(name)"},
    }
    resource_types = {"user": {"name": "User", "listing": listing}}
    mapping = mapping_from_dict(
        {"connect": {"url": database_url}, "resource_types": resource_types}
    )
    resources_df = sync([Connector.open(spark, mapping)], str(tmp_path)).read(
        "resources"
    )
    expected = sorted(
        (str(person_id), (name or "").capitalize()) for person_id, name in PEOPLE
    )
    assert rows(resources_df, "resource_id", "display_name") == expected


@pytest.mark.parametrize("url", ["jdbc:mongodb://host/db", "mysql://host/db", ""])
def test_unsupported_databases_are_rejected(url):
    with pytest.raises(ValueError, match="unsupported"):
        Database(url=url)


def test_credentials_are_redacted():
    # The password is a dummy test value.
    assert "sesame" not in repr(
        Database(url="jdbc:mysql://me:sesame@host/db", password="sesame")
    )
    for url in (
        "mysql://me:sesame@host/db",
        "sqlserver://host;Password=sesame",
        "oracle:thin:me/sesame@host",
    ):
        address = Database(url=f"jdbc:{url}").address
        assert "host" in address and "sesame" not in address


def test_range_bounds_are_quoted_for_each_dialect():
    assert sql_literal("o'b", "oracle") == "'o''b'"
    assert sql_literal("é", "sqlserver") == "N'é'"
    assert sql_literal("\\'", "mysql") == "_utf8mb4 X'5c27'"
    assert sql_literal(Decimal("1E+3"), "oracle") == "1000"
    assert [sql_literal(b"\0\xff", dialect) for dialect in ("mysql", "oracle")] == [
        "X'00ff'",
        "HEXTORAW('00ff')",
    ]
    with pytest.raises(TypeError):
        sql_literal([1], "oracle")
    with pytest.raises(ValueError, match="no literal"):
        sql_literal(float("nan"), "oracle")


def test_binary_boolean_and_float_parameters_round_trip(spark, database_url):
    parameters = {"a": b"\0'\xff", "b": True, "c": -0.1, "d": 1e-300}
    sql = "SELECT * FROM (VALUES (:a, :b, :c, :d)) AS t(a, b, c, d)"
    assert rows(
        JdbcSource(spark, Database(url=database_url)).query(sql, parameters)
    ) == [tuple(parameters.values())]


def test_cursor_pagination_on_binary_key_returns_all_rows(spark, database_url):
    source = JdbcSource(spark, Database(url=database_url))
    keys = [b"\0\0", b"\0'", b"ab", b"\xfe\0", b"\xff\xff"]
    inserts = [f"INSERT INTO tokens VALUES (X'{key.hex()}')" for key in reversed(keys)]
    source.transact(["CREATE TABLE tokens (token VARCHAR(2) FOR BIT DATA)", *inserts])
    fetched_keys, page_token = [], ""
    for _ in range(3):
        page = rows(
            fetch_database_page(
                source, "SELECT token FROM tokens", "token", "cursor", 2, page_token
            )
        )
        fetched_keys = fetched_keys + [key for key, *_ in page]
        page_token = page[0][2]
    assert (fetched_keys, page_token) == (keys, "")


def test_offset_pagination_uses_index_to_skip_earlier_rows(
    spark, database_url, tmp_path, monkeypatch
):
    source = JdbcSource(spark, Database(url=database_url))
    sql = "SELECT id FROM people"
    keys = sorted(dict(PEOPLE))
    index = index_database_listing(source, sql, "id", str(tmp_path), stride=10)
    executed_sql = []
    original_query = source.query
    monkeypatch.setattr(
        source,
        "query",
        lambda statement, parameters: executed_sql.append(statement)
        or original_query(statement, parameters),
    )
    for offset in (0, 43, 61, 70):
        page_df = fetch_database_page(
            source, sql, "id", "offset", 8, str(offset), index=index
        )
        assert [key for key, *_ in rows(page_df)] == keys[offset : offset + 8]
    assert "OFFSET 3 ROWS" in executed_sql[1]


def test_limiters_with_different_limits_share_connection_count():
    with ranges.ConnectionLimiter("here", 2).up_to(
        5
    ) as first, ranges.ConnectionLimiter("here", 3).up_to(5) as second:
        assert (first, second) == (2, 1)
