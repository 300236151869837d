"""Tests for reading an embedded database through its Python client with bind parameters."""

import sqlite3
from contextlib import closing

import pytest

from grantloom.mapping.connector import Connector
from grantloom.plans.loader import mapping_from_dict
from grantloom.sources import client_reads
from grantloom.sources.client_reads import ClientSource
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.paging import fetch_database_page
from grantloom.sources.ranges import build_range_predicates
from grantloom.sources.sql import SqlIdentifier
from grantloom.sync.full import sync
from tests.support import in_order, physical_plan, rows

BADGES = [
    (n, bytes([n * 37 % 256, 39]), n % 2, n / 10, "late" if n > 95 else None)
    for n in range(100)
]


@pytest.fixture
def target(tmp_path):
    target = SqlTarget(
        module="sqlite3",
        arguments={"database": str(tmp_path / "doors.db")},
        max_connections=3,
    )
    with closing(sqlite3.connect(**target.arguments)) as connection, connection:
        connection.execute(
            "CREATE TABLE badges (id INTEGER, chip BLOB, active BOOLEAN, weight REAL, note TEXT)"
        )
        connection.executemany("INSERT INTO badges VALUES (?, ?, ?, ?, ?)", BADGES)
    return target


def test_binds_binary_boolean_and_float_parameters(spark, target):
    sql = """SELECT id, chip, :Odd AS odd, :endless AS endless, ':chip ?' AS kept FROM :Table -- :unset
             WHERE active = :active AND (chip = :chip OR weight = :WEIGHT OR note = :odd)"""
    # The string simulates a SQL injection attempt. Neither it nor infinity can be written as a SQL literal.
    params = {
        "table": SqlIdentifier("badges"),
        "active": True,
        "chip": BADGES[7][1],
        "weight": 0.3,
        "odd": "\0' OR ''='",
    }
    result_df = ClientSource(spark, target).query(
        sql, params | {"endless": float("inf")}
    )
    assert rows(result_df) == [
        (n, BADGES[n][1], params["odd"], float("inf"), ":chip ?") for n in (3, 7)
    ]
    with pytest.raises(ValueError, match=":endless has no value"):
        ClientSource(spark, target).query(sql, params)


def test_one_job_reads_all_ranges_within_the_connection_limit(
    spark, target, monkeypatch
):
    materialized_dfs = []
    original_materialize = client_reads.materialize
    monkeypatch.setattr(
        client_reads,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(client_reads, "TYPED_ROWS", 5)
    source = ClientSource(spark, target, types="active boolean", rows_per_range=10)
    result_df = source.query(
        "SELECT *, iif(id = 99, 1.5, NULL) AS rare FROM badges", split_on="chip"
    )
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "binary",
        "boolean",
        "double",
        "string",
        "double",
    ]
    assert rows(result_df.drop("rare")) == in_order(BADGES)
    (read_df,) = materialized_dfs
    assert (
        read_df.rdd.getNumPartitions() == 3
        and "doors.db" not in physical_plan(read_df) + source.identity
    )


def test_pagination_on_binary_key_returns_all_rows(spark, target):
    source = ClientSource(spark, target)
    fetched_keys = []
    page_token = ""
    for _ in range(2):
        page = rows(
            fetch_database_page(
                source, "SELECT chip FROM badges", "chip", "cursor", 60, page_token
            )
        )
        fetched_keys = fetched_keys + [chip for chip, *_ in page]
        page_token = page[0][2]
    assert (fetched_keys, page_token) == (sorted(row[1] for row in BADGES), "")


def test_mapping_syncs_through_database_client(spark, target, tmp_path):
    listing = {
        "sql": "SELECT * FROM badges WHERE weight > :least",
        "map": {"id": "id", "display_name": "note"},
    }
    config = {
        "write_back": {"module": "sqlite3", "arguments": target.arguments},
        "parameters": {"least": 9.75},
    }
    mapping = mapping_from_dict(
        config | {"resource_types": {"badge": {"name": "Badge", "listing": listing}}}
    )
    resources_df = sync([Connector.open(spark, mapping)], f"{tmp_path}/snapshot").read(
        "resources"
    )
    assert rows(resources_df, "resource_id", "display_name") == [
        ("98", "late"),
        ("99", "late"),
    ]


@pytest.mark.parametrize("split_on", ["id", "team, id"])
def test_scan_cost_does_not_scale_with_range_count(split_on):
    def run_query(sql):
        return connection.execute(sql).fetchall()

    def measure_scan_cost(num_ranges):
        predicates = build_range_predicates(
            "SELECT * FROM staff", split_on, "sqlite", run_query, num_ranges, 10**6, str
        )
        progress_calls = []
        connection.set_progress_handler(lambda: progress_calls.append(1), 100)
        actual = [
            row
            for predicate in predicates
            for row in run_query(f"SELECT id, team FROM staff WHERE {predicate}")
        ]
        assert sorted(actual) == staff_rows
        return len(progress_calls)

    staff_rows = [(n, n // 7) for n in range(20_000)]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            "CREATE TABLE staff (id INTEGER PRIMARY KEY, team); CREATE INDEX teams ON staff (team)"
        )
        connection.executemany("INSERT INTO staff VALUES (?, ?)", staff_rows)
        assert measure_scan_cost(50) < 2 * measure_scan_cost(2)
