"""Tests for the CLI with a user-supplied mapping file and tables."""

import sqlite3
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from grantloom.__main__ import main
from grantloom.plans.rules import MappingError
from grantloom.storage.store import TableStore
from grantloom.sync.snapshot import Snapshot
from tests.support import make_arrow_table, make_request, rows

MAPPING = """
app_name = "wiki"
write_back = { module = "sqlite3", arguments = { database = "${WIKI_DATABASE}" } }

[resource_types.team]
name = "Team"
listing = { sql = "SELECT team FROM members", map = { id = "team", display_name = "title_case(team)" } }

[[resource_types.team.grants]]
sql = "SELECT * FROM members"
match = { row = "team" }
map = [{ principal_type = "user", principal_id = "login", entitlement_key = "'member'" }]

[[resource_types.team.static_entitlements]]
key = "member"
display_name = "resource.DisplayName"

[resource_types.team.static_entitlements.provisioning]
vars = { who = "principal.ID", team = "resource.ID" }
table = "members"
key = { login = "who", team = "team" }
grant.steps = [{ op = "insert" }]
grant.statements = [{ sql = "INSERT INTO members VALUES (?, ?)", bind = ["who", "team"] }]
"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``{}`` to a directory containing the mapping, its table and one request."""
    monkeypatch.setenv("WIKI_DATABASE", str(tmp_path / "wiki.db"))
    (tmp_path / "wiki.toml").write_text(MAPPING)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("login string, team string", [("ann", "ops")]),
        tmp_path / "members.parquet",
    )
    requests = make_arrow_table(
        "access_requests",
        [make_request(1, "grant", "bob", "team:ops:member", system="wiki")],
    )
    pq.write_table(requests, tmp_path / "inbox" / "first.parquet")
    return lambda command: main(
        [arg.format(tmp_path) for arg in f"{command} --output {{}}/out".split()]
    )


def test_sync(spark, run, tmp_path):
    run("sync {}/wiki.toml --tables {} --check")
    assert not (tmp_path / "out").exists()
    run("sync {}/wiki.toml --tables {}")
    assert rows(Snapshot(spark, f"{tmp_path}/out").read("grants"), "grant_id") == [
        ("team:ops:member:user:ann",)
    ]


def test_incremental_sync_with_string_cursor_and_query_parameter(spark, run, tmp_path):
    (tmp_path / "wiki.toml").write_text(
        MAPPING.replace("* FROM members", "* FROM members WHERE team = :only")
    )
    for members in ([("ann", "ops")], [("ann", "ops"), ("bob", "ops"), ("cat", "dev")]):
        pq.write_table(
            make_arrow_table("login string, team string", members),
            tmp_path / "members.parquet",
        )
        run(
            "catch-up {}/wiki.toml --tables {} --type team --cursor login --set only=ops"
        )
    stored_grants = rows(
        TableStore(spark, tmp_path / "out").read("grants"),
        "principal_id",
        "last_run",
        "source_rows",
    )
    assert stored_grants == [("ann", 1, 1), ("bob", 2, 1)]


def test_sync_requires_a_source(run):
    with pytest.raises(MappingError, match="folder of tables"):
        run("sync hr")


@pytest.mark.parametrize("command", ["provision", "stream --once"])
def test_provisioning_commands_update_tables(spark, run, tmp_path, command):
    run(command + " {}/wiki.toml --tables {} --requests {}/inbox")
    assert rows(TableStore(spark, tmp_path / "out").read("members")) == [
        ("ann", "ops"),
        ("bob", "ops"),
    ]


def test_write_back(run, tmp_path):
    with closing(sqlite3.connect(tmp_path / "wiki.db")) as connection:
        connection.execute("CREATE TABLE members (login, team)")
        run("write-back {}/wiki.toml --requests {}/inbox")
        assert connection.execute("SELECT * FROM members").fetchall() == [
            ("bob", "ops")
        ]


def test_report(spark, run, tables, tmp_path):
    run(f"report functions.queries.coerce_flag --tables {tables}")
    assert "mfa_invalid" in spark.read.parquet(f"{tmp_path}/out").columns


def test_resync_and_queue(spark, run, tmp_path, capsys):
    run("queue {}/wiki.toml --tables {} --requests {}/inbox --buckets 2")
    assert rows(TableStore(spark, tmp_path / "out").read("members")) == [
        ("ann", "ops"),
        ("bob", "ops"),
    ]
    run("resync {}/wiki.toml --tables {}")
    assert "wiki: 2 rows mapped" in capsys.readouterr().out
