"""Tests for executing access requests against a SQL database."""

import re
import sqlite3
from contextlib import closing
from dataclasses import replace

import pyarrow as pa
import pytest

from grantloom.plans.loader import bundled_mapping
from grantloom.provisioning.execution import (
    ActionScript,
    ensure_ledger,
    execute_requests,
)
from grantloom.provisioning.writeback import write_back
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.dialects import convert_paramstyle
from tests.support import make_df, make_request, rows

INSERT_USER_5 = "INSERT INTO user_access VALUES (5, 'new')"
INSERT_USER_6 = "INSERT INTO user_access VALUES (6, 'new')"
DELETE_USER_2 = "DELETE FROM user_access WHERE user_id = 2"
INSERT_NULL_USER = "INSERT INTO user_access VALUES (NULL, 'new')"


@pytest.fixture
def target(tmp_path):
    target = SqlTarget(
        module="sqlite3",
        arguments={"database": str(tmp_path / "app.db"), "timeout": 60},
    )
    query(
        target, "CREATE TABLE user_access (user_id BIGINT NOT NULL, access_level TEXT)"
    )
    query(target, "INSERT INTO user_access VALUES (1, 'old'), (2, 'old'), (2, 'old')")
    return target


def query(target, sql):
    with closing(target.connect()) as connection, connection:
        return connection.execute(sql).fetchall()


def users(target):
    return [
        user_id
        for (user_id,) in query(target, "SELECT user_id FROM user_access ORDER BY 1")
    ]


def execute(target, statements, transaction):
    ensure_ledger(target)
    batch = pa.RecordBatch.from_pylist(
        [{"request_id": 1, "script_no": 0, "statements": statements}]
    )
    (outcomes,) = execute_requests(
        target, [ActionScript("", [[] for _ in statements], transaction)], iter([batch])
    )
    return tuple(
        outcomes[name][0].as_py()
        for name in ("status", "reason", "steps_run", "rows_affected")
    )


def test_write_back_is_ordered_and_idempotent(spark, target):
    requests = [
        make_request(1, "grant", "001", "user:1:access", minute=9),
        make_request(2, "revoke", "1", "user:1:access"),
        make_request(3, "revoke", "2", "user:2:access"),
        make_request(4, "revoke", "3", "user:3:access"),
        # Simulated SQL injection attempt.
        make_request(5, "grant", "1 OR 1=1", "user:1:access"),
    ]
    for _ in range(2):
        outcomes_df = write_back(
            make_df(spark, "access_requests", requests * 2),
            bundled_mapping("app").rules(),
            target,
        )
        assert rows(outcomes_df, "request_id", "status", "reason", "rows_affected") == [
            (1, "applied", None, 1),
            (2, "applied", None, 1),
            (3, "rejected", "too_many_rows", 0),
            (4, "applied", None, 0),
            (5, "rejected", "invalid", 0),
        ]
        assert query(target, "SELECT * FROM user_access ORDER BY 1") == [
            (1, "basic"),
            (2, "old"),
            (2, "old"),
        ]


@pytest.mark.parametrize(
    ("statements", "transaction", "outcome", "left"),
    [
        (
            [INSERT_USER_5, INSERT_USER_5],
            True,
            ("applied", None, 2, 2),
            [1, 2, 2, 5, 5],
        ),
        (
            [INSERT_USER_5, INSERT_USER_5],
            False,
            ("applied", None, 2, 2),
            [1, 2, 2, 5, 5],
        ),
        (
            [INSERT_USER_5, DELETE_USER_2, INSERT_USER_5],
            True,
            ("rejected", "too_many_rows", 2, 0),
            [1, 2, 2],
        ),
        (
            [INSERT_USER_5, DELETE_USER_2, INSERT_USER_5],
            False,
            ("partial", "too_many_rows", 2, 3),
            [1, 5],
        ),
        (
            [INSERT_USER_5, INSERT_NULL_USER, INSERT_USER_5],
            True,
            ("rejected", "statement_failed", 2, 0),
            [1, 2, 2],
        ),
        (
            [INSERT_USER_5, INSERT_NULL_USER, INSERT_USER_5],
            False,
            ("partial", "statement_failed", 2, 1),
            [1, 2, 2, 5],
        ),
        (
            ["DELETE FROM user_access WHERE lost = 1", INSERT_USER_5],
            False,
            ("rejected", "statement_failed", 1, 0),
            [1, 2, 2],
        ),
    ],
)
def test_failures_roll_back_only_inside_a_transaction(
    target, statements, transaction, outcome, left
):
    for _ in range(2):
        assert execute(target, statements, transaction) == outcome
        assert users(target) == left


def with_interruption(target, statement, callback):
    """Return a copy of ``target`` that calls ``callback(connection)`` just before first executing ``statement``."""
    pending_callbacks = [callback]

    class Cursor(sqlite3.Cursor):
        def execute(self, sql, *params):
            if sql == statement and pending_callbacks:
                pending_callbacks.pop()(self.connection)
            return super().execute(sql, *params)

    class Connection(sqlite3.Connection):
        def cursor(self):
            return super().cursor(Cursor)

    return replace(target, arguments={**target.arguments, "factory": Connection})


@pytest.mark.parametrize("transaction", [True, False])
def test_retry_after_connection_loss_does_not_duplicate_writes(target, transaction):
    with pytest.raises(sqlite3.ProgrammingError, match="closed"):
        execute(
            with_interruption(target, INSERT_USER_6, sqlite3.Connection.close),
            [INSERT_USER_5, INSERT_USER_6],
            transaction,
        )
    assert execute(target, [INSERT_USER_5, INSERT_USER_6], transaction) == (
        "applied",
        None,
        2,
        2,
    )
    assert users(target) == [1, 2, 2, 5, 6]


@pytest.mark.parametrize("transaction", [True, False])
def test_deadlock_is_retried(target, transaction):
    def raise_deadlock(_connection):
        raise sqlite3.OperationalError("deadlock")

    assert execute(
        with_interruption(target, INSERT_USER_6, raise_deadlock),
        [INSERT_USER_5, INSERT_USER_6],
        transaction,
    ) == ("applied", None, 2, 2)
    assert users(target) == [1, 2, 2, 5, 6]


@pytest.mark.parametrize("transaction", [True, False])
def test_attempt_rolls_back_when_concurrent_attempt_commits_first(target, transaction):
    racing_target = with_interruption(
        target,
        INSERT_USER_5,
        lambda _connection: execute(
            target, [INSERT_USER_5, INSERT_USER_6], transaction
        ),
    )
    assert execute(racing_target, [INSERT_USER_5, INSERT_USER_6], transaction) == (
        "applied",
        None,
        2,
        2,
    )
    assert users(target) == [1, 2, 2, 5, 6]


def test_failed_statement_with_implicit_commit_aborts_request(target):
    implicit_commit_target = with_interruption(
        target, INSERT_NULL_USER, sqlite3.Connection.commit
    )
    assert execute(
        implicit_commit_target, [INSERT_NULL_USER, INSERT_USER_5], False
    ) == ("rejected", "statement_failed", 1, 0)
    assert users(target) == [1, 2, 2]


def test_revoke_is_applied_once_on_rerun_after_lock_timeout(target):
    revoke_statements = ["DELETE FROM user_access WHERE user_id = 1"]
    fail_fast_target = replace(
        target, arguments={**target.arguments, "timeout": 0}, pauses=(0, 0.01)
    )
    ensure_ledger(target)
    with closing(target.connect()) as blocking_connection:
        blocking_connection.execute("BEGIN IMMEDIATE")
        with pytest.raises(sqlite3.OperationalError, match="locked"):
            execute(fail_fast_target, revoke_statements, True)
    assert users(target) == [1, 2, 2] and not query(
        target, f"SELECT * FROM {target.ledger}"
    )
    assert (
        execute(fail_fast_target, revoke_statements, True)
        == execute(fail_fast_target, revoke_statements, True)
        == ("applied", None, 1, 1)
    )
    assert users(target) == [2, 2]


def test_transient_error_is_not_recorded_in_ledger(target):
    def raise_lock_timeout(_connection):
        raise sqlite3.OperationalError("lock wait timeout")

    with pytest.raises(sqlite3.OperationalError):
        execute(
            with_interruption(
                replace(target, pauses=()), INSERT_USER_6, raise_lock_timeout
            ),
            [INSERT_USER_5, INSERT_USER_6],
            True,
        )
    assert users(target) == [1, 2, 2] and not query(
        target, f"SELECT * FROM {target.ledger}"
    )


@pytest.mark.parametrize("paramstyle", ["format", "numeric"])
def test_bundled_statements_bind_with_driver_paramstyle(
    target, monkeypatch, paramstyle
):
    class Cursor(sqlite3.Cursor):
        def execute(self, sql, params=()):
            assert "?" not in sql
            native_sql = (
                sql % (("?",) * len(params))
                if paramstyle == "format"
                else re.sub(r":(\d+)", r"?\1", sql)
            )
            return super().execute(native_sql, params)

    class Connection(sqlite3.Connection):
        def cursor(self):
            return super().cursor(Cursor)

    monkeypatch.setattr(sqlite3, "paramstyle", paramstyle)
    paramstyle_target = replace(
        target, arguments={**target.arguments, "factory": Connection}
    )
    (statement,) = bundled_mapping("app").rules()[0].provisioning.grant.statements
    bind_values = {"user_id": "7", "access_level": "it's ? %s :1"}
    batch = pa.RecordBatch.from_pylist(
        [
            {
                "request_id": 1,
                "script_no": 0,
                "statements": [statement.sql],
                "v": bind_values,
            }
        ]
    )
    ensure_ledger(paramstyle_target)
    list(
        execute_requests(
            paramstyle_target,
            [ActionScript("v", [statement.bind], True)],
            iter([batch]),
        )
    )
    assert query(target, "SELECT access_level FROM user_access WHERE user_id = 7") == [
        ("it's ? %s :1",)
    ]


def test_convert_paramstyle_ignores_question_marks_in_literals_and_comments():
    sql = "UPDATE t SET a = ? /* ? */ WHERE b LIKE '?%' AND c = ?"
    assert convert_paramstyle(sql, "qmark") == sql
    assert (
        convert_paramstyle(sql, "pyformat")
        == "UPDATE t SET a = %s /* ? */ WHERE b LIKE '?%%' AND c = %s"
    )
    assert (
        convert_paramstyle(sql, "named")
        == "UPDATE t SET a = :1 /* ? */ WHERE b LIKE '?%' AND c = :2"
    )


def test_requests_are_applied_once_after_missing_table_is_restored(spark, target):
    requests = [
        make_request(1, "revoke", "1", "user:1:access"),
        make_request(2, "grant", "1", "user:1:access"),
    ]

    def run_write_back():
        outcomes_df = write_back(
            make_df(spark, "access_requests", requests),
            bundled_mapping("app").rules(),
            target,
        )
        return rows(outcomes_df, "status", "reason", "detail")

    query(target, "ALTER TABLE user_access RENAME TO elsewhere")
    assert (
        run_write_back()
        == [
            (
                "unsettled",
                "table_missing",
                "OperationalError('no such table: user_access')",
            )
        ]
        * 2
    )
    assert not query(target, f"SELECT * FROM {target.ledger}")
    query(target, "ALTER TABLE elsewhere RENAME TO user_access")
    assert run_write_back() == run_write_back() == [("applied", None, None)] * 2
    assert query(target, "SELECT access_level FROM user_access WHERE user_id = 1") == [
        ("basic",)
    ]


def test_missing_table_blocks_only_requests_with_same_key(target):
    requests = [
        (1, 7, "DELETE FROM missing_table"),
        (2, 7, INSERT_USER_5),
        (3, 8, INSERT_USER_6),
    ]
    records = [
        {"request_id": request_id, "lane": lane, "script_no": 0, "statements": [sql]}
        for request_id, lane, sql in requests
    ]
    ensure_ledger(target)
    (outcomes,) = execute_requests(
        target,
        [ActionScript("", [[]], True)],
        iter([pa.RecordBatch.from_pylist(records)]),
    )
    assert outcomes["status"].to_pylist() == [
        "unsettled",
        "unsettled",
        "applied",
    ] and users(target) == [1, 2, 2, 6]


def test_non_transactional_request_resumes_after_missing_table_is_created(target):
    statements = [INSERT_USER_5, "INSERT INTO later VALUES (1)"]
    assert execute(target, statements, False) == ("unsettled", "table_missing", 1, 1)
    query(target, "CREATE TABLE later (n)")
    assert execute(target, statements, False) == ("applied", None, 2, 2) and users(
        target
    ) == [1, 2, 2, 5]


def test_ledger_stores_full_error_message(target):
    execute(target, [f"DELETE FROM user_access WHERE {'x' * 900} = 1"], True)
    assert "x" * 900 in query(target, f"SELECT detail FROM {target.ledger}")[0][0]


def test_rejected_revoke_cost_is_independent_of_matching_row_count(target):
    progress_calls = []

    class Connection(sqlite3.Connection):
        def cursor(self):
            self.set_progress_handler(lambda: progress_calls.append(None), 1)
            return super().cursor()

    def measure_revoke_cost():
        query(target, f"DELETE FROM {target.ledger}")
        progress_calls.clear()
        instrumented_target = replace(
            target, arguments={**target.arguments, "factory": Connection}
        )
        assert execute(instrumented_target, [DELETE_USER_2], True) == (
            "rejected",
            "too_many_rows",
            1,
            0,
        )
        return len(progress_calls)

    ensure_ledger(target)
    query(target, "CREATE INDEX by_user ON user_access (user_id)")
    two_row_cost = measure_revoke_cost()
    for _ in range(11):
        query(
            target,
            "INSERT INTO user_access SELECT * FROM user_access WHERE user_id = 2",
        )
    assert measure_revoke_cost() == two_row_cost and users(target) == [1] + [2] * 4_096


def test_non_transactional_delete_removes_all_matching_rows(target):
    query(target, "INSERT INTO user_access VALUES (2, 'third')")
    assert execute(target, [DELETE_USER_2], False) == (
        "partial",
        "too_many_rows",
        1,
        3,
    ) and users(target) == [1]


def test_delete_continues_past_rows_skipped_by_trigger(target):
    query(target, "INSERT INTO user_access VALUES (2, 'third')")
    trigger_clause = "WHEN old.access_level = 'old' BEGIN SELECT RAISE(IGNORE); END"
    query(target, f"CREATE TRIGGER spare BEFORE DELETE ON User_Access {trigger_clause}")
    assert execute(target, [DELETE_USER_2], True) == ("applied", None, 1, 1) and users(
        target
    ) == [1, 2, 2]


def test_delete_continues_past_rows_removed_by_foreign_key_cascade(target):
    query(
        target,
        "CREATE TABLE teams (id INTEGER PRIMARY KEY, parent REFERENCES teams ON DELETE CASCADE)",
    )
    query(target, "INSERT INTO teams VALUES (1, NULL), (2, 1), (3, NULL)")
    fk_enabled_target = replace(target, on_connect=("PRAGMA foreign_keys = ON",))
    assert execute(fk_enabled_target, ["DELETE FROM teams WHERE id > 0"], True) == (
        "rejected",
        "too_many_rows",
        1,
        0,
    )


@pytest.mark.parametrize("ending", ["", ";", " -- the only row", " OR user_id = 9"])
def test_single_row_delete_is_applied_regardless_of_sql_suffix(target, ending):
    assert execute(
        target, [f"DELETE FROM user_access WHERE user_id = 1{ending}"], True
    ) == ("applied", None, 1, 1)
    assert users(target) == [2, 2]
