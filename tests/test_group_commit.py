"""Tests for group commit, where multiple commits to a SQLite database in WAL mode share one fsync."""

import fcntl
import os
import sqlite3
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import replace
from itertools import groupby

import pyarrow as pa
import pytest

from grantloom.provisioning.execution import (
    ActionScript,
    ensure_ledger,
    execute_requests,
)
from grantloom.provisioning.group_commit import make_group_commit_factory
from grantloom.sources.dbapi import SqlTarget
from tests.test_writeback import with_interruption, query

FLUSH_AT_EACH_COMMIT = 2


@pytest.fixture
def target(tmp_path):
    connect_args = {"database": str(tmp_path / "app.db"), "timeout": 60}
    target = SqlTarget(
        module="sqlite3",
        arguments=connect_args,
        on_connect=("PRAGMA synchronous = FULL",),
    )
    query(target, "PRAGMA journal_mode = WAL")
    query(target, "CREATE TABLE received (n BIGINT)")
    ensure_ledger(target)
    return target


@pytest.fixture
def flushed(target, monkeypatch):
    """Record the ledger row count at each fsync of the write-ahead log."""
    ledger_counts, original_fsync = [], os.fsync

    def fsync_spy(fd):
        assert os.path.samestat(
            os.fstat(fd), os.stat(f"{target.arguments['database']}-wal")
        )
        ledger_counts.append(
            query(target, f"SELECT count(*) FROM {target.ledger}")[0][0]
        )
        original_fsync(fd)

    monkeypatch.setattr(os, "fsync", fsync_spy)
    return ledger_counts


def add(value):
    return f"INSERT INTO received VALUES ({value})"


def send(target, statements, transaction=True):
    requests = [
        {"request_id": n, "script_no": 0, "statements": [sql]}
        for n, sql in statements.items()
    ]
    batches = pa.Table.from_pylist(requests).to_batches(1_000)
    return execute_requests(
        target, [ActionScript("", [[]], transaction)], iter(batches)
    )


def read_received_values(target):
    return [n for (n,) in query(target, "SELECT n FROM received ORDER BY rowid")]


@pytest.mark.parametrize("transaction", [True, False])
def test_requests_commit_individually_and_are_reported_after_group_fsync(
    target, flushed, transaction
):
    sync_levels = []

    class SpyConnection(sqlite3.Connection):
        def commit(self):
            sync_levels.append(self.execute("PRAGMA synchronous").fetchall()[0][0])
            super().commit()

    spy_target = replace(
        target, arguments={**target.arguments, "factory": SpyConnection}
    )
    reported_count = 0
    for outcomes in send(spy_target, {n: add(n) for n in range(2_000)}, transaction):
        reported_count += outcomes.num_rows
        assert flushed[-1:] == [reported_count]
    assert (
        len(sync_levels) == 2_000
        and max(sync_levels) < FLUSH_AT_EACH_COMMIT
        and len(flushed) == 4
    )
    assert read_received_values(target) == list(range(2_000))


def test_rollback_does_not_affect_other_requests_in_group(target):
    (outcomes,) = send(
        target, {1: add(1), 2: add(2), 3: "DELETE FROM received", 4: add(4)}
    )
    assert outcomes["reason"].to_pylist() == [None, None, "too_many_rows", None]
    assert read_received_values(target) == [1, 2, 4]


@pytest.mark.parametrize("transaction", [True, False])
def test_retry_flushes_failed_task_commits_and_is_idempotent(
    target, flushed, transaction
):
    statements = {n: add(n) for n in range(10)}
    with pytest.raises(sqlite3.ProgrammingError, match="closed"):
        list(
            send(
                with_interruption(target, add(6), sqlite3.Connection.close),
                statements,
                transaction,
            )
        )
    assert read_received_values(target) == list(range(6)) and not flushed
    list(send(target, {n: add(n) for n in range(6)}, transaction))
    list(send(target, statements, transaction))
    assert read_received_values(target) == list(range(10)) and flushed == [6, 10]


def test_concurrent_tasks_write_serially_and_duplicate_attempt_is_idempotent(target):
    def run_task(task_id):
        return list(send(target, {n: add(n) for n in range(task_id, 2_400, 3)}))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_task, [0, 1, 2, 0]))
    write_groups = [
        list(values)
        for _, values in groupby(read_received_values(target), lambda n: n % 3)
    ]
    assert sorted(write_groups) == [
        list(range(task_id, 2_400, 3)) for task_id in range(3)
    ]


def test_unreleased_lock_does_not_block_other_tasks_indefinitely(target):
    with closing(target.connect()) as other_connection:
        other_connection.execute("SELECT * FROM received").fetchall()
        with open(f"{target.arguments['database']}-wal", "rb") as wal_file:
            fcntl.flock(wal_file, fcntl.LOCK_EX)
            list(
                send(
                    replace(target, arguments={**target.arguments, "timeout": 0.05}),
                    {1: add(1)},
                )
            )
    assert read_received_values(target) == [1]


@pytest.mark.parametrize(
    "setup", ["PRAGMA journal_mode = DELETE", "ATTACH '{folder}/other.db' AS other"]
)
def test_falls_back_to_fsync_per_commit_without_a_single_wal(target, tmp_path, setup):
    with closing(target.connect()) as connection:
        connection.execute(setup.format(folder=tmp_path))
        with make_group_commit_factory(target, connection)():
            assert connection.execute("PRAGMA synchronous").fetchall() == [
                (FLUSH_AT_EACH_COMMIT,)
            ]
