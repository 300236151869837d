"""Executor-side write-back: each task executes its requests in order over a single connection."""

import sys
import time
from collections.abc import Iterator
from contextlib import closing
from functools import cache, lru_cache
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from grantloom.provisioning.group_commit import make_group_commit_factory
from grantloom.provisioning.short_deletes import (
    find_eligible_tables,
    limit_delete_to_two_rows,
)
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.dialects import convert_paramstyle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "status": pa.string(),
        "reason": pa.string(),
        "detail": pa.string(),
        "steps_run": pa.int32(),
        "rows_affected": pa.int64(),
    }
)

# Stays within every database's limit on IN list size.
_IDS_PER_LOOKUP = 900

# Keys blocked by a missing table are tracked by the low bits of their lane to bound memory usage.
_HELD_LANE_MASK = (1 << 20) - 1

# Unbounded text types for dialects that do not use TEXT.
_LONG_TEXT_TYPES = {"oracle": "CLOB", "derby": "CLOB", "sqlserver": "VARCHAR(MAX)"}

# Cluster the table on its primary key so that writing an entry changes one page instead of two.
_CLUSTERED_TABLE_CLAUSES = {"sqlite": " WITHOUT ROWID"}


class ActionScript(NamedTuple):
    """An action's execution settings: its variables column, bind variables per statement, and transaction flag."""

    variables_column: str
    binds: list[list[str]]
    transaction: bool


class Outcome(NamedTuple):
    """A ledger row. A request stays ``running`` only if it is non-transactional and its task was lost midway."""

    request_id: int
    status: str = "running"
    reason: str | None = None
    detail: str | None = None
    steps_run: int = 0
    rows_affected: int = 0


def ledger_definition(table_name: str, kind: str) -> str:
    """Return the ledger's CREATE TABLE statement for the SQL dialect ``kind``."""
    clustering_clause = _CLUSTERED_TABLE_CLAUSES.get(kind, "")
    return f"""CREATE TABLE {table_name} (
        request_id DECIMAL(19) NOT NULL PRIMARY KEY, status VARCHAR(16) NOT NULL, reason VARCHAR(32),
        detail {_LONG_TEXT_TYPES.get(kind, "TEXT")}, steps_run INTEGER NOT NULL, rows_affected DECIMAL(19) NOT NULL
        ){clustering_clause}"""


def ensure_ledger(target: SqlTarget) -> None:
    """Create the ledger table if it cannot be queried."""
    with closing(target.connect()) as connection:
        try:
            connection.cursor().execute(
                f"SELECT request_id FROM {target.ledger} WHERE 1 = 0"
            )
        except target.client.DatabaseError:
            connection.rollback()
            connection.cursor().execute(
                ledger_definition(target.ledger, target.dialect)
            )
            connection.commit()


def execute_requests(
    target: SqlTarget, scripts: list[ActionScript], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute one partition's requests, yielding outcomes only after they are durable."""
    with closing(target.connect()) as connection:
        session = _Session(target, connection)
        for batch in batches:
            chunks = batched(batch.to_pylist(), _IDS_PER_LOOKUP)
            outcomes = [
                outcome
                for requests in chunks
                for outcome in session.run_all(requests, scripts)
            ]
            yield pa.RecordBatch.from_pylist(
                [outcome._asdict() for outcome in outcomes], OUTCOME_SCHEMA
            )


class _Ledger:
    """A table in the target database that tracks each request's progress."""

    def __init__(self, target: SqlTarget, connection):
        self._client = target.client
        self._cursor = connection.cursor()
        columns = ", ".join(Outcome._fields)
        assignments = ", ".join(f"{name} = ?" for name in Outcome._fields[1:])
        insert_sql = f"INSERT INTO {target.ledger} ({columns}) VALUES ({', '.join('?' * len(Outcome._fields))})"
        update_condition = "request_id = ? AND status = 'running' AND steps_run = ?"
        update_sql = (
            f"UPDATE {target.ledger} SET {assignments} WHERE {update_condition}"
        )
        paramstyle = self._client.paramstyle
        self._insert, self._update = (
            convert_paramstyle(sql, paramstyle) for sql in (insert_sql, update_sql)
        )
        select_sql = f"SELECT {columns} FROM {target.ledger} WHERE request_id IN"
        self._select = cache(
            lambda count: convert_paramstyle(
                f"{select_sql} ({', '.join('?' * count)})", paramstyle
            )
        )

    def standings(self, request_ids: list[int]) -> list[Outcome]:
        """Return each request's recorded progress. A request with no ledger entry has not run any steps."""
        self._cursor.execute(self._select(len(request_ids)), request_ids)
        progress_by_id = {
            int(request_id): (
                status,
                reason,
                detail and str(detail),
                int(steps_run),
                int(rows_affected),
            )
            for request_id, status, reason, detail, steps_run, rows_affected in self._cursor.fetchall()
        }
        return [
            Outcome(request_id, *progress_by_id.get(request_id, ()))
            for request_id in request_ids
        ]

    def record(self, expected: Outcome, updated: Outcome) -> bool:
        """Write ``updated`` in the open transaction, or return False if another attempt advanced past ``expected``."""
        if expected.steps_run:
            self._cursor.execute(
                self._update, [*updated[1:], updated.request_id, expected.steps_run]
            )
            return self._cursor.rowcount == 1
        try:
            self._cursor.execute(self._insert, list(updated))
        except self._client.IntegrityError:
            return False
        return True


class _Session:
    """Executes requests idempotently, so neither a task retry nor a zombie attempt applies one twice.

    Each change commits atomically with its ledger entry. On a ledger conflict, an attempt rolls back its own change
    and resumes from the recorded progress. Transient errors are never recorded: once retries are exhausted, the task
    fails and leaves the request to a later attempt. A missing table is not recorded either: the request is reported
    as ``unsettled``, as are all later requests for the same key, to preserve their order.
    """

    def __init__(self, target: SqlTarget, connection):
        self._target = target
        self._connection = connection
        self._cursor = connection.cursor()
        self._client = target.client
        self._ledger = _Ledger(target, connection)
        self._commit_group = make_group_commit_factory(target, connection)
        self._plain_tables, self._text_to_send = find_eligible_tables(
            target, connection
        ), lru_cache(self._adapt)
        self._held: dict[int, str] = {}

    def run_all(
        self, requests: tuple[dict[str, Any], ...], scripts: list[ActionScript]
    ) -> list[Outcome]:
        """Run the requests in order and return their outcomes once they are durable."""
        work_items = []
        for request in requests:
            script = scripts[request["script_no"]]
            step_params = [
                [request[script.variables_column][name] for name in names]
                for names in script.binds
            ]
            steps = [
                (self._text_to_send(sql, bool(params), script.transaction), params)
                for sql, params in zip(request["statements"], step_params, strict=True)
            ]
            work_items.append(
                (steps, script.transaction, request.get("lane", 0) & _HELD_LANE_MASK)
            )
        with self._commit_group():
            ledger_entries = self._ledger.standings(
                [request["request_id"] for request in requests]
            )
            return [
                self._run(progress, *item)
                for progress, item in zip(ledger_entries, work_items, strict=True)
            ]

    def _adapt(self, sql: str, has_params: bool, atomic: bool) -> str:
        """Adapt a statement for the client. Deletes are row-limited only in a transaction, which can roll them back."""
        if atomic:
            sql = limit_delete_to_two_rows(sql, self._plain_tables)
        return convert_paramstyle(sql, self._client.paramstyle) if has_params else sql

    def _run(
        self, progress: Outcome, steps: list[tuple[str, list]], atomic: bool, lane: int
    ) -> Outcome:
        """Run a request's remaining steps, in one transaction if ``atomic`` and otherwise in one per statement."""
        retry_delays = iter(self._target.pauses)
        while progress.status == "running" and lane not in self._held:
            try:
                progress = self._commit_next(progress, steps, atomic)
            except self._client.DatabaseError as error:
                self._connection.rollback()
                if self._target.is_outage(error):
                    self._held[lane] = ascii(error)
                elif (delay := next(retry_delays, None)) is None:
                    raise
                else:
                    time.sleep(delay)
        if progress.status == "running":
            return progress._replace(
                status="unsettled", reason="table_missing", detail=self._held[lane]
            )
        return progress

    def _commit_next(
        self, progress: Outcome, steps: list[tuple[str, list]], atomic: bool
    ) -> Outcome:
        """Run the next transaction and commit it with its ledger entry.

        A non-transactional statement may autocommit, so the ledger is rechecked just before it runs.
        """
        if atomic or self._ledger.standings([progress.request_id]) == [progress]:
            result = self._advance(progress, steps, atomic)
            if self._ledger.record(progress, result):
                self._connection.commit()
                return result
        self._connection.rollback()
        return self._ledger.standings([progress.request_id])[0]

    def _advance(
        self, progress: Outcome, steps: list[tuple[str, list]], atomic: bool
    ) -> Outcome:
        """Run the next transaction's steps, leaving any changes that are not rolled back for the caller to commit."""
        result = self._execute(
            progress, steps if atomic else [steps[progress.steps_run]]
        )
        if result.reason == "statement_failed" or (result.reason and atomic):
            self._connection.rollback()
            status = "partial" if progress.steps_run else "rejected"
            return result._replace(status=status, rows_affected=progress.rows_affected)
        if result.reason:
            return result._replace(status="partial")
        return (
            Outcome(result.request_id, "applied", *result[2:])
            if result.steps_run == len(steps)
            else result
        )

    def _execute(self, progress: Outcome, steps: list[tuple[str, list]]) -> Outcome:
        """Execute steps until one fails.

        A lost connection is never recorded as an outcome: the rollback also fails, which fails the task.
        """
        request_id, status, reason, detail, steps_run, rows_affected = progress
        for sql, params in steps:
            steps_run += 1
            try:
                self._cursor.execute(*([sql, params] if params else [sql]))
            except self._client.DatabaseError as error:
                if self._target.is_outage(error) or not self._target.is_refusal(error):
                    raise
                reason, detail = "statement_failed", ascii(error)
                break
            rows_affected += max(self._cursor.rowcount, 0)
            if self._cursor.rowcount > 1:
                reason = "too_many_rows"
                break
        return Outcome(request_id, status, reason, detail, steps_run, rows_affected)
