"""Tests for applying insert-only requests to an embedded database in JDBC batches."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import MappingError
from grantloom.provisioning import bulk_insert
from grantloom.provisioning.bulk_insert import bulk_insert_requests
from grantloom.sources.jdbc import Database, JdbcSource
from tests.support import make_df, make_request, rows


@pytest.fixture
def source(spark):
    source = JdbcSource(
        spark,
        Database(
            url=f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=2
        ),
    )
    source.transact(
        [
            "CREATE TABLE user_access (user_id BIGINT CHECK (user_id < 99), access_level VARCHAR(9))"
        ]
    )
    return source


def send(source, *users, action="grant"):
    records = [
        make_request(n, action, user, "user::access") for n, user in enumerate(users)
    ]
    requests_df = make_df(source.spark, "access_requests", records * 2)
    outcomes_df = bulk_insert_requests(
        requests_df, bundled_mapping("app").rules(), source.database
    )
    return rows(outcomes_df, "request_id", "status", "rows_affected")


def held(source):
    assert source.query(
        "SELECT * FROM sys.systables WHERE tablename LIKE 'GRANTLOOM%'"
    ).isEmpty()
    return rows(source.query("SELECT * FROM user_access"))


def test_insert_is_idempotent_across_task_retries_and_reruns(source, monkeypatch):
    original_append = JdbcSource.append

    def append_with_retry_after_commit(self, staged_df, table, **options):
        original_append(self, staged_df, table, **options)
        original_append(self, staged_df.filter("request_id < 2"), table, **options)

    monkeypatch.setattr(JdbcSource, "append", append_with_retry_after_commit)
    monkeypatch.setattr(bulk_insert, "REQUESTS_PER_TRANSACTION", 2)
    expected = [
        (0, "applied", 1),
        (1, "applied", 1),
        (2, "rejected", 0),
        (3, "applied", 1),
    ]
    assert send(source, "1", "1", "x", "2") == expected
    assert send(source, "1", "1", "x", "2", "3") == [*expected, (4, "applied", 1)]
    assert held(source) == [(user, "basic") for user in (1, 1, 2, 3)]


def test_constraint_violation_rolls_back_batch_and_leaves_requests_retryable(source):
    with pytest.raises(Py4JJavaError, match="constraint"):
        send(source, "1", "100")
    assert held(source) == []
    assert send(source, "1") == [(0, "applied", 1)] and held(source) == [(1, "basic")]


def test_rejects_order_dependent_requests(source):
    with pytest.raises(MappingError, match="revoke of app/user/access"):
        send(source, "1", action="revoke")
