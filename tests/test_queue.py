"""Tests for the multi-system provisioning queue when target tables are missing."""

import pytest

from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import Rule
from grantloom.provisioning.queries import ACCESS_WITH_OWNERSHIP
from grantloom.provisioning.queue import (
    FAILED_ATTEMPTS,
    provision_queue,
    read_request_ledger,
)
from grantloom.provisioning.tables import apply_requests
from grantloom.sources.tables import ParquetTables
from grantloom.storage.store import TableStore
from tests.support import make_df, make_request, rows, write_tables


def test_requests_for_missing_table_are_deferred_then_applied_once_in_order(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, user_access=[(1, "old")], wp_usermeta=[])
    paths = {
        name: f"{data_dir}/{name}.parquet" for name in ("user_access", "wp_usermeta")
    }
    missing_path = f"{data_dir}/{'long-name/' * 30}nothing.parquet"

    def run_queue(requests, **path_overrides):
        mappings = [bundled_mapping("cms"), bundled_mapping("app")]
        tables = ParquetTables(spark, paths | path_overrides)
        return provision_queue(
            make_df(spark, "access_requests", requests),
            mappings,
            tables,
            f"{data_dir}/ledger",
        )

    def collect_ledger(store):
        return rows(
            read_request_ledger(store),
            "request_id",
            "status",
            "settled_run",
            "failed_attempts",
        )

    def fail_commit(_store):
        raise InterruptedError

    run_queue([make_request(1, "grant", "2", "user::access")])
    second_batch = [
        make_request(2, "revoke", "2", "user::access"),
        make_request(3, "grant", "x", "user::access"),
    ]
    store = run_queue(
        [
            *second_batch,
            make_request(4, "grant", "2", "role:editor:member", system="cms"),
        ],
        user_access=missing_path,
    )
    settled_rows = [(1, "applied", 1, 0), (3, "rejected", 2, 0), (4, "applied", 2, 0)]
    assert collect_ledger(store) == sorted([*settled_rows, (2, "unsettled", None, 1)])
    ((request_id, error, run_no),) = rows(store.read(FAILED_ATTEMPTS))
    assert (request_id, run_no) == (2, 2) and missing_path in error

    third_batch = [
        make_request(5, "grant", "2", "user::access"),
        make_request(6, "grant", "2", "user::access", system=None),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_commit)
        run_queue(third_batch)
    for batch in (third_batch, second_batch + third_batch):
        store = run_queue(batch)
        assert collect_ledger(store) == sorted(
            [
                *settled_rows,
                (2, "applied", 3, 1),
                (5, "applied", 3, 0),
                (6, "rejected", 3, 0),
            ]
        )
        assert rows(store.read("user_access"), "user_id", "access_level") == [
            (1, "old"),
            (2, "basic"),
        ]


def test_requests_for_table_linked_to_missing_table_are_also_deferred(spark):
    multi_table_rule = Rule(
        system="app", resource_type="app", provisioning=ACCESS_WITH_OWNERSHIP
    )
    rules = [*bundled_mapping("app").rules(), multi_table_rule]
    requests = [
        make_request(1, "grant", "1", "app:a:read"),
        make_request(2, "revoke", "1", "user::access"),
        make_request(3, "", "", ""),
    ]
    tables = {"user_access": make_df(spark, "user_access")}
    missing_tables = {"app_catalog": "gone"}
    result = apply_requests(
        make_df(spark, "access_requests", requests),
        tables,
        rules,
        missing=missing_tables,
    )
    assert rows(result.failures) == [(1, "gone"), (2, "gone")] and not result.changes
    assert rows(result.outcomes, "request_id", "reason", "state_before") == [
        (3, "invalid", None)
    ]
