"""Tests for full, resumed and incremental syncs."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from grantloom.mapping.connector import Connector
from grantloom.plans.loader import bundled_mapping
from grantloom.sources.sql import TableSource
from grantloom.storage.store import TableStore
from grantloom.sync.full import InvalidSourceRowsError, SyncRun, sync
from grantloom.sync.history import SyncHistory
from grantloom.sync.incremental import sync_new_rows
from grantloom.sync.snapshot import Snapshot, diff_grants
from tests.support import START, make_df, rows, write_tables

# Synthetic test data: user accounts and malformed usermeta rows.
USERS = [(1, "ann", "ann@example.test", START), (2, "bob", "")]
MALFORMED_USERMETA = [
    (8, 1, "wp_capabilities", "a:1:{"),
    (9, 2, "wp_capabilities", None),
]


def holds(row_id, user_id, role):
    return (row_id, user_id, "wp_capabilities", f'a:1:{{s:{len(role)}:"{role}";b:1;}}')


def make_cms_connector(spark, *usermeta):
    tables = {
        "wp_users": make_df(spark, "wp_users", USERS),
        "wp_usermeta": make_df(spark, "wp_usermeta", usermeta),
    }
    return Connector(bundled_mapping("cms"), TableSource(spark, tables))


def make_hr_connector(spark, *employee_ids):
    employees_df = make_df(
        spark,
        "employees",
        [(n, "A", "B", "a@example.test", START, "JOB") for n in employee_ids],
    )
    return Connector(
        bundled_mapping("hr"), TableSource(spark, {"employees": employees_df})
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("snapshot"))


@pytest.fixture(scope="module")
def snapshot(spark, folder):
    return sync(
        [
            make_cms_connector(
                spark, holds(1, 1, "editor"), holds(2, 1, "editor"), *MALFORMED_USERMETA
            ),
            make_hr_connector(spark, 1),
        ],
        folder,
    )


def test_snapshot_stores_resource_entitlement_and_grant_fields(snapshot):
    user = (
        snapshot.read("resources", "cms", "user")
        .filter("resource_id = '1'")
        .first()
        .asDict(recursive=True)
    )
    assert user["emails"] == [{"address": "ann@example.test", "is_primary": True}]
    assert (user["login"], user["status"]) == ("ann", "enabled")
    assert user["profile"] == {"name": "ann", "created_at": "2025-01-01 00:00:00"}
    entitlements = rows(
        snapshot.read("entitlements"), "slug", "purpose", "grantable_to"
    )
    assert entitlements == [("member", "assignment", ["user"])]
    assert rows(snapshot.read("grants"), "app_name", "grant_id") == [
        ("cms", "role:editor:member:user:1")
    ]


def test_lazy_graph_matches_saved_snapshot(spark, snapshot):
    graph = make_cms_connector(spark, holds(1, 1, "editor")).graph()
    for table, lazy_df in graph._asdict().items():
        assert rows(lazy_df) == rows(snapshot.read(table, "cms").drop("app_name"))


def test_read_by_resource_type_prunes_other_files(snapshot):
    assert all(
        "/cms/role/" in path
        for path in snapshot.read("resources", "cms", "role").inputFiles()
    )


def test_empty_tables_are_readable(snapshot):
    assert snapshot.read("grants", "hr").isEmpty()
    assert snapshot.read("grants", "unknown").dtypes == snapshot.read("grants").dtypes


def test_invalid_rows_are_quarantined(snapshot):
    assert rows(snapshot.read("quarantine"), "row_key", "reason") == [
        ("8", "malformed"),
        ("9", "null_value"),
    ]


def test_resync_overwrites_only_the_synced_app(spark, folder, snapshot):
    new_snapshot = sync([make_cms_connector(spark, holds(3, 2, "author"))], folder)
    assert (
        new_snapshot.apps() == ["cms", "hr"]
        and new_snapshot.read("resources", "hr").count() == 1
    )
    assert rows(diff_grants(snapshot, new_snapshot), "resource_id", "change") == [
        ("author", "added"),
        ("editor", "removed"),
    ]


def test_grant_to_disallowed_principal_type_is_reported(spark, tmp_path):
    connector = make_cms_connector(spark, holds(1, 1, "editor"))
    types = connector.app.resource_types
    role_only_entitlement = replace(
        types["role"].static_entitlements[0], grantable_to=("role",)
    )
    updated_types = {
        **types,
        "role": replace(types["role"], static_entitlements=(role_only_entitlement,)),
    }
    result = sync(
        [
            Connector(
                replace(connector.app, resource_types=updated_types), connector.source
            )
        ],
        str(tmp_path),
    )
    assert rows(result.unresolved_grants(), "principal_id", "problem") == [
        ("1", "not_grantable")
    ]


def test_strict_sync_fails_on_invalid_rows_before_writing(spark, tmp_path):
    with pytest.raises(InvalidSourceRowsError, match="umeta_id 8"):
        sync(
            [make_cms_connector(spark, MALFORMED_USERMETA[0])],
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_source_schema_mismatch_fails_before_writing(spark, tmp_path):
    tables = {
        "app_users": make_df(spark, "app_users"),
        "user_access": make_df(spark, "user_id bigint"),
    }
    with pytest.raises(AnalysisException, match="access_level"):
        sync(
            [
                make_hr_connector(spark, 1),
                Connector(bundled_mapping("app"), TableSource(spark, tables)),
            ],
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_interrupted_sync_is_invisible_to_readers_and_resume_skips_completed_units(
    spark, tmp_path
):
    sync([make_hr_connector(spark, 1)], str(tmp_path))
    interrupted_run = SyncRun([make_hr_connector(spark, 2)], str(tmp_path))
    interrupted_run.advance(len(interrupted_run.pending()) - 1)
    assert rows(Snapshot(spark, str(tmp_path)).read("resources"), "resource_id") == [
        ("1",)
    ]

    modified_connector = Connector(
        replace(bundled_mapping("hr"), app_description="changed"),
        make_hr_connector(spark, 3).source,
    )
    assert len(SyncRun([modified_connector], str(tmp_path), resume=True).pending()) > 1
    assert len(SyncRun([make_hr_connector(spark, 3)], str(tmp_path)).pending()) > 1
    resumed_run = SyncRun([make_hr_connector(spark, 3)], str(tmp_path), resume=True)
    assert len(resumed_run.pending()) == 1
    assert rows(resumed_run.finish().read("resources"), "resource_id") == [("2",)]


def test_incremental_sync_counts_rows_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def run_incremental_sync(*usermeta):
        connector = make_cms_connector(spark, *usermeta)
        return sync_new_rows(
            connector.app, "role", connector.source, "umeta_id", str(tmp_path)
        )

    def failing_commit(_store):
        raise InterruptedError

    initial_rows = [holds(-4, 1, "editor"), holds(0, 2, "author")]
    all_rows = [*initial_rows, holds(5, 1, "editor"), *MALFORMED_USERMETA]
    run_incremental_sync(*initial_rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", failing_commit)
        run_incremental_sync(*all_rows)
    store = run_incremental_sync(*all_rows)

    assert run_incremental_sync(*all_rows).version == store.version
    stored_grants = rows(
        store.read("grants"),
        "resource_id",
        "first_cursor",
        "last_cursor",
        "source_rows",
        "last_run",
    )
    assert stored_grants == [("author", 0, 0, 1, 1), ("editor", -4, 5, 2, 2)]
    assert (store.state["cursor"], store.read("quarantine").count()) == (9, 2)


def test_resume_with_different_source_restarts_sync(spark, tmp_path_factory, tmp_path):
    old_source, new_source = (
        write_tables(tmp_path_factory.mktemp("staff"), employees=[(n, "A", "B", "")])
        for n in (1, 9)
    )
    interrupted_run = SyncRun(
        [Connector.bundled(spark, old_source, "hr")], str(tmp_path)
    )
    interrupted_run.advance(len(interrupted_run.pending()) - 1)
    result = sync(
        [Connector.bundled(spark, new_source, "hr")], str(tmp_path), resume=True
    )
    assert rows(result.read("resources"), "resource_id") == [("9",)]


def test_query_shared_by_mapping_sections_is_evaluated_once(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    spark.udf.register("counted", lambda text: udf_calls.add(1) or text)
    other_key_rows = [
        (2, 2, "other_key", 'a:1:{s:6:"author";N;}'),
        (3, 2, "other_key", "x"),
    ]
    connector = make_cms_connector(spark, holds(1, 1, "editor"), *other_key_rows)
    role = connector.app.resource_types["role"]
    columns = {"roles": "try_php_keys(counted(meta_value))"}
    listing, check, grants = (
        replace(query, columns=columns)
        for query in (role.listing, *role.checks, *role.grants)
    )
    types = {"role": replace(role, listing=listing, checks=(check,), grants=(grants,))}
    counting_connector = Connector(
        replace(connector.app, resource_types=types),
        connector.source,
        {"META_KEY": "other_key"},
    )
    assert rows(
        sync([counting_connector], str(tmp_path)).read("grants"), "resource_id"
    ) == [("author",)]
    assert udf_calls.value == 2


def test_history_retains_grants_for_every_sync(spark, tmp_path, monkeypatch):
    def failing_commit(_store):
        raise InterruptedError

    usermeta = [holds(1, 1, "editor"), holds(2, 2, "x")]
    one_grant, two_grants = (
        sync([make_cms_connector(spark, *usermeta[:count])], str(tmp_path / "snapshot"))
        for count in (1, 2)
    )
    history = SyncHistory(spark, str(tmp_path / "history"))
    for snapshot, sync_no in [(two_grants, 1), (one_grant, 2), (two_grants, 2)]:
        history.add(snapshot, sync_no)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", failing_commit)
        history.add(two_grants, 3)
    assert (
        history.last_sync
        == SyncHistory(spark, str(tmp_path / "history")).last_sync
        == 2
    )
    with pytest.raises(ValueError, match="cannot follow"):
        history.add(two_grants, 4)

    history.add(two_grants, 3)
    intervals = rows(
        history.runs(), "resource_id", "first_sync", "last_sync", "is_current"
    )
    assert intervals == [("editor", 1, 3, True), ("x", 1, 1, False), ("x", 3, 3, True)]
    assert [history.grants_at(sync_no).count() for sync_no in (1, 2, 3)] == [2, 1, 2]
