"""Tests comparing incremental resyncs with full syncs of the same sources."""

import random
from datetime import timedelta

import pytest

from grantloom.mapping.connector import Connector
from grantloom.plans.loader import bundled_mapping, mapping_from_dict
from grantloom.sources.sql import TableSource
from grantloom.storage.store import TableStore
from grantloom.sync.digest_tree import update_tree
from grantloom.sync.full import InvalidSourceRowsError, sync
from grantloom.sync.queries import resync_report
from grantloom.sync.resync import resync
from grantloom.sync.snapshot import TABLE_SCHEMAS, Snapshot, diff_grants
from tests.support import START, make_df, physical_plan, rows

GRANT = {"principal_type": "user", "principal_id": "who"}
TEAMS = {
    "name": "Team",
    "listing": {
        "sql": "SELECT * FROM teams",
        "key": "row_no",
        "map": {"id": "team", "display_name": "title"},
    },
    "entitlements": {
        "sql": "SELECT team, level FROM seats",
        "match": {"row": "team"},
        "map": [
            {
                "key": "level",
                "slug": "level",
                "display_name": "resource.DisplayName || level",
            }
        ],
    },
    "grants": [
        {
            "sql": "SELECT * FROM seats",
            "split_on": "who, team",
            "match": {"row": "team"},
            "quarantine": {
                "row_key": "who",
                "reason": "if(level IS NULL, 'no_level', NULL)",
            },
            "map": [
                GRANT
                | {
                    "entitlement_key": "level",
                    "skip_if": "resource.DisplayName = 'closed'",
                }
            ],
        },
        {
            "sql": "SELECT row_no AS who, team FROM teams",
            "match": {"row": "team"},
            "map": [GRANT | {"entitlement_key": "'a'"}],
        },
    ],
}


def make_teams_connector(spark, teams, seats):
    tables = {
        "teams": make_df(spark, "row_no int, team int, title string", teams),
        "seats": make_df(spark, "who int, team int, level string", seats),
    }
    return Connector(
        mapping_from_dict({"resource_types": {"team": TEAMS}}),
        TableSource(spark, tables),
    )


def make_cms_connector(spark, users, roles):
    """Build a CMS connector. ``roles`` holds (row ID, user ID, role) tuples; use a None role for a malformed value."""
    usermeta_rows = [
        (row_id, user_id, "wp_capabilities", f'a:1:{{s:1:"{role}";b:1;}}')
        for row_id, user_id, role in roles
    ]
    tables = {
        "wp_users": make_df(spark, "wp_users", users),
        "wp_usermeta": make_df(spark, "wp_usermeta", usermeta_rows),
    }
    return Connector(bundled_mapping("cms"), TableSource(spark, tables))


def content(snapshot):
    return {
        table: sorted(map(repr, snapshot.read(table).collect()))
        for table in TABLE_SCHEMAS
    }


def test_digest_tree_detects_exactly_the_changed_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path, buckets=3)
    schema = "id int, a string, b string, at timestamp_ntz"
    unchanged_rows = [(None, "no key"), *((n, "same") for n in range(10, 300))]
    initial_rows = [
        *unchanged_rows,
        (1, "x", None),
        (2, "", ""),
        (3, "x", "", START),
        (4, "twice"),
        (4, "twice"),
        (5, "deleted"),
    ]
    changed_rows = [
        (1, None, "x"),
        (2, "", None),
        (3, "x", "", START + timedelta(microseconds=1)),
        (4, "twice"),
        (6, "new"),
    ]
    assert update_tree(
        store, "t", make_df(spark, schema, initial_rows), ["id"]
    ).rows.count() == len(initial_rows)
    assert (
        update_tree(
            store,
            "t",
            make_df(spark, schema, initial_rows[::-1]).repartition(3),
            ["id"],
        )
        is None
    )
    diff = update_tree(
        store, "t", make_df(spark, schema, unchanged_rows + changed_rows), ["id"]
    )
    assert (
        rows(diff.rows, "id") == [(1,), (2,), (3,), (4,), (6,)]
        and diff.leaves.count() == 6
    )
    truncate_diff = update_tree(store, "t", make_df(spark, schema), ["id"])
    assert truncate_diff.rows.isEmpty() and truncate_diff.leaves.count() == len(
        unchanged_rows + changed_rows
    )


def test_resync_matches_full_sync_after_random_changes(spark, tmp_path):
    rng = random.Random(4)

    def make_team(row_no):
        return row_no, rng.randrange(20), rng.choice(["x", "y", "closed"])

    def make_seat():
        return rng.randrange(8), rng.randrange(22), rng.choice(["a", "a", "b", None])

    teams, seats = [make_team(n) for n in range(25)], [make_seat() for _ in range(150)]
    resync(make_teams_connector(spark, teams, seats), f"{tmp_path}/kept")
    seats = rng.sample(seats, 130) + [make_seat() for _ in range(20)]
    for iteration in range(2):
        teams = [
            make_team(row[0]) if rng.random() < 0.3 else row for row in teams[3:]
        ] + [make_team(30 + iteration)]
        connector = make_teams_connector(spark, teams, seats)
        assert content(resync(connector, f"{tmp_path}/kept").after) == content(
            sync([connector], f"{tmp_path}/full")
        )


def test_resync_maps_only_changed_and_dependent_rows_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    snapshot_dir = str(tmp_path)
    other_users = [(n, f"user{n}", "same") for n in range(10, 60)]
    other_roles = [(n, n, "r") for n, *_ in other_users]
    users = [*other_users, (1, "ann", "old"), (2, "bob", "")]
    initial_connector = make_cms_connector(
        spark, users, [*other_roles, (1, 1, "a"), (2, 2, "b"), (3, 9, "c")]
    )
    initial_snapshot = resync(initial_connector, snapshot_dir).after
    noop_result = resync(initial_connector, snapshot_dir)
    assert (noop_result.mapped_rows, noop_result.after.version) == (
        0,
        initial_snapshot.version,
    )

    def fail_commit(_store):
        raise InterruptedError

    updated_connector = make_cms_connector(
        spark,
        [*other_users, (1, "ann", "new")],
        [*other_roles, (4, 1, "a"), (2, 2, "b"), (5, 1, "d"), (6, 1, None)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_commit)
        resync(updated_connector, snapshot_dir)
    assert content(Snapshot(spark, snapshot_dir)) == content(initial_snapshot)
    report_df = resync_report(updated_connector, snapshot_dir).filter(
        "change <> 'unchanged'"
    )
    assert rows(report_df, "change", "object_id", "old_description") == [
        *(
            ("added", f"role:d{suffix}", None)
            for suffix in ("", ":member", ":member:user:1")
        ),
        *(
            ("removed", object_id, None)
            for object_id in (
                "role:b:member:user:2",
                "role:c",
                "role:c:member",
                "user:2",
            )
        ),
        ("updated", "user:1", "old"),
    ]
    assert rows(
        Snapshot(spark, snapshot_dir).read("quarantine"), "row_key", "reason"
    ) == [("6", "malformed")]
    with pytest.raises(InvalidSourceRowsError, match="malformed"):
        resync(updated_connector, snapshot_dir, strict=True)
    revert_result = resync(initial_connector, snapshot_dir, strict=True)
    assert revert_result.mapped_rows == 5 and content(revert_result.after) == content(
        initial_snapshot
    )


def test_full_sync_resets_resync_state(spark, tmp_path):
    empty_connector = make_teams_connector(spark, [], [])
    populated_connector = make_teams_connector(spark, [(1, 1, "x")], [(5, 1, "b")])
    initial_snapshot = resync(empty_connector, str(tmp_path)).after
    sync([populated_connector], str(tmp_path), buckets=2)
    assert content(resync(empty_connector, str(tmp_path)).after) == content(
        initial_snapshot
    )


def test_bucketed_snapshot_diff_avoids_shuffle(spark, like_a_cluster, tmp_path):
    def write_snapshot(name, user_ids, buckets):
        connector = make_teams_connector(
            spark, [(0, 1, "x")], [(user_id, 1, "a") for user_id in user_ids]
        )
        return sync([connector], f"{tmp_path}/{name}", buckets=buckets)

    before = write_snapshot("before", range(1, 30), 4)
    expected = [("1", "removed"), ("30", "added")]
    changes_df = diff_grants(before, write_snapshot("after", range(2, 31), 4)).select(
        "principal_id", "change"
    )
    assert rows(changes_df) == expected and "Exchange" not in physical_plan(changes_df)
    assert (
        rows(
            diff_grants(before, write_snapshot("plain", range(2, 31), None)),
            "principal_id",
            "change",
        )
        == expected
    )
