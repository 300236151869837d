"""Tests for applying access requests to Spark tables."""

import random
import sqlite3

import pytest

from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import (
    Action,
    MappingError,
    Operation,
    Provisioning,
    Rule,
    Step,
)
from grantloom.provisioning import queries
from grantloom.provisioning.jobs import OUTCOMES_TABLE, provision, run_cycle
from grantloom.provisioning.planning import plan_to_requests
from grantloom.provisioning.routing import route
from grantloom.provisioning.tables import apply_requests
from grantloom.sources.sql import TableSource
from grantloom.storage.store import TableStore
from tests.support import START, column, make_df, in_order, make_request, rows

NOTE_VALUES = {"note": "note"}
INSERT = Step(op=Operation.INSERT, values=NOTE_VALUES)
INSERT_IF_ABSENT = Step(op=Operation.INSERT, values=NOTE_VALUES, if_absent=True)
REPLACE = Step(op=Operation.REPLACE, values=NOTE_VALUES)
DELETE = Step(op=Operation.DELETE)
DELETE_MUST_MATCH = Step(op=Operation.DELETE, must_match=True)


def make_rule(key, steps, transaction=True):
    provisioning = Provisioning(
        vars={"who": "int(principal.ID)", "note": "resource.ID"},
        table="access",
        key={"who": "who"},
        grant=Action(steps=tuple(steps), transaction=transaction),
    )
    return Rule(system="app", resource_type="t", key=key, provisioning=provisioning)


def run_serially(initial_rows, requests, rules):
    """Apply the requests sequentially in SQLite and return the final rows and request outcomes."""
    connection = sqlite3.connect(":memory:")
    connection.execute("CREATE TABLE access (who, note)")
    connection.executemany("INSERT INTO access VALUES (?, ?)", initial_rows)
    outcomes = []
    for request_id, *_, principal, entitlement in sorted(
        requests, key=lambda row: (row[1], row[0])
    ):
        connection.commit()
        user_id, (_, note, key) = int(principal), entitlement.split(":")
        action = rules[int(key)].provisioning.grant
        reason, steps_run, rows_affected = None, 0, 0
        for step in action.steps:
            steps_run += 1
            has_rows = bool(
                connection.execute(
                    "SELECT 1 FROM access WHERE who = ?", [user_id]
                ).fetchall()
            )
            if step is DELETE_MUST_MATCH and not has_rows:
                reason = "not_held"
                break
            row_count = 0
            if step in (DELETE, DELETE_MUST_MATCH, REPLACE):
                row_count = connection.execute(
                    "DELETE FROM access WHERE who = ?", [user_id]
                ).rowcount
            if step in (INSERT, REPLACE) or (step is INSERT_IF_ABSENT and not has_rows):
                row_count = max(
                    row_count,
                    connection.execute(
                        "INSERT INTO access VALUES (?, ?)", [user_id, note]
                    ).rowcount,
                )
            rows_affected += row_count
            if row_count > 1:
                reason = "too_many_rows"
                break
        if reason and action.transaction:
            connection.rollback()
            rows_affected = 0
        status = ("partial" if rows_affected else "rejected") if reason else "applied"
        outcomes.append((request_id, status, reason, steps_run, rows_affected))
    final_rows = connection.execute("SELECT * FROM access").fetchall()
    connection.close()
    return in_order(final_rows), in_order(outcomes)


@pytest.mark.parametrize("seed", range(2))
def test_parallel_apply_matches_serial_execution(spark, like_a_cluster, seed):
    rng = random.Random(seed)
    rules = [
        make_rule("0", [INSERT]),
        make_rule("1", [DELETE, INSERT], transaction=False),
        make_rule("2", [DELETE_MUST_MATCH, INSERT]),
    ]
    for key in range(3, 10):
        steps = rng.choices(
            [INSERT, INSERT_IF_ABSENT, REPLACE, DELETE, DELETE_MUST_MATCH],
            k=rng.randint(1, 3),
        )
        rules.append(make_rule(str(key), steps, transaction=rng.random() < 0.5))
    # Skewed keys: user 0 has half the random requests; user 1's inserts span several partitions before a delete.
    request_specs = [
        (rng.choice([0, rng.randrange(2, 40)]), rng.randrange(10), rng.randrange(99))
        for _ in range(500)
    ]
    request_specs += [*[(1, 0, 0)] * 250, (1, 1, 1)]
    requests = [
        make_request(n, "grant", str(user_id), f"t:n{n}:{key}", minute=minute)
        for n, (user_id, key, minute) in enumerate(request_specs)
    ]
    initial_rows = [(rng.randrange(50), "old") for _ in range(50)] + [(None, "no key")]

    access_df = make_df(spark, "who int, note string", initial_rows)
    result = apply_requests(
        make_df(spark, "access_requests", requests), {"access": access_df}, rules
    )
    expected_rows, expected_outcomes = run_serially(initial_rows, requests, rules)
    assert (
        rows(
            result.outcomes,
            "request_id",
            "status",
            "reason",
            "steps_run",
            "rows_affected",
        )
        == expected_outcomes
    )
    assert rows(result.changes["access"].applied_to(access_df)) == expected_rows
    assert {status for _, status, *_ in expected_outcomes} == {
        "applied",
        "rejected",
        "partial",
    }


@pytest.mark.parametrize(
    ("name", "schema", "message"),
    [
        ("other", "who int", "no steps on"),
        ("access", "id int, note string", "the key"),
        ("access", "who int", "note"),
    ],
)
def test_rules_are_validated_against_target_table(spark, name, schema, message):
    with pytest.raises(MappingError, match=message):
        apply_requests(
            make_df(spark, "access_requests"),
            {name: make_df(spark, schema)},
            [make_rule("0", [INSERT])],
        )


def test_cast_failure_rejects_only_the_affected_request(spark):
    requests = [
        make_request(1, "grant", "1", "t:7:0"),
        make_request(2, "grant", "1", "t:x:0"),
        make_request(3, "grant", "300", "t:7:0"),
    ]
    access_df = make_df(spark, "who tinyint, note int")
    result = apply_requests(
        make_df(spark, "access_requests", requests),
        {"access": access_df},
        [make_rule("0", [INSERT])],
    )
    assert rows(result.outcomes, "request_id", "detail") == [
        (1, None),
        (2, "bad_value:note"),
        (3, "bad_value:who"),
    ]
    assert rows(result.changes["access"].applied_to(access_df)) == [(1, 7)]


def test_interrupted_and_repeated_runs_are_idempotent_and_do_not_reuse_ids(
    spark, tmp_path, monkeypatch
):
    mapping = bundled_mapping("cms")
    tables = {
        "wp_usermeta": make_df(
            spark,
            "wp_usermeta",
            [(3, 1, "nickname", "ann"), (9, 1, "wp_capabilities", "old")],
        )
    }

    def run_provision(*requests):
        return provision(
            make_df(spark, "access_requests", requests),
            tables,
            mapping.rules(),
            str(tmp_path),
            mapping.targets,
        )

    def fail_commit(_store):
        raise InterruptedError

    first, second = (
        make_request(n, "grant", "1", f"role:{role}:member", system="cms")
        for n, role in enumerate("ab")
    )
    run_provision(first, first)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_commit)
        run_provision(second)
    store = run_provision(first, second)

    assert rows(store.read("wp_usermeta"), "umeta_id", "meta_value") == [
        (3, "ann"),
        (11, 'a:1:{s:1:"b";b:1;}'),
    ]
    assert rows(
        store.read(OUTCOMES_TABLE), "request_id", "status", "rows_affected"
    ) == [(0, "applied", 2), (1, "applied", 2)]


def test_cycle_runs_only_enabled_steps(spark, tmp_path):
    source = TableSource(
        spark,
        {
            "app_users": make_df(spark, "app_users"),
            "user_access": make_df(spark, "user_access"),
        },
    )
    requests_df = make_df(
        spark, "access_requests", [make_request(1, "grant", "1", "user:1:access")]
    )
    noop_cycle = run_cycle(
        bundled_mapping("app"), source, requests_df, str(tmp_path), skip_full_sync=True
    )
    assert (noop_cycle.before, noop_cycle.provisioned, noop_cycle.after) == (
        None,
        None,
        None,
    )

    cycle = run_cycle(
        bundled_mapping("app"),
        source,
        requests_df,
        str(tmp_path),
        provisioning=True,
        skip_full_sync=True,
    )
    assert rows(cycle.provisioned.read("user_access")) == [(1, "basic", None, None)]
    assert [path.name for path in tmp_path.iterdir()] == ["provisioned"]


def test_offboarding_writes_requests_that_provisioning_accepts(spark, tables, tmp_path):
    queries.offboarding_requests(spark, tables, str(tmp_path / "requests"))
    routed_df = route(
        spark.read.parquet(str(tmp_path / "requests")),
        bundled_mapping("database").rules(),
    )
    request_ids = column(routed_df, "request_id")
    assert len(set(request_ids)) == len(request_ids) > 0
    assert set(column(routed_df, "reason")) == {None}


def test_plans_with_same_timestamp_get_unique_request_ids(spark, tmp_path):
    plan_df = spark.range(5).selectExpr(
        "string(id) AS principal_id", "'a:b:c' AS entitlement_id", "'revoke' AS action"
    )
    request_ids = [
        n
        for _ in range(2)
        for n in column(
            plan_to_requests(plan_df, "app", START, str(tmp_path)), "request_id"
        )
    ]
    assert len(set(request_ids)) == 10
