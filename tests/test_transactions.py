"""Tests for multi-table, multi-key provisioning rules, checked against serial execution in a reference database."""

import random
import re
import sqlite3
from collections import Counter
from contextlib import closing

import pytest

from grantloom.plans.rules import (
    Action,
    MappingError,
    Operation,
    Provisioning,
    Rule,
    Step,
    Target,
)
from grantloom.provisioning import transactions
from grantloom.provisioning.jobs import OUTCOMES_TABLE, provision
from grantloom.provisioning.queries import (
    ACCESS_WITH_OWNERSHIP,
    ownership_rules,
    provision_across_tables,
)
from grantloom.provisioning.tables import apply_requests
from grantloom.storage.store import TableStore
from grantloom.streaming.provisioning import build_provisioning_stream
from grantloom.streaming.runner import run_available_now, read_request_stream
from tests.support import make_df, in_order, make_request, rows

INSERT, DELETE, REPLACE, UPDATE = Operation
SCHEMAS = {
    "seats": "who int, team string, note string",
    "teams": "team string, head int, note string",
}
VARIABLES = {
    "who": "int(principal.ID)",
    "team": "resource.ID",
    "note": "string(request_id)",
    "nobody": "int(NULL)",
}
SEAT = {"table": "seats", "key": {"who": "who", "team": "team"}}
TEAM = {"table": "teams", "key": {"team": "team"}}
NOTE_VALUES = {"note": "note"}
STEPS = [
    Step(op=INSERT, **SEAT, values=NOTE_VALUES),
    Step(op=INSERT, **SEAT, values=NOTE_VALUES, if_absent=True),
    Step(op=REPLACE, **SEAT, values=NOTE_VALUES),
    Step(op=UPDATE, **SEAT, values=NOTE_VALUES),
    Step(op=DELETE, **SEAT),
    Step(op=DELETE, **SEAT, must_match=True),
    Step(op=INSERT, **TEAM, values=NOTE_VALUES),
    Step(op=DELETE, **TEAM),
    Step(
        op=UPDATE, **TEAM, where_null=("head",), values={"head": "who", **NOTE_VALUES}
    ),
    Step(
        op=UPDATE,
        table="teams",
        key={"team": "team", "head": "who"},
        values={"head": "nobody"},
    ),
]
# These two steps can match the same rows but have no key column in common.
OVERLAPPING_KEY_STEPS = [
    Step(op=DELETE, table="seats", key={"who": "who"}),
    Step(op=UPDATE, table="seats", key={"team": "team"}, values=NOTE_VALUES),
]


def make_rules(*actions):
    specs = (Provisioning(vars=VARIABLES, grant=action) for action in actions)
    return [
        Rule(system="app", resource_type="t", key=str(n), provisioning=spec)
        for n, spec in enumerate(specs)
    ]


def make_tables(spark, initial_rows):
    return {
        name: make_df(spark, schema, initial_rows.get(name, ()))
        for name, schema in SCHEMAS.items()
    }


def run_step(conn, step, params):
    """Execute a step in SQLite and return its failure reason (None on success) and affected row count."""
    where = " AND ".join(
        [
            *(f"{c} = :{v}" for c, v in step.key.items()),
            *(f"{c} IS NULL" for c in step.where_null),
        ]
    )
    matches = conn.execute(
        f"SELECT 1 FROM {step.table} WHERE {where}", params
    ).fetchall()
    if step.must_match and not matches:
        return "not_held", 0
    rows_affected = 0
    column_bindings = step.key | step.values
    if step.op == UPDATE:
        assignments = ", ".join(
            f"{column} = :{name}" for column, name in step.values.items()
        )
        rows_affected = conn.execute(
            f"UPDATE {step.table} SET {assignments} WHERE {where}", params
        ).rowcount
    if step.op in (DELETE, REPLACE):
        rows_affected = conn.execute(
            f"DELETE FROM {step.table} WHERE {where}", params
        ).rowcount
    if step.op == REPLACE or (step.op == INSERT and not (step.if_absent and matches)):
        placeholders = ", ".join(f":{name}" for name in column_bindings.values())
        conn.execute(
            f"INSERT INTO {step.table} ({', '.join(column_bindings)}) VALUES ({placeholders})",
            params,
        )
        rows_affected = max(rows_affected, 1)
    return "too_many_rows" if rows_affected > 1 else None, rows_affected


def run_serially(initial_rows, requests, rules):
    with closing(sqlite3.connect(":memory:")) as conn:
        for name, schema in SCHEMAS.items():
            conn.execute(f"CREATE TABLE {name} ({schema.replace('string', 'text')})")
            conn.executemany(
                f"INSERT INTO {name} VALUES (?, ?, ?)", initial_rows.get(name, ())
            )
        outcomes = []
        for request_id, *_, principal, entitlement in sorted(
            requests, key=lambda row: (row[1], row[0])
        ):
            conn.commit()
            _, team, rule_key = entitlement.split(":")
            action, step_results = rules[int(rule_key)].provisioning.grant, []
            params = {
                "who": int(principal),
                "team": team,
                "note": str(request_id),
                "nobody": None,
            }
            for step in action.steps:
                step_results.append(run_step(conn, step, params))
                if reason := step_results[-1][0]:
                    break
            rows_affected = sum(count for _, count in step_results)
            if reason and action.transaction:
                conn.rollback()
                rows_affected = 0
            status = (
                ("partial" if rows_affected else "rejected") if reason else "applied"
            )
            outcomes.append(
                (
                    request_id,
                    status,
                    reason,
                    len(step_results) if reason else None,
                    rows_affected,
                )
            )
        return {
            name: in_order(conn.execute(f"SELECT * FROM {name}")) for name in SCHEMAS
        }, in_order(outcomes)


def assert_matches_serial_run(spark, initial_rows, requests, rules):
    tables = make_tables(spark, initial_rows)
    result = apply_requests(make_df(spark, "access_requests", requests), tables, rules)
    expected_tables, expected_outcomes = run_serially(initial_rows, requests, rules)
    assert (
        rows(
            result.outcomes,
            "request_id",
            "status",
            "reason",
            "failed_step",
            "rows_affected",
        )
        == expected_outcomes
    )
    assert {
        name: rows(result.changes[name].applied_to(tables[name])) for name in tables
    } == expected_tables
    return Counter(status for _, status, *_ in expected_outcomes)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each evaluation pass, one entry per call to `transactions._follow`."""
    calls, original = [], transactions._follow
    monkeypatch.setattr(
        transactions,
        "_follow",
        lambda *args, **kwargs: calls.append(kwargs) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(
    ("seed", "steps", "loose"),
    [(0, STEPS, 0), (1, STEPS, 0.5), (2, STEPS + OVERLAPPING_KEY_STEPS, 0.3)],
)
def test_random_rules_match_serial_execution(spark, monkeypatch, seed, steps, loose):
    monkeypatch.setattr(transactions, "ROUNDS_BEFORE_MERGING", 2 if loose else 99)
    rng = random.Random(seed)
    step_sequences = [
        (step, *rng.choices(steps, k=rng.randint(0, 2))) for step in steps
    ]
    rules = make_rules(
        *(
            Action(steps=sequence, transaction=rng.random() >= loose)
            for sequence in step_sequences
        )
    )

    def sample_seat_key():
        return (team := rng.randrange(30)) + rng.randrange(2), f"t{team}"

    request_specs = [
        (*sample_seat_key(), rng.randrange(len(rules)), rng.randrange(99))
        for _ in range(400)
    ]
    requests = [
        make_request(n, "grant", str(user), f"t:{team}:{key}", minute=minute)
        for n, (user, team, key, minute) in enumerate(request_specs)
    ]
    initial_rows = {
        "seats": [
            (None, "t1", "old"),
            (1, None, "old"),
            *((*sample_seat_key(), f"old {n}") for n in range(30)),
        ],
        "teams": [
            (team, rng.choice([None, user]), f"old {user}")
            for user, team in (sample_seat_key() for _ in range(30))
        ],
    }
    status_counts = assert_matches_serial_run(spark, initial_rows, requests, rules)
    assert (
        status_counts["applied"]
        and status_counts["rejected"]
        and bool(status_counts["partial"]) == bool(loose)
    )


def test_hot_key_shared_by_all_requests_converges_in_few_passes(
    spark, like_a_cluster, passes
):
    rules = make_rules(
        Action(steps=(STEPS[0], STEPS[8])), Action(steps=(STEPS[9], STEPS[4]))
    )
    rng = random.Random(3)
    requests = [
        make_request(n, "grant", str(rng.randrange(300)), f"t:busy:{rng.randrange(2)}")
        for n in range(1_500)
    ]
    status_counts = assert_matches_serial_run(
        spark, {"teams": [("busy", None, "old")]}, requests, rules
    )
    assert status_counts["rejected"] > 100 and len(passes) == 3


def test_cascading_rollbacks_converge_by_merging_key_groups(spark, passes):
    seat_to_team_steps = (
        Step(op=DELETE, table="seats", key={"who": "who"}, must_match=True),
        STEPS[6],
    )
    team_to_seat_steps = (
        Step(op=DELETE, **TEAM, must_match=True),
        Step(op=INSERT, table="seats", key={"who": "who"}),
    )
    requests = [
        make_request(n, "grant", str((n + 1) // 2), f"t:t{n // 2}:{n % 2}")
        for n in range(200)
    ]
    rules = make_rules(
        Action(steps=seat_to_team_steps), Action(steps=team_to_seat_steps)
    )
    status_counts = assert_matches_serial_run(spark, {}, requests, rules)
    assert (
        status_counts == {"rejected": 200}
        and len(passes) == transactions.ROUNDS_BEFORE_MERGING + 2
    )


def test_tables_and_outcomes_commit_atomically_and_exactly_once(
    spark, tmp_path, monkeypatch
):
    rules = [
        Rule(system="app", resource_type="app", provisioning=ACCESS_WITH_OWNERSHIP)
    ]
    catalog_rows = [(1, "app", "a"), (2, "app", "b"), (3, "app", "b")]
    tables = {
        "user_access": make_df(spark, "user_access"),
        "app_catalog": make_df(spark, "app_catalog", catalog_rows),
    }
    first_batch = [
        make_request(1, "grant", "7", "app:a:read"),
        make_request(2, "grant", "7", "app:b:read"),
    ]
    second_batch = [
        make_request(3, "revoke", "7", "app:a:any"),
        make_request(4, "grant", "8", "app:a:edit"),
    ]
    second_batch.append(make_request(5, "grant", "9" * 30, "app:a:read"))

    def run_provisioning(requests):
        targets = {"app_catalog": Target(generated_id="catalog_id")}
        return provision(
            make_df(spark, "access_requests", requests),
            tables,
            rules,
            str(tmp_path),
            targets,
            buckets=3,
        )

    def read_access_and_owners(store):
        owners = rows(store.read("app_catalog"), "catalog_id", "owner_id")
        return (
            rows(store.read("user_access"), "user_id", "access_level", "scope_path"),
            owners,
        )

    def failing_commit(_store):
        raise InterruptedError

    run_provisioning(first_batch * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", failing_commit)
        run_provisioning(second_batch)
    assert read_access_and_owners(TableStore(spark, tmp_path)) == (
        [(7, "read", "a")],
        [(1, 7), (2, None), (3, None)],
    )
    store = run_provisioning(first_batch + second_batch)
    assert read_access_and_owners(store) == (
        [(8, "edit", "a")],
        [(1, 8), (2, None), (3, None)],
    )
    assert rows(
        store.read(OUTCOMES_TABLE),
        "request_id",
        "reason",
        "failed_step",
        "rows_affected",
    ) == [
        *((1, None, None, 2), (2, "too_many_rows", 2, 0), (3, None, None, 2)),
        *((4, None, None, 2), (5, "invalid", None, 0)),
    ]


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (Step(op=UPDATE, **TEAM, values={"team": "note"}), "no update sets"),
        (Step(op=DELETE, **TEAM, where_null=("other",)), "lacks"),
        (Step(op=DELETE, table="other", key={"who": "who"}), "no steps on"),
    ],
)
def test_steps_are_validated_against_target_tables(spark, step, message):
    with pytest.raises(MappingError, match=message):
        apply_requests(
            make_df(spark, "access_requests"),
            make_tables(spark, {}),
            make_rules(Action(steps=(step,))),
        )


def expected_access_and_owners(duck, order_by):
    access = Counter(duck.sql("SELECT scope_path, user_id FROM user_access").fetchall())
    ownership = Counter(
        duck.sql("SELECT entry_path, owner_id FROM app_catalog").fetchall()
    )
    applied, rolled_back = Counter(), Counter()
    query = f"""SELECT DISTINCT {order_by}, request_id, action,
                                coalesce(principal_id, ''), coalesce(entitlement_id, '')
                FROM access_requests WHERE target_system = 'catalog' AND action IN ('grant', 'revoke') ORDER BY ALL"""
    for *_, action, principal, entitlement in duck.sql(query).fetchall():
        path_match = re.match("(?:app|group|folder):([^:]*):", entitlement)
        if not (
            path_match and re.fullmatch("[0-9]+", principal) and int(principal) < 2**63
        ):
            continue
        key, unowned_key = (path_match[1], int(principal)), (path_match[1], None)
        old_owner_key, new_owner_key = (
            (unowned_key, key) if action == "grant" else (key, unowned_key)
        )
        if ownership[old_owner_key] > 1 or (action == "revoke" and access[key] > 1):
            rolled_back[key] += 1
        else:
            applied[key] += 1
            ownership[new_owner_key] += ownership.pop(old_owner_key, 0)
            access[key] = access[key] + 1 if action == "grant" else 0
    counters = (access, ownership, applied, rolled_back)
    expected = [
        (*key, *(counter[key] for counter in counters))
        for key in sum(counters, Counter())
        if None not in key
    ]
    assert applied
    return in_order(expected)


def test_access_and_owners_match_reference_implementation(spark, tables, duck):
    assert rows(provision_across_tables(spark, tables)) == expected_access_and_owners(
        duck, "ts"
    )


def test_stream_rolls_back_both_tables_and_deduplicates_requests_after_restart(
    spark, tmp_path
):
    catalog_df = make_df(
        spark, "app_catalog", [(1, "app", "a"), (2, "app", "b"), (3, "app", "b")]
    )
    tables = {"user_access": make_df(spark, "user_access"), "app_catalog": catalog_df}
    request_specs = [
        ("grant", "7", "a"),
        ("grant", "7", "b"),
        ("revoke", "7", "a"),
        ("grant", "8", "a"),
        ("grant", "8", "b"),
    ]
    requests = [
        make_request(n, action, user, f"app:{app}:read", system="catalog")
        for n, (action, user, app) in enumerate(request_specs)
    ]
    inbox = f"{tmp_path}/inbox"
    store_dir = f"{tmp_path}/store"
    for batch_id, batch in enumerate([requests[:2], requests]):
        make_df(spark, "access_requests", batch).write.parquet(f"{inbox}/{batch_id}")
        run_available_now(
            build_provisioning_stream(
                read_request_stream(spark, inbox),
                ownership_rules(),
                tables,
                store_dir,
                buckets=3,
            )
        )
    store = TableStore(spark, store_dir)
    assert rows(store.read("user_access"), "user_id", "scope_path") == [(8, "a")]
    assert rows(store.read("app_catalog"), "catalog_id", "owner_id") == [
        (1, 8),
        (2, None),
        (3, None),
    ]
    assert rows(store.read(OUTCOMES_TABLE), "request_id", "failed_step") == [
        (0, None),
        (1, 2),
        (2, None),
        (3, None),
        (4, 2),
    ]
