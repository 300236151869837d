"""Tests that evaluate the machine learning models on held-out data."""

import random
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest

from grantloom.learning import anomalies, classifier, linkage, peer_groups, queries
from grantloom.learning.classifier import train_and_score
from grantloom.storage.store import TableStore
from tests.support import (
    START,
    column,
    connect_duckdb,
    make_df,
    make_request,
    role_sets,
    rows,
    write_holdings,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def pairwise_auc(scored_rows):
    test_rows = [
        (label, score) for _, split, label, score in scored_rows if split == "test"
    ]
    return mean(
        (a > b) + (a == b) / 2
        for label_a, a in test_rows
        if label_a
        for label_b, b in test_rows
        if not label_b
    )


def test_classifies_service_accounts(spark, folder, tmp_path):
    scored_rows = rows(queries.service_account_scores(spark, folder, str(tmp_path)))
    labels = {"service": True, "system": True, "user": False, "human": False}
    accounts = sorted(
        connect_duckdb(folder)
        .sql("SELECT id, lower(account_type) FROM app_users")
        .fetchall()
    )
    assert [row[:3] for row in scored_rows] == [
        (
            n,
            ("train" if n % 5 else "test") if account_type in labels else "unlabeled",
            labels.get(account_type),
        )
        for n, account_type in accounts
    ]
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    assert pairwise_auc(scored_rows) >= 0.8
    metrics = TableStore(spark, tmp_path).state["quality"]
    assert metrics == {"area_under_roc": pytest.approx(pairwise_auc(scored_rows), 0.01)}


def test_predicts_temporary_grants(spark, folder):
    scored_rows = rows(queries.temporary_grant_scores(spark, folder))
    labels_sql = """
        SELECT DISTINCT request_id, if(ts < '2025-02-28', 'train', if(ts < '2025-03-01', 'gap', 'test')), EXISTS (
            FROM access_requests r WHERE r.action = 'revoke' AND r.target_system = g.target_system
            AND r.principal_id = g.principal_id AND r.entitlement_id = g.entitlement_id
            AND (r.ts, r.request_id) > (g.ts, g.request_id) AND r.ts <= g.ts + INTERVAL 24 HOUR)
        FROM access_requests g
        WHERE target_system = 'database' AND action = 'grant' AND principal_id <> '' AND entitlement_id <> ''"""
    assert [row[:3] for row in scored_rows] == sorted(
        connect_duckdb(folder).sql(labels_sql).fetchall()
    )
    assert pairwise_auc(scored_rows) >= 0.7


def test_grant_is_labeled_temporary_if_revoked_within_a_day(spark, tmp_path):
    minutes_per_day = 24 * 60
    events = [
        ("grant", 0),
        ("grant", 1),
        ("revoke", minutes_per_day + 1),
        ("grant", minutes_per_day + 1),
    ]
    events += [("grant", 3 * minutes_per_day), ("revoke", 3 * minutes_per_day)]
    requests = [
        make_request(n, action, "A", "odd", system="database", minute=minute)
        for n, (action, minute) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path,
        access_requests=[
            *requests,
            *requests,
            make_request(9, "grant", "", "odd", system="database"),
        ],
    )
    labeled_df = queries.temporary_grant_scores(
        spark, data_dir, test_from=date(2025, 1, 3)
    ).drop("score")
    assert rows(labeled_df) == [
        (0, "train", False),
        (1, "train", True),
        (3, "gap", False),
        (4, "test", True),
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(test_label):
        examples = [
            (1, "train", True, "a"),
            (2, "train", True, None),
            (3, "test", test_label, "unseen"),
        ]
        examples_df = make_df(
            spark, "id int, split_name string, label boolean, kind string", examples
        )
        return rows(
            train_and_score(examples_df, "id", {"kind": "kind"}, str(tmp_path)),
            "id",
            "score",
        )

    assert compute_scores(True) == compute_scores(False)


def test_learns_rare_categories_without_growing_driver_side_model(
    spark, tmp_path, monkeypatch
):
    # Each of the 2,000 owners has two rows. The kind column determines the label, except for every fifth owner.
    examples = [
        (n, "train", (n % 2 == 0) != (n % 5 == 0), n % 2, n % 2_000)
        for n in range(4_000)
    ]
    examples += [
        (-1, "test", True, 0, 2),
        (-2, "test", True, 0, None),
        (-3, "test", False, 0, 10),
    ]
    examples_df = make_df(
        spark, "id int, split_name string, label boolean, kind int, owner int", examples
    )

    def compute_scores():
        return dict(
            rows(
                train_and_score(
                    examples_df, "id", {"k": "kind", "o": "owner"}, str(tmp_path)
                ),
                "id",
                "score",
            )
        )

    with monkeypatch.context() as patch:
        patch.setattr(classifier, "JOINT_VALUES", 500)
        separate_fit_scores = compute_scores()
    assert TableStore(spark, tmp_path).state["buckets"] == classifier.MIN_BUCKETS
    assert separate_fit_scores[-1] > separate_fit_scores[-2] > separate_fit_scores[-3]
    joint_fit_scores = compute_scores()
    retrained_store = TableStore(spark, tmp_path)
    assert retrained_store.state[
        "buckets"
    ] > classifier.MIN_BUCKETS and retrained_store.names() == ["scores"]
    assert (
        mean(
            abs(separate_fit_scores[n] - joint_fit_scores[n]) for n in joint_fit_scores
        )
        < 0.01
    )


def test_groups_that_differ_only_in_rare_roles_get_different_clusters(spark, tmp_path):
    common_roles = [f"COMMON_{n}" for n in range(300)]
    data_dir = write_holdings(
        tmp_path, {f"U{n}": [*common_roles, f"RARE_{n % 2}"] for n in range(6)}
    )
    clusters = [
        cluster
        for _, cluster in rows(
            queries.access_peer_clusters(spark, data_dir), "username", "cluster_no"
        )
    ]
    assert clusters in ([0, 1] * 3, [1, 0] * 3)


def test_few_distinct_role_sets_each_get_their_own_cluster(spark, tmp_path):
    data_dir = write_holdings(
        tmp_path, {"ANN": "ab", "BOB": "ab", "": ["", "é"], "DAN": ""}
    )
    unnamed_user, ann, bob = (
        queries.access_peer_clusters(spark, data_dir).sort("username").collect()
    )
    assert ann.cluster_no == bob.cluster_no != unnamed_user.cluster_no
    assert {(row.role_count, row.distance) for row in (unnamed_user, ann, bob)} == {
        (2, 0)
    }


def test_peer_groups_reduce_within_cluster_variance(spark, folder, tmp_path):
    roles_by_user = role_sets(connect_duckdb(folder))

    def compute_squared_centroid_distances(users):
        role_counts = Counter(role for user in users for role in roles_by_user[user])
        return {
            user: sum(
                ((r in roles_by_user[user]) - n / len(users)) ** 2
                for r, n in role_counts.items()
            )
            for user in users
        }

    actual = rows(queries.access_peer_clusters(spark, folder, str(tmp_path)))
    cluster_by_user = {user: cluster for user, _, cluster, _ in actual}
    expected = {}
    for cluster in range(20):
        expected |= compute_squared_centroid_distances(
            [user for user in roles_by_user if cluster_by_user[user] == cluster]
        )
    assert actual == [
        (
            user,
            len(roles_by_user[user]),
            cluster_by_user[user],
            pytest.approx(expected[user]),
        )
        for user in sorted(roles_by_user)
    ]
    assert sum(expected.values()) <= 0.85 * sum(
        compute_squared_centroid_distances(roles_by_user).values()
    )

    existing_user = min(roles_by_user)
    new_user_df = make_df(
        spark,
        "username string, granted_role string",
        [("NEW", role) for role in roles_by_user[existing_user]],
    )
    assert rows(
        peer_groups.assign_peer_groups(new_user_df, TableStore(spark, tmp_path))
    ) == [("NEW", cluster_by_user[existing_user])]


def test_detects_timing_entitlement_and_volume_anomalies(spark, tmp_path):
    def make_grant(request_id, user, day, hour, entitlement="usual"):
        return make_request(
            request_id, "grant", user, entitlement, minute=(day * 24 + hour) * 60
        )

    def make_context_df(requests):
        peer_groups_df = make_df(
            spark, "target_system string, principal_id string, peer_group string"
        )
        return anomalies.with_context(
            make_df(spark, "access_requests", requests), peer_groups_df
        )

    weekly_requests = [
        make_grant(week * 10 + n, user, week * 7, 10)
        for week in range(20)
        for n, user in enumerate("abcd")
    ]
    history_df = make_context_df(weekly_requests)
    store = TableStore(spark, tmp_path)
    anomalies.fit_baselines(history_df, history_df.limit(0), store)
    new_requests = [
        make_grant(0, "newcomer", 147, 10),
        make_grant(1, "a", 147, 3),
        make_grant(2, "b", 147, 10, "strange"),
    ]
    new_requests += [make_grant(3 + n, "c", 147, 10) for n in range(20)]
    normal, off_hours, unseen_entitlement, burst = (
        anomalies.score_requests(make_context_df(new_requests), store)
        .sort("request_id")
        .take(4)
    )
    assert normal.score < 2
    assert (
        min(
            off_hours.timing_surprise,
            unseen_entitlement.entitlement_surprise,
            burst.volume_surprise,
        )
        > 6
    )


def test_recent_requests_are_ranked_by_anomaly_score(spark, tables, duck):
    ranked_rows = rows(
        queries.request_anomaly_scores(spark, tables), "rank_no", "score", "request_id"
    )
    recent_sql = """SELECT DISTINCT request_id FROM access_requests WHERE target_system <> '' AND principal_id <> ''
                AND ts >= '2025-03-01'"""
    ranks, scores, request_ids = zip(*ranked_rows, strict=True)
    assert sorted(zip(request_ids)) == sorted(duck.sql(recent_sql).fetchall())
    assert list(ranks) == list(range(1, len(request_ids) + 1)) and list(
        scores
    ) == sorted(scores, reverse=True)


def test_future_dated_request_does_not_exclude_others_from_ranking(spark, tmp_path):
    days = [0, 10, 60, 61, 5 * 365]
    requests = [
        make_request(n, "grant", "1", "a:b:c", minute=day * 24 * 60)
        for n, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path,
        access_requests=requests,
        dba_users=[],
        dba_role_privs=[],
        employees=[],
    )
    assert rows(queries.request_anomaly_scores(spark, data_dir), "request_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_linkage_matches_noisy_accounts_and_rejects_non_matches(spark, tmp_path):
    rng = random.Random(7)

    def make_random_name():
        return "".join(rng.choices("bdfgklmnprst", k=7))

    # Generate synthetic people and inject typos into their accounts.
    first_names = [make_random_name() for _ in range(40)]
    last_names = [make_random_name() for _ in range(300)]
    people, accounts = [], []
    for n in range(400):
        first_name = rng.choice(first_names)
        last_name = rng.choice(last_names)
        hired_at = START + timedelta(rng.randrange(900))
        login = f"{first_name[0]}{last_name}{1000 + n * 17}"
        people.append(
            (n, first_name, last_name, login, f"{login}@example.test", hired_at)
        )
        if n % 2:
            login = rng.choice([make_random_name(), login[1:], f"nick.{1000 + n * 17}"])
        account_first_name = rng.choice([first_name.upper(), None])
        accounts.append(
            (
                n,
                account_first_name,
                last_name,
                login,
                f"{login}@example.test",
                hired_at + timedelta(2),
            )
        )

    common_schema = "first_name string, last_name string, login string, email string, since timestamp_ntz"
    accounts_df = linkage.normalize_records(
        make_df(spark, f"account_key int, {common_schema}", accounts)
    )
    employees_df = linkage.normalize_records(
        make_df(spark, f"employee_id int, {common_schema}", people[:300])
    )
    comparisons = linkage.compare_candidates(accounts_df, employees_df)
    store = TableStore(spark, tmp_path)
    linkage.fit_match_weights(accounts_df, employees_df, comparisons, store)
    links_df = linkage.select_best_matches(comparisons, store).filter(
        "match_probability >= 0.5 AND account_key % 2 = 1"
    )
    is_correct = column(links_df, "account_key = employee_id")
    assert mean(is_correct) >= 0.95 and sum(is_correct) >= 0.8 * 150


def test_linkage_recovers_true_links_in_every_system_despite_duplicate_names(
    spark, tmp_path
):
    rng = random.Random(11)

    def make_random_name():
        return "".join(rng.choices("bdfgklmnprst", k=8))

    # All people are synthetic. Each shares a name with someone hired in the same month, and a third have left. Half of
    # the accounts have a typo in the login and email, or identify their owner only through a misspelled alias.
    employees, wp_users, wp_usermeta, app_users, dba_users, true_links = (
        [],
        [],
        [],
        [],
        [],
        {},
    )
    for n in range(600):
        if n % 2 == 0:
            first_name = make_random_name()
            last_name = make_random_name()
            hire_month = START.replace(year=2000 + n % 25, month=1 + n // 50)
        login, hired_at = make_random_name(), hire_month + timedelta(14 * (n % 2))
        account_login, created_at = (
            login[:-1] if n % 4 < 2 else login
        ), hired_at + timedelta(1)
        if n % 3:
            employees.append(
                (n, first_name, last_name, f"{login}@example.test", hired_at, "JOB")
            )
            true_links |= {
                key: n
                for key in (f"cms:{n}", f"app:{n}", f"database:{account_login}")
                if account_login != login
            }
        wp_users.append((n, account_login, f"{account_login}@example.test", created_at))
        wp_usermeta += [
            (2 * n, n, "first_name", first_name),
            (2 * n + 1, n, "last_name", last_name),
        ]
        identifiers = (f"{account_login}@example.test", account_login)
        primary_ids, alias_ids = (
            ((None, None), identifiers) if n % 8 == 0 else (identifiers, (None, None))
        )
        app_users.append(
            (
                n,
                *reversed(primary_ids),
                created_at,
                "active",
                None,
                first_name,
                last_name,
                None,
                None,
                *alias_ids,
            )
        )
        dba_users.append((account_login, n, "OPEN", created_at))
    data_dir = write_tables(
        tmp_path,
        employees=employees,
        wp_users=wp_users,
        wp_usermeta=wp_usermeta,
        app_users=app_users,
        dba_users=dba_users,
    )

    predicted_links = dict(
        rows(
            queries.probabilistic_account_linking(spark, data_dir),
            "account_key",
            "employee_id",
        )
    )
    for system in ("cms", "app", "database"):
        predicted, expected = (
            {pair for pair in links.items() if pair[0].startswith(system)}
            for links in (predicted_links, true_links)
        )
        assert len(predicted & expected) >= 0.95 * max(
            len(predicted), len(expected)
        ), system


@pytest.mark.parametrize("namesakes", [40, 1_200])
def test_linkage_finds_owner_regardless_of_duplicate_name_count(
    spark, tmp_path, namesakes
):
    # All people are synthetic. Each of the owner's blocking keys is shared by many employees hired earlier and later.
    employees = [(0, "Ann", "Lee", "ann.lee2", None, START)]
    for n in range(1, namesakes + 1):
        hired_at = START + timedelta(n * (-1) ** n)
        employees += [
            (n, "Ann", "Lee", f"ann.lee{n + 100}", None, hired_at),
            (-n, "Bo", "Kim", f"kim2.{n}", None, hired_at),
        ]
    late_created_at = START + timedelta(2_000)
    accounts = [
        ("late", "Ann", "Lee", "alee2", None, late_created_at),
        ("tied", "Ann", "Lee", None, None, late_created_at),
        ("undated", "Ann", "Lee", "alee2", None, None),
    ]
    common_schema = "first_name string, last_name string, login string, email string, since timestamp_ntz"
    comparisons = linkage.compare_candidates(
        linkage.normalize_records(
            make_df(spark, f"account_key string, {common_schema}", accounts)
        ),
        linkage.normalize_records(
            make_df(spark, f"employee_id int, {common_schema}", employees)
        ),
    )
    store = TableStore(spark, tmp_path)
    weights = {"name": [-4.0, 2.0, 8.0, 0.0], "login": [-4.0, 8.0, 12.0, 0.0]}
    store.state.update(prior_bits=-10.0, weights=weights)

    owner_probability = round(2**6 / (1 + 2**6 + 2 * namesakes * 2**-6), 6)
    tied_probability = round(2**-2 / (1 + (namesakes + 1) * 2**-2), 6)
    assert rows(linkage.select_best_matches(comparisons, store)) == [
        ("late", 0, 16.0, owner_probability, len(employees)),
        ("tied", 0, 8.0, tied_probability, namesakes + 1),
        ("undated", 0, 16.0, owner_probability, len(employees)),
    ]


def test_linkage_on_sample_data_excludes_exact_matches(spark, folder):
    duck = connect_duckdb(folder)
    duck.register(
        "links", queries.probabilistic_account_linking(spark, folder).toArrow()
    )
    ((link_count, exact_match_count, same_number_count),) = duck.sql(r"""
        SELECT count(*), count_if(lower(trim(user_email)) = lower(trim(email))),
               count_if(regexp_extract(user_login, '\d+') = regexp_extract(email, '\d+'))
        FROM links JOIN wp_users ON account_key = 'cms:' || id JOIN employees USING (employee_id)
    """).fetchall()
    assert (
        link_count > 20
        and exact_match_count == 0
        and same_number_count >= 0.95 * link_count
    )
