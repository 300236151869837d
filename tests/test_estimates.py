"""Tests that validate sketch-based estimates and samples against exact results."""

import math
from collections import Counter

import pytest

from grantloom.history import duckdb_sql as history_sql
from grantloom.history import queries as history
from grantloom.history.estimates import estimate_active_principals
from grantloom.reviews.campaigns import audit_sample
from grantloom.roles import duckdb_sql as roles_sql
from grantloom.roles import queries as roles
from tests.support import connect_duckdb, in_order, role_sets, rows, write_holdings


def near(exact):
    return pytest.approx(exact, rel=0.03, abs=min(exact, 1))


def test_role_reach(spark, tables, duck):
    exact_rows = in_order(duck.sql(roles_sql.EXACT_ROLE_REACH).fetchall())
    expected = [
        (role, direct_count, near(user_count))
        for role, direct_count, user_count in exact_rows
    ]
    assert rows(roles.approx_role_reach(spark, tables)) == expected


def test_active_principals(spark, tables, duck):
    exact_rows = in_order(duck.sql(history_sql.EXACT_ACTIVE_PRINCIPALS).fetchall())
    expected = [
        (*exact_fields, near(daily), near(monthly))
        for *exact_fields, daily, monthly in exact_rows
    ]
    assert rows(history.approx_active_principals(spark, tables)) == expected


def test_active_principal_estimates_at_high_cardinality(spark):
    requests_df = spark.range(150_000).selectExpr(
        "id AS request_id",
        "'app' AS target_system",
        "string(id) AS principal_id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(array(0, 29, 30)[int(id % 3)]) AS ts",
    )
    estimates = [
        (daily, monthly)
        for *_, daily, monthly in rows(estimate_active_principals(requests_df))
    ]
    assert estimates == [
        (near(50_000), near(total)) for total in (50_000, 100_000, 100_000)
    ]


def test_delay_percentiles(spark, tables, duck):
    delays_sql = """SELECT target_system, list(epoch_us(received_at) - epoch_us(ts))
                FROM (SELECT DISTINCT * FROM access_requests)"""
    delays = dict(duck.sql(f"{delays_sql} GROUP BY ALL").fetchall())
    actual = rows(history.approx_request_delay(spark, tables))
    assert [row[:3] for row in actual] == in_order(
        (s, p, len(delays[s])) for s in delays for p in (50, 90, 95, 99)
    )
    for system, percentile, count, delay in actual:
        assert delay in delays[system]
        assert (
            sum(observed < delay for observed in delays[system])
            <= (percentile + 0.5) * count / 100
        )
        assert (
            sum(observed <= delay for observed in delays[system])
            >= (percentile - 0.5) * count / 100
        )


def test_audit_sample_fully_covers_small_roles_and_ignores_row_order(spark, tmp_path):
    user_roles = [
        ("", ["rare", ""]),
        ("IDLE", []),
        *((f"U{n}", [""]) for n in range(19)),
    ]
    sample = rows(audit_sample(spark, write_holdings(tmp_path, dict(user_roles))))
    assert [(role, *weights) for role, _, *weights in sample] == [("", 20, 4.0)] * 5 + [
        ("rare", 1, 1.0)
    ]
    assert (
        rows(audit_sample(spark, write_holdings(tmp_path, dict(reversed(user_roles)))))
        == sample
    )


def test_audit_sample_is_unbiased_weighted_and_reproducible(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    roles_by_user = role_sets(connect_duckdb(data_dir))
    member_counts = Counter(
        role for user_roles in roles_by_user.values() for role in user_roles
    )
    sample = rows(audit_sample(spark, data_dir, seed=1))
    assert (
        sample
        == rows(audit_sample(spark, data_dir, seed=1))
        != rows(audit_sample(spark, data_dir, seed=2))
    )

    assert Counter(role for role, *_ in set(sample)) == {
        role: min(5, count) for role, count in member_counts.items()
    }
    for role, user, count, weight in sample:
        assert role in roles_by_user[user] and (count, weight) == (
            member_counts[role],
            count / min(5, count),
        )
    expected = sum(
        min(1, 5 / member_counts[role])
        for user in roles_by_user
        if user < "M"
        for role in roles_by_user[user]
    )
    assert abs(sum(user < "M" for _, user, *_ in sample) - expected) <= 3 * math.sqrt(
        expected
    )
