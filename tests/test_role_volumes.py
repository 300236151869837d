"""Tests for the shuffle volume and partition sizes of the role reports."""

from collections import Counter
from itertools import pairwise

import pytest

from grantloom.operators import joins
from grantloom.roles import queries
from tests.support import START, column, collect_with_shuffle_count, write_tables

USERS = [f"U{n}" for n in range(500)]
ROLES = "abcd"
HOLDINGS = [(user, role) for user in USERS for role in ROLES]


@pytest.fixture
def catalog(tmp_path):
    """Write a catalog where every user has the first four of six chained roles and the sixth has two privileges."""
    return write_tables(
        tmp_path,
        dba_users=[(user, 1, "OPEN", START) for user in USERS],
        dba_role_privs=[*HOLDINGS, *pairwise("abcdef")],
        dba_sys_privs=[("f", "P"), ("f", "Q")],
    )


def test_revocation_impact_shuffle_volume_is_bounded(spark, like_a_cluster, catalog):
    actual, shuffle_records = collect_with_shuffle_count(
        queries.revocation_impact, spark, catalog
    )
    assert actual == sorted(
        (user, role, int(role == "a"), 0) for user, role in HOLDINGS
    )
    assert shuffle_records < 7 * len(HOLDINGS)


def rows_per_task(report, spark, catalog, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    return Counter(column(report(spark, catalog), "spark_partition_id()")).values()


def test_inherited_paths_partition_size_is_bounded(spark, catalog, monkeypatch):
    partition_sizes = rows_per_task(
        queries.inherited_role_paths, spark, catalog, monkeypatch
    )
    assert sum(partition_sizes) == 2 * len(USERS) and max(partition_sizes) <= 100


def test_redundant_grants_shuffle_volume_is_bounded(spark, like_a_cluster, catalog):
    actual, shuffle_records = collect_with_shuffle_count(
        queries.redundant_role_grants, spark, catalog
    )
    assert actual == sorted(
        (user, role, "a", ROLES.index(role), False)
        for user, role in HOLDINGS
        if role != "a"
    )
    assert shuffle_records < 6 * len(HOLDINGS)


def test_effective_privileges_partition_size_is_bounded(spark, catalog, monkeypatch):
    partition_sizes = rows_per_task(
        queries.effective_privileges, spark, catalog, monkeypatch
    )
    assert sum(partition_sizes) == 2 * len(USERS) and max(partition_sizes) <= 100
