"""Tests for streaming jobs, with input delivered in several batches and a restart after each."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grantloom.plans.loader import bundled_mapping
from grantloom.provisioning.jobs import OUTCOMES_TABLE
from grantloom.storage import store as store_module
from grantloom.storage.store import TableStore
from grantloom.streaming import detectors, intake, volumes
from grantloom.streaming.provisioning import OUT_OF_ORDER, provision_stream
from grantloom.streaming.runner import (
    REQUEST_LOG,
    run_available_now,
    read_request_stream,
)
from tests.support import (
    START,
    make_arrow_table,
    make_df,
    parquet_row_counts,
    make_request,
    rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes requests to the inbox, runs a job on all available input and returns its store."""
    inbox = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    inbox.mkdir()

    def run_job(job, *requests):
        if requests:
            path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table("access_requests", requests), path)
        run_available_now(job(read_request_stream(spark, str(inbox)), folder=store_dir))
        return TableStore(spark, store_dir)

    return run_job


def at(minutes):
    return START + timedelta(minutes=minutes)


@pytest.mark.parametrize("after_commit", [False, True])
def test_failed_batch_is_counted_exactly_once_after_restart(
    deliver, monkeypatch, after_commit
):
    original_commit = TableStore.commit

    def failing_commit(store):
        if after_commit:
            original_commit(store)
        raise InterruptedError

    grant = make_request(1, "grant", "1", "a:b:c", system=None)
    deliver(volumes.track_hourly_counts, grant)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        deliver(
            volumes.track_hourly_counts,
            grant,
            make_request(2, "revoke", "1", "a:b:c", system=None, arrives=99_999),
        )
    assert rows(deliver(volumes.track_hourly_counts).read(volumes.HOURLY_COUNTS)) == [
        (None, START, 2, 1, 1, 1)
    ]


def test_intake_quarantines_invalid_requests_unchanged_and_drops_duplicates(deliver):
    valid = make_request(1, "grant", "1", "a:b:c:d")
    invalid = make_request(2, "renew", "1", "a:b:c")
    deliver(intake.land_requests, valid, valid, invalid)
    store = deliver(intake.land_requests, invalid, valid)
    assert rows(intake.get_routed_requests(store), "request_id", "destination") == [
        (1, "accepted"),
        (2, "quarantine"),
    ]
    assert rows(store.read("quarantine"))[0][: len(invalid)] == invalid


def test_requests_apply_in_arrival_order_across_batches(spark, deliver):
    tables = {"user_access": make_df(spark, "user_access", [(1, "old"), (2, "old")])}
    job = partial(provision_stream, app=bundled_mapping("app"), tables=tables)
    grants = [
        make_request(1, "grant", "2", "user::access"),
        make_request(2, "grant", "3", "user::access"),
    ]
    deliver(job, *grants)
    late_revokes = [
        make_request(3 + n, "revoke", user, "user::access", minute=0, arrives=9)
        for n, user in enumerate("123")
    ]
    store = deliver(
        job,
        *grants,
        *late_revokes,
        make_request(6, "grant", "1", "user::access", minute=-5, arrives=10),
    )
    assert rows(store.read("user_access"), "user_id", "access_level") == [
        (1, "basic"),
        (2, "basic"),
        (2, "old"),
    ]
    expected_reasons = {1: None, 2: None, 3: None, 4: "too_many_rows", 5: None, 6: None}
    assert rows(store.read(OUTCOMES_TABLE), "request_id", "reason") == list(
        expected_reasons.items()
    )


def test_multi_file_batch_is_applied_in_order_and_late_requests_are_reported(
    spark, deliver, tmp_path
):
    job = partial(
        provision_stream,
        app=bundled_mapping("app"),
        tables={"user_access": make_df(spark, "user_access")},
    )
    for n in reversed(range(1_002)):
        request = make_request(
            10 + n, ("grant", "revoke")[n // 501], str(n % 501), "user::access"
        )
        pq.write_table(
            make_arrow_table("access_requests", [request]),
            tmp_path / "inbox" / f"early-{n}.parquet",
        )
    store = deliver(job)
    assert store.read("user_access").isEmpty() and store.read(OUT_OF_ORDER).isEmpty()

    store = deliver(
        job,
        make_request(1, "grant", "1", "user::access"),
        make_request(5_000, "grant", "2", "user::access"),
    )
    assert store.read("user_access").count() == 2 and rows(
        store.read(OUT_OF_ORDER), "request_id"
    ) == [(1,)]


def test_small_batch_reads_only_matching_target_buckets(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_ROWS", 20)
    tables = {
        "user_access": make_df(spark, "user_access", [(n, "old") for n in range(200)])
    }
    job = partial(provision_stream, app=bundled_mapping("app"), tables=tables)
    deliver(job, make_request(1, "revoke", "1", "user::access"))
    file_row_counts = parquet_row_counts(tmp_path / "store" / "user_access")
    unrelated_files = [
        path
        for path in file_row_counts
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    ]
    assert len(unrelated_files) == 9
    # These files are corrupted on purpose, so that reading one fails the job.
    for path in unrelated_files:
        path.write_bytes(b"unreadable")
    store = deliver(job, make_request(2, "revoke", "7", "user::access"))
    assert (
        rows(store.read(OUTCOMES_TABLE), "status", "rows_affected")
        == [("applied", 1)] * 2
    )


def test_extending_burst_does_not_reread_earlier_requests(deliver, monkeypatch):
    grants = [
        make_request(5 * n, "grant", "1", f"role:{n % 40}:member") for n in range(60)
    ]
    deliver(detectors.track_bursts, *grants[:30])
    original_read = TableStore.read
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda store, name: original_read(store, name).filter(
            f"'{name}' <> '{REQUEST_LOG}'"
        ),
    )
    store = deliver(detectors.track_bursts, *grants[30:])
    assert rows(detectors.get_large_bursts(store)) == [
        ("app", "1", at(0), at(295), 60, 40)
    ]


def test_late_grant_merges_two_bursts(deliver):
    def make_grant(minute):
        return make_request(minute, "grant", "1", f"role:{minute % 3}:member")

    store = deliver(
        detectors.track_bursts, *map(make_grant, (0, 10, 20, 29, 49, 59, 69, 80))
    )
    assert detectors.get_large_bursts(store).isEmpty()
    store = deliver(detectors.track_bursts, make_grant(39), make_grant(10))
    assert rows(
        detectors.get_large_bursts(store, 1),
        "first_ts",
        "last_ts",
        "grants",
        "entitlements",
    ) == [
        (at(0), at(69), 8, 3),
        (at(80), at(80), 1, 1),
    ]


def test_late_events_update_and_create_grant_revoke_pairs(deliver):
    def make_event(minute, action):
        return make_request(minute, action, "1", "role:r:member")

    job = detectors.track_short_lived_access
    store = deliver(
        job,
        make_event(50, "grant"),
        make_event(110, "revoke"),
        make_event(300, "revoke"),
    )
    assert rows(
        store.read(detectors.SHORT_LIVED), "grant_request_id", "revoke_request_id"
    ) == [(50, 110)]
    store = deliver(
        job,
        make_event(70, "revoke"),
        make_event(239, "grant"),
        make_event(240, "grant"),
    )
    assert rows(
        store.read(detectors.SHORT_LIVED), "grant_request_id", "revoke_request_id"
    ) == [(50, 70), (240, 300)]


def test_risky_grants_raise_first_matching_alert(spark, deliver):
    idle_since = START - timedelta(days=90)
    accounts_df = make_df(
        spark,
        "dba_users",
        [("IDLE", 1, "OPEN", idle_since), ("SHUT", 2, "LOCKED", idle_since)],
    )
    usernames = ["IDLE", "IDLE", "SHUT", "WHO"]
    grants = [
        make_request(n, "grant", name, None, system="database")
        for n, name in enumerate(usernames)
    ]
    store = deliver(
        partial(detectors.alert_on_risky_grants, accounts=accounts_df), *grants
    )
    alerts = rows(store.read(detectors.ALERTS), "request_id", "alert")
    assert alerts == [
        (1, "dormant_account"),
        (2, "closed_account"),
        (3, "unknown_account"),
    ]


def test_low_capacity_sketch_finds_heavy_hitters(deliver):
    job = partial(volumes.track_frequent_entitlements, capacity=19)
    grants = [
        make_request(n, "grant", "1", "common" if n % 5 == 0 else f"rare-{n % 97}")
        for n in range(400)
    ]
    deliver(job, *grants[:250])
    ((_, entitlement, estimate, total),) = rows(
        volumes.heavy_hitters(deliver(job, *grants[200:]), one_in=5)
    )
    assert (entitlement, total) == ("common", 400)
    assert 80 <= estimate <= 80 + 400 / 20
    with pytest.raises(ValueError, match="capacity"):
        volumes.heavy_hitters(deliver(job), one_in=200)
