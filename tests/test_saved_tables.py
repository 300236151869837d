"""Tests for the tables that reports persist alongside their results."""

import pyarrow.parquet as pq

from grantloom.history.grant_store import ROLE_GRANTS, merge_requests, init_grant_store
from grantloom.history.queries import grant_history
from grantloom.mapping.queries import dynamic_entitlements
from grantloom.reviews.campaigns import access_review_worklist
from grantloom.storage.store import TableStore
from tests.support import make_df, make_request, rows, write_tables


def test_merge_keeps_latest_request_regardless_of_batch_order(spark, tmp_path):
    def merge_batch(*batch):
        merge_requests(make_df(spark, "access_requests", batch), str(tmp_path))
        return rows(
            TableStore(spark, tmp_path).read(ROLE_GRANTS),
            "principal_id",
            "active",
            "request_id",
        )

    init_grant_store(
        make_df(spark, "dba_role_privs", [("ANN", "R"), ("ANN", "R"), ("CAT", "R")]),
        str(tmp_path),
    )
    newer_batch = [
        make_request(5, "revoke", "ANN", "role:R:assigned"),
        make_request(6, "revoke", "BOB", "role:R:assigned"),
    ]
    older_batch = [
        make_request(9, "grant", "ANN", "role:R:assigned", minute=1),
        make_request(2, "grant", "BOB", "role:R:assigned"),
    ]
    expected = [("ANN", False, 5), ("BOB", False, 6), ("CAT", True, None)]
    assert (
        merge_batch(*newer_batch)
        == merge_batch(*older_batch, newer_batch[1])
        == expected
    )


def test_history_table_is_overwritten_on_rerun(spark, tmp_path):
    actions = ["revoke", "grant", "grant", "revoke", "grant"]
    request_log = [
        make_request(n, action, "1", "role:R:assigned")
        for n, action in enumerate(actions)
    ]
    for requests in (request_log[:2], request_log):
        grant_history(
            spark,
            write_tables(tmp_path, access_requests=requests),
            str(tmp_path / "history"),
        )
    periods_df = TableStore(spark, tmp_path / "history").read("periods")
    assert rows(
        periods_df, "grant_request_id", "revoke_request_id", "repeat_grants"
    ) == [(1, 3, 1), (4, None, 0)]


def test_worklist_is_sorted_by_reviewer_across_files(
    spark, tables, like_a_cluster, tmp_path
):
    access_review_worklist(spark, tables, str(tmp_path))
    files = sorted(tmp_path.rglob("part-*.parquet"))
    reviewer_ids = [
        value
        for path in files
        for value in pq.read_table(path)["reviewer_id"].drop_null().to_pylist()
    ]
    assert len(files) > 1 and reviewer_ids == sorted(reviewer_ids)


def test_permission_rows_with_invalid_flag_are_quarantined(
    spark, tables, duck, tmp_path
):
    dynamic_entitlements(spark, tables, str(tmp_path))
    expected_sql = """SELECT catalog_id::VARCHAR, 'invalid_flag' FROM app_catalog
                    WHERE NOT regexp_full_match(retired, '[01tTfF]|[tT]rue|TRUE|[fF]alse|FALSE')"""
    quarantined_rows = rows(
        TableStore(spark, tmp_path).read("quarantine"), "row_key", "reason"
    )
    assert quarantined_rows and quarantined_rows == sorted(
        duck.sql(expected_sql).fetchall()
    )
