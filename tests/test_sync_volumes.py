"""Tests for write and shuffle volume when updating stored tables."""

from grantloom.mapping.connector import Connector
from grantloom.operators.joins import null_safe_anti_join
from grantloom.sync.full import sync
from grantloom.sync.history import SyncHistory
from tests.support import (
    parquet_row_counts,
    physical_plan,
    recorded_stages,
    rows,
    write_holdings,
    write_tables,
)


def test_adding_sync_to_history_writes_each_grant_once(spark, scratch, tmp_path):
    write_holdings(tmp_path, {f"U{n}": "ab" for n in range(25)})
    source_dir = write_tables(
        tmp_path, dba_roles=zip("ab"), system_privilege_map=[], dba_sys_privs=[]
    )
    history = SyncHistory(spark, f"{tmp_path}/history")
    history.add(
        sync(
            [Connector.bundled(spark, source_dir, "database")], f"{tmp_path}/snapshot"
        ),
        1,
    )
    assert (
        sum(parquet_row_counts(scratch, tmp_path / "history").values())
        == history.runs().count()
        == 100
    )


def test_null_safe_anti_join_does_not_duplicate_join_keys_in_shuffle(
    spark, like_a_cluster
):
    def measure_shuffle_bytes(df, expected_count):
        with recorded_stages(spark) as stages:
            assert len(rows(df)) == expected_count
        return sum(stage.shuffleWriteBytes() for stage in stages)

    def make_grants_df(num_rows):
        columns = (
            "concat('U', id div 10) AS grantee",
            "concat('R', nullif(id % 10, 0)) AS role",
        )
        return spark.range(num_rows, numPartitions=1).selectExpr(*columns)

    grants_df = make_grants_df(20_000)
    baseline_bytes = measure_shuffle_bytes(
        grants_df.repartition("grantee", "role"), 20_000
    )
    assert (
        measure_shuffle_bytes(
            null_safe_anti_join(grants_df, make_grants_df(10)), 19_990
        )
        < 1.2 * baseline_bytes
    )
    assert "struct(" not in physical_plan(
        null_safe_anti_join(grants_df, make_grants_df(10))
    )
