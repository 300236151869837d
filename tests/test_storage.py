"""Tests for the table store and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from grantloom.storage.buckets import BucketSpec
from grantloom.storage.scratch import materialize, get_scratch_root
from grantloom.storage.store import TableStore
from tests.support import make_df, in_order, physical_plan, rows


def make_key_value_df(spark, *records):
    return make_df(spark, "key string, value int", records).coalesce(1)


def test_changes_are_invisible_until_committed(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.replace("t", make_key_value_df(spark, ("a", 1)))
    writer.commit()
    writer.replace("t", make_key_value_df(spark, ("a", 2)))
    writer.state["cursor"] = 5

    reader = TableStore(spark, tmp_path)
    assert (rows(reader.read("t")), reader.state) == ([("a", 1)], {})
    writer.commit()
    reader = TableStore(spark, tmp_path)
    assert (rows(reader.read("t")), reader.state) == ([("a", 2)], {"cursor": 5})
    assert rows(TableStore(spark, tmp_path, version=1).read("t")) == [("a", 1)]


def test_store_opens_latest_version(spark, tmp_path):
    for expected_version in range(10):
        store = TableStore(spark, tmp_path)
        assert store.version == expected_version
        store.commit()


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upsert_replaces_and_deletes_rows_by_key(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.upsert(
        "t",
        make_key_value_df(
            spark, ("a", 1), ("a", 1), ("b", 1), (None, 1), ("c", 1), ("c", 1)
        ),
        ["key"],
    )
    store.upsert("t", make_key_value_df(spark, ("a", 2), (None, 2)), ["key"])
    store.upsert(
        "t",
        make_key_value_df(spark, ("a", 3)),
        ["key"],
        removing=make_key_value_df(spark, ("b", 0)),
    )
    expected = [(None, 2), ("a", 2), ("a", 3), ("c", 1), ("c", 1)]
    assert rows(store.read("t")) == expected

    store.upsert("t", make_key_value_df(spark, ("b", 4)), ["key"])
    assert rows(store.read("t")) == in_order([*expected, ("b", 4)])
    assert len(store.folders_in_use()) == 1


def test_key_lookups_and_upserts_access_only_matching_buckets(spark, tmp_path):
    store = TableStore(spark, tmp_path, buckets=20)
    expected = {str(n): 0 for n in range(200)}
    store.upsert("t", make_key_value_df(spark, *expected.items()), ["key"])
    initial_folders = store.folders_in_use()
    for value in (1, 2):
        store.upsert("t", make_key_value_df(spark, ("7", value)), ["key"])
        bucket_rows = dict(
            rows(store.read_keys("t", make_key_value_df(spark, ("7", 0))))
        )
        assert bucket_rows["7"] == value and len(bucket_rows) < 25
    assert (
        len(initial_folders) == 20
        and len(store.folders_in_use() - initial_folders) == 1
    )

    new_rows = {f"new {n}": 3 for n in range(400)}
    for _ in range(2):
        store.upsert("t", make_key_value_df(spark, *new_rows.items()), ["key"])
    assert rows(store.read("t")) == sorted((expected | new_rows | {"7": 2}).items())


def test_initially_empty_table_uses_all_buckets_and_is_readable_as_plain_parquet(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, buckets=6)
    expected = {str(n): n for n in range(60)}
    store.upsert("t", make_key_value_df(spark), ["key"])
    store.upsert("t", make_key_value_df(spark, ("gone", 0), *expected.items()), ["key"])
    store.upsert(
        "t",
        make_key_value_df(spark),
        ["key"],
        removing=make_key_value_df(spark, ("gone", 0)),
    )
    assert len(store.folders_in_use()) == 6 and "Join" not in physical_plan(
        store.read("t")
    )
    assert (
        rows(spark.read.parquet(*store.folders_in_use()))
        == rows(store.read("t"))
        == sorted(expected.items())
    )


def test_appended_table_can_be_compacted_or_bucketed_by_key(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for value in range(3):
        store.append("t", make_key_value_df(spark, ("ab"[value % 2], value)))
    assert rows(store.replace("merged", store.read("t"))) == [
        ("a", 0),
        ("a", 2),
        ("b", 1),
    ]
    store.upsert("t", make_key_value_df(spark, ("a", 9)), ["key"])
    assert (
        rows(store.read("t")) == [("a", 9), ("b", 1)]
        and len(store.folders_in_use()) == 2
    )
    with pytest.raises(ValueError, match="buckets"):
        store.append("t", make_key_value_df(spark))


def test_bucketed_table_avoids_shuffle_and_leaves_no_catalog_entries(spark, tmp_path):
    store = TableStore(spark, tmp_path / "it's 100% odd")
    store.replace(
        "t",
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)),
        BucketSpec(["key"], 3),
    )
    store.commit()
    totals_df = TableStore(spark, store.folder).read("t").groupBy("key").sum()
    assert rows(totals_df) == [("a", 3), ("b", 3)] and "Exchange" not in physical_plan(
        totals_df
    )
    assert not spark.catalog.listTables(pattern="grantloom_*")


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.append("t", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        store.append("t", make_df(spark, "key string, value string"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
