"""Tests for offset and cursor pagination."""

import pytest

from grantloom.sources.page_index import PageIndex
from grantloom.sources.paging import paginate, fetch_page, page_size
from tests.support import make_df, parquet_row_counts, physical_plan, rows


def fetch_all_pages(df, strategy, size):
    fetched, token = [], ""
    while True:
        page = rows(fetch_page(df, "key", strategy, size, token))
        fetched += [
            (key, token, row_no, next_token) for key, row_no, next_token in page
        ]
        if not page or not (token := page[0][2]):
            return fetched


@pytest.mark.parametrize(
    ("strategy", "key_type", "keys"),
    [
        ("offset", "bigint", range(-4, 6)),
        ("offset", "double", [0.5, 1.5, 2.5]),
        ("cursor", "bigint", range(-4, 5)),
        ("cursor", "string", ["", "B", "a", "é", "😀"]),
        ("cursor", "binary", [b"\x00", b"a", b"\xfe", b"\xff"]),
        ("cursor", "bigint", []),
    ],
)
def test_following_page_tokens_returns_each_row_once(
    spark, like_a_cluster, strategy, key_type, keys
):
    df = make_df(spark, f"key {key_type}", [(key,) for key in reversed(keys)])
    fetched = fetch_all_pages(df, strategy, 3)
    assert [key for key, *_ in fetched] == list(keys)
    assert rows(paginate(df, "key", strategy, 3)) == fetched


def test_fetches_page_at_large_offset(spark):
    page = fetch_page(spark.range(200_000), "id", "offset", 2, "150000")
    assert rows(page) == [(150_000, 1, "150002"), (150_001, 2, "150002")]


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [("string", "abcdefghijké😀"), ("binary", [b"", b"\xff"]), ("int", [])],
)
def test_indexed_fetch_returns_page_at_any_offset(spark, tmp_path, key_type, keys):
    df = make_df(spark, f"key {key_type}", [(key,) for key in reversed(keys)])
    index = PageIndex.build(df, "key", str(tmp_path), stride=4)
    for offset in (0, 1, 4, 7, 10, 13, 10**30):
        next_token = str(offset + 3) if offset + 3 < len(keys) else ""
        expected = [
            (key, row_no, next_token)
            for row_no, key in enumerate(keys[offset : offset + 3], 1)
        ]
        assert rows(fetch_page(df, "key", "offset", 3, str(offset), index)) == expected


def test_indexed_fetch_pushes_down_key_range_and_writes_nothing(
    spark, scratch, tmp_path
):
    spark.range(0, 600_000, 3).write.parquet(f"{tmp_path}/listing")
    df = spark.read.parquet(f"{tmp_path}/listing")
    PageIndex.build(df, "id", f"{tmp_path}/index")
    index = PageIndex(spark, f"{tmp_path}/index")
    row_counts_before = parquet_row_counts(scratch)
    page = fetch_page(df, "id", "offset", 2, "150500", index)
    assert rows(page) == [(451_500, 1, "150502"), (451_503, 2, "150502")]
    assert "GreaterThanOrEqual(id,450000), LessThan(id,453000)" in physical_plan(page)
    assert (
        parquet_row_counts(scratch) == row_counts_before
        and sum(parquet_row_counts(tmp_path / "index").values()) == 200
    )
    with pytest.raises(ValueError, match="index is on"):
        fetch_page(df.withColumnRenamed("id", "other"), "other", "offset", index=index)


def test_page_sizes_are_defaulted_and_clamped():
    assert [page_size(size) for size in (-1, 0, 1, 1000, 1001)] == [
        1,
        100,
        1,
        1000,
        1000,
    ]


@pytest.mark.parametrize(
    ("key", "strategy", "token", "error"),
    [
        ("id", "offset", "abc", ValueError),
        ("id", "offset", "-3", ValueError),
        ("id", "cursor", "1.5", ValueError),
        ("id", "sideways", "", ValueError),
        ("missing", "offset", "", ValueError),
        ("missing", "cursor", "", ValueError),
        ("share", "cursor", "", TypeError),
    ],
)
def test_rejects_invalid_page_requests(spark, key, strategy, token, error):
    with pytest.raises(error):
        fetch_page(
            make_df(spark, "id bigint, share double"), key, strategy, token=token
        )
