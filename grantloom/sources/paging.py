"""Offset and cursor (keyset) pagination for DataFrames and database queries.

The input must have a unique, non-null key column. Page tokens are strings: an empty token requests the first page,
and an empty ``next_token`` marks the last page. Full syncs read in parallel instead of paginating.
"""

import re
from collections.abc import Mapping
from enum import StrEnum
from operator import ge, lt
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    nth_value,
    row_number,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from grantloom.operators.ordered import with_row_numbers
from grantloom.sources.client_reads import ClientSource
from grantloom.sources.dialects import build_key_sample_sql, build_offset_page_sql
from grantloom.sources.jdbc import JdbcSource
from grantloom.sources.page_index import STRIDE, PageIndex
from grantloom.sources.sql import SqlIdentifier

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000


class PaginationStrategy(StrEnum):
    """Whether a page token encodes a row offset or the last key of the previous page."""

    OFFSET = "offset"
    CURSOR = "cursor"


def page_size(requested_size: int) -> int:
    """Return the default page size for 0, otherwise clamp the requested size to the allowed range."""
    return (
        DEFAULT_PAGE_SIZE
        if requested_size == 0
        else max(1, min(requested_size, MAX_PAGE_SIZE))
    )


def fetch_page(
    df: DataFrame,
    key: str,
    strategy: PaginationStrategy | str,
    size: int = 0,
    token: str = "",
    index: PageIndex | None = None,
) -> DataFrame:
    """Return the page for ``token``, with ``row_no`` and ``next_token`` columns added.

    Offset pagination sorts all keys unless an ``index`` is provided, which allows a key range filter instead.
    """
    size = page_size(size)
    key_type = _key_type(df, key, PaginationStrategy(strategy))
    if strategy == PaginationStrategy.CURSOR:
        remaining_df = (
            df.filter(col(key) > _parse_cursor(token, key_type)) if token else df
        )
        page_df = remaining_df.orderBy(key).limit(size + 1)
    elif index:
        lower_bound, upper_bound, offset = index.locate(
            key, _parse_offset(token), size + 1
        )
        for compare, bound in ((ge, lower_bound), (lt, upper_bound)):
            df = (
                df
                if bound is None
                else df.filter(compare(col(key), lit(bound).cast(key_type)))
            )
        page_df = df.orderBy(key).offset(offset).limit(size + 1)
    else:
        page_df = _rows_after_offset(df, key, _parse_offset(token), size + 1)
    return _build_page(page_df, key, key, PaginationStrategy(strategy), size, token)


def fetch_database_page(
    source: JdbcSource | ClientSource,
    sql: str,
    key: str,
    strategy: PaginationStrategy | str,
    size: int = 0,
    token: str = "",
    parameters: Mapping[str, Any] | None = None,
    index: PageIndex | None = None,
) -> DataFrame:
    """Like ``fetch_page``, but the database sorts using its own collation and returns at most ``size + 1`` rows."""
    size = page_size(size)
    key = SqlIdentifier(key).text
    sql = sql.strip().removesuffix(";")
    key_type = _key_type(
        source.describe(sql, parameters), key, PaginationStrategy(strategy)
    )
    if strategy == PaginationStrategy.CURSOR:
        bounds = {">": _cursor_value(token, key_type) if token else None}
        offset = 0
    elif index:
        lower_bound, upper_bound, offset = index.locate(
            key, _parse_offset(token), size + 1
        )
        bounds = {">=": lower_bound, "<": upper_bound}
    else:
        bounds, offset = {}, _parse_offset(token)
    for i, (op, bound) in enumerate(bounds.items()):
        if bound is not None:
            sql = f"SELECT * FROM ({sql}\n) bounded_rows_{i} WHERE {key} {op} :page_bound_{i}"
            parameters = {**(parameters or {}), f"page_bound_{i}": bound}
    page_df = source.query(
        build_offset_page_sql(sql, key, offset, size + 1, source.kind), parameters
    )
    return _build_page(
        page_df, key, "row_place", PaginationStrategy(strategy), size, token
    ).drop("row_place")


def index_database_listing(
    source: JdbcSource | ClientSource,
    sql: str,
    key: str,
    folder: str,
    stride: int = STRIDE,
    parameters: Mapping[str, Any] | None = None,
) -> PageIndex:
    """Save a page index for a query. The database ranks keys by its own collation and returns only the sampled keys."""
    key = SqlIdentifier(key).text
    sql = sql.strip().removesuffix(";")
    count_sql = f"SELECT {'COUNT_BIG' if source.kind == 'sqlserver' else 'COUNT'}(*) AS total FROM ({sql}\n) counted_rows"
    row_count = int(source.query(count_sql, parameters).first()[0])
    sampled_keys_df = source.query(
        build_key_sample_sql(sql, key, row_count, stride, source.kind), parameters
    )
    return PageIndex.save(sampled_keys_df, key, row_count, folder, stride)


def paginate(
    df: DataFrame, key: str, strategy: PaginationStrategy | str, size: int = 0
) -> DataFrame:
    """Assign every row to a page, adding ``page_token``, ``row_no`` and ``next_token`` columns."""
    size = page_size(size)
    key_type = _key_type(df, key, PaginationStrategy(strategy))
    ranked_df, row_count = with_row_numbers(df, [key], "_place")
    paged_df = ranked_df.selectExpr(
        "*",
        f"(_place - 1) div {size} AS _page",
        f"int((_place - 1) % {size} + 1) AS row_no",
    )
    if strategy == PaginationStrategy.OFFSET:
        paged_df = paged_df.selectExpr(
            "*",
            f"if(_page > 0, string(_page * {size}), '') AS page_token",
            f"if((_page + 1) * {size} < {row_count}, string((_page + 1) * {size}), '') AS next_token",
        )
    else:
        last_rows_df = paged_df.filter(f"row_no = {size} AND _place < {row_count}")
        cursors_df = last_rows_df.select(
            "_page", _cursor(col(key), key_type).alias("_cursor")
        )
        next_tokens_df = cursors_df.selectExpr("_page", "_cursor AS next_token")
        page_tokens_df = cursors_df.selectExpr(
            "_page + 1 AS _page", "_cursor AS page_token"
        )
        paged_df = paged_df.join(page_tokens_df, "_page", "left").join(
            next_tokens_df, "_page", "left"
        )
        paged_df = paged_df.fillna("", ["page_token", "next_token"])
    return paged_df.select(*df.columns, "page_token", "row_no", "next_token")


def _key_type(df: DataFrame, key: str, strategy: PaginationStrategy) -> DataType:
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    if key.lower() not in column_types:
        raise ValueError(f"the listing has no key column {key!r}")
    key_type = column_types[key.lower()]
    if strategy == PaginationStrategy.CURSOR and not isinstance(
        key_type, (StringType, BinaryType, IntegralType)
    ):
        if not (isinstance(key_type, DecimalType) and key_type.scale == 0):
            raise TypeError(
                f"a cursor key must be text, bytes or an integer, not {key_type.simpleString()}"
            )
    return key_type


def _build_page(
    df: DataFrame,
    key: str,
    order_by: str,
    strategy: PaginationStrategy,
    size: int,
    token: str,
) -> DataFrame:
    """Add ``row_no`` and ``next_token``, then drop the extra row fetched to detect whether a next page exists."""
    page_window = Window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if strategy == PaginationStrategy.OFFSET:
        next_token = lit(str(_parse_offset(token) + size))
    else:
        next_token = _cursor(
            nth_value(key, size).over(page_window), _key_type(df, key, strategy)
        )
    return df.select(
        "*",
        row_number().over(Window.orderBy(order_by)).alias("row_no"),
        when(count("*").over(page_window) > size, next_token)
        .otherwise("")
        .alias("next_token"),
    ).filter(f"row_no <= {size}")


def _rows_after_offset(df: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Apply an offset and limit. Only the keys are ranked, in parallel, so no single task holds all skipped rows."""
    ranked_df, _ = with_row_numbers(df.select(key), [key], "_place")
    page_keys_df = ranked_df.filter(f"_place > {offset} AND _place <= {offset + limit}")
    return df.join(broadcast(page_keys_df), key, "left_semi").select(df.columns)


def _parse_offset(token: str) -> int:
    if not re.fullmatch("[0-9]*", token):
        raise ValueError(
            f"an offset token must be a non-negative integer, not {token!r}"
        )
    return int(token or 0)


def _cursor(key: Column, key_type: DataType) -> Column:
    """Encode a key as a cursor token. Binary keys are hex-encoded because they may not be valid text."""
    return F.hex(key) if isinstance(key_type, BinaryType) else key.cast("string")


def _cursor_value(token: str, key_type: DataType) -> bytes | int | str:
    if isinstance(key_type, BinaryType):
        return bytes.fromhex(token)
    if isinstance(key_type, NumericType) and not re.fullmatch("-?[0-9]+", token):
        raise ValueError(
            f"the cursor of an integer key must be an integer, not {token!r}"
        )
    return int(token) if isinstance(key_type, NumericType) else token


def _parse_cursor(token: str, key_type: DataType) -> Column:
    value = _cursor_value(token, key_type)
    return lit(value if isinstance(value, bytes) else token).cast(key_type)
