"""Point-in-range joins whose cost scales with the output size.

Bounds are first converted to ranks among the distinct point values, making the join independent of data type and
distribution. Ranks are grouped into bins of several widths. Each range uses the largest bin width that fits its rank
span and is equi-joined to the values in those bins, so at least a third of its candidate values are true matches.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from grantloom.operators.frames import typed_literal, union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import running_sum, with_running_aggregates
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize, materialize_measuring

# Distinct values per bin. Even the largest width is small, so a range covering all values is spread across all tasks.
BIN_WIDTHS = (1, 8, 64, 512)
# Chunk size for generating a range's bins.
BINS_PER_LIST = 10_000


class Bound(NamedTuple):
    """The column holding one endpoint of a range. A ``strict`` bound is exclusive."""

    column: str
    strict: bool = False


def interval_join(
    points: DataFrame, value: str, ranges: DataFrame, low: str, high: str
) -> DataFrame:
    """Join points to ranges where ``low <= value <= high``, returning the columns of both sides.

    The three columns are cast to a common type for comparison. Null values, null bounds and reversed bounds never
    match. Duplicate rows produce duplicate pairs.
    """
    dtype = _common_type(points.select(value), ranges.select(low), ranges.select(high))
    points = points.withColumn("_value", col(value).cast(dtype)).filter(
        "_value IS NOT NULL"
    )
    bounds = {"_low": col(low).cast(dtype), "_high": col(high).cast(dtype)}
    ranges = ranges.withColumns(bounds).filter("_low <= _high")

    ranks = materialize(_ranks(points, ranges))
    spans, metrics = materialize_measuring(
        _to_rank_spans(ranges, ranks), widths="collect_set(_width)"
    )
    ranked_points = lookup_join(points, ranks.select("_value", "_rank"), "_value")
    widths = explode(typed_literal(metrics["widths"], "array<int>"))
    binned_points = ranked_points.withColumn("_width", widths).withColumn(
        "_bin", expr("_rank div _width")
    )
    binned_ranges = _with_bins(lookup_join(ranges, spans, list(bounds)))
    pairs = lookup_join(binned_ranges, binned_points, ["_width", "_bin"]).filter(
        "_rank BETWEEN _first AND _last"
    )
    return pairs.drop("_value", "_rank", "_width", "_bin", "_first", "_last", *bounds)


def range_join(
    points: DataFrame,
    value: str,
    ranges: DataFrame,
    low: Bound | None,
    high: Bound | None,
    on: str | None = None,
) -> DataFrame:
    """Like ``interval_join``, but ranges may have exclusive bounds or be unbounded on one side.

    ``on`` is an optional equi-join key present on both sides. All conditions are encoded as one closed interval ordered
    by key and value, which avoids a per-key cross join of points and ranges no matter how skewed the key is.
    """
    bounds = [bound for bound in (low, high) if bound]
    if low and high and not (on or low.strict or high.strict):
        return interval_join(points, value, ranges, low.column, high.column)
    dtype = _common_type(
        points.select(value), *(ranges.select(bound.column) for bound in bounds)
    )
    keys = [on] if on else []
    key_cols = [
        col(name)
        .cast(_common_type(points.select(name), ranges.select(name)))
        .alias("key")
        for name in keys
    ]

    def to_sort_key(bound: Bound | None, direction: int) -> Column:
        fields = {
            "beyond": lit(0 if bound else direction),
            "value": (col(bound.column) if bound else lit(None)).cast(dtype),
            "nudge": lit(-direction if bound and bound.strict else 0),
        }
        return struct(*key_cols, *(field.alias(name) for name, field in fields.items()))

    points = _drop_null_rows(points, value, *keys).withColumn(
        "_place", to_sort_key(Bound(value), 0)
    )
    ranges = _drop_null_rows(ranges, *(bound.column for bound in bounds), *keys)
    ranges = ranges.withColumns(
        {"_opens": to_sort_key(low, -1), "_closes": to_sort_key(high, 1)}
    ).drop(*keys)
    return interval_join(points, "_place", ranges, "_opens", "_closes").drop(
        "_place", "_opens", "_closes"
    )


def overlap_join(
    left: DataFrame,
    left_cols: tuple[str, str],
    right: DataFrame,
    right_cols: tuple[str, str],
    on: str | None = None,
) -> DataFrame:
    """Join overlapping ranges (bounds inclusive), returning the columns of both sides.

    When two ranges overlap, one starts inside the other, so two range joins find each pair exactly once. ``on``, nulls,
    reversed bounds and duplicate rows are handled as in ``range_join``.
    """
    (left_low, left_high), (right_low, right_high) = left_cols, right_cols
    valid = left.filter(col(left_low) <= col(left_high)), right.filter(
        col(right_low) <= col(right_high)
    )
    left, right = run_concurrently(
        left.sparkSession, (partial(materialize, df) for df in valid)
    )
    range_joins = [
        partial(
            range_join, left, left_low, right, Bound(right_low), Bound(right_high), on
        ),
        partial(
            range_join,
            right,
            right_low,
            left,
            Bound(left_low, strict=True),
            Bound(left_high),
            on,
        ),
    ]
    return union_all(run_concurrently(left.sparkSession, range_joins))


def _common_type(*columns: DataFrame) -> str:
    ((_, dtype),) = reduce(DataFrame.union, columns).dtypes
    return dtype


def _drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN, which Spark sorts last."""
    return reduce(DataFrame.where, map(isnotnull, columns), rows)


def _ranks(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rank each value and bound by the number of distinct point values less than or equal to it."""
    values = points.selectExpr("_value", "1 AS _occurs").union(
        ranges.selectExpr("explode(array(_low, _high))", "0")
    )
    distinct = values.groupBy("_value").agg(
        F.max("_occurs").alias("_occurs"), lit(0).alias("_all")
    )
    return with_running_aggregates(
        materialize(distinct), ["_all"], ["_value"], _rank=running_sum("_occurs")
    )


def _to_rank_spans(ranges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the first rank, last rank and bin width of each distinct range that contains at least one value."""
    starts = ranks.selectExpr("_value AS _low", "_rank - _occurs + 1 AS _first")
    ends = ranks.selectExpr("_value AS _high", "_rank AS _last")
    spans = lookup_join(
        lookup_join(ranges.select("_low", "_high").distinct(), starts, "_low"),
        ends,
        "_high",
    )
    eligible_widths = (
        when(expr("_last - _first + 1") >= width, width) for width in BIN_WIDTHS
    )
    return spans.filter("_first <= _last").withColumn(
        "_width", greatest(*eligible_widths)
    )


def _with_bins(spans: DataFrame) -> DataFrame:
    first_bin = "_first div _width"
    last_bin = "_last div _width"
    chunks = spans.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin}, {BINS_PER_LIST})) AS _from"
    )
    bin_expr = f"explode(sequence(_from, least(_from + {BINS_PER_LIST - 1}, {last_bin}))) AS _bin"
    return chunks.selectExpr("*", bin_expr).drop("_from")
