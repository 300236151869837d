"""Tests for range, substring and wildcard joins, both against brute-force results and within mappings."""

import math
import operator
import random
import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from grantloom.mapping.connector import Connector
from grantloom.operators import intervals, patterns
from grantloom.operators.intervals import Bound, interval_join, overlap_join, range_join
from grantloom.operators.patterns import (
    prefix_join,
    substring_join,
    suffix_join,
    wildcard_join,
)
from grantloom.plans.loader import mapping_from_dict
from grantloom.plans.rules import MappingError
from grantloom.plans.spec import Match, MatchScope
from grantloom.sources.sql import TableSource
from grantloom.sync.full import sync
from tests.support import make_df, in_order, physical_plan, rows

MAX_BIGINT = 2**63 - 1


def assert_no_nested_loop(df):
    assert not re.search("CartesianProduct|NestedLoop", physical_plan(df))


def between(values, ranges):
    pairs = ((value, *bounds) for value, bounds in product(values, ranges))
    return in_order(
        pair for pair in pairs if None not in pair and pair[1] <= pair[0] <= pair[2]
    )


def run_interval_join(spark, values, ranges, value_type, bound_type=None):
    points = make_df(spark, f"value {value_type}", [(value,) for value in values])
    bounds = make_df(
        spark, "low {0}, high {0}".format(bound_type or value_type), ranges
    )
    return interval_join(points, "value", bounds, "low", "high").select(
        "value", "low", "high"
    )


def test_interval_join_matches_brute_force_across_range_widths(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(intervals, "BINS_PER_LIST", 2)
    rng = random.Random(1)
    values = [
        None,
        -MAX_BIGINT - 1,
        MAX_BIGINT,
        MAX_BIGINT - 1,
        *(rng.randint(-999, 2_000) for _ in range(2_000)),
    ]
    ranges = [
        (low := rng.randint(-1_100, 2_100), low + int(2 ** rng.uniform(-1, 11)))
        for _ in range(150)
    ]
    ranges += [
        (-MAX_BIGINT - 1, MAX_BIGINT),
        (MAX_BIGINT, MAX_BIGINT),
        (5, 4),
        (None, 9),
        (0, None),
        (3_000, 4_000),
        *ranges[:3],
    ]
    joined = run_interval_join(spark, values, ranges, "bigint")
    assert rows(joined) == between(values, ranges)
    assert_no_nested_loop(joined)


@pytest.mark.parametrize(
    ("value_type", "bound_type", "values", "bounds"),
    [
        (
            "string",
            None,
            ["", "a", "a" * 30, "a" * 30 + "b", "é", "😀"],
            ["", "a" * 30, "b", "￿"],
        ),
        (
            "date",
            None,
            [date(2025, 1, n) for n in (1, 9, 9, 30)],
            [date(2025, 1, n) for n in (1, 8, 9, 31)],
        ),
        (
            "int",
            "decimal(4,1)",
            [1, 2, 3],
            [Decimal("0.5"), Decimal("2.0"), Decimal("2.5")],
        ),
        ("int", None, [], [1, 2]),
    ],
)
def test_interval_join_supports_any_orderable_bound_type(
    spark, value_type, bound_type, values, bounds
):
    ranges = list(product(bounds, repeat=2))
    assert rows(
        run_interval_join(spark, values, ranges, value_type, bound_type)
    ) == between(values, ranges)


def test_wide_ranges_near_dense_values_yield_few_candidates_and_full_range_is_binned(
    spark, monkeypatch
):
    candidate_dfs = []
    lookup_join = intervals.lookup_join
    monkeypatch.setattr(
        intervals,
        "lookup_join",
        lambda *args: candidate_dfs.append(lookup_join(*args)) or candidate_dfs[-1],
    )
    ranges = spark.range(2_000).selectExpr(
        "-1000000000 - id AS low", f"if(id = 0, {MAX_BIGINT}, 9) AS high"
    )
    match_count = interval_join(
        spark.range(50_000), "id", ranges, "low", "high"
    ).count()
    max_bin_rows = (
        candidate_dfs[-1]
        .filter(f"high = {MAX_BIGINT}")
        .groupBy("_width", "_bin")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert (
        match_count == 1_999 * 10 + 50_000
        and candidate_dfs[-1].count() <= 3 * match_count
        and max_bin_rows == max(intervals.BIN_WIDTHS)
    )


@pytest.mark.parametrize(
    ("low_sign", "high_sign"), [("<", "<="), ("<=", "<"), ("<", None), (None, "<=")]
)
def test_keyed_range_join_matches_brute_force_for_strict_and_unbounded_ranges(
    spark, like_a_cluster, low_sign, high_sign
):
    numbers = [None, -math.inf, -0.0, 0.0, 1.5, 2.0, math.inf]
    keys = [None, 1, 2]
    points = list(product(keys, numbers)) * 2
    ranges = list(product([*keys, 3], numbers, numbers))
    low, high = (
        op and Bound(name, strict=op == "<")
        for name, op in (("low", low_sign), ("high", high_sign))
    )
    input_dfs = make_df(spark, "key int, value double", points), make_df(
        spark, "key bigint, low float, high double", ranges
    )
    joined = range_join(input_dfs[0], "value", input_dfs[1], low, high, "key").select(
        "key", "value", "low", "high"
    )

    def satisfies_bound(left, op, right):
        return (
            not op
            or None not in (left, right)
            and {"<": operator.lt, "<=": operator.le}[op](left, right)
        )

    assert rows(joined) == in_order(
        (key, value, start, end)
        for (key, value), (range_key, start, end) in product(points, ranges)
        if key
        and key == range_key
        and satisfies_bound(start, low_sign, value)
        and satisfies_bound(value, high_sign, end)
    )
    assert_no_nested_loop(joined)


@pytest.mark.parametrize("on", ["key", None])
def test_overlap_join_matches_brute_force(spark, like_a_cluster, on):
    ranges = [*product([None, "", "a"], [None, 1, 2, 4], [None, 1, 3, 4]), ("a", 1, 3)]
    left = make_df(spark, "key string, a int, b int", ranges)
    right = make_df(spark, "key string, c bigint, d int", ranges)
    joined = overlap_join(
        left, ("a", "b"), right if on else right.drop("key"), ("c", "d"), on
    ).select(*"abcd")
    assert rows(joined) == in_order(
        (a, b, c, d)
        for (left_key, a, b), (right_key, c, d) in product(ranges, repeat=2)
        if None not in (a, b, c, d)
        and max(a, c) <= min(b, d)
        and (not on or left_key is not None and left_key == right_key)
    )
    assert_no_nested_loop(joined)


def test_range_join_prunes_candidates_for_hot_key(spark, monkeypatch):
    candidate_dfs = []
    lookup_join = intervals.lookup_join
    monkeypatch.setattr(
        intervals,
        "lookup_join",
        lambda *args: candidate_dfs.append(lookup_join(*args)) or candidate_dfs[-1],
    )
    points = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id div 10) AS key", "if(id < 20000, id, id % 10) AS at"
    )
    ranges = points.selectExpr("key", "at AS low", "at + 2 AS high")
    match_count = range_join(
        points, "at", ranges, Bound("low"), Bound("high", strict=True), "key"
    ).count()
    assert (
        match_count == 2 * 60_000 - 4_001
        and candidate_dfs[-1].count() <= 3 * match_count
    )


def fits(text, pattern):
    """Return whether ``text`` matches the wildcard ``pattern`` by tracking the offsets each pattern prefix can reach."""
    offsets = {0}
    for char in pattern:
        if char == "%":
            offsets = set(range(min(offsets, default=len(text) + 1), len(text) + 1))
        else:
            offsets = {
                n + 1 for n in offsets if n < len(text) and char in ("_", text[n])
            }
    return len(text) in offsets


@pytest.mark.parametrize(
    ("join", "holds"),
    [
        (wildcard_join, fits),
        (substring_join, str.__contains__),
        (prefix_join, str.startswith),
        (suffix_join, str.endswith),
    ],
)
def test_pattern_joins_match_brute_force(
    spark, like_a_cluster, monkeypatch, join, holds
):
    monkeypatch.setattr(patterns, "BLOCK_TEXTS", 10)
    rng = random.Random(2)
    alphabet = "aaabb/é😀\n\\.$[( %_"
    texts = [
        None,
        "",
        "a" * 300,
        *(
            "".join(rng.choices(alphabet, k=rng.choice([1, 2, 5, 24])))
            for _ in range(90)
        ),
    ]
    search_patterns = [
        None,
        "",
        "%",
        "%%",
        "_",
        "__",
        "_%_",
        "%",
        "a",
        "%a",
        "a%",
        "\\",
        "\\%",
        "A%",
        "%a" * 40 + "%b",
    ]
    for text in texts[3:]:
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        search_patterns += [
            text[start:end],
            f"{text[:start]}%{text[end:]}",
            f"%{text[start:end]}%",
        ]
        search_patterns.append(f"{text[:start]}_{text[start + 1 :]}")
    join_args = (
        make_df(spark, "text string", zip(texts)),
        "text",
        make_df(spark, "pattern string", zip(search_patterns)),
        "pattern",
    )
    joined = join(*join_args).select("text", "pattern")
    assert rows(joined) == in_order(
        pair
        for pair in product(texts, search_patterns)
        if None not in pair and holds(*pair)
    )
    assert_no_nested_loop(joined)


def test_wildcard_join_matches_only_within_join_key(spark):
    texts = list(product([None, "", "x", "y"], ["", "ab", "abc", None]))
    search_patterns = [
        *product([None, "", "x", "z"], ["", "%", "__", "a%", "%c"]),
        ("y", "%b"),
    ]
    join_args = (
        make_df(spark, "scope string, text string", texts),
        "text",
        make_df(spark, "scope string, like string", search_patterns),
    )
    assert rows(
        wildcard_join(*join_args, "like", on="scope"), "scope", "text", "like"
    ) == in_order(
        (key, text, pattern)
        for (key, text), (pattern_key, pattern) in product(texts, search_patterns)
        if None not in (key, text) and key == pattern_key and fits(text, pattern)
    )


def test_wildcard_join_prunes_candidates_despite_common_prefix(spark, monkeypatch):
    candidate_dfs = []
    find_candidates = patterns._candidates
    monkeypatch.setattr(
        patterns,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    texts = spark.range(5_000).selectExpr(
        "'company/engineering/team-' || id || '/reports' AS text"
    )
    search_patterns = spark.range(5_000).selectExpr(
        "'company/engineering/%-' || id || '/%' AS pattern"
    )
    assert (
        wildcard_join(texts, "text", search_patterns, "pattern").count() == 5_000
        and candidate_dfs[0].count() < 25_000
    )


def test_full_sync_supports_all_match_types(spark, tmp_path):
    matches = {
        "range": {"between": ["low", "high"]},
        "near": {
            "row": "low",
            "between": [
                "try_cast(resource.ID AS int) - 1",
                "try_cast(resource.ID AS int) + 1",
            ],
        },
        "part": {"resource": "resource.DisplayName", "contains": "low"},
        "like": {"like": "note"},
        "named": {"row": "note", "contains": "resource.ID"},
        "spans": {
            "row": "low",
            "through": "high",
            "overlaps": ["try_cast(resource.ID AS int)", "999"],
        },
        "starts": {"starts_with": "high"},
        "tail": {"row": "note", "ends_with": "resource.ID"},
        "under": {
            "below": "high",
            "within": {"row": "length(who)", "resource": "length(resource.ID) + 1"},
        },
    }
    grant = {"principal_type": "user", "principal_id": "who", "skip_if": "who = 'left'"}
    resource_type = {
        "name": "Host",
        "listing": {
            "sql": "SELECT * FROM hosts",
            "map": {"id": "id", "display_name": "'host ' || id"},
        },
        "grants": [
            {
                "sql": "SELECT * FROM rights",
                "match": match,
                "map": [grant | {"entitlement_key": f"'{key}'"}],
            }
            for key, match in matches.items()
        ],
    }
    rights = [
        ("ann", 9, 99, "1%"),
        ("bob", 100, 10, "for x9"),
        ("cy", None, 500, None),
        ("left", 0, 999, "%"),
    ]
    tables = {
        "hosts": make_df(spark, "id string", [("9",), ("10",), ("100",), ("x9",)]),
        "rights": make_df(
            spark, "who string, low int, high bigint, note string", rights
        ),
    }
    connector = Connector(
        mapping_from_dict({"resource_types": {"host": resource_type}}),
        TableSource(spark, tables),
    )
    stored_grants = rows(
        sync([connector], str(tmp_path)).read("grants"),
        "entitlement_key",
        "principal_id",
        "resource_id",
    )
    assert [" ".join(row) for row in stored_grants] == [
        *(
            "like ann 10",
            "like ann 100",
            "named bob 9",
            "named bob x9",
            "near ann 10",
            "near ann 9",
            "near bob 100",
        ),
        *("part ann 9", "part ann x9", "part bob 100", "range ann 10", "range ann 9"),
        *(
            "spans ann 10",
            "spans ann 9",
            "starts bob 10",
            "starts bob 100",
            "tail bob 9",
            "tail bob x9",
        ),
        *("under ann 10", "under cy 9"),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {},
        {"between": ("a",)},
        {"like": "a", "contains": "b"},
        {"row": "a", "resource": "b", "like": "c"},
        {"above": "a", "at_least": "b"},
        {"between": ("a", "b"), "below": "c"},
        {"overlaps": ("a", "b")},
        {"at_most": "a", "through": "b"},
        {"row": "a", "within": MatchScope(row="b", resource="c")},
    ],
)
def test_rejects_incomplete_or_ambiguous_match(fields):
    with pytest.raises(MappingError):
        Match(**fields)
