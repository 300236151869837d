"""Tests for ordered scans and joins on skewed keys."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, spark_partition_id, zeroifnull

from grantloom.operators import joins
from grantloom.operators.joins import (
    partitioned_lookup_join,
    lookup_join,
    blocked_cross_join,
)
from grantloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    running_xor,
    top_per_key,
    with_row_numbers,
    with_running_aggregates,
)
from tests.support import column, make_df, physical_plan, rows, session_settings


@pytest.fixture
def events(spark):
    """Generate skewed events: about a third have the key ``hot`` and a third have a null key."""
    rng = random.Random(2)
    data = [
        (
            rng.choice(["hot", None, str(n % 20)]),
            n,
            rng.randrange(-50, 50) if rng.random() < 0.1 else None,
        )
        for n in range(600)
    ]
    return make_df(spark, "key string, place int, value bigint", data)


def test_running_aggregates_match_window_functions(events, like_a_cluster):
    aggregates = {
        "total": running_sum("value"),
        "low": running_min("value"),
        "high": running_max("value"),
    }
    actual = with_running_aggregates(
        events, ["key"], [desc("place")], **aggregates, mixed=running_xor("place")
    )
    window = Window.partitionBy("key").orderBy(desc("place"))
    window_aggregates = (
        F.sum(zeroifnull("value")),
        F.min("value"),
        F.max("value"),
        bit_xor("place"),
    )
    assert rows(actual) == rows(
        events.select("*", *(aggregate.over(window) for aggregate in window_aggregates))
    )


def test_hot_key_is_distributed_across_partitions(spark, like_a_cluster):
    single_key_df = spark.range(800).selectExpr("'hot' AS key", "id")
    running_counts = with_running_aggregates(
        single_key_df, ["key"], ["id"], n=running_sum("1")
    ).filter("n > 0")
    rows_per_partition = Counter(column(running_counts, "spark_partition_id()"))
    assert max(rows_per_partition.values()) <= 400


def test_row_numbers_have_no_gaps_across_partitions(events, like_a_cluster):
    numbered, total = with_row_numbers(events, ["key", "value"])
    assert total == 600
    assert rows(numbered, "row_no", "key", "value") == [
        (n, *r) for n, r in enumerate(rows(events, "key", "value"), 1)
    ]


def test_ordered_operators_handle_empty_input(events):
    assert with_row_numbers(events.limit(0), ["place"])[1] == 0
    assert with_running_aggregates(
        events.limit(0), ["key"], ["place"], n=running_sum("1")
    ).isEmpty()


def test_top_per_key_applies_partial_limit_before_shuffle(events):
    top_df = top_per_key(events, ["key"], ["place"], 2)
    assert max(Counter(column(top_df, "key")).values()) == 2
    assert "2, Partial" in physical_plan(top_df)


def test_skew_join_optimization_applies_between_aggregations(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 10 > 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, settings):
        counts = facts.groupBy("key").count()
        joined = (
            lookup_join(facts, counts, "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        assert len(joined.collect()) == 100
        assert "skew=true" in physical_plan(joined)


def test_blocked_cross_join_returns_each_pair_once(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(joins, "PAIRING_BLOCK_ROWS", 2)
    left, right = [1, 1, 2, 3], [5, 6, 6, 7, 8]
    joined = blocked_cross_join(
        make_df(spark, "a int", zip(left)), make_df(spark, "b int", zip(right))
    )
    assert rows(joined) == sorted(product(left, right))


def test_lookup_join_matches_equal_keys_of_different_types(spark):
    bigint_df = spark.range(100)
    assert (
        lookup_join(bigint_df.selectExpr("int(id) AS id"), bigint_df, "id").count()
        == 100
    )


def test_partitioned_lookup_join_preserves_rows_and_distributes_hot_key(
    spark, like_a_cluster
):
    facts = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(4_000).selectExpr("id div 2 AS key", "string(id) AS value")
    joined = partitioned_lookup_join(facts, lookup, "key", 30, col("id"))
    assert rows(joined) == rows(facts.join(lookup, "key", "left"))
    facts_per_partition = Counter(
        partition_id
        for partition_id, _ in set(rows(joined, spark_partition_id(), "id"))
    )
    assert (
        len(facts_per_partition) == 30 and max(facts_per_partition.values()) < 9_000 / 6
    )
