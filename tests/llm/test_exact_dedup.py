"""Tests for exact deduplication against a reference implementation that groups by text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, octet_length, spark_partition_id

from grantloom.llm import exact_dedup, queries, tables
from grantloom.llm.duckdb_sql import EXACT_COPIES
from grantloom.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    aggregate_by_signature,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_matches_sql, in_order, physical_plan, rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture(scope="module")
def listed():
    """Return skewed rows, a third of which share one text. IDs include nulls, duplicates and both bigint bounds."""
    rng = random.Random(1)
    records = [
        (n - 100, rng.choice(["hot", f"text {rng.randrange(60)}", f"own {n}"]))
        for n in range(300)
    ]
    records += [(1_000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return [
        *records,
        *records[:9],
        (-(2**63), "hot"),
        (2**63 - 1, "hot"),
        (None, "hot"),
        (None, "lone"),
        (0, "same ID"),
    ]


def expected_dedup_rows(records, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: choose((n for n in group if n is not None), default=None)
        for text, group in ids_by_text.items()
    }
    return in_order(
        (n, keep_ids[text], len(group), n == keep_ids[text])
        for text, group in ids_by_text.items()
        for n in group
    )


def test_query_matches_reference_sql(spark, corpus, corpus_duck):
    assert_matches_sql(
        queries.exact_copies(spark, corpus).toArrow(), corpus_duck, EXACT_COPIES
    )


@pytest.mark.parametrize(("choose", "bits_per_round"), [(min, 1), (max, 2)])
def test_groups_match_brute_force(
    spark, like_a_cluster, listed, choose, bits_per_round
):
    docs = with_clashing_columns(
        documents(spark, listed), "keep_id", "holder", "kept"
    ).repartition(11, "doc_id")
    assert rows(
        group_exact_duplicates(docs, choose is max, bits_per_round), *DEDUP_COLUMNS
    ) == expected_dedup_rows(listed, choose)


def test_signature_collisions_do_not_merge_distinct_texts(spark, listed, monkeypatch):
    def compute_weak_signature(text):
        return {
            "digest": lit(b"same"),
            "n_bytes": octet_length(text) % 7,
            "checksum": lit(0).cast("bigint"),
        }

    monkeypatch.setattr(exact_dedup, "_signature", compute_weak_signature)
    assert rows(
        group_exact_duplicates(documents(spark, listed)), *DEDUP_COLUMNS
    ) == expected_dedup_rows(listed, min)


def test_aggregation_is_sort_based_and_yields_balanced_partitions(spark):
    signatures_df = spark.range(4_000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "unhex(md5(string(if(id % 3 = 0, 0, id)))) AS digest",
        "1 AS n_bytes",
        "1L AS checksum",
    )
    aggregated_df = aggregate_by_signature(signatures_df, False, 1)
    partition_sizes = [
        size
        for _, size in aggregated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )
    plan = physical_plan(aggregated_df)
    assert (
        plan.count("Exchange") == 4
        and "HashAggregate" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("filter_words", [1, tables.FILTER_WORDS])
def test_keeps_one_row_per_text_with_all_columns(
    spark, listed, monkeypatch, filter_words
):
    monkeypatch.setattr(tables, "FILTER_WORDS", filter_words)
    docs = with_clashing_columns(documents(spark, listed), "kept")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(text or "" for (text,) in rows(deduped_df, "text")) == sorted(
        {text or "" for _, text in listed}
    )
    assert rows(deduped_df.filter("text = 'hot'"), "doc_id", "key") == [
        (-(2**63), "extra")
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
