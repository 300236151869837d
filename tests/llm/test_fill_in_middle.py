"""Tests for fill-in-the-middle (FIM) against a reference implementation that uses string slicing."""

import hashlib

import pytest

from grantloom.llm import fill_in_middle as module
from grantloom.llm.duckdb_sql import INFILLING_EXAMPLES
from grantloom.llm.fill_in_middle import (
    SentinelTokens,
    apply_fill_in_middle,
    restore_text,
)
from grantloom.llm.queries import infilling_examples
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    column,
    make_df,
    in_order,
    physical_plan,
    rows,
)

ADDED_COLUMNS = ("n_chars", "form", "prefix_chars", "middle_chars", "output")
# Synthetic texts containing sentinel tokens, or fragments of them on either side of any split point.
TEXTS_WITH_MARKERS = ["a<P>b", "<S>", "x<M>", "<<<<", "P>S>M>", "<P<S<M", "<", "😀"]


def expected_fim_row(
    doc_id, text, markers=SentinelTokens(), percent=90, spm_percent=20, seed=1
):
    text, digest = (
        text or "",
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        not text
        or draws[2] % 100 >= percent
        or any(marker in text for marker in vars(markers).values())
    ):
        return doc_id, len(text), "plain", None, None, text, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = markers.prefix + text[:start]
    middle = markers.middle + text[start:end]
    suffix = markers.suffix + text[end:]
    form, context = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < spm_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(text), form, start, end - start, context + middle, text


def run_fill_in_middle(docs, markers=SentinelTokens(), **options):
    result_df = apply_fill_in_middle(docs, markers=markers, **options)
    return rows(
        result_df, "doc_id", *ADDED_COLUMNS, restore_text("output", "form", markers)
    )


def test_query_matches_reference_sql_without_shuffle(spark, corpus, corpus_duck):
    result_df = infilling_examples(spark, corpus)
    assert_matches_sql(result_df.toArrow(), corpus_duck, INFILLING_EXAMPLES)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("rearrange(") == 1
    )


def test_handles_edge_case_rows_duplicates_and_column_name_collisions(
    spark, like_a_cluster
):
    records = list(enumerate((EDGE_CASE_TEXTS + TEXTS_WITH_MARKERS) * 6, -40))
    records += [
        (None, "no ID at all"),
        (7, "twice"),
        (7, "twice"),
        (2**63 - 1, "the largest"),
    ]
    docs = with_clashing_columns(
        documents(spark, records), "form", "output", "prefix_chars"
    )
    assert run_fill_in_middle(docs) == in_order(
        expected_fim_row(*row) for row in records
    )
    assert set(column(apply_fill_in_middle(docs), "`a.b`")) == {"extra"}


def test_custom_sentinels_and_rates_with_strides_that_split_multibyte_characters(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "STRIDE", 5)
    markers = SentinelTokens("<|pré|>", "<|mid|>", "<|suffix|>")
    options = {"percent": 100, "spm_percent": 50, "seed": 9}
    records = [(n, "é😀x日" * (n % 7)) for n in range(200)]
    expected = [expected_fim_row(*row, markers, **options) for row in records]
    assert run_fill_in_middle(documents(spark, records), markers, **options) == expected


def test_restore_text_returns_null_for_malformed_output(spark):
    malformed = [
        (None, "plain"),
        ("a", None),
        ("a", "other"),
        ("", "psm"),
        ("<P>a<M>b", "psm"),
        ("<P>a<S>b<M>c", "spm"),
    ]
    records = [*malformed, ("x<P>a<S>b<M>c", "psm"), ("<S>c<P>a<M>b", "spm")]
    restored_df = make_df(spark, "output string, form string", records).select(
        restore_text("output", "form").alias("text")
    )
    assert column(restored_df, "text") == [None] * 7 + ["abc"]


@pytest.mark.parametrize(
    "spelled",
    [("<P>", "<P>", "<S>"), ("", "b", "c"), ("ab", "bc", "x"), ("##", "m", "s")],
)
def test_rejects_ambiguous_sentinel_tokens(spelled):
    with pytest.raises(ValueError, match="marker"):
        SentinelTokens(*spelled)


def test_empty_input_returns_no_rows(spark):
    assert run_fill_in_middle(documents(spark, [])) == []
