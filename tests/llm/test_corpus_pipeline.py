"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_simhash import expected_groups
from tests.support import rows


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, corpus_texts, tmp_path
):
    packed_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)

    language_filtered, exact_deduped, near_deduped = (
        rows(df, "doc_id", "text") for df in stage_dfs
    )
    assert language_filtered == list(corpus_texts.items())
    assert exact_deduped == sorted(
        (doc_id, text)
        for text, doc_id in {text: n for n, text in language_filtered}.items()
    )
    assert [n for n, _ in near_deduped] == sorted(
        {keep_id for *_, keep_id in expected_groups(dict(exact_deduped))}
    )
    assert len(near_deduped) < len(exact_deduped) < len(language_filtered)

    token_counts = Counter()
    for doc_id, length, ids in rows(packed_df, "doc_id", "length", "ids"):
        assert len(ids) == 4 * length
        token_counts[doc_id] += length
    assert token_counts == dict(rows(packed_df, "doc_id", "doc_tokens")) and list(
        token_counts
    ) == [n for n, _ in near_deduped]
    assert sum(sequence_sizes(packed_df, 4096)) == token_counts.total()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows(spark, corpus, stage):
    records = [
        *((n, text, "xx") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None),
        (None, "no ID and no label"),
    ]
    docs = with_clashing_columns(
        documents(spark, records * 2), "kept", "score", "fingerprint"
    )
    result_df = stage(spark, docs, corpus)
    assert {(None,), (len(EDGE_CASE_TEXTS) - 1,)} <= set(rows(result_df, "doc_id"))
    ids_with_words = [None, *range(4, len(EDGE_CASE_TEXTS))]
    expected_ids_by_stage = {
        corpus_pipeline.filter_languages: ids_with_words * 2,
        corpus_pipeline.remove_exact_copies: [1, 2, 3, *ids_with_words],
        corpus_pipeline.remove_near_copies: [0, *ids_with_words],
        corpus_pipeline.pack_sequences: [row[0] for row in records],
    }
    per_doc_df = (
        result_df.filter("start = 0")
        if stage is corpus_pipeline.pack_sequences
        else result_df
    )
    assert Counter(doc_id for (doc_id,) in rows(per_doc_df, "doc_id")) == Counter(
        expected_ids_by_stage[stage]
    )
    assert stage is corpus_pipeline.pack_sequences or result_df.dtypes == docs.dtypes


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
