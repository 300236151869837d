"""Tests for language identification, including gradient checks and accuracy on held-out documents."""

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from grantloom.llm import gru, queries
from grantloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    predict_mean_probabilities,
)
from grantloom.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(
        read_corpus_table(spark, corpus, "documents"), per_language=50, updates=120
    )


@pytest.fixture(scope="module")
def prose(corpus_duck):
    query = "SELECT lang, string_agg(text, ' ' ORDER BY doc_id) FROM documents GROUP BY lang"
    return dict(corpus_duck.sql(query).fetchall())


def test_identifies_language_of_held_out_documents(spark, corpus, corpus_duck):
    true_labels = dict(corpus_duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = rows(queries.document_languages(spark, corpus))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(true_labels)
    ]
    assert (
        mean(
            language == true_labels[doc_id]
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        >= 0.98
    )
    assert all(0.25 <= score <= 1 for *_, score in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records = [
        (n, "some text", "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "xx")
        for n in range(20)
    ]
    documents(spark, [*records, (20, "no label")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        rows(queries.document_languages(spark, str(tmp_path)), "lang_pred", "score")
    ) == {("xx", 1.0)}


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 4, rng, np.float64)
    symbols = rng.choice([1, 2, 3, gru.PADDING], (9, 5))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(
            gru.predict_step_probabilities(network, symbols)[:, labels, np.arange(5)]
        )[symbols != gru.PADDING].mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, symbols, labels), strict=True
    ):
        for param, gradient in zip(weights, gradients, strict=True):
            perturbation = 1e-6 * rng.normal(size=param.shape)
            base_loss = compute_loss()
            param += perturbation
            assert compute_loss() - base_loss == pytest.approx(
                np.vdot(gradient, perturbation), rel=1e-3
            )
            param -= perturbation


def test_probabilities_are_averaged_over_entire_long_text(model, prose):
    mixed_text = prose["en"][:20_000] + prose["fr"][:60_000]
    (probabilities,) = predict_mean_probabilities(model.network, pa.array([mixed_text]))
    probability_by_language = dict(zip(model.languages, probabilities, strict=True))
    assert probability_by_language == pytest.approx(
        {"de": 0, "en": 0.24, "es": 0, "fr": 0.76}, abs=0.08
    )


def test_batched_predictions_match_unbatched(model, prose):
    texts = [prose["de"][:size] for size in (1, 255, 256, 257, 1_000)] + [
        "",
        prose["es"][:40],
    ]
    unbatched = [
        predict_mean_probabilities(model.network, pa.array([text]))[0] for text in texts
    ]
    assert predict_mean_probabilities(model.network, pa.array(texts)) == pytest.approx(
        np.array(unbatched), abs=1e-5
    )


def test_texts_without_letters_are_undetermined(spark, like_a_cluster, model):
    records = [*enumerate([*EDGE_CASE_TEXTS, "12 + 3 😀"]), (None, None), (4, "one")]
    docs = with_clashing_columns(documents(spark, records), "score", "lang_pred")
    predictions = rows(identify_languages(docs, model), "text", "lang_pred", "score")
    assert len(predictions) == len(records)
    for text, language, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in model.languages and score > 0)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_filter_rejects_only_low_confidence_texts(spark, model, prose):
    mixed_text = " ".join(text[:300] for text in prose.values())
    records = [
        (1, prose["es"][:200]),
        (2, prose["en"][:500] + prose["de"][:500]),
        (3, mixed_text),
        (4, "123"),
        (5, None),
    ]
    docs = with_clashing_columns(documents(spark, records), "score")
    filtered_df = filter_by_language_score(docs, model, 0.4)
    assert filtered_df.dtypes == docs.dtypes and rows(filtered_df, "doc_id") == [
        (1,),
        (2,),
    ]


def test_filter_rejects_unseen_languages_and_noise(spark, model, prose, corpus_texts):
    # Synthetic sentences in Chinese, Arabic, Russian and Finnish, followed by two kinds of keyboard noise.
    out_of_domain = [
        "今天的天气很好，我们一起去公园散步。",
        "الطقس جميل اليوم وسنذهب إلى الحديقة",
        "Сегодня мы пойдём гулять в парк.",
    ]
    out_of_domain += [
        "Hyvää yötä, kylmä kylpy väsyy.",
        "asdf qwer zxcv hjkl uiop vbnm",
        "xkq jjwz pvvk qqzx mwkj fjdk slqp",
    ]
    in_domain = [
        *corpus_texts.values(),
        f"{prose['de'][:300]} {out_of_domain[2]}",
        *(text[:30] for text in prose.values()),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, enumerate([*out_of_domain, *in_domain], -len(out_of_domain))),
        model,
        0.25,
    )
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(len(in_domain))]


def reference_forward_pass(network, text):
    """Return the mean per-byte probabilities using the standard GRU equations, with one full pass in each direction."""
    data = text.encode().lower()
    logits = np.zeros((len(data), len(network[0].readout)))
    for (inputs, recurrent, readout), direction in zip(network, (1, -1), strict=True):
        state = np.zeros(readout.shape[1])
        for pos in range(len(data))[::direction]:
            reset, update = (
                1 / (1 + np.exp(-2 * (inputs[n, data[pos]] + state @ recurrent[n])))
                for n in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                inputs[2, data[pos]] + reset * (state @ recurrent[2])
            )
            logits[pos] += readout @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize(
    ("chars", "tolerance"), [(1, 1e-4), (180, 1e-4), (3_000, 0.02)]
)
def test_windowed_inference_matches_full_sequence_reference(
    model, prose, chars, tolerance
):
    texts = [
        *(text[:chars] for text in prose.values()),
        prose["en"][: chars // 2] + prose["es"][: 1 + chars // 2],
    ]
    expected = np.array([reference_forward_pass(model.network, text) for text in texts])
    assert predict_mean_probabilities(model.network, pa.array(texts)) == pytest.approx(
        expected, abs=tolerance
    )


@pytest.mark.parametrize("listed", [[], [(1, "no label"), (2, None, "en")]])
def test_model_without_training_examples_predicts_undetermined(spark, listed):
    docs = documents(spark, listed)
    model = fit_language_model(docs)
    assert rows(identify_languages(docs, model), "lang_pred", "score") == [
        ("und", 0)
    ] * len(listed)
    assert rows(filter_by_language_score(docs, model, 0.4), "doc_id") == [
        row[:1] for row in listed[:1]
    ]
