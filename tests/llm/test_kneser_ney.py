"""Tests for the hashed n-gram model against a reference Kneser-Ney implementation over word tuples."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from grantloom.llm import hash_arrays, queries
from grantloom.llm.duckdb_sql import UNIGRAM_LIKELIHOODS
from grantloom.llm.hash_arrays import build_hash_arrays
from grantloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_ngrams,
    load_ngrams,
    score_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import rows


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[size] = FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[size] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                word_counts.total(),
                sum(self.discount(context, count) for count in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = (
            ["begin"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def discount(self, context, count):
        return [0, *self.discounts[len(context) + 1]][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        (total, discount_mass), count = (
            self.totals[context],
            self.followers[context][ngram[-1]],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def made_up_texts():
    """Return skewed synthetic texts in which one word accounts for a third of all tokens."""
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(400)]
    weights = [2.8, *(1 / n for n in range(2, 401))]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40)))
        for _ in range(160)
    ]


def test_query_matches_reference_sql_and_model(
    spark, corpus, corpus_duck, corpus_texts
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_texts
    }
    corpus_duck.register(
        "folds",
        pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())}),
    )
    expected = sorted(corpus_duck.sql(UNIGRAM_LIKELIHOODS).fetchall())
    actual = rows(queries.document_likelihoods(spark, corpus))
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]

    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in corpus_texts.items() if not held_out[doc_id]], 3
    )
    assert [row[6] for row in actual] == pytest.approx(
        [reference.score(text) for text in corpus_texts.values()]
    )
    base_score, score = np.sum([row[5:7] for row in actual if row[1]], axis=0)
    assert score > base_score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_saved_sharded_model_matches_reference(
    spark, like_a_cluster, made_up_texts, tmp_path, order
):
    train_texts = [*made_up_texts[:120], *made_up_texts[:5], *EDGE_CASE_TEXTS[::2]]
    held_out_texts = made_up_texts[120:]
    model_dir = str(tmp_path / "a model")
    fit_ngrams(
        documents(spark, [(None, text) for text in train_texts]),
        order,
        model_dir,
        shard_bytes=1_000,
    )
    eval_texts = [*train_texts, *held_out_texts, *EDGE_CASE_TEXTS]
    reference = ReferenceKneserNeyModel(train_texts, order)
    docs = with_clashing_columns(
        documents(spark, enumerate(eval_texts)), "score", "n_tokens"
    )
    actual = rows(
        score_texts(docs, load_ngrams(spark, model_dir)),
        "doc_id",
        "score",
        "n_tokens",
        "perplexity",
    )
    assert [score for _, score, *_ in actual] == pytest.approx(
        [reference.score(text) for text in eval_texts]
    )
    assert all(
        perplexity == pytest.approx(10 ** (-score / n_tokens))
        for _, score, n_tokens, perplexity in actual
    )


def test_range_routed_shards_in_shared_files_match_reference(
    spark, made_up_texts, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "FILES", 3)
    monkeypatch.setattr(hash_arrays, "FAN_OUT", 7)
    train_texts = made_up_texts[:120]
    reference = ReferenceKneserNeyModel(made_up_texts[:120], 3)
    model = fit_ngrams(
        documents(spark, enumerate(train_texts)).repartition(5), shard_bytes=30
    )
    assert all(
        len(level.files) == 3 and level.shards_per_file > 7 * 7
        for level in model.levels
    )
    actual = rows(
        score_texts(documents(spark, enumerate(made_up_texts)), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference.score(text) for text in made_up_texts]
    )


def test_remote_model_files_are_fetched_only_once(
    spark, made_up_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda path: False)
    docs = documents(spark, enumerate(made_up_texts))
    reference = ReferenceKneserNeyModel(made_up_texts, 2)
    model = fit_ngrams(docs, 2, str(tmp_path / "remote"), shard_bytes=5_000)
    for n_partitions in (1, 9):
        actual = rows(
            score_texts(docs.repartition(n_partitions), model), "doc_id", "score"
        )
        assert [score for _, score in actual] == pytest.approx(
            [reference.score(text) for text in made_up_texts]
        )
        # Corrupt the source files so that any repeated fetch fails the job.
        for path in (tmp_path / "remote").rglob("*.bin"):
            path.write_bytes(b"unreadable")


def test_reference_probabilities_sum_to_one(made_up_texts):
    reference = ReferenceKneserNeyModel(made_up_texts, 3)
    assert FALLBACK_DISCOUNTS not in reference.discounts.values()
    for context in [
        ("begin", "begin"),
        (b"w0", b"w0"),
        (b"unseen", b"w1"),
        (b"unseen", b"unseen"),
    ]:
        vocabulary = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = fit_ngrams(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    scored_df = score_texts(documents(spark, [(1, "two words")]), model)
    assert rows(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0, 0)
    ]


def test_count_lookup_handles_skewed_keys(spark, tmp_path):
    keys = np.uint64([0, 2**64 - 1, *(n**3 << 20 for n in range(1, 20_000))])
    expected_counts = np.arange(len(keys)) % 700

    def make_entries(texts):
        return np.tile(keys, len(texts)), [np.tile(expected_counts / 3, len(texts))]

    texts_df = (
        documents(spark, [(n, "") for n in range(3)]).select("text").repartition(3)
    )
    arrays, summary = build_hash_arrays(
        texts_df, make_entries, lambda _, n: [int(n.sum())], 1, 7, str(tmp_path)
    )
    counts, indices = arrays.lookup(
        np.concatenate([keys, keys[2:] + np.uint64(1 << 19)])
    )
    assert counts[indices, 0].tolist() == [
        *expected_counts,
        *[0] * (len(keys) - 2),
    ] and summary == [len(keys)]
