"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled documents. It predicts language probabilities for every byte,
which are then averaged per document. Texts are processed in overlapping windows, so the number of recurrent steps
does not depend on text length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from grantloom.llm.batches import get_byte_view, get_segment_positions, text_udf
from grantloom.llm.gru import (
    PADDING,
    Network,
    predict_step_probabilities,
    init_network,
    train,
)
from grantloom.llm.spelling import SpellingModel, fit_spelling_model
from grantloom.llm.tables import text_or_empty
from grantloom.operators.ordered import top_per_key

UNDETERMINED = "und"

# Bytes labelled per window, and bytes of context on each side that warm up the corresponding direction.
WINDOW_BYTES, CONTEXT_BYTES = 256, 24
WINDOW_BATCH_SIZE = 512
TRAINING_WINDOWS, TRAINING_WINDOW_BYTES = 96, 48
LEARNING_RATE = 0.03

# Lookup table from byte to input symbol. Lowercases A to Z and leaves other bytes unchanged.
BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


class LanguageModel(NamedTuple):
    """A fitted language classifier and its spelling model. ``languages`` is in the network's label order."""

    languages: tuple[str, ...]
    network: Network
    spelling: SpellingModel


def fit_language_model(
    labelled_docs: DataFrame,
    per_language: int = 1_000,
    max_examples: int = 20_000,
    excerpt_chars: int = 1_000,
    hidden_size: int = 16,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on a deterministic sample of rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample is capped at ``per_language`` rows per language and ``max_examples`` in total. Each row contributes an
    excerpt of up to ``excerpt_chars`` characters from a pseudorandom offset. Training samples languages uniformly,
    regardless of class frequency. If no rows qualify, the model has no languages.
    """
    eligible = labelled_docs.select("text", "lang").filter(
        isnotnull("lang") & _has_letter()
    )
    start_expr = (
        f"1 + pmod(xxhash64(draw), greatest(1, length(text) - {excerpt_chars} + 1))"
    )
    excerpts = eligible.withColumn("draw", xxhash64(lit(seed), "text")).selectExpr(
        "lang", "draw", f"substring(text, int({start_expr}), {excerpt_chars}) AS text"
    )
    # Keep one excerpt per language and hash bucket to avoid sending the most frequent language to a single task.
    by_bucket = excerpts.groupBy("lang", pmod("draw", lit(per_language)).alias("slot"))
    candidates = by_bucket.agg(min_by("text", "draw").alias("text"))
    ranked = (
        top_per_key(candidates, ["lang"], ["slot"], per_language)
        .orderBy("rank_no", "lang")
        .limit(max_examples)
    )
    sample = sorted((row.lang, row.text) for row in ranked.collect())

    languages = tuple(dict.fromkeys(language for language, _ in sample))
    rng = np.random.default_rng(seed)
    texts = [text for _, text in sample]
    model = LanguageModel(
        languages,
        init_network(len(languages), hidden_size, rng),
        fit_spelling_model(texts),
    )
    if len(languages) < 2:
        return model
    data, offsets = get_byte_view(pa.array(texts, pa.string()))
    language_offsets = np.flatnonzero(
        [not i or sample[i][0] != sample[i - 1][0] for i in range(len(sample))] + [True]
    )

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=TRAINING_WINDOWS)
        example_idx = rng.integers(
            language_offsets[labels], language_offsets[labels + 1]
        )
        text_starts = offsets[example_idx]
        text_ends = offsets[example_idx + 1]
        window_starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - TRAINING_WINDOW_BYTES) + 1
        )
        return (
            _build_windows(
                data, window_starts, TRAINING_WINDOW_BYTES, text_starts, text_ends
            ),
            labels,
        )

    train(model.network, sample_batch, updates, LEARNING_RATE)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` (the most likely language of the full ``text``) and ``score`` (its probability).

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    resolve to the first language in code point order. Only ``text`` is read, and duplicate rows get the same result.
    An empty input returns an empty DataFrame.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Filter to rows whose ``text`` contains a letter and has a top language probability of at least ``min_score``.

    The network only predicts languages it was trained on, so texts must also pass the spelling check. Models with
    fewer than about 100 examples skip that check, and models with no languages only drop texts without letters.
    """

    def passes_language_checks(texts: pa.StringArray) -> pa.BooleanArray:
        is_confident = (
            predict_mean_probabilities(model.network, texts).max(axis=1) >= min_score
        )
        return pa.array(is_confident & model.spelling.is_familiar(texts))

    candidates = docs.filter(_has_letter())
    return (
        candidates.filter(text_udf(passes_language_checks, "boolean")(col("text")))
        if model.languages
        else candidates
    )


def predict_mean_probabilities(network: Network, texts: pa.StringArray) -> np.ndarray:
    """Return probabilities averaged over each text's bytes, with shape (texts, labels). Empty texts get zeros."""
    data, offsets = get_byte_view(texts)
    lengths = np.diff(offsets)
    text_indices, window_indices = get_segment_positions(-(-lengths // WINDOW_BYTES))
    totals = np.zeros((len(texts), len(network[0].readout)))
    for i in range(0, len(text_indices), WINDOW_BATCH_SIZE):
        text_idx = text_indices[i : i + WINDOW_BATCH_SIZE]
        window_idx = window_indices[i : i + WINDOW_BATCH_SIZE]
        window_starts = offsets[text_idx] + window_idx * WINDOW_BYTES - CONTEXT_BYTES
        symbols = _build_windows(
            data,
            window_starts,
            WINDOW_BYTES + 2 * CONTEXT_BYTES,
            offsets[text_idx],
            offsets[text_idx + 1],
        )
        probabilities = predict_step_probabilities(network, symbols, CONTEXT_BYTES)
        probabilities *= symbols[CONTEXT_BYTES:-CONTEXT_BYTES, None, :] != PADDING
        np.add.at(totals, text_idx, probabilities.sum(axis=0).T)
    return np.minimum(1.0, totals / np.maximum(1, lengths)[:, None])


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))

    def predict_batch(texts: pa.StringArray) -> pa.StructArray:
        probabilities = predict_mean_probabilities(model.network, texts)
        scores = probabilities.max(axis=1)
        labels = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        languages = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["language", "score"]
        )

    return text_udf(predict_batch, "language string, score double")(
        when(_has_letter(), col("text"))
    )


def _build_windows(
    data: np.ndarray,
    window_starts: np.ndarray,
    steps: int,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return input symbols with shape (steps, windows), padding positions outside ``[text_starts, text_ends)``."""
    positions = window_starts + np.arange(steps)[:, None]
    symbols = BYTE_TO_SYMBOL.take(data.take(positions, mode="clip"))
    symbols[(positions < text_starts) | (positions >= text_ends)] = PADDING
    return symbols
