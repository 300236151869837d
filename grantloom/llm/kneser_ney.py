"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. Initial contexts are
padded with beginning-of-sequence tokens. N-grams are keyed by a 64-bit hash, with one ``HashArrays`` per order.

Orders are counted from highest to lowest, with one pass over the texts per order. Lower orders need counts of
*distinct* higher-order n-grams, so each occurrence of a higher-order n-gram is weighted by 1 / its occurrence count.
This shuffles only hashes, partitioned by n-gram, and avoids skew from frequent words or contexts.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from grantloom.llm.batches import text_udf
from grantloom.llm.hash_arrays import Entries, HashArrays, build_hash_arrays
from grantloom.llm.hashed_tokens import HashedTokens
from grantloom.storage import files
from grantloom.storage.scratch import new_scratch_path

# Count columns per n-gram: occurrences, distinct predecessors and, as a context, the sum of its successors' adjusted
# counts and the number of those equal to 1, 2, and 3 or more. The highest order stores only the first column.
OCCURRENCES, PREDECESSORS, TOTAL, ONCE, TWICE, MORE = range(6)
# Conventional default discounts, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


class NgramModel(NamedTuple):
    """A fitted n-gram model. ``levels`` and ``discounts`` start at unigrams; ``root`` holds empty-context counts."""

    levels: list[HashArrays]
    discounts: list[list[float]]
    root: list[int]

    @property
    def train_tokens(self) -> int:
        return self.root[OCCURRENCES]

    @property
    def vocabulary_size(self) -> int:
        return sum(self.root[ONCE:])


def fit_ngrams(
    docs: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    shard_bytes: int = 8 << 20,
) -> NgramModel:
    """Fit an n-gram model on ``text`` and save it to the new directory ``model_dir`` (a scratch path by default).

    Each order has one shard per ``shard_bytes`` of text. Null text is treated as empty and yields one EOS token.
    Rows are not deduplicated. An empty input produces a model that assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_dir = model_dir or new_scratch_path(spark, "ngrams")
    n_shards = max(
        1,
        math.ceil(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    levels, discounts = [], []
    for size in range(order, 0, -1):
        emit_counts = (
            partial(_emit_continuation_counts, size=size, longer=levels[0])
            if levels
            else partial(_emit_ngram_counts, size=size)
        )
        n_columns = MORE + 1 if levels else 1
        level, summary = build_hash_arrays(
            texts,
            emit_counts,
            _summarize_counts,
            n_columns,
            n_shards,
            f"{model_dir}/order-{size}",
        )
        n_tokens, adjusted_total, n_distinct, *count_of_counts = summary
        levels.insert(0, level)
        discounts.insert(0, estimate_discounts(count_of_counts))
    root = [
        n_tokens,
        0,
        adjusted_total,
        *count_of_counts[:2],
        n_distinct - sum(count_of_counts[:2]),
    ]
    files.write_json_atomically(
        spark,
        f"{model_dir}/model.json",
        {"levels": levels, "discounts": discounts, "root": root},
    )
    return NgramModel(levels, discounts, root)


def load_ngrams(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load the model that ``fit_ngrams`` saved to ``model_dir``."""
    metadata = files.read_json(spark, f"{model_dir}/model.json")
    levels = [HashArrays(*level).share(spark) for level in metadata["levels"]]
    return NgramModel(levels, metadata["discounts"], metadata["root"])


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each full ``text`` and add or replace the ``SCORE_SCHEMA`` columns. Null text is treated as empty.

    ``score`` is the log10 probability of all tokens under the model; ``base_score`` uses an add-one unigram baseline.
    Both map out-of-vocabulary words to a single class. ``n_known`` counts the tokens seen in training. Duplicate rows
    get identical scores, and an empty input returns an empty DataFrame.
    """
    scores = text_udf(partial(_compute_scores, model), SCORE_SCHEMA)(col("text"))
    return docs.withColumns({name: scores[name] for name in _get_score_columns()})


def estimate_discounts(count_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _emit_ngram_counts(texts: pa.StringArray, size: int) -> Entries:
    tokens = HashedTokens(texts)
    *_, keys = tokens.ngrams(size)
    return keys[tokens.is_token], [np.ones(tokens.is_token.sum(), np.float32)]


def _emit_continuation_counts(
    texts: pa.StringArray, size: int, longer: HashArrays
) -> Entries:
    """Emit each higher-order n-gram's contribution to its suffix (same end position) and context (one earlier)."""
    tokens = HashedTokens(texts)
    *_, keys, longer_keys = tokens.ngrams(size + 1)
    counts, ngram_idx = longer.lookup(longer_keys)
    adjusted = _get_adjusted_counts(counts)
    occurrences = counts[:, OCCURRENCES]
    next_idx = np.roll(ngram_idx, -1)
    weights = (occurrences > 0) / np.maximum(1, occurrences)
    context_counts = (
        values * weights
        for values in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
    )
    suffix_counts = [tokens.is_token, weights.astype(np.float32).take(ngram_idx)]
    return keys, [
        *suffix_counts,
        *(values.astype(np.float32).take(next_idx) for values in context_counts),
    ]


def _get_adjusted_counts(counts: np.ndarray) -> np.ndarray:
    """Return the counts to discount: occurrences at the highest order, distinct predecessors at lower orders."""
    return counts[:, PREDECESSORS if counts.shape[1] > PREDECESSORS else OCCURRENCES]


def _summarize_counts(counts: np.ndarray, ngrams: np.ndarray) -> list[int]:
    adjusted = _get_adjusted_counts(counts)
    stats = [
        counts[:, OCCURRENCES],
        adjusted,
        adjusted > 0,
        *(adjusted == count for count in (1, 2, 3, 4)),
    ]
    return [int(stat @ ngrams) for stat in stats]


def _get_score_columns() -> list[str]:
    return [column.split()[0] for column in SCORE_SCHEMA.split(", ")]


def _compute_scores(model: NgramModel, texts: pa.StringArray) -> pa.StructArray:
    tokens = HashedTokens(texts)
    lookups = [
        level.lookup(keys)
        for level, keys in zip(
            model.levels, tokens.ngrams(len(model.levels)), strict=True
        )
    ]
    probability = np.full(len(tokens.is_token), 1 / (model.vocabulary_size + 1))
    contexts = np.array([model.root], float)
    context_idx = 0
    for (counts, ngram_idx), discounts in zip(lookups, model.discounts, strict=True):
        adjusted = _get_adjusted_counts(counts)
        total = np.maximum(1, contexts[:, TOTAL])
        discounted = (
            adjusted
            - np.array([0, *discounts])[np.minimum(adjusted, 3).astype(np.intp)]
        )
        # An unseen context has no successors, so it backs off to the lower-order probability with weight 1.
        probability *= np.where(
            contexts[:, TOTAL] > 0, contexts[:, ONCE:] @ discounts, 1
        ).take(context_idx)
        probability += discounted.take(ngram_idx)
        probability /= total.take(context_idx)
        contexts = counts
        context_idx = np.roll(ngram_idx, 1)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        values[tokens.begins] = 0
        return np.add.reduceat(values, tokens.begins)

    unigram_counts, unigram_idx = lookups[0]
    occurrences = unigram_counts[:, OCCURRENCES]
    n_tokens = sum_by_text(tokens.is_token)
    score = sum_by_text(np.log10(probability))
    base_score = sum_by_text(
        np.log10(
            (occurrences + 1) / (model.train_tokens + model.vocabulary_size + 1)
        ).take(unigram_idx)
    )
    columns = [
        n_tokens,
        sum_by_text((occurrences > 0).take(unigram_idx)),
        base_score,
        score,
        10 ** (-score / n_tokens),
    ]
    return pa.StructArray.from_arrays(columns, _get_score_columns())
