"""Detect text whose spelling matches no language in a sample, which a classifier over those languages cannot do.

A byte trigram model assigns each letter a cost, its negative log probability. The threshold on a text's mean cost is
the midpoint between the cost of held-out sample texts and the cost of random letters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from grantloom.llm.batches import get_byte_view, lengths_to_offsets, iter_text_slices

# Holdout interval and minimum holdout size. Below the minimum, no text is flagged as out of distribution.
HELD_OUT_EVERY, LEAST_HELD_OUT = 5, 20
# Quantile of the held-out costs used as the baseline, which tolerates some noisy texts in the sample.
HELD_OUT_QUANTILE = 0.9
# Costs are quantized to fractions of a nat, and capped so that one foreign name cannot get a text rejected.
STEPS_PER_NAT, HIGHEST_COST = 16, 8
# Weight of the lower-order estimate, as a pseudocount.
BACKOFF_WEIGHT = 5
MAX_SCORED_BYTES = 1 << 18

GAP, UNSEEN = 0, 1
# Maps ASCII letters to lowercase and other ASCII to 0. Bytes of multibyte characters are unchanged.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(n).lower()) * chr(n).isalpha() if n < 128 else n for n in range(256)]
)


class SpellingModel(NamedTuple):
    """A byte-to-symbol map, a trigram cost table, and the maximum mean cost of an in-distribution text."""

    symbols: np.ndarray
    costs: np.ndarray
    limit: float = np.inf

    def is_familiar(self, texts: pa.StringArray) -> np.ndarray:
        """Return whether the mean cost of each full text is at most ``limit``."""
        return self.mean_costs(texts) <= self.limit

    def mean_costs(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's mean cost in nats per letter byte, or 0 if it has no letters."""
        means = []
        for batch in iter_text_slices(texts, MAX_SCORED_BYTES):
            trigrams, is_letter, offsets = _trigrams(self.symbols, batch)
            cum_costs = lengths_to_offsets(self.costs.take(trigrams) * is_letter)[
                offsets
            ]
            means.append(
                np.diff(cum_costs)
                / np.maximum(1, np.diff(lengths_to_offsets(is_letter)[offsets]))
                / STEPS_PER_NAT
            )
        return np.concatenate(means)


def fit_spelling_model(sample: list[str]) -> SpellingModel:
    """Fit a spelling model on a bounded sample of texts."""
    held_out = pa.array(sample[::HELD_OUT_EVERY], pa.string())
    training = pa.array(
        [text for n, text in enumerate(sample) if n % HELD_OUT_EVERY], pa.string()
    )
    letters = np.setdiff1d(_CASE_FOLD_TABLE[np.unique(get_byte_view(training)[0])], [0])
    symbols = np.where(
        np.isin(_CASE_FOLD_TABLE, letters),
        np.searchsorted(letters, _CASE_FOLD_TABLE) + 2,
        np.where(_CASE_FOLD_TABLE, UNSEEN, GAP),
    )
    vocab_size = symbols.max() + 1
    counts = np.bincount(
        _trigrams(symbols, training)[0], minlength=vocab_size**3
    ).reshape(vocab_size, vocab_size, vocab_size)
    probs = 1 / vocab_size
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + BACKOFF_WEIGHT * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + BACKOFF_WEIGHT
        )
    costs = np.minimum(-np.log(probs), HIGHEST_COST)
    model = SpellingModel(
        symbols, np.rint(STEPS_PER_NAT * costs).astype(np.uint8).ravel()
    )
    if len(held_out) < LEAST_HELD_OUT:
        return model
    baseline_cost = np.quantile(model.mean_costs(held_out), HELD_OUT_QUANTILE)
    return model._replace(
        limit=float(baseline_cost + max(baseline_cost, costs[1:, 1:, 1:].mean())) / 2
    )


def _trigrams(
    symbols: np.ndarray, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ID of the trigram ending at each byte, a mask of letter bytes, and the text offsets."""
    data, offsets = get_byte_view(texts)
    symbol_ids = symbols.astype(np.int32).take(data)
    vocab_size = int(symbols.max()) + 1
    trigrams = symbol_ids
    prev_ids = symbol_ids
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for weight in (vocab_size, vocab_size * vocab_size):
        prev_ids = np.roll(prev_ids, 1)
        prev_ids[text_starts] = GAP
        trigrams = trigrams + weight * prev_ids
    return trigrams, symbol_ids != GAP, offsets
