"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts, avoiding a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from grantloom.llm.batches import lengths_to_offsets

# SplitMix64 constants: the increment and the two multipliers of the mixing function.
INCREMENT, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
BEGIN, END = map(xxhash.xxh3_64_intdigest, (b"begin", b"end"))
# Words up to this length use vectorized hashing, eight bytes per step. Longer words are hashed individually.
SHORT_WORD_BYTES = 32


class HashedTokens:
    """Concatenated token hashes for a batch: a BEGIN marker, the ASCII-lowercased words and an END marker per text.

    Words are split on ASCII whitespace. ``begins`` holds the indices of the BEGIN markers, which are not tokens.
    """

    def __init__(self, texts: pa.StringArray):
        # The dots are placeholders for the BEGIN and END markers.
        padded_texts = [
            b" . %b ." % text for text in texts.cast(pa.binary()).to_pylist()
        ]
        buffer = b"".join([*padded_texts, b" " * 8]).lower()
        data = np.frombuffer(buffer, np.uint8)
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        before_starts, inclusive_ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        )
        starts = before_starts + 1
        self._hashes = _hash_words(buffer, starts, inclusive_ends - before_starts)

        text_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) for text in padded_texts])
        )
        self.begins = text_offsets[:-1]
        self._hashes[self.begins], self._hashes[text_offsets[1:] - 1] = BEGIN, END
        self.is_token = np.ones(len(starts), bool)
        self.is_token[self.begins] = False

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position for n = 1..``order``, left-padded with BEGIN."""
        ngram_hashes = self._hashes
        yield ngram_hashes
        for _ in range(order - 1):
            context_hashes = np.roll(ngram_hashes, 1)
            context_hashes[self.begins] = ngram_hashes[self.begins]
            ngram_hashes = np.add(
                _mix_bits(context_hashes), self._hashes, out=context_hashes
            )
            yield ngram_hashes


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    masks = np.uint64([2 ** (8 * size) - 1 for size in range(9)])
    hashes = _mix_bits(
        lengths.view(np.uint64) * INCREMENT
        ^ uint64_windows[starts] & masks.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ uint64_windows[starts[pending] + offset]
            & masks.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
    hashes[pending] = np.uint64(
        [
            xxhash.xxh3_64_intdigest(buffer[start : start + size])
            for start, size in spans
        ]
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values
