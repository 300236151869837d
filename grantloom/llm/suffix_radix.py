"""NumPy kernels for substring deduplication: each suffix's leading digit and the subsequent radix sort passes."""

from typing import NamedTuple

import numpy as np

DIGIT_BYTES = 8
# Number of suffixes per batch when computing minimizers, sized to keep the working arrays in the CPU cache.
_STRIDE = 1 << 15
# Odd multipliers with good bit mixing: 2 ** 32 and 2 ** 64 divided by the golden ratio.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of ``count`` consecutive suffixes from ``start`` that share the minimizer at offset ``start + lead``."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    digit: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Runs":
        """Select runs by index array, boolean mask or slice."""
        return Runs(*(values[indexer] for values in self))


def find_minimizer_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group all suffixes with at least ``window`` bytes left in their text into runs that share a minimizer.

    A window's minimizer is its leftmost k-gram with the smallest hash, where k is up to a third of the window length.
    It depends only on the window's contents, so equal windows have equal minimizers at equal offsets.
    """
    size = 1 << max(0, (window // 3).bit_length() - 1)
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    prev_position = -1
    for batch_start in range(0, len(data) - window + 1, _STRIDE):
        positions = (
            _minimizers(
                data[batch_start : batch_start + _STRIDE + window - 1], size, window
            )
            + batch_start
        )
        change_idx = np.flatnonzero(np.diff(positions, prepend=prev_position))
        starts.append(change_idx + batch_start)
        minimizers.append(positions[change_idx])
        prev_position = positions[-1]
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)

    # These runs ignore text boundaries, so split them there and drop the windows that cross a boundary.
    split_points = np.sort(np.concatenate([starts, offsets]), kind="stable")
    is_nonempty = split_points[1:] > split_points[:-1]
    start = split_points[:-1][is_nonempty]
    end = split_points[1:][is_nonempty]
    count = (
        np.minimum(end, offsets[np.searchsorted(offsets, start, "right")] - window + 1)
        - start
    )
    start, count = start[count > 0], count[count > 0]
    minimizer_pos = minimizers[np.searchsorted(starts, start, "right") - 1]
    digit = np.zeros(len(minimizer_pos), np.uint64)
    words = _words(data)
    for depth in range(0, size, DIGIT_BYTES):
        digit = (digit ^ _extract_digits(words, minimizer_pos, depth, size)) * _MIX_64
        digit ^= digit >> np.uint64(32)
    return Runs(start, count, minimizer_pos - start, digit.view(np.int64))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort suffixes by ``leading_digits`` and then by their first ``window`` bytes only.

    Returns the sort order and a mask marking the start of each group of equal suffixes. Each pass reads the next digit
    of the suffixes in non-singleton groups, and reorders only the groups in which that digit varies.
    """
    order = np.argsort(leading_digits, kind="stable")
    words = _words(data)
    is_group_start = _group_start_mask(leading_digits[order])
    active = _non_singleton_indices(is_group_start)
    positions = starts[order[active]]
    is_continuation = ~is_group_start[active]
    for depth in range(0, window, DIGIT_BYTES):
        digits = _extract_digits(words, positions, depth, window)
        is_split = _group_start_mask(digits) & is_continuation
        if not is_split.any():
            continue
        group_ids = np.cumsum(~is_continuation)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[is_split]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        order[active[unsorted_idx]], positions[unsorted_idx] = (
            order[active[sorted_idx]],
            positions[sorted_idx],
        )
        is_continuation[unsorted_idx] &= ~_group_start_mask(digits[sorted_idx])
        is_group_start[active[unsorted_idx]] = ~is_continuation[unsorted_idx]
        remaining = _non_singleton_indices(~is_continuation)
        active = active[remaining]
        positions = positions[remaining]
        is_continuation = is_continuation[remaining]
    return order, is_group_start


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal intervals where the input intervals' total weight is positive."""
    weights = np.broadcast_to(weights, starts.shape)
    endpoints = np.concatenate([starts, ends])
    order = np.argsort(endpoints, kind="stable")
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    is_last = _group_start_mask(endpoints[::-1])[::-1]
    boundaries = endpoints[is_last][np.diff(coverage[is_last] > 0, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def _minimizers(data: np.ndarray, size: int, window: int) -> np.ndarray:
    """Return the start offset of each window's minimizer. Hashes and sliding minima are both computed by doubling."""
    hashes, span = (data + np.uint32(1)) * _MIX_32, 1
    while span < size:
        hashes = (
            (hashes[:-span] ^ (hashes[:-span] >> np.uint32(15))) + hashes[span:]
        ) * _MIX_32
        span *= 2
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    span = 1
    num_candidates = window - size + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & (2**31 - 1)


def _words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, which preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def _extract_digits(
    words: np.ndarray, starts: np.ndarray, depth: int, length: int
) -> np.ndarray:
    """Return the radix digit at ``depth`` for strings of the given ``length``. The last digit may have fewer bytes."""
    return words[depth:][starts] >> np.uint64(8 * max(0, depth + DIGIT_BYTES - length))


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def _non_singleton_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups with more than one member."""
    return np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
