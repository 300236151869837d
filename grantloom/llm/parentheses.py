"""Balanced-parentheses encoding of a tree segment (Navarro and Sadakane, "Fully functional succinct trees", 2014).

Each node is a pair of parentheses enclosing its children. All operations are vectorized over arrays of positions.
"""

import numpy as np

# Number of parentheses per block, and of blocks per node of the range min-max tree.
FAN_OUT = 16
NOT_FOUND = -1


class BalancedParentheses:
    """Encoding of a contiguous segment of a preorder traversal, built from the node ``depths``.

    A segment may contain unmatched opening or closing parentheses. Its last node is closed only if it is a leaf.
    ``opens`` holds the position of each node's opening parenthesis.
    """

    def __init__(self, depths: np.ndarray, ends_in_leaf: bool):
        self.opens = 2 * np.arange(len(depths)) - (depths - depths[0])
        self.size = int(self.opens[-1]) + 1 + ends_in_leaf
        bits = np.zeros(self.size + 1, bool)
        bits[self.opens] = True
        self._open_ranks = _RankBitVector(bits)
        self._leaf_ranks = _RankBitVector(bits[: self.size - 1] & ~bits[1 : self.size])
        self._excess = np.cumsum(np.where(bits[:-1], 1, -1))
        self._levels = [(self._excess, self._excess)]
        while len(self._levels[-1][0]) > 1:
            mins, maxes = self._levels[-1]
            block_starts = np.arange(0, len(mins), FAN_OUT)
            self._levels.append(
                (
                    np.minimum.reduceat(mins, block_starts),
                    np.maximum.reduceat(maxes, block_starts),
                )
            )

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of each matching closing parenthesis, or ``NOT_FOUND`` if it is outside the segment."""
        return self._search(0, open_positions + 1, self._excess[open_positions] - 1)

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position."""
        return self._open_ranks.before(positions)

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that start before each position."""
        return self._leaf_ranks.before(positions)

    def _search(self, level: int, starts: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Search ``level`` forward from each start for the first range containing ``excess``, skipping other blocks."""
        matches = self._scan_block(level, starts, excess)
        unmatched = np.flatnonzero(matches == NOT_FOUND)
        if len(unmatched) and level + 1 < len(self._levels):
            blocks = self._search(
                level + 1, starts[unmatched] // FAN_OUT + 1, excess[unmatched]
            )
            unmatched = unmatched[blocks != NOT_FOUND]
            blocks = blocks[blocks != NOT_FOUND]
            matches[unmatched] = self._scan_block(
                level, blocks * FAN_OUT, excess[unmatched]
            )
        return matches

    def _scan_block(
        self, level: int, starts: np.ndarray, excess: np.ndarray
    ) -> np.ndarray:
        mins, maxes = self._levels[level]
        matches = np.full(len(starts), NOT_FOUND)
        pending = np.flatnonzero(starts < len(mins))
        positions = starts[pending]
        while len(pending):
            in_range = (mins[positions] <= excess[pending]) & (
                excess[pending] <= maxes[positions]
            )
            matches[pending[in_range]] = positions[in_range]
            should_advance = (
                ~in_range
                & ((positions + 1) % FAN_OUT > 0)
                & (positions + 1 < len(mins))
            )
            pending = pending[should_advance]
            positions = positions[should_advance] + 1
        return matches


class _RankBitVector:
    """A bit vector packed into 64-bit words, with the number of set bits before each word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 128 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def before(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, 64)
        mask = (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )
