"""An FM-index over integer symbols (Ferragina and Manzini, "Opportunistic data structures with applications", 2000).

All operations are vectorised, so every pattern is searched in a single batch.
"""

import numpy as np

from skytally.llm.arrays import lengths_to_offsets, run_starts, stable_argsort

TERMINATOR = 0


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bit_masks = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bit_masks
        )


class WaveletTree:
    """A symbol sequence supporting access and rank queries, in Claude and Navarro's level-wise wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        symbols = symbols.astype(np.min_scalar_type(alphabet))
        self._levels: list[tuple[int, BitVector]] = []
        for level in reversed(range((alphabet - 1).bit_length())):
            is_set = symbols & (1 << level) != 0
            self._levels.append((1 << level, BitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet), np.zeros(alphabet, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            is_set = level[positions]
            symbols += bit * is_set
            positions = _child_positions(level, is_set, positions)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            positions = _child_positions(level, symbols & bit != 0, positions)
        return positions


class FMIndex:
    """A full-text index over the symbols `1 .. alphabet - 1`. Stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray, alphabet: int, sample_step: int = 16):
        text = np.append(text, TERMINATOR)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text, minlength=alphabet))
        self._preceding = WaveletTree(text[suffixes - 1], alphabet)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open suffix array range that matches each pattern, using backward search.

        Each row of `patterns` is one pattern, padded with `TERMINATOR` if it is shorter than the others.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != TERMINATOR))
            active_symbols = symbols[active]
            for bound in (low, high):
                bound[active] = self._smaller[active_symbols] + self._preceding.rank(
                    active_symbols, bound[active]
                )
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to text positions by applying LF-mapping until each reaches a sample."""
        positions = np.empty(len(suffixes), np.int64)
        pending = np.arange(len(suffixes))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[suffixes]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffixes[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(suffixes[~is_sampled])
            pending = pending[~is_sampled]
            suffixes = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated text by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(text)
    ranks = text.astype(np.int64)
    prefix_length = 1
    suffixes, tied = np.arange(size), np.arange(size)
    base = max(size, int(ranks.max()) + 1)
    while len(tied):
        unsorted = suffixes[tied]
        keys = (
            ranks[unsorted] * base
            + ranks[np.minimum(unsorted + prefix_length, size - 1)]
        )
        order = stable_argsort(keys)
        suffixes[tied] = sorted_suffixes = unsorted[order]
        is_run_start = run_starts(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffixes


def _child_positions(
    level: BitVector, is_set: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    ones_before = level.rank(positions)
    return np.where(is_set, level.zeros + ones_before, positions - ones_before)
