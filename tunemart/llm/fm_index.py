"""An FM-index (Ferragina and Manzini, 2000), built within a task over one shard of word codes."""

import numpy as np

from tunemart.llm.arrays import lengths_to_offsets, run_start_mask

SEPARATOR = 0


class FMIndex:
    """A phrase search index over texts of positive symbols, each terminated by ``SEPARATOR``.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with suffix array samples for
    every ``sample_rate``-th position and the start of each text. The texts and the full suffix
    array are not retained.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        self._size = len(symbols)
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._tree = WaveletTree(bwt)
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        is_sampled = (suffixes % sample_rate == 0) | (bwt == SEPARATOR)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Return the first row and match count of each slice of ``symbols``, using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= suffix_length) & (low < high))
            symbol = symbols[starts[active] + lengths[active] - suffix_length]
            for bound in (low, high):
                bound[active] = self._row_before(symbol, bound[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to the nearest sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            rows = self._row_before(self._tree.at(rows), rows)
        return positions

    def _row_before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_row[symbols] + self._tree.rank(symbols, rows)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix): one bit vector per level, left children first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = {}
        for shift in reversed(range(int(symbols.max(initial=0)).bit_length())):
            is_right = symbols & 1 << shift != 0
            self._levels[shift] = BitVector(is_right)
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for bits in self._levels.values():
            is_right = bits.at(positions)
            symbols = 2 * symbols + is_right
            positions = _descend(bits, positions, is_right)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for shift, bits in self._levels.items():
            bounds = _descend(bits, bounds, symbols >> shift & 1 == 1)
        return bounds[1] - bounds[0]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Separators are ranked by position, so comparisons never cross a text boundary. Each pass
    sorts only the suffixes that are still tied; in prose, few remain after the first pass.
    """
    size = len(symbols)
    separators = np.flatnonzero(symbols == SEPARATOR)
    rank = symbols.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    bit_width = int(rank.max(initial=1)).bit_length()
    prefix_length, keys = 63 // bit_width, rank.copy()
    for offset in range(1, prefix_length):
        keys <<= bit_width
        keys[:-offset] |= rank[offset:]

    suffixes = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        rank[starts] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


def _descend(
    bits: BitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    ones = bits.rank(positions)
    return np.where(is_right, bits.zeros + ones, positions - ones)
